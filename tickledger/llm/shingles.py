"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

WORDS = 5
_SEGMENT = 2 << 20
_SHORT = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_random = np.random.default_rng(11)
_BYTE_KEYS = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_KEYS = _random.integers(1, 2**63, _SHORT, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_KEYS = _random.integers(1, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit numbers evenly; each salt gives another one-to-one order."""
    x = x + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    solid = ~_IS_SPACE[data]
    starts = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int32)
    place[starts[0] :] -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    values = _BYTE_KEYS[data] * _PLACE_KEYS[place & (_SHORT - 1)]
    values[~solid] = 0
    hashes = mix(np.add.reduceat(values, starts))
    lengths = np.add.reduceat(solid, starts, dtype=np.int64)
    for i in np.flatnonzero(lengths > _SHORT):  # places repeat in long words
        word = data[starts[i] : starts[i] + lengths[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return starts, hashes


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.

    Letters A to Z are folded to lower case; words are runs of characters other
    than ASCII white space. A text with fewer than WORDS words has one shingle
    of them all, a text without words has none.
    """
    segment, size = [], 0
    for i, text in enumerate(texts):
        segment.append(text.encode("utf-8", "replace"))
        size += len(segment[-1])
        if size >= _SEGMENT or i == len(texts) - 1:
            yield from _segment_sets(segment)
            segment, size = [], 0


def _segment_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = _FOLD[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, words = _word_hashes(data)
    bounds = np.searchsorted(starts, text_starts).tolist()
    n = max(0, len(words) - WORDS + 1)
    windows = np.zeros(n, np.uint64)
    for k in range(WORDS):
        windows += words[k : k + n] * _WORD_KEYS[k]
    windows = mix(windows)
    for first, end in zip(bounds, bounds[1:]):
        if end - first >= WORDS:
            found = np.sort(windows[first : end - WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > first:
            own = words[first:end]
            yield mix((own * _WORD_KEYS[: len(own)]).sum(keepdims=True), len(own))
        else:
            yield np.zeros(0, np.uint64)
