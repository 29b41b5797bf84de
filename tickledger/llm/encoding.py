"""Encodes texts with a public tokenizer, remembering words already encoded.

Tokenizers of byte-pair encodings first split a text into words and encode each
by itself, so a word always gets the same ids. Corpora repeat words far more
often than they bring new ones: looking words up, a batch of texts at a time, is
many times as fast as encoding every text anew, and gives the same ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a Python worker remembers; when full, it starts again from nothing.
REMEMBERED_WORDS = 600_000
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
#: New words encoded at a time.
_LEARNED = 4096
_SHORT = 64
_SEGMENT_BYTES = 1 << 20

_SPACE, _LINE_END, _LETTER, _MARK, _SOLID = 1, 2, 4, 8, 16


def _byte_classes() -> np.ndarray:
    """What a byte can be to a word's bounds; bytes that may belong to rarer white space have no class."""
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = _SOLID
    kinds[0xC3:0xE1] = _SOLID  # first bytes of letters, none of them white space
    kinds[0x20], kinds[0x0A] = _SPACE, _LINE_END
    for c in range(128):
        if chr(c).isalnum():
            kinds[c] |= _LETTER
    for c in b'.,;:!?#$%&*|)"':
        kinds[c] |= _MARK
    return kinds


_KINDS = _byte_classes()
_random = np.random.default_rng(20)
_BYTE_KEYS = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_KEYS = _random.integers(1, 2**63, _SHORT, np.uint64) * np.uint64(2) + np.uint64(1)


def _word_starts(data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where words begin, one at each text's start; only at places where every such tokenizer splits."""
    kinds = _KINDS[data]
    before, after = np.zeros_like(kinds), np.zeros_like(kinds)
    before[1:], after[:-1] = kinds[:-1], kinds[1:]
    after[text_ends - 1] = 0
    # Accented Latin letters have two bytes, the first of them 0xC3; two signs among them are no letters.
    accented = np.zeros(len(data), bool)
    accented[2:] = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    letter_before = (before & _LETTER > 0) | accented
    solid_after = after & _SOLID > 0
    line_end = (kinds == _LINE_END) & solid_after & ((before & _SOLID > 0) & (before != _SOLID) | letter_before)
    starts = ((kinds == _SPACE) & solid_after) | line_end | ((kinds & _MARK > 0) & letter_before)
    starts[1:] |= line_end[:-1]
    starts[text_starts] = True
    return np.flatnonzero(starts)


def default_tokenizers() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """This process's encoder: a task finds the words known that earlier tasks of its worker met."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch's rows in slices of about _SEGMENT_BYTES of text, so that few texts and ids are held at a time."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // _SEGMENT_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class Encoder:
    """Ids of whole texts, equal to those of the tokenizer file at ``path`` without special tokens added.

    Holds for byte-pair tokenizers that split texts at white space (or before
    the last space of it) and between letters and marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self._special = [t["content"] for t in json.load(f)["added_tokens"]]
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._at = np.zeros(_SLOTS, np.int32)
        self._length = np.zeros(_SLOTS, np.int32)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._used = self._words = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free slot where it belongs."""
        slots = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        held = self._keys[slots]
        wrong = np.flatnonzero((held != keys) & (held != 0))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) % _SLOTS
            held = self._keys[slots[wrong]]
            wrong = wrong[(held != keys[wrong]) & (held != 0)]
        return slots

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode words that aren't known yet; ``keys`` are distinct."""
        ids = [e.ids for at in range(0, len(words), _LEARNED) for e in self._tokenizer.encode_batch_fast(words[at : at + _LEARNED], add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(lengths.sum()))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(flat)] = flat
        at = self._used + np.cumsum(lengths) - lengths
        self._used += len(flat)
        self._words += len(words)
        left = np.arange(len(keys))
        while len(left):
            slots = self._find(keys[left])
            self._keys[slots] = keys[left]  # of keys that meet in one slot, the last stays
            stays = self._keys[slots] == keys[left]
            self._at[slots[stays]], self._length[slots[stays]] = at[left[stays]], lengths[left[stays]]
            left = left[~stays]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        parts, counts = [], np.zeros(len(texts), np.int64)
        segment: list[bytes] = []
        owners: list[int] = []
        size = 0

        def flush() -> None:
            ids, n = self._encode_segment(segment)
            parts.append(ids)
            np.add.at(counts, owners, n)

        for i, text in enumerate(texts):
            for piece in self._pieces(text.encode("utf-8", "replace")):
                segment.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= _SEGMENT_BYTES:
                    flush()
                    segment, owners, size = [], [], 0
        flush()
        return np.concatenate(parts), counts

    def _pieces(self, text: bytes) -> Iterator[bytes]:
        """The text, cut where a word begins if it is long, so that memory doesn't grow with it."""
        if len(text) > _SEGMENT_BYTES and b"<|" in text and any(s.encode() in text for s in self._special):
            yield text
            return
        at, reach = 0, _SEGMENT_BYTES
        while len(text) - at > _SEGMENT_BYTES:
            window = np.frombuffer(text, np.uint8, min(reach, len(text) - at), at)
            starts = _word_starts(window, np.array([0]), np.array([len(window)]))
            # What follows the window decides about its last places.
            starts = starts[(starts > 0) & (starts < len(window) - 4)]
            if len(starts):
                yield text[at : at + starts[-1]]
                at, reach = at + int(starts[-1]), _SEGMENT_BYTES
            elif at + reach >= len(text):
                break
            else:
                reach *= 2
        yield text[at:]

    def _encode_segment(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        if self._words >= REMEMBERED_WORDS:
            self._forget()
        ends = np.cumsum(sizes)
        filled = sizes > 0
        starts = _word_starts(data, (ends - sizes)[filled], ends[filled])
        if b"<|" in joined:  # special tokens split a text before its words do: such a text is one word
            for i, text in enumerate(texts):
                if b"<|" in text and any(s.encode() in text for s in self._special):
                    starts = starts[(starts <= ends[i] - sizes[i]) | (starts >= ends[i])]
        lengths = np.diff(starts, append=len(data))
        place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
        keys = np.add.reduceat(_BYTE_KEYS[data] * _PLACE_KEYS[place & (_SHORT - 1)], starts)
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(32)
        for i in np.flatnonzero(lengths > _SHORT):
            keys[i] = hash(joined[starts[i] : starts[i] + lengths[i]]) % 2**64
        keys |= np.uint64(1)  # 0 marks a free slot

        slots = self._find(keys)
        unknown = np.flatnonzero(self._keys[slots] == 0)
        if len(unknown):
            new, first = np.unique(keys[unknown], return_index=True)
            at = unknown[first]
            self._learn(new, [joined[a : a + n].decode() for a, n in zip(starts[at].tolist(), lengths[at].tolist())])
            slots[unknown] = self._find(keys[unknown])
        n = self._length[slots].astype(np.int64)
        total = np.cumsum(n)
        ids = self._ids[np.repeat(self._at[slots] - (total - n), n) + np.arange(total[-1])]
        per_text = np.zeros(len(texts), np.int64)
        words_before = np.searchsorted(starts, ends)
        per_text[:] = np.diff(np.concatenate([[0], total])[words_before], prepend=0)
        return ids, per_text
