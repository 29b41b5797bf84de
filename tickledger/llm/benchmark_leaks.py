"""Finds documents that contain passages of benchmark texts, exact or with small edits.

Any PASSAGE bytes of a benchmark text are a passage, wherever they begin, and so is
a whole text that is shorter. A text under SHORT bytes may be an everyday phrase, so
it only counts where it fills a line of its own, as it stands. By the q-gram lemma, a text region within k edits of a
passage of m bytes shares at least m + 1 - (k + 1) q of its q-grams with it, all on
k + 1 neighbouring diagonals (place in the text less place in the benchmark text).
Shared q-grams are looked up in overlapping bands of diagonals; only passages that
reach the bound in a band are aligned, and only within the band.

Letter case and kinds of white space don't count. Lengths and edits are in
bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import open_table

GRAM = 8
#: About 13 words.
PASSAGE = 80
#: About 7 words.
SHORT = 40
#: Edits allowed in a passage, as a share of its bytes.
EDITS = 0.1
#: Benchmark bytes searched for in one pass over the documents; larger benchmarks take several.
BLOCK_BYTES = 8 << 20
_SEGMENT = 2 << 20
_FILTER_BITS = 22
_ROUGH_PLACES, _ROUGH_STEP = 1 << 21, 514_229
_ALIGNED = 1 << 14
_STRIDE = 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[9:14] = ord(" ")


def _grams(data: np.ndarray) -> np.ndarray:
    """The GRAM bytes from each place on, as one number."""
    two = data[:-1] | data[1:].astype(np.uint16) << 8
    four = two[:-2] | two[2:].astype(np.uint32) << 16
    return four[:-4] | four[4:].astype(np.uint64) << np.uint64(32)


def _fold(text: str) -> np.ndarray:
    return _FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def _line(text: str) -> str:
    """What two lines must share to be the same."""
    return " ".join(text.lower().split())


@dataclass
class Leak:
    text: int
    item: int
    edits: int
    start: int


class Passages:
    """The passages of a block of benchmark texts, which are indexed by q-gram."""

    def __init__(self, texts: list[str], edits: float = EDITS):
        self.lines: dict[str, list[int]] = {}
        for i, t in enumerate(texts):
            if len(t.encode("utf-8", "replace")) < SHORT and _line(t):
                self.lines.setdefault(_line(t), []).append(i)
        short = {i for same in self.lines.values() for i in same}
        folded = [_fold("" if i in short else t) for i, t in enumerate(texts)]
        sizes = np.array([len(f) for f in folded], np.int64)
        self.data, self.starts, self.sizes = np.concatenate([*folded, np.zeros(0, np.uint8)]), np.cumsum(sizes) - sizes, sizes
        self.lengths = np.minimum(sizes, PASSAGE)
        # Short passages allow fewer edits, so that at least one q-gram must be shared.
        self.edits = np.minimum((self.lengths * edits).astype(np.int64), np.maximum(0, (self.lengths - GRAM) // GRAM))
        self.shared = self.lengths + 1 - (self.edits + 1) * GRAM
        #: Keeps diagonals, and the bands before them, from being negative.
        self.shift = int(sizes.max(initial=0)) + PASSAGE
        grams = [_grams(f) if len(f) >= GRAM else np.zeros(0, np.uint64) for f in folded]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._filter_slot(self.grams)] = True

    @staticmethod
    def _filter_slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _SPREAD >> np.uint64(64 - _FILTER_BITS)).astype(np.int32)

    def _candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages that share enough q-grams in a band: their benchmark text, their start in it, and the band's first diagonal."""
        none = (np.zeros(0, np.int64),) * 3
        if len(data) < GRAM or not len(self.grams):
            return none
        grams = _grams(data)
        at = np.flatnonzero(self.filter[self._filter_slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        n = self.count[found]
        if not n.sum():
            return none
        entry = np.repeat(self.first[found] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item, place = self.item[entry], self.place[entry]
        diagonal = np.repeat(at, n) - place + self.shift
        cell = diagonal // (self.edits[item] + 1)
        # Counted first in a table where cells may share a place: it never counts too few, and settles nearly all.
        rough = (item * _ROUGH_STEP + cell) & (_ROUGH_PLACES - 1)
        counts = np.bincount(rough, minlength=_ROUGH_PLACES)
        beside = np.maximum(np.roll(counts, 1), np.roll(counts, -1))
        likely = np.flatnonzero((counts + beside)[rough] >= self.shared[item])
        # A band is two neighbouring cells, so any k + 1 diagonals lie within one.
        cells, place = item[likely] << 32 | cell[likely], np.tile(place[likely], 2)
        band = np.concatenate([cells, cells - 1])
        order = np.lexsort((place, band))
        band, place = band[order], place[order]
        item = band >> 32
        # From each q-gram on, the passages that hold it and as many after it as must be shared.
        end = np.arange(len(band)) + self.shared[item] - 1
        inside = np.flatnonzero(end < len(band))
        reach = self.lengths[item] - GRAM
        full = inside[(band[end[inside]] == band[inside]) & (place[end[inside]] - place[inside] <= reach[inside])]
        if not len(full):
            return none
        band, item = band[full], item[full]
        low = np.maximum(0, place[end[full]] - reach[full])
        high = np.minimum(place[full], self.sizes[item] - self.lengths[item])
        again = np.flatnonzero(band[1:] == band[:-1]) + 1
        low[again] = np.maximum(low[again], high[again - 1] + 1)
        n = np.maximum(0, high - low + 1)
        start = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        first = (band & 0xFFFFFFFF) * (self.edits[item] + 1) - self.shift
        return np.repeat(item, n), start, np.repeat(first, n)

    def search(self, texts: list[str]) -> list[Leak]:
        """The best match of each benchmark text in each text, if within the edits allowed."""
        best: dict[tuple[int, int], Leak] = {}
        folded, first, size = [], 0, 0
        for i, text in enumerate(texts):
            for leak in self._search_lines(text, i):
                best.setdefault((i, leak.item), leak)
            folded.append(_fold(text))
            size += len(folded[-1])
            if size >= _SEGMENT or i == len(texts) - 1:
                for leak in self._search_segment(folded, first):
                    known = best.get((leak.text, leak.item))
                    if known is None or (leak.edits, leak.start) < (known.edits, known.start):
                        best[leak.text, leak.item] = leak
                folded, first, size = [], i + 1, 0
        return list(best.values())

    def _search_lines(self, text: str, number: int) -> Iterator[Leak]:
        """Short benchmark texts that fill a line."""
        at = 0
        for line in text.split("\n") if self.lines else ():
            for item in self.lines.get(_line(line), ()):
                yield Leak(number, item, 0, at)
            at += len(line.encode("utf-8", "replace")) + 1

    def _search_segment(self, folded: list[np.ndarray], first: int) -> Iterator[Leak]:
        # Zero bytes between texts keep matches from running over.
        gap = np.zeros(2 * PASSAGE, np.uint8)
        data = np.concatenate([gap, *(part for f in folded for part in (f, gap))])
        starts = np.cumsum([len(gap)] + [len(f) + len(gap) for f in folded])[:-1]
        items, places, diagonals = self._candidates(data)
        for length in np.unique(self.lengths[items]):
            same = np.flatnonzero(self.lengths[items] == length)
            for these in np.split(same, range(_ALIGNED, len(same), _ALIGNED)):
                these = these[self._near(data, items[these], places[these], diagonals[these], int(length))]
                if not len(these):
                    continue
                edits, ends = self._align(data, items[these], places[these], diagonals[these], int(length))
                for k in np.flatnonzero(edits <= self.edits[items[these]]):
                    text = int(np.searchsorted(starts, ends[k], "right")) - 1
                    start = max(0, int(ends[k] - length - starts[text]))
                    yield Leak(first + text, int(items[these[k]]), int(edits[k]), start)

    def _near(self, data: np.ndarray, items: np.ndarray, places: np.ndarray, diagonals: np.ndarray, length: int) -> np.ndarray:
        """Flags of passages that may be within their edits, from aligning one in _STRIDE.

        A passage that begins d bytes from another needs at most d edits more.
        """
        rounded = np.minimum((places + _STRIDE // 2) // _STRIDE * _STRIDE, self.sizes[items] - length)
        new = np.ones(len(items), bool)
        new[1:] = (np.diff(rounded) != 0) | (np.diff(items) != 0) | (np.diff(diagonals) != 0)
        edits, _ = self._align(data, items[new], rounded[new], diagonals[new], length)
        return (edits <= self.edits[items[new]] + _STRIDE // 2)[np.cumsum(new) - 1]

    def _align(self, data: np.ndarray, items: np.ndarray, places: np.ndarray, diagonals: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each passage and any region on its band, and where the region ends."""
        width = 2 * (int(self.edits[items[0]]) + 1)
        across = np.arange(width)
        wanted, begin = self.starts[items] + places, (diagonals + places)[:, None] + across
        cost = np.zeros((len(items), width), np.int32)
        for i in range(length):
            text = data[np.clip(begin + i, 0, len(data) - 1)]
            step = cost + (text != self.data[wanted + i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            # A skipped byte of the text costs 1 for each diagonal it moves on.
            cost = (np.minimum.accumulate(step - across, axis=1) + across).astype(np.int32)
        end = cost.argmin(axis=1)
        return cost[np.arange(len(cost)), end], diagonals + places + end + length


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark's ids and texts in blocks of bounded size; null texts hold nothing to find."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits`` and ``start``.

    ``start`` is about where the passage begins, in bytes. Null and empty texts
    hold nothing. Repeated documents each give their rows. Other columns are ignored.
    """
    def search(ids: list[int], texts: list[str]):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(texts)
            for batch in batches:
                leaks = passages.search(batch.column(1).fill_null("").to_pylist())
                doc_ids = batch.column(0).take(pa.array([x.text for x in leaks], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.cast(pa.int64()), pa.array([ids[x.item] for x in leaks], pa.int64()),
                     pa.array([x.edits for x in leaks], pa.int32()), pa.array([x.start for x in leaks], pa.int64())],
                    ["doc_id", "item_id", "edits", "start"],
                )
        return found

    schema = "doc_id long, item_id long, edits int, start long"
    rows = docs.select("doc_id", "text")
    passes = [rows.mapInArrow(search(*block), schema) for block in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionAll, passes) if passes else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found, with all their columns."""
    at = docs.columns.index("text")

    def clean(texts: list[str]):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(texts)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[x.text for x in passages.search(batch.column(at).fill_null("").to_pylist())]] = False
                yield batch.filter(pa.array(keep))
        return kept

    for _, texts in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(clean(texts), docs.schema)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(open_table(spark, folder, "documents"), open_table(spark, folder, "benchmark"))
