"""Packs documents into fixed-length sequences, with a proof of how near the best each group comes.

Documents are dealt into groups that are packed side by side, each by best-fit
decreasing. A dual-feasible function turns the lengths of a group into a lower
bound on the sequences that any packing needs (Fekete and Schepers, 2001). A
group that reaches its bound is done. The others, and the part-filled sequences
that remain of any group, give up their emptiest sequences: those documents are
dealt anew into fewer groups and packed again, until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import default_tokenizers, shared_encoder, slices
from .tables import open_table, stored

LENGTH = 4096
GROUP_PIECES = 20_000


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Sequences that any packing of ``lengths`` needs at least, before rounding up."""
    sizes, counts = np.unique(lengths, return_counts=True)
    best = float((sizes * counts).sum() / capacity)
    # Lengths above capacity - e count whole and those below e not at all.
    for e in np.unique(np.minimum(sizes, capacity - sizes)[sizes < capacity]):
        if e > 0:
            weight = np.where(sizes > capacity - e, capacity, np.where(sizes >= e, sizes, 0))
            best = max(best, float((weight * counts).sum() / capacity))
    # Rounding functions: with k + 1 times the length not a multiple of the capacity, it rounds down to a k-th.
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        weight = np.where(scaled % capacity == 0, sizes / capacity, (scaled // capacity) / k)
        best = max(best, float((weight * counts).sum()))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; the fullest bin with room takes the next longest."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i], offsets[i] = b, capacity - room
        with_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins, offsets


def _emptiest(fill: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins to give up: the emptiest, until they hold most of the free room."""
    order = np.argsort(fill, kind="stable")
    free = np.cumsum(capacity - fill[order])
    given = np.zeros(len(fill), bool)
    given[order[: int(np.searchsorted(free, 0.5 * free[-1])) + 1]] = free[-1] > 0
    return given


def pack(pieces: DataFrame, capacity: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the ``offset`` of each piece there.

    ``pieces`` is a stored table with distinct ``piece_key`` and a ``length``
    from 1 to ``capacity``; its other columns are kept.
    """
    def pack_group(last: bool, turn: int):
        def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            fill = np.bincount(bins, lengths)
            again = np.zeros(len(fill), bool)
            if not last and len(fill) > lower_bound(lengths, capacity):
                again = _emptiest(fill, capacity)
            return pd.DataFrame({
                "piece_key": rows["piece_key"], "length": lengths, "offset": offsets, "again": again[bins],
                "sequence_id": (turn << 56) + (int(key[0]) << 24) + bins,
            })
        return packed

    left, n, turn, done = pieces.select("piece_key", "length"), pieces.count(), 0, []
    groups = -(-n // group_pieces)
    while n:
        last = groups <= 1
        group = F.pmod(F.xxhash64("piece_key", F.lit(turn)), F.lit(max(1, groups)))
        out = stored(
            left.withColumn("group", group).groupBy("group").applyInPandas(
                pack_group(last, turn), "piece_key long, length long, offset long, again boolean, sequence_id long"
            ),
            "packed",
        )
        done.append(out.where(~F.col("again")))
        left = out.where("again").select("piece_key", "length")
        n, turn = 0 if last else left.count(), turn + 1
        groups = min(groups - 1, -(-n // group_pieces))
    if not done:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = reduce(DataFrame.unionAll, done).select("piece_key", "sequence_id", "offset")
    return pieces.join(places, "piece_key")


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = LENGTH) -> DataFrame:
    """A stored row per piece: every text's ids and ``end_id``, cut only where they exceed ``capacity``.

    A null text counts as empty and gives a piece of one id. Rows with a null
    or repeated id each give their own pieces. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids, lengths = encoder.encode(batch.column(1).fill_null("").to_pylist())
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            rows, at = [], 0
            for doc_id, n in zip(batch.column(0).to_pylist(), (lengths + 1).tolist()):
                for start in range(0, n, capacity):
                    size = min(capacity, n - start)
                    rows.append((doc_id, start // capacity, start, size, zlib.crc32(ids[at + start : at + start + size])))
                at += n
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    cut_up = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return stored(cut_up.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document and its place in a sequence of at most ``LENGTH`` ids."""
    pieces = cut_documents(docs, f"{tokenizer_dir or default_tokenizers()}/word_bpe_49k.json", end_id=1)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return pack_documents(open_table(spark, folder, "documents"))
