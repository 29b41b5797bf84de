"""Deals documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text and then by id, so copies of a
text lie side by side. The bounds between shards are found by counting, over
all partitions, the exact bytes and rows below candidate keys, and probing more
finely around each bound until it lies close enough to its share of the bytes.
Only then do the documents move, once, straight to their places.

Each shard is made of several pieces, each a partition of its own, so no task
holds a whole shard. A text whose copies outweigh a shard is split by id.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import open_table, stored, text_or_empty

#: How far a shard's bound may lie from its exact place, as a share of a shard.
TOLERANCE = 0.005
FIRST_BITS, MORE_BITS = 12, 6
_HASH_BITS, _SIGN = 63, 1 << 63


@dataclass(frozen=True)
class Bound:
    """Rows with a smaller (text_hash, doc_bits) lie below; their bytes and number are exact."""

    text_hash: int
    doc_bits: int
    bytes_below: int
    rows_below: int


@dataclass
class _Search:
    """A bound on its way: it lies in the key range of ``prefix``, which ``bytes`` and ``rows`` lie below."""

    target: int
    prefix: int = 0
    bytes: int = 0
    rows: int = 0
    key: int | None = None
    """Set once the bound is found."""


def _refine(sizes: DataFrame, column: str, top: int, searches: list[_Search], slack: float, to_the_end: bool) -> None:
    """Narrow each search digit by digit until an edge of its range lies within ``slack`` bytes of the target.

    ``column`` is read as unsigned; its bits above ``top`` are each search's
    prefix. Each pass counts exact bytes and rows over all partitions and sends
    the driver one row per search and digit. ``to_the_end`` settles for the
    nearest edge when no bits are left.
    """
    shift, digit = top, FIRST_BITS
    while shift > 0 and (active := [s for s in searches if s.key is None]):
        digit = min(digit, shift)
        prefix = F.shiftrightunsigned(column, shift) if shift < 64 else F.lit(0).cast("long")
        shift -= digit
        counted = (
            sizes.where(prefix.isin(sorted({s.prefix for s in active})))
            .groupBy(F.shiftrightunsigned(column, shift).alias("key"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
            .collect()
        )
        unsigned = sorted((r["key"] % (2 * _SIGN), r["bytes"], r["rows"]) for r in counted)
        ranges: dict[int, list] = {}
        for r in unsigned:
            ranges.setdefault(r[0] >> digit, []).append(r)
        for s in active:
            for start, size, n in ranges[s.prefix]:
                if s.bytes + size > s.target:
                    break
                s.bytes, s.rows = s.bytes + size, s.rows + n
            short, over = s.target - s.bytes, s.bytes + size - s.target
            if min(short, over) <= slack or (to_the_end and shift == 0):
                if short <= over:
                    s.key = start << shift
                else:
                    s.key, s.bytes, s.rows = (start + 1) << shift, s.bytes + size, s.rows + n
            else:
                s.prefix = start
        digit = MORE_BITS


def find_bounds(sizes: DataFrame, shards: int, pieces: int, tolerance: float = TOLERANCE) -> list[Bound]:
    """The bounds between ``shards * pieces`` runs of rows, in order; equal bounds leave empty runs.

    ``sizes`` has ``text_hash`` (not negative), ``doc_key`` and ``size``.
    """
    all_rows = sizes.agg(F.sum("size").alias("bytes"), F.min("doc_key").alias("lo"), F.max("doc_key").alias("hi")).first()
    if not all_rows["bytes"]:
        return []
    slack = all_rows["bytes"] / shards * tolerance
    searches = [_Search(all_rows["bytes"] * i // (shards * pieces)) for i in range(1, shards * pieces)]
    _refine(sizes, "text_hash", _HASH_BITS, searches, slack, to_the_end=False)
    bounds = [Bound(s.key, 0, s.bytes, s.rows) for s in searches if s.key is not None]

    # What is left lies among the copies of one text, which are told apart by id.
    left: dict[int, list[_Search]] = {}
    for s in searches:
        if s.key is None:
            left.setdefault(s.prefix, []).append(s)
    lo, hi = all_rows["lo"] + _SIGN, all_rows["hi"] + _SIGN
    top = max(1, (lo ^ hi).bit_length())
    for text_hash, within in left.items():
        for s in within:
            s.prefix = lo >> top
        copies = sizes.where(F.col("text_hash") == text_hash).withColumn("doc_bits", F.col("doc_key").bitwiseXOR(F.lit(-_SIGN)))
        _refine(copies, "doc_bits", top, within, slack, to_the_end=True)
        bounds += [Bound(text_hash, s.key, s.bytes, s.rows) for s in within]
    return sorted(bounds, key=lambda b: (b.text_hash, b.doc_bits))


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id``, ``text``, ``size``, ``shard`` and ``slot`` of every row, partitioned by place.

    ``size`` is the text's UTF-8 bytes plus 1, a null text has none. Slots
    count up from 0 in each shard without gaps. Null ids come first among the
    copies of a text; repeated rows each get a slot. Other columns are ignored.
    """
    spark = docs.sparkSession
    keyed = docs.select(
        "doc_id", "text",
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.xxhash64(text_or_empty()).bitwiseAND(_SIGN - 1).alias("text_hash"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-_SIGN)).alias("doc_key"),
    )
    sizes = stored(keyed.select("text_hash", "doc_key", "size"), "shard-sizes")
    pieces = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    bounds = find_bounds(sizes, shards, pieces, tolerance)

    key = F.struct("text_hash", "doc_key")
    # A bound past the largest key has every row below it.
    reached = [b for b in bounds if b.text_hash < _SIGN and b.doc_bits < 2 * _SIGN]
    below = F.array(*[
        F.struct(F.lit(b.text_hash).cast("long").alias("text_hash"), F.lit(b.doc_bits - _SIGN).cast("long").alias("doc_key"))
        for b in reached
    ])
    piece = F.size(F.filter(below, lambda b: b <= key)) if reached else F.lit(0)
    rows_below = [0] + [b.rows_below for b in bounds]
    before = [rows_below[i] - rows_below[i - i % pieces] for i in range(len(rows_below))]
    first_slot = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), F.col("piece") + 1)
    moved = keyed.withColumn("piece", piece).repartitionById(shards * pieces, F.col("piece"))
    order = Window.partitionBy("piece").orderBy("text_hash", "doc_key")
    return moved.select(
        "doc_id", "text", "size",
        F.floor(F.col("piece") / pieces).cast("int").alias("shard"),
        (first_slot + F.row_number().over(order) - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with each one's place and checksum."""
    placed = shard_by_bytes(open_table(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id", "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
