"""How far the word use of each source lies from that of the others in its language, and by which words.

A word's share in a source depends only on its count there. So two sources are compared by how many words
have count c in the one and d in the other, times what such a word adds. Words get places in 64-bit sets,
a set per source and count; the AND of two sets, and its number of bits, gives those joint
counts without looking at single words. Words that one of the two lacks follow from the totals.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import open_table, stored, text_or_empty

#: Documents of a language that a word must be in.
LEAST_DOCUMENTS = 10
SHARE = 1_000_000_000
TOP_TERMS = 10
#: Counts that a worker holds before it passes them on.
HELD_TERMS = 500_000

# ASCII capitals become small letters; every other ASCII character parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_KEYS = ["lang", "source"]
_PIECE = 1 << 20


def _count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each term per language and source, and the ``docs`` it is in."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in counts.items():
                terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
                same = [pa.array([v]).take(pa.array([0] * len(terms), pa.int32())) for v in (lang, source)]
                yield pa.RecordBatch.from_arrays(
                    [*same, terms, pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())], [*_KEYS, "term", "n", "docs"]
                )

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                before = len(n)
                found = Counter(_terms(text.as_py()))
                n.update(found)
                docs.update(found.keys())
                held += len(n) - before
                if held > HELD_TERMS:
                    yield from rows()
                    counts, held = {}, 0
        yield from rows()

    partial = docs.mapInArrow(read, "lang string, source string, term string, n long, docs long")
    return partial.groupBy(*_KEYS, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _terms(text: str) -> Iterator[bytes]:
    """The terms of a text, a piece of it at a time."""
    data, at = text.encode("utf-8", "replace").translate(_FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield from data[at:end].split()
        at = end


def _share(count: Column) -> Column:
    """A word's share in billionths, smoothed; ``total`` and ``terms`` are of its group and language."""
    whole = F.lit(SHARE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", whole, (F.col("total") + 2 * F.col("terms")).cast("decimal(20,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame) -> DataFrame:
    """For each source of a language its distance to every other one, and the words that set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; null ones are empty. Repeated rows count each time, other columns are
    ignored, and an empty table gives no rows. Words are runs of letters and non-ASCII characters, small ASCII letters and
    capitals alike; those in fewer than LEAST_DOCUMENTS documents of the language are left out.

    Rows of ``part`` "pair" have another source as ``item``, and as ``value`` the sum of (p-q)²/(p+q) over all words, p and q
    being a word's shares in both. Rows of ``part`` "term" have one of the TOP_TERMS words that the source uses most beyond
    its language. ``rank`` counts from 1 in each part.
    """
    rows = docs.select(*[text_or_empty(c).alias(c) for c in (*_KEYS, "text")])
    counts = stored(_count_terms(rows), "term-counts")
    # Sorted by count, words of a set have similar counts, and so there are few sets.
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    placed = stored(kept.select("lang", "term", "all").repartitionByRange("lang", "all", "term").sortWithinPartitions("lang", "all", "term")
                    .withColumn("place", F.monotonically_increasing_id()), "terms")
    langs = placed.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("total"))
    used = stored(counts.join(placed, ["lang", "term"]).select(*_KEYS, "term", "n", "all", "place"), "kept-counts")
    groups = stored(
        rows.select(*_KEYS).distinct().join(used.groupBy(*_KEYS).agg(F.sum("n").alias("total")), _KEYS, "left")
        .join(langs.select("lang", "terms"), "lang", "left")
        .select(*_KEYS, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")),
        "groups",
    )
    spoken = groups.where("terms > 0").withColumn("none", _share(F.lit(0).cast("long")))
    shares = used.join(spoken, _KEYS).withColumn("p", _share(F.col("n")))
    sets = stored(
        shares.groupBy(*_KEYS, F.shiftright("place", 6).alias("word"), "p", "none")
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")), "sets",
    )

    a = sets.select("lang", "word", *[F.col(c).alias(f"{c}_a") for c in ("source", "p", "none", "bits")])
    b = sets.select("lang", "word", *[F.col(c).alias(f"{c}_b") for c in ("source", "p", "none", "bits")])
    p, q, p0, q0 = (F.col(c) for c in ("p_a", "p_b", "none_a", "none_b"))
    # What a word in both adds beyond what the totals below take it for.
    both = _gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)
    joint = a.join(b, ["lang", "word"]).where((F.col("source_a") < F.col("source_b")) & (F.col("bits_a").bitwiseAND(F.col("bits_b")) != 0))
    joint = joint.groupBy("lang", "source_a", "source_b").agg(F.sum(F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))) * both).alias("value"))
    joint = joint.unionByName(joint.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))
    # A source's words, as though the other had none of them: from one side, and then from the other.
    levels = sets.groupBy("lang", F.col("source").alias("source_a"), F.col("p").alias("p_a"), F.col("none").alias("none_a")).agg(F.sum(F.bit_count("bits")).alias("words"))
    others = spoken.select("lang", F.col("source").alias("source_b"), F.col("none").alias("none_b"))
    alone = levels.join(others, "lang").where("source_a <> source_b").groupBy("lang", "source_a", "source_b").agg(
        F.sum(F.col("words") * (_gap(p, q0) - _gap(p0, q0))).alias("value")
    )
    alone = alone.unionByName(alone.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))
    first = groups.select("lang", F.col("source").alias("source_a"), "terms", "total")
    pairs = first.join(groups.select("lang", F.col("source").alias("source_b"), F.col("total").alias("total_b")), "lang").where("source_a <> source_b")
    share_b = _share(F.lit(0).cast("long"))
    none = pairs.where("terms > 0").withColumn("none_a", share_b).withColumn("total", F.col("total_b")).withColumn("none_b", share_b)
    none = none.select("lang", "source_a", "source_b", (F.col("terms") * _gap(p0, q0)).alias("value"))
    empty = pairs.where("terms = 0").select("lang", "source_a", "source_b", F.lit(0).cast("long").alias("value"))
    pair = joint.unionByName(alone).unionByName(none).unionByName(empty).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))

    common = placed.join(langs, "lang").select("lang", "term", _share(F.col("all")).alias("q"))
    term = shares.select(*_KEYS, "term", "p").join(common, ["lang", "term"]).where("p > q").select(
        *_KEYS, F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")
    )
    ranks = F.row_number().over(Window.partitionBy(*_KEYS).orderBy(F.desc("value"), "item")).alias("rank")
    pair = pair.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value")
    return pair.select("*", ranks).unionByName(term.select("*", ranks).where(F.col("rank") <= TOP_TERMS))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of all documents."""
    return source_divergence(open_table(spark, folder, "documents"))
