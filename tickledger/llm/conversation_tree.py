"""The tree of conversation beginnings: which turns conversations share, and what keeping them once would save.

A node stands for one sequence of first turns. SQL's ROLLUP over the turns as columns aggregates a
conversation's beginnings of every length together. A row holds BLOCK turns; a longer
conversation goes on in further rows, each keyed by the node that the row before it ended in. A node's id is the
exclusive or of its turns' hashes, which contain their places, so it is known in every row without
walking down the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Turns side by side in one row.
BLOCK = 8
_SLOTS = range(1, BLOCK + 1)
_NOTHING = hashlib.sha256(b"").hexdigest()


def _xor(a: Column, b: Column) -> Column:
    """Ids are pairs of 64-bit hashes."""
    return F.struct(*[a[h].bitwiseXOR(b[h]).alias(h) for h in ("h1", "h2")])


def _turns(turns: DataFrame) -> DataFrame:
    """Each turn with its place from 1, its own hashes, its node and its text's length in code points."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    placed = clean.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"),
        F.struct(F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64(F.lit(7), "text", "role", "depth").alias("h2")).alias("own"),
    )
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = F.struct(*[F.bit_xor(f"own.{h}").over(upto).alias(h) for h in ("h1", "h2")])
    return placed.withColumn("node", node)


def _rolled(rows: DataFrame, extra: str) -> DataFrame:
    """One row per node, with ``k`` turns of its block, and the aggregates ``extra`` of the conversations that start with it."""
    columns = ", ".join(f"t{i}" for i in _SLOTS)
    last = f"element_at(array(cast(null as {rows.schema['t1'].dataType.simpleString()}), {columns}), k + 1)"
    groups = rows.sparkSession.sql(
        f"select block, prior, {columns}, {BLOCK} - cast(bit_count(grouping_id()) as int) as k, {extra}"
        f" from {{rows}} group by block, prior, rollup({columns})", rows=rows,
    )
    # A conversation that ended earlier has no turn there; a later block's start is the last node of the block before.
    found = groups.withColumn("last", F.expr(last)).where("if(k = 0, block = 0, last is not null)")
    turns = F.slice(F.array(*[F.col(f"t{i}.own") for i in _SLOTS]), 1, F.col("k"))
    node = F.aggregate(turns, F.col("prior"), _xor)
    return found.withColumn("node", node).withColumn("depth", F.col("block") * BLOCK + F.col("k")).drop("block", "prior", *[f"t{i}" for i in _SLOTS])


def _hashes(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conv_ids, joined by commas in rising order, read as a stream that is never held."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            node = pa.array([{"h1": now[0], "h2": now[1]}], pa.struct([("h1", pa.int64()), ("h2", pa.int64())]))
            return pa.RecordBatch.from_arrays([node, pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

        now = digest = None
        for batch in batches:
            for h1, h2, conv_id in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (h1, h2) != now:
                    if now:
                        yield row()
                    now, digest = (h1, h2), hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(b",%d" % conv_id)
        if now:
            yield row()

    flat = ends.select("node.h1", "node.h2", "conv_id")
    return flat.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "conv_id").mapInArrow(read, "node struct<h1:bigint,h2:bigint>, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, nulls first, and
    equal ones by role and text; a null role or text is empty; repeated rows are turns of their own; rows without
    a conv_id and other columns are ignored. ``conversations`` may list further ``conv_id`` that have no turns. Without any
    conversation there is no node.

    A node is named by its smallest ``conv_id`` and its ``depth``. ``parent_conv_id`` is its parent's smallest
    conv_id. ``n_convs`` counts the conversations that start with it, ``n_children`` its children, ``n_leaves`` the childless
    nodes from it on, itself included. ``saved_tokens`` adds up, over the same nodes, the characters
    of their last turn for each conversation but one. ``ends_sha256`` is the hash of the conv_ids that end at it.
    """
    placed = stored(_turns(turns), "turns")
    known = placed.select("conv_id").union(conversations.where("conv_id is not null").select("conv_id")) if conversations is not None else placed.select("conv_id")
    root = F.struct(F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2"))
    slot = (F.col("depth") - 1) % BLOCK + 1
    block = F.floor((F.col("depth") - 1) / BLOCK).cast("int")

    def blocks(values: DataFrame, *carried: str) -> DataFrame:
        """Rows of BLOCK turns; each conversation has a first one, also without turns."""
        fields = F.struct("own", "chars")
        rows = values.withColumn("slot", slot).groupBy("conv_id", block.alias("block")).agg(
            F.max(F.when(F.col("slot") == 1, _xor(F.col("node"), F.col("own")))).alias("prior"),
            *[F.max(F.when(F.col("slot") == i, fields)).alias(f"t{i}") for i in _SLOTS],
            *[F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i}") for c in carried for i in _SLOTS],
        )
        empty = known.distinct().join(placed.select("conv_id").distinct(), "conv_id", "left_anti")
        return rows.unionByName(empty.select("conv_id", F.lit(0).alias("block"), root.alias("prior")), allowMissingColumns=True)

    nodes = stored(
        _rolled(blocks(placed), "count(*) as n_convs, min(conv_id) as conv_id")
        .withColumn("parent", F.when(F.col("depth") > 0, _xor(F.col("node"), F.col("last.own")))), "nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")

    # Each node counts once, in the conversation that names it: there its text is kept, and a leaf is a leaf.
    named = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = placed.join(named, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "own", "node", "chars",
        F.sum(F.when(F.col("leaf").isNull(), F.col("chars")).otherwise(0)).over(later).alias("saved"),
        F.sum(F.coalesce("leaf", F.lit(0))).over(later).alias("leaves"),
    )
    sums = ", ".join(f"sum({c}{i}) as {c}{i}" for c in ("saved", "leaves") for i in _SLOTS)
    at_depth = lambda c: F.element_at(F.array(F.col(f"{c}1"), *[F.col(f"{c}{i}") for i in _SLOTS]), F.col("k") + 1)
    below = _rolled(blocks(marked, "saved", "leaves"), sums).select("node", at_depth("saved").alias("saved"), at_depth("leaves").alias("leaves"))

    ended = placed.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).getField("node").alias("node"))
    ends = known.distinct().join(ended, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, "node").join(_hashes(ends), "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        # A root without children is a leaf, though no turn leads to it.
        F.when(F.col("n_children") == 0, F.lit(1).cast("long")).otherwise(F.col("leaves")).alias("n_leaves"),
        F.coalesce("saved", F.lit(0).cast("long")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
    )
