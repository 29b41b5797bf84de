"""Links vectors of nearly the same direction with an inverted multi-index.

Each half of the vectors has its own codebook, and a vector lies in the cell of its nearest codeword
pair. It is compared with the vectors of the cells nearest to it, which the two sorted lists of codeword distances
give in order. How many cells that takes is measured: vectors are turned as far as a link allows, and
enough cells are visited to find RECALL of them again. Only exact cosines make links.

The codebooks come from a sample of SAMPLE vectors; every vector is indexed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .near_duplicates import connected
from .tables import open_table, stored

COSINE = 0.95
RECALL = 0.99
SAMPLE = 20_000
#: Vectors that a cell holds on average; codebooks have at most MOST_WORDS codewords.
CELL = 400
MOST_WORDS = 1024
#: Vectors of a cell that one task compares with as many others at a time.
BLOCK = 2000


def _units(vectors: pa.Array, dims: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1)


class Grid:
    """The codebooks of both halves, and how many cells a vector visits."""

    def __init__(self, sample: np.ndarray, n_vectors: int):
        self.half = sample.shape[1] // 2
        self.words = int(np.clip(round((n_vectors / CELL) ** 0.5), 1, min(MOST_WORDS, len(sample))))
        draw = np.random.default_rng(11)
        self.books = [self._codebook(half, draw) for half in self._halves(sample)]
        asked = sample[draw.permutation(len(sample))[:2000]]
        turn = draw.standard_normal(asked.shape)
        turn -= (turn * asked).sum(1, keepdims=True) * asked
        turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-300)
        linked = COSINE * asked + (1 - COSINE**2) ** 0.5 * turn
        self.visited = self.words**2
        self.visited = int(np.quantile(self._places(asked, self.cells(linked)), RECALL, method="higher")) + 1

    def _halves(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, : self.half], rows[:, self.half :]]

    def _codebook(self, rows: np.ndarray, draw: np.random.Generator) -> np.ndarray:
        words = rows[draw.choice(len(rows), self.words, replace=False)]
        for _ in range(10):
            nearest = _distances(rows, words).argmin(1)
            sums = np.zeros_like(words)
            np.add.at(sums, nearest, rows)
            n = np.bincount(nearest, minlength=self.words)[:, None]
            words = np.where(n > 0, sums / np.maximum(n, 1), words)
        return words

    def cells(self, rows: np.ndarray) -> np.ndarray:
        first, second = (_distances(half, book).argmin(1) for half, book in zip(self._halves(rows), self.books))
        return first * self.words + second

    def _places(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each row than the given one."""
        first, second = (_distances(half, book) for half, book in zip(self._halves(rows), self.books))
        at = np.arange(len(rows))
        reach = first[at, cells // self.words] + second[at, cells % self.words]
        second = np.sort(second, axis=1)
        return np.array([np.searchsorted(s, r - f).sum() for f, s, r in zip(first, second, reach)])

    def nearest_cells(self, rows: np.ndarray) -> np.ndarray:
        """The cells that each row visits, nearest first.

        A pair of the a-th and b-th nearest codewords has at least a * b - 1 pairs before it, so
        only pairs with a * b up to the number of visits are looked at.
        """
        a, b = np.array([(i, j) for i in range(min(self.words, self.visited)) for j in range(min(self.words, self.visited // (i + 1)))]).T
        orders, sorted_ = [], []
        for half, book in zip(self._halves(rows), self.books):
            d = _distances(half, book)
            orders.append(np.argsort(d, axis=1))
            sorted_.append(np.take_along_axis(d, orders[-1], 1))
        best = np.argsort(sorted_[0][:, a] + sorted_[1][:, b], axis=1, kind="stable")[:, : self.visited]
        return np.take_along_axis(orders[0], a[best], 1) * self.words + np.take_along_axis(orders[1], b[best], 1)


def _compare(asked: pa.Table, held: pa.Table, dims: int) -> pa.Table:
    """Links between a block of asking vectors and one of a cell's own.

    A pair may be found from both sides. The asking side counts its links; the other's are counted here
    only if it doesn't visit the asking one's cell itself. ``root`` is the smallest node that links lead to.
    """
    a, h = asked.combine_chunks(), held.combine_chunks()
    a_node, h_node = a["node"].to_numpy(), h["held_node"].to_numpy()
    linked = _units(a["vector"].combine_chunks(), dims) @ _units(h["held_vector"].combine_chunks(), dims).T >= COSINE
    linked &= a_node[:, None] != h_node[None, :]
    a_copies, h_copies = a["copies"].to_numpy(), h["held_copies"].to_numpy()
    a_links, h_links = linked @ h_copies, np.zeros(len(h_node), np.int64)
    visits = h["held_visits"].combine_chunks().flatten().to_numpy().reshape(len(h_node), -1)
    own = a["own"].to_numpy()
    for cell in np.unique(own[linked.any(1)]):
        mine = own == cell
        h_links += np.where((visits == cell).any(1), 0, a_copies[mine] @ linked[mine])
    a_root, h_root = a_node.copy(), h_node.copy()
    last = np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(a_root, np.where(linked, h_root[None, :], last).min(1, initial=last))
        new_h = np.minimum(h_root, np.where(linked, new_a[:, None], last).min(0, initial=last))
        if (new_a == a_root).all() and (new_h == h_root).all():
            break
        a_root, h_root = new_a, new_h
    node, links, root = (np.concatenate(x) for x in ((a_node, h_node), (a_links, h_links), (a_root, h_root)))
    keep = (links > 0) | (root != node)
    return pa.table({"node": node[keep], "links": links[keep].astype(np.int64), "root": root[keep]})


def _links(nodes: DataFrame, dims: int) -> DataFrame:
    """``node``, ``links`` and ``root`` of distinct vectors with ``dims`` components; a node may have several rows."""
    n = nodes.count()
    rows = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    grid = Grid(_units(rows, dims), n)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                units = _units(batch.column(2), dims)
                visits = grid.nearest_cells(units)
                lists = pa.ListArray.from_arrays(np.arange(0, visits.size + 1, visits.shape[1], dtype=np.int32), pa.array(visits.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(grid.cells(units).astype(np.int32)), lists], ["node", "copies", "vector", "own", "visits"])

    placed = stored(nodes.select("node", "copies", "vector").mapInArrow(
        place, "node long, copies long, vector array<double>, own int, visits array<int>"), "placed-vectors")
    asked = placed.select("node", "copies", "vector", "own", F.explode("visits").alias("cell"))
    # Cells with many vectors are cut into blocks, and every block of one side meets every block of the other.
    sizes = placed.groupBy(F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("held_blocks")).join(
        placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("asked_blocks")), "cell"
    )
    part = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    left = asked.join(sizes, "cell").withColumn("a", part("asked_blocks")).withColumn("h", every("held_blocks")).select("cell", "a", "h", "node", "copies", "vector", "own")
    right = placed.withColumnRenamed("own", "cell").join(sizes, "cell").withColumn("h", part("held_blocks")).withColumn("a", every("asked_blocks"))
    right = right.select(*[F.col(c).alias(f"held_{c}") for c in ("cell", "a", "h", "node", "copies", "vector", "visits")])
    keys = ["cell", "a", "h"]

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
        return _compare(asked, held, dims)

    return left.groupBy(*keys).cogroup(right.groupBy(*[f"held_{k}" for k in keys])).applyInArrow(compare, "node long, links long, root long")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` has ``vec_id`` and ``embedding``. ``n_links`` counts the other rows whose cosine with it is found to be COSINE or more,
    ``component_id`` is the smallest vec_id that links lead to, and of each component the row with that id is ``kept``.
    Equal vectors link, and repeated rows do so too. Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, nor do rows without a vec_id or vectors of different lengths. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    number = lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False))
    fit = F.col("vec_id").isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)
    rows = stored(vectors.select("vec_id", F.when(fit, vector).alias("vector")), "vectors")
    nodes = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    lengths = sorted(r[0] for r in nodes.select(F.size("vector")).distinct().collect())
    none = rows.sparkSession.createDataFrame([], "node long, links long, root long")
    found = none
    for dims in lengths:
        found = found.unionByName(_links(nodes.where(F.size("vector") == dims), dims))
    found = stored(found, "vector-links")
    roots = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    per_node = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    return rows.join(per_node, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links of all embeddings."""
    return link_vectors(open_table(spark, folder, "embeddings"))
