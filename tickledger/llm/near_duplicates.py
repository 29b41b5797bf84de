"""Finds groups of documents that share most of their word shingles.

Two documents link if their shingle sets have a Jaccard similarity of
SIMILARITY or more; a group is what links connect. Texts with the same set are
one node from the start, so exact copies cost nothing more.

Candidates come from prefix filters. Put a set's tokens in any order that is the
same for all documents: of two sets that link, the first tokens must share some.
How many grows with the length of text that is looked at, so a document that
only quotes a passage drops out. This must hold under several orders at once
before a pair is compared. All orders put tokens last that many documents have,
so a passage that a third of the corpus quotes brings no pairs together.

Pairs within a group of copies are not all compared. Under each shared token one
member, the one with fewest tokens of its own, is compared with the others, and those
it links are one group from then on. Only members that are still in different
groups after a few turns are compared one by one, each with all others, so no
link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import mix, shingle_sets
from .tables import discard, open_table, stored

SIMILARITY = 80
"""In percent."""
ORDERS = 3
#: A token counts as common from about so many documents on, or this share of all documents if that is more.
COMMON_DOCUMENTS = 32
COMMON_SHARE = 1e-5
_COMMON_DRAWS = 4
_SLOT_BITS = 24
_TOKEN_BYTES = 5
#: Tokens are looked up in so many parts, one after the other, which divides the disk that their shuffle takes.
TOKEN_PARTS = 2
PIVOT_TURNS = 3
EARLIER_TOKENS = 8
#: Sketches tell texts of up to about 1,500 words apart; pairs of longer ones are told apart by their tokens alone.
SKETCH_WORDS = 16


def _pack(tokens: np.ndarray) -> bytes:
    """Tokens are stored with their upper 40 bits."""
    return (tokens >> np.uint64(64 - 8 * _TOKEN_BYTES)).view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // _TOKEN_BYTES, 8), np.uint8)
    out[:, :_TOKEN_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _TOKEN_BYTES)
    return out.view(np.uint64).ravel()


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(8 * _TOKEN_BYTES - _SLOT_BITS)).astype(np.int64)


def shingle_table(docs: DataFrame) -> DataFrame:
    """A stored row per document: ``doc_id``, ``n_shingles``, ``node`` (the set's hash, null if empty) and ``tokens``."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, packed = [], [], []
            for tokens in shingle_sets(batch.column(1).fill_null("").to_pylist()):
                sizes.append(len(tokens))
                sums = np.array([tokens.sum(dtype=np.uint64), mix(tokens, 1).sum(dtype=np.uint64)])
                nodes.append(int(mix(mix(sums[:1], 2) ^ sums[1:], len(tokens)).view(np.int64)[0]) if len(tokens) else None)
                packed.append(_pack(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "node", "tokens"],
            )

    return stored(docs.select("doc_id", "text").mapInArrow(shingle, "doc_id long, n_shingles long, node long, tokens binary"), "shingles")


def _bit_set(slots: DataFrame, bits: int) -> np.ndarray:
    """A table of 2^bits flags with those in the column ``slot`` set; only its words of 64 flags reach the driver."""
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("flags")
    ).toPandas()
    flags = np.zeros(1 << (bits - 6), np.int64)
    flags[words["word"].to_numpy(np.int64)] = words["flags"].to_numpy(np.int64)
    return np.unpackbits(flags.view(np.uint8), bitorder="little").astype(bool)


def common_tokens(sets: DataFrame) -> np.ndarray:
    """Flags, by slot, of tokens that many documents have. They only set the order of tokens, so slots may be shared.

    Each token of each set is drawn with the same chance, whatever task it is
    in; tokens drawn several times are common.
    """
    common_from = max(COMMON_DOCUMENTS, int(COMMON_SHARE * sets.count()))
    bound = np.uint64(2**64 // common_from * _COMMON_DRAWS)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [np.zeros(0, np.uint64)]
            for node, packed in zip(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_pylist()):
                tokens = _unpack(packed)
                drawn.append(tokens[mix(tokens ^ node) < bound])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(drawn).view(np.int64))], ["token"])

    drawn = sets.where("node is not null").select("node", "tokens").mapInArrow(draw, "token long")
    common = drawn.groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") >= _COMMON_DRAWS)
    slots = common.select(F.shiftright("token", 8 * _TOKEN_BYTES - _SLOT_BITS).alias("slot"))
    return _bit_set(stored(slots, "common-tokens"), _SLOT_BITS)


def _needed(n):
    """How many of its first tokens a set of ``n`` shares with any set that it links to, or that set's number if smaller."""
    return n // 10 + 1


def _prefix(tokens: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """The first tokens of a set under an order.

    At most a fifth of the set is missing from a linked set, so this many more
    than a fifth hold the first ``_needed`` tokens that both have.
    """
    n = len(tokens)
    size = min(n, n - -(-SIMILARITY * n // 100) + _needed(n))
    keys = (mix(tokens, order) >> np.uint64(1)) | common[_slots(tokens)].astype(np.uint64) << np.uint64(63)
    return np.partition(keys, size - 1)[:size] if size < n else keys


def _postings(sets: DataFrame, common: np.ndarray, part: int) -> DataFrame:
    """Rows of ``token`` and ``node`` for those tokens of a part that come first in each set."""
    flags = np.packbits(common)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(flags).astype(bool)
        for batch in batches:
            first = [_prefix(_unpack(t), common, 0) for t in batch.column(1).to_pylist()]
            first = [p[p % np.uint64(TOKEN_PARTS) == part].view(np.int64) for p in first]
            if first:
                nodes = np.repeat(batch.column(0).to_numpy(), [len(p) for p in first])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first)), pa.array(nodes)], ["token", "node"])

    return sets.where("node is not null").select("node", "tokens").mapInArrow(post, "token long, node long")


def _shared_tokens(sets: DataFrame, common: np.ndarray) -> list[DataFrame]:
    """The postings of tokens that several sets have, in stored parts."""
    by_token = Window.partitionBy("token")
    return [
        stored(
            _postings(sets, common, part)
            .select("token", "node", F.min("node").over(by_token).alias("lo"), F.max("node").over(by_token).alias("hi"))
            .where("lo <> hi").select("token", "node").distinct(),
            "shared-tokens",
        )
        for part in range(TOKEN_PARTS)
    ]


def _ends(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """``node`` and ``last``, the last of its first tokens, as a number that grows along the order."""
    flags = np.packbits(common)

    def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(flags).astype(bool)
        for batch in batches:
            last = np.array([_prefix(_unpack(t), common, 0).max() for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((last ^ np.uint64(1 << 63)).view(np.int64))], ["node", "last"])

    return sets.select("node", "tokens").mapInArrow(end, "node long, last long")


def _sketches(sets: DataFrame) -> DataFrame:
    """``node`` and ``sketch``, SKETCH_WORDS numbers of 64 bits. A bit tells whether an odd number of the set's tokens fall on it.

    Tokens that two sets share cancel out, so their sketches differ in no more bits than the sets do in tokens.
    """
    names = [f"w{k}" for k in range(SKETCH_WORDS)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 64 * SKETCH_WORDS
        for batch in batches:
            odd = [np.bincount((_unpack(t) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1 for t in batch.column(1).to_pylist()]
            words = np.packbits(np.array(odd, np.uint8).reshape(-1, bits), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(words[:, k]) for k in range(SKETCH_WORDS))], ["node", *names])

    rows = sets.select("node", "tokens").mapInArrow(sketch, "node long, " + ", ".join(f"{w} long" for w in names))
    return rows.select("node", F.struct(*names).alias("sketch"))


def _alike() -> Column:
    """Whether the sketches of ``a`` and ``b`` differ in no more bits than the sets of ``n`` tokens do that link."""
    differing = sum(F.bit_count(F.col(f"a.sketch.w{k}").bitwiseXOR(F.col(f"b.sketch.w{k}"))) for k in range(SKETCH_WORDS))
    return differing * (100 + SIMILARITY) <= (F.col("a.n") + F.col("b.n")) * (100 - SIMILARITY)


def _linked(pairs: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """Those stored ``pairs`` of ``node`` and ``other`` that pass all filters and are similar enough."""
    flags = np.packbits(common)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, known = np.unpackbits(flags).astype(bool), {}

        def prefixes(node: int, packed: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
            if node not in known:
                if len(known) > 500:
                    known.clear()
                tokens = _unpack(packed)
                known[node] = tokens, [np.sort(_prefix(tokens, common, k)) for k in range(1, ORDERS)]
            return known[node]

        def shared(a: np.ndarray, b: np.ndarray) -> int:
            at = np.searchsorted(b, a)
            return int((b[np.minimum(at, len(b) - 1)] == a).sum())

        for batch in batches:
            keep = []
            for node, other, a, b in zip(*(batch.column(k).to_pylist() for k in range(4))):
                small, large = sorted((len(a), len(b)))
                linked = 100 * small >= SIMILARITY * large
                if linked:
                    (x, x_first), (y, y_first) = prefixes(node, a), prefixes(other, b)
                    linked = all(shared(p, q) >= _needed(min(len(x), len(y))) for p, q in zip(x_first, y_first))
                    if linked:
                        both = shared(x, y)
                        linked = 100 * both >= SIMILARITY * (len(x) + len(y) - both)
                keep.append(linked)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    own = sets.select("node", "tokens")
    other = sets.select(F.col("node").alias("other"), F.col("tokens").alias("other_tokens"))
    # While the pairs are few, only the sets that they name are shuffled.
    other = other.join(pairs.select("other"), "other", "left_semi")
    rows = pairs.join(own, "node").join(other, "other").select("node", "other", "tokens", "other_tokens")
    return rows.mapInArrow(verify, "node long, other long")


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as ``node`` and ``root``; ``edges`` have ``a`` and ``b``.

    Stars are drawn in turn around each node's smallest neighbour (Kiveris et
    al., 2014) until every node hangs on its component's smallest.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` have a > b. Larger: a node's larger neighbours move to its smallest; else it and its smaller ones do."""
        if larger:
            around = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = edges
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = around.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    now = state(edges)
    while now[0]:
        edges = stored(stars(stars(edges, True), False), "edges")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _regroup(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``root``) after merging those that ``links`` connect."""
    root = groups.select(F.col("node").alias("other"), F.col("root").alias("b"))
    edges = links.join(groups, "node").withColumnRenamed("root", "a").join(root, "other").select("a", "b")
    roots = connected(edges).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return stored(groups.join(roots, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")), "groups")


def _split_tokens(shared: DataFrame, members: DataFrame, groups: DataFrame, rank: Column) -> DataFrame:
    """Postings with their groups, of those tokens whose documents are in several groups.

    Two sets that share ``held`` tokens, one of them with ``n`` in all, only link
    if the other has at most held / 0.8 + held - n. The number held is known from
    one set of a pair, and it may be either. A set is left out where a token has
    none small enough for it, and none that it is small enough for.

    ``pivot`` is the member of highest ``rank`` under the token, or null for those in its group.
    """
    by_token = Window.partitionBy("token")
    largest_partner = F.col("held") * (100 + SIMILARITY) / SIMILARITY - F.col("n")
    placed = shared.select("token", "node").join(members.select("node", "n", "held").join(groups, "node"), "node")
    hopeful = placed.select("*", F.min("n").over(by_token).alias("smallest"), F.max(largest_partner).over(by_token).alias("largest")).where(
        (F.col("smallest") <= largest_partner) | (F.col("n") <= F.col("largest"))
    )
    split = hopeful.select(
        "token", "node", "root", "n", "held", F.min("root").over(by_token).alias("lo"), F.max("root").over(by_token).alias("hi"),
        F.max(F.struct(rank.alias("rank"), "node", "root")).over(by_token).alias("top"),
    ).where("lo <> hi")
    pivot = F.when(F.col("root") != F.col("top.root"), F.col("top.node")).alias("pivot")
    return stored(split.select("token", "node", "root", "n", "held", pivot), "split-tokens")


def _turn_pairs(split: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of a node and a pivot in another group that may link."""
    pairs = split.where("pivot is not null").select("node", F.col("pivot").alias("other")).distinct()
    a = members.select("node", F.struct("n", "sketch").alias("a"))
    b = members.select(F.col("node").alias("other"), F.struct("n", "sketch").alias("b"))
    return pairs.join(a, "node").join(b, "other").where(_alike()).select("node", "other")


def _left_pairs(split: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs under a token that lie in different groups and may link: members outside its largest group, each with all others.

    A pair shares many tokens. Each row knows the few before it in its set, so
    that a pair is not listed again where one of those is shared too. Of a pair,
    the set whose first tokens end earlier has no shared one among them that the
    other's first tokens lack, so its ``held`` bounds what both share. Sets whose
    sketches differ in more bits than a link's sets do in tokens can't link. That
    leaves few pairs of a large group of texts that are alike but don't link.
    """
    sizes = split.groupBy("token", "root").agg(F.count("*").alias("n_members"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("n_members", "root")).getField("root").alias("largest"))
    earlier = F.collect_list("token").over(Window.partitionBy("node").orderBy("token").rowsBetween(-EARLIER_TOKENS, -1))
    # What goes by node comes first, so that the long rows are shuffled once, by token.
    rows = split.withColumn("earlier", earlier).join(members.select("node", "last", "sketch"), "node").join(largest, "token")
    member = F.struct("node", "root", "n", "held", "last", "earlier", "sketch", (F.col("root") != F.col("largest")).alias("outside"))
    placed = rows.select("token", member.alias("a"))
    held = F.when(F.col("a.last") <= F.col("b.last"), F.col("a.held")).otherwise(F.col("b.held"))
    pairs = placed.where("a.outside").join(placed.withColumnRenamed("a", "b"), "token").where(
        (F.col("a.root") != F.col("b.root"))
        & (~F.col("b.outside") | (F.col("a.node") > F.col("b.node")))
        & (held * (100 + SIMILARITY) >= (F.col("a.n") + F.col("b.n")) * SIMILARITY)
        & _alike()
        & ~F.arrays_overlap("a.earlier", "b.earlier")
    )
    return pairs.select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("other")).distinct()


def group_nodes(table: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has a candidate; linked nodes have the same root.

    Takes a ``shingle_table`` and discards it: its tokens take more disk than all that follows.
    """
    common = common_tokens(table)
    read = _shared_tokens(table, common)
    shared = reduce(DataFrame.unionAll, read)
    sizes = table.where("node is not null").select("node", "n_shingles").distinct()
    # The smallest set that a set of n links to has 80 % of its tokens.
    scores = stored(
        shared.groupBy("node").agg(F.count("*").alias("n_shared")).join(sizes, "node")
        .where(F.col("n_shared") >= F.floor(F.col("n_shingles") * SIMILARITY / 1000) + 1)
        # Tokens after the first ones may all be in the other set.
        .select("node", F.col("n_shingles").alias("n"), (F.ceil(F.col("n_shingles") * SIMILARITY / 100) - F.floor(F.col("n_shingles") / 10) - 1 + F.col("n_shared")).alias("held")),
        "scores",
    )
    groups = stored(scores.select("node", F.col("node").alias("root")), "groups")
    sets = stored(_only(table, groups), "candidate-sets")
    discard(table)
    members = stored(scores.join(_ends(sets, common), "node").join(_sketches(sets), "node"), "members")
    split = shared
    for turn in range(PIVOT_TURNS + 1):
        # Groups only grow, so a token whose documents are in one group stays so.
        split = _split_tokens(split, members, groups, F.col("held") - F.col("n") if turn == 0 else F.xxhash64("node", F.lit(turn)))
        discard(*read)
        read = [split]
        if split.isEmpty():
            break
        if turn < PIVOT_TURNS:
            pairs = stored(_turn_pairs(split, members), "turn-pairs")
        else:
            pairs = stored(_left_pairs(split, members), "left-pairs")
        groups = _regroup(groups, stored(_linked(pairs, sets, common), "links"))
    discard(split, sets)
    return groups


def _only(table: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``node`` and ``tokens`` per node of ``groups``.

    A table of flags, of fixed size, first drops most other rows where they lie.
    """
    flags = np.packbits(_bit_set(groups.select((F.col("node").bitwiseAND((1 << _SLOT_BITS) - 1)).alias("slot")), _SLOT_BITS))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(flags).astype(bool)
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            yield batch.filter(pa.array(held[nodes & ((1 << _SLOT_BITS) - 1)]))

    rows = table.where("node is not null").select("node", "tokens").mapInArrow(likely, "node long, tokens binary")
    return rows.join(groups.select("node"), "node", "left_semi").groupBy("node").agg(F.first("tokens").alias("tokens"))


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id in the document's group.

    A null text, or one without words, has no shingles and is a group of its
    own. Rows without a doc_id get their group's, null if it has none. Repeated
    rows are in one group. Other columns are ignored.
    """
    table = shingle_table(docs)
    rows = stored(table.select("doc_id", "n_shingles", "node"), "document-nodes").join(group_nodes(table), "node", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_documents(open_table(spark, folder, "documents"))
