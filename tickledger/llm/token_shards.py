"""Token-id shards with keyed access to every document.

A shard file holds the raw ids of its documents in order of ``doc_id``, then
the documents' ids and bounds, then an index: a minimal perfect hash maps each
key to a slot of its own, where a fingerprint and the document's number are
stored. Finding a document takes a few reads at computed places, whatever the
number of documents, and the fingerprint turns away keys that aren't there.

The hash is built level by level (Limasset et al., 2017): each key sets a bit of
the level's bit array, keys that meet move to the next level, and a key's slot
is the number of bits set before its own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .. import session
from .encoding import default_tokenizers, shared_encoder, slices
from .files import NewFile, StoredFile, full_url
from .tables import open_table, stored

_MAGIC = 0x5348_4152_4449_4453
_READ_IDS = 1 << 20
#: The number of bits set so far is stored for each block of this many.
_RANKED_BITS = 4096
#: The tables behind a shard's ids, in order: documents' keys, whether they have one, their bounds, then the index.
_TABLES = {
    "keys": np.int64, "known": np.uint8, "ends": np.int64, "level_sizes": np.int64, "bits": np.uint8,
    "ranks": np.int64, "prints": np.uint32, "values": np.int64,
}


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys with a stored fingerprint and value for each."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, values: np.ndarray):
        self.level_sizes, self.bits, self.prints, self.values = level_sizes, bits, prints, values
        self._before = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        levels, left = [], np.arange(len(keys))
        while len(left):
            size = 2 * len(left) + 1
            at = (_mix(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
            met = np.bincount(at, minlength=size)
            levels.append((met == 1).astype(np.uint8))
            left = left[met[at] > 1]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint8)
        index = cls(np.array([len(x) for x in levels], np.int64), bits, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64))
        slots = index._slots(keys)
        index.prints[slots], index.values[slots] = _mix(keys, -2).astype(np.uint32), values
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            at = base + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self.bits[at] == 1
            slots[left[here]] = self._before[at[here]]
            left, base = left[~here], base + size
        return slots

    def ranks(self, block: int) -> np.ndarray:
        """How many bits are set before each block of ``block`` bits."""
        return self._before[::block]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1 where the key isn't held."""
        slots = self._slots(keys)
        held = slots >= 0
        held[held] = self.prints[slots[held]] == _mix(keys[held], -2).astype(np.uint32)
        return np.where(held, self.values[slots] if len(self.values) else -1, -1)


class ShardWriter:
    """Writes one shard; ids go to the file as they come, only bounds and keys are held."""

    def __init__(self, folder: str, id_type: str):
        self._file, self._type = NewFile(folder, "ids"), np.dtype(id_type)
        self._keys, self._known, self._lengths = [], [], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._file.write(ids.astype(self._type).tobytes())
        self._keys.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        self._known.append(doc_ids.is_valid().to_numpy(zero_copy_only=False))
        self._lengths.append(lengths)

    def close(self) -> tuple[str, int, int, int | None]:
        """The file's name, its numbers of documents and ids, and its first key."""
        keys, known = np.concatenate(self._keys), np.concatenate(self._known)
        ends = np.cumsum(np.concatenate(self._lengths))
        distinct, first = np.unique(keys[known], return_index=True)
        index = KeyIndex.build(distinct, np.flatnonzero(known)[first])
        tables = {
            "keys": keys, "known": known, "ends": ends, "level_sizes": index.level_sizes, "bits": np.packbits(index.bits),
            "ranks": index.ranks(_RANKED_BITS), "prints": index.prints, "values": index.values,
        }
        for name, kind in _TABLES.items():
            self._file.write(tables[name].astype(kind).tobytes())
        self._file.write(np.array([self._type.itemsize, *(len(tables[t]) for t in _TABLES), len(index.bits), _MAGIC], np.int64).tobytes())
        self._file.close()
        return self._file.url, len(keys), int(ends[-1]), int(distinct[0]) if len(distinct) else None


class Shard:
    """An open shard: ``get`` reads one document's ids, ``documents`` reads all in order.

    Opening reads the footer and the levels' sizes. ``get`` then reads a few dozen bytes
    of the index, at places it computes, and the ids.
    """

    def __init__(self, url: str):
        self._file = StoredFile(url, block=4096)
        footer = 8 * (len(_TABLES) + 3)
        width, *counts, n_bits, magic = np.frombuffer(self._file.read(self._file.size - footer, footer), np.int64).tolist()
        if magic != _MAGIC:
            raise ValueError(f"{url} is no finished shard")
        self._type, self._n_bits, self._tables = np.dtype(f"<u{width}"), n_bits, {}
        at = self._file.size - footer
        for (name, kind), n in reversed(list(zip(_TABLES.items(), counts))):
            at -= n * np.dtype(kind).itemsize
            self._tables[name] = at, np.dtype(kind), n
        self._level_sizes = self._part("level_sizes")

    def _part(self, table: str, first: int = 0, n: int | None = None) -> np.ndarray:
        """``n`` values of a table of the index, or as many as it has."""
        at, kind, size = self._tables[table]
        n = size - first if n is None else min(n, size - first)
        return np.frombuffer(self._file.read(at + first * kind.itemsize, n * kind.itemsize), kind)

    def _ids(self, start: int, end: int) -> np.ndarray:
        w = self._type.itemsize
        return np.frombuffer(self._file.read(start * w, (end - start) * w), self._type)

    def _number(self, doc_id: int) -> int | None:
        """The place of a document among the shard's."""
        key, base = np.array([doc_id], np.int64), 0
        for level, size in enumerate(self._level_sizes.tolist()):
            block, bit = divmod(base + int(_mix(key, level)[0] % np.uint64(size)), _RANKED_BITS)
            bits = np.unpackbits(self._part("bits", block * _RANKED_BITS // 8, _RANKED_BITS // 8))
            if bits[bit]:
                slot = int(self._part("ranks", block, 1)[0]) + int(bits[:bit].sum())
                same = self._part("prints", slot, 1)[0] == _mix(key, -2).astype(np.uint32)[0]
                return int(self._part("values", slot, 1)[0]) if same else None
            base += size
        return None

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, of the first of several rows with its key; None if the shard has none."""
        n = self._number(doc_id)
        if n is None:
            return None
        start, end = self._part("ends", n - 1, 2).tolist() if n else (0, int(self._part("ends", 0, 1)[0]))
        return self._ids(start, end)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, start and ids of every document, each found through the index; repeated rows follow their first."""
        keys, known, ends = self._part("keys"), self._part("known").astype(bool), self._part("ends")
        bits = np.unpackbits(self._part("bits"), count=self._n_bits)
        numbers = KeyIndex(self._level_sizes, bits, self._part("prints"), self._part("values")).find(keys)
        again = np.arange(len(keys)) - np.where(known, numbers, np.arange(len(keys)))
        if (again < 0).any() or (known & (numbers < 0)).any():
            raise ValueError("the shard's index doesn't match its documents")
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        first = 0
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + _READ_IDS, "right")))
            ids = self._ids(int(starts[first]), int(ends[last - 1]))
            for i in range(first, last):
                yield int(keys[i]) if known[i] else None, int(starts[i]), ids[starts[i] - starts[first] : ends[i] - starts[first]]
            first = last

    def close(self) -> None:
        self._file.close()


class ShardedIds:
    """Keyed access to all shards of a corpus, given the table that :func:`write_shards` returns."""

    def __init__(self, shards: DataFrame):
        # One short row per file.
        files = sorted(tuple(r) for r in shards.where("first_doc_id is not null").select("first_doc_id", "path").collect())
        self._first, self._paths = [f for f, _ in files], [p for _, p in files]
        self._open: dict[str, Shard] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, from the one shard that can hold it; None if there is none."""
        at = bisect_right(self._first, doc_id) - 1
        if at < 0:
            return None
        path = self._paths[at]
        if path not in self._open:
            self._open[path] = Shard(path)
        return self._open[path].get(doc_id)

    def close(self) -> None:
        for shard in self._open.values():
            shard.close()
        self._open.clear()


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id``, and write shards whose keys follow one another.

    Returns a stored table with a row per shard: ``path``, ``documents``,
    ``ids`` and ``first_doc_id``. Null texts count as empty, rows without an id
    come first and can't be looked up, repeated rows are all kept, other
    columns are ignored, and an empty table gives no shards.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer), None
        for batch in (part for whole in batches for part in slices(whole, 1)):
            shard = shard or ShardWriter(folder, "<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4")
            ids, lengths = encoder.encode(batch.column(1).fill_null("").to_pylist())
            shard.add(batch.column(0), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1)
        if shard:
            path, documents, ids, first = shard.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "documents": [documents], "ids": [ids], "first_doc_id": pa.array([first], pa.int64())})

    folder = full_url(docs.sparkSession, folder)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, documents long, ids long, first_doc_id long"), "id-shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Every document's place and a checksum of its ids, read back from the shard files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, rows = Shard(row["path"]), []
                for doc_id, start, ids in shard.documents():
                    rows.append((doc_id, row["ids_before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                shard.close()
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file reaches the driver, which adds up how many ids come before each.
    files = sorted(shards.collect(), key=lambda r: (r["first_doc_id"] is not None, r["first_doc_id"]))
    before = np.concatenate([[0], np.cumsum([r["ids"] for r in files])]).astype(int).tolist()
    listed = shards.sparkSession.createDataFrame([(r["path"], b) for r, b in zip(files, before)], "path string, ids_before long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_places(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token-id shards and reads back where each one lies."""
    docs = open_table(spark, folder, "documents")
    tokenizer = f"{tokenizer_dir or default_tokenizers()}/byte_bpe_50k.json"
    return read_shards(write_shards(docs, session.new_run_dir(spark, "id-payload"), tokenizer, end_id=0))
