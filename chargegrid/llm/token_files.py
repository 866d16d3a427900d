"""Token ids of a corpus in binary files with constant-time access by document key.

A store is a folder with the files of each shard and a manifest table with a
row for each shard:

- ``NAME.ids``: ids of the shard's documents one after another, in ascending
  ``doc_id`` order, as little-endian unsigned integers of the manifest's
  ``width`` (2 bytes where the vocabulary allows it, else 4).
- ``NAME.bits``: a minimal perfect hash of the shard's keys (:class:`KeyIndex`),
  which gives each key a slot.
- ``NAME.slots``: for each slot the key's fingerprint, the place of its ids in
  the payload and their number.
- ``NAME.keys``: the shard's ``doc_id`` values in order.

A key is a ``doc_id`` and the number of equal ids before it, so repeated ids
keep all their rows. Files are named after the task attempt that wrote them
and only the manifest makes them part of the store, so repeated or lost tasks
do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.llm.storage import new_folder, open_folder
from chargegrid.llm.tokens import ID_BYTES, encoder, read_vocabulary
from chargegrid.llm.words import mix
from chargegrid.session import ship_package

MANIFEST = "first_id long, name string, width int, n_docs long, n_tokens long"
#: Bits of a level for each key that reaches it.
SPACE = 2


@dataclass
class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys (Limasset et al., 2017).

    Each level is a bit array. A key sets its bit there unless another key
    wants the same one; those go on to the next level. A key's slot is the
    number of bits before its own, found with a count for each 64-bit word.
    """

    levels: np.ndarray  # first word of each level, and the end
    words: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, parts = [0], []
        while len(keys):
            size = -(-SPACE * len(keys) // 64)
            place = cls._place(keys, len(parts), size)
            alone = np.bincount(place, minlength=size * 64) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append(levels[-1] + size)
            keys = keys[~alone[place]]
        words = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words))]).astype(np.int64)
        return cls(np.array(levels, dtype=np.int64), words, before)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size * 64)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; of an unknown key -1 or any slot, so compare the fingerprint."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (first, last) in enumerate(zip(self.levels, self.levels[1:])):
            bit = self._place(keys[open_], level, int(last - first))
            word, shift = first + (bit >> 6), (bit & 63).astype(np.uint64)
            found = (self.words[word] >> shift & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << shift) - np.uint64(1))
            out[open_[found]] = (self.before[word] + np.bitwise_count(below))[found]
            open_ = open_[~found]
        return out


def key_hashes(doc_ids: pa.Array) -> np.ndarray:
    """Hash of each key of sorted ``doc_ids``: the id, and its number among equal ids."""
    null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    place = np.arange(len(ids))
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (null[1:] != null[:-1])
    again = place - np.maximum.accumulate(np.where(new, place, 0))
    # One to one for first occurrences: distinct ids have distinct hashes.
    return mix(ids.astype(np.uint64) + mix((2 * again + null).astype(np.uint64)))


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of documents ``(doc_id, text)`` as a store at ``path``; return its manifest.

    Every text is encoded whole and gets an end id; a null text is empty.
    Shards are ranges of ``doc_id``, null ids first. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = read_vocabulary(vocabulary)
    width = 2 if encoder(text).vocabulary_size <= 1 << 16 else ID_BYTES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(path)
        name, doc_ids, ends, total = uuid.uuid4().hex, [], [], 0
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                doc_ids.append(batch["doc_id"])
                for first in range(0, batch.num_rows, 200):
                    for own in encoder(text).encode(batch["text"].slice(first, 200).to_pylist()):
                        total += len(own) // ID_BYTES
                        ends.append(total)
                        out.write(np.frombuffer(own, dtype="<u4").astype(f"<u{width}").tobytes())
        if ends:
            ids = pa.chunked_array(doc_ids).combine_chunks()
            _write_index(store, f"{folder}/{name}", ids, np.array(ends, dtype=np.int64))
            yield pa.RecordBatch.from_pylist(
                [{"first_id": ids[0].as_py(), "name": name, "width": width, "n_docs": len(ends), "n_tokens": total}],
                _MANIFEST,
            )

    store, folder = open_folder(path)
    store.create_dir(folder, recursive=True)
    ship_package(spark)
    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ranges.sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


_MANIFEST = pa.schema(
    [("first_id", pa.int64()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]
)


def _write_index(store: fs.FileSystem, path: str, doc_ids: pa.Array, ends: np.ndarray) -> None:
    keys = key_hashes(doc_ids)
    index = KeyIndex.build(keys)
    order = np.argsort(index.slots(keys))
    starts = np.concatenate([[0], ends[:-1]])
    slots = pa.table({"fingerprint": keys[order], "start": starts[order], "length": (ends - starts)[order]})
    bits = pa.table({"word": index.words, "before": index.before[:-1]})
    tables = {
        "keys": pa.table({"doc_id": doc_ids}),
        "slots": slots,
        "bits": bits.replace_schema_metadata({"levels": ",".join(map(str, index.levels))}),
    }
    for part, table in tables.items():
        with store.open_output_stream(f"{path}.{part}") as out, pa.ipc.new_file(out, table.schema) as file:
            file.write_table(table)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row for each shard, with ``first_token``, the ids in all shards before it."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


class ShardReader:
    """Reads documents of one shard by key."""

    def __init__(self, path: str, name: str, width: int):
        store, folder = open_folder(path)
        keys, slots, bits = (pa.ipc.open_file(store.open_input_file(f"{folder}/{name}.{part}")).read_all() for part in ("keys", "slots", "bits"))
        self.doc_ids = keys["doc_id"].combine_chunks()
        levels = np.array(bits.schema.metadata[b"levels"].decode().split(","), dtype=np.int64)
        self._index = KeyIndex(levels, bits["word"].to_numpy(), bits["before"].to_numpy())
        self._fingerprints, self._starts, self._lengths = (slots[c].to_numpy() for c in ("fingerprint", "start", "length"))
        self._ids, self._width = store.open_input_file(f"{folder}/{name}.ids"), width

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and number of the ids of each key; -1 and 0 for a key that is not there."""
        slots = self._index.slots(keys)
        there = (slots >= 0) & (self._fingerprints[slots] == keys)
        return np.where(there, self._starts[slots], -1), np.where(there, self._lengths[slots], 0)

    def ids(self, start: int, length: int) -> np.ndarray:
        """Token ids from their place in the payload, as 32-bit integers."""
        raw = self._ids.read_at(length * self._width, start * self._width)
        return np.frombuffer(raw, dtype=f"<u{self._width}").astype("<u4")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Look every document up in the store at ``path`` by its key.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` of the ids as little-endian unsigned
    32-bit integers.
    """
    manifest = read_manifest(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader = ShardReader(path, shard["name"], shard["width"])
                starts, lengths = reader.find(key_hashes(reader.doc_ids))
                sums = [zlib.crc32(reader.ids(*place)) for place in zip(starts.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [reader.doc_ids, pa.array(starts + shard["first_token"]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    ship_package(spark)
    shards = manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, path: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Write documents as a token store and read every one back by key.

    The store goes to ``path``, by default a new folder under the session's
    checkpoint folder. Returns the columns of :func:`read_documents`; repeated
    and null ids keep all their rows, and an empty table gives no rows.
    """
    path = path or new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, vocabulary)
    return read_documents(docs.sparkSession, path)
