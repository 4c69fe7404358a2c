"""Token ids of documents as raw binary files, with constant-time access by document key.

A dataset is a folder of shards in ascending key order and a table `manifest` that lists them. A shard is

* `<name>.bin`: the ids of its documents one after another, little-endian, 16 bits each when the vocabulary has at
  most 65,536 ids, else 32. A training loop can map it into memory as it is.
* `<name>.idx`: numpy arrays. A minimal perfect hash gives each document key a slot; the slot holds a fingerprint,
  which tells absent keys, and the row at which the key's documents begin; `offsets` has the first id of each row.

Each shard is sorted and written by one task. Files get a new name at each attempt and only the files of the
attempt that succeeded enter the manifest, so a lost executor leaves at most files that nobody reads. The folder
may be on any store that pyarrow opens.

Null texts count as empty and hold the end id alone. Rows with equal keys follow each other and are found together;
rows without a key come first and are only found by reading the whole dataset. An empty table gives no shards.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.perfect_hash import PerfectHash, mix
from ledgerlens.llm.words import PieceEncoder, chunks
from ledgerlens.session import scratch_dir
from ledgerlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
_FLUSH_IDS = 4_000_000
_MANIFEST = "shard long, path string, width int, documents long, tokens long"
_ROWS = "key long, shard long, row_no long, first_token long, n_tokens long, payload binary"


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default that of the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[PieceEncoder, int]:
    """The tokenizers library behind a memory of the pieces that it has encoded, and its number of ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True

    def encode_new(pieces: list[str], _: np.ndarray) -> list[list[int]]:
        return [e.ids for e in model.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(encode_new), model.get_vocab_size()


class ShardIndex:
    """Finds the rows of a document key in a shard."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.keys, self.has_key, self.offsets = arrays["keys"], arrays["has_key"], arrays["offsets"]
        self.fingerprints, self.first_row = arrays["fingerprints"], arrays["first_row"]
        self.row_count = arrays["row_count"]
        self.hash = PerfectHash(arrays["hash_sizes"], arrays["hash_bits"])

    @staticmethod
    def pack(keys: np.ndarray, has_key: np.ndarray, sizes: np.ndarray) -> bytes:
        """keys: sorted, those without one first. sizes: number of ids of each row."""
        known = np.flatnonzero(has_key)
        distinct, first, count = np.unique(keys[known], return_index=True, return_counts=True)
        hashed = PerfectHash.build(mix(distinct, 0))
        slots = hashed.slots(mix(distinct, 0))
        fingerprints, first_row = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        row_count = np.zeros(len(distinct), np.int64)
        fingerprints[slots] = mix(distinct, 1).astype(np.uint32)
        first_row[slots], row_count[slots] = known[first], count
        out = io.BytesIO()
        np.savez(out, keys=keys, has_key=has_key, offsets=np.append(0, np.cumsum(sizes)), fingerprints=fingerprints,
                 first_row=first_row, row_count=row_count, hash_sizes=hashed.sizes, hash_bits=hashed.bits)
        return out.getvalue()

    @classmethod
    def load(cls, store: fs.FileSystem, path: str) -> "ShardIndex":
        with store.open_input_file(path) as f:
            return cls(dict(np.load(io.BytesIO(f.read()), allow_pickle=False)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first row, number of rows) of each key; (-1, 0) for absent ones."""
        keys = np.asarray(keys, dtype=np.int64)
        slots = self.hash.slots(mix(keys, 0))
        if not len(self.first_row):
            return np.full(len(keys), -1), np.zeros(len(keys), dtype=np.int64)
        hit = (slots >= 0) & (self.fingerprints[slots] == mix(keys, 1).astype(np.uint32))
        return np.where(hit, self.first_row[slots], -1), np.where(hit, self.row_count[slots], 0)


def write_token_files(docs: DataFrame, out_dir: str, tokenizer: str, end_id: int = 0, key: str = "doc_id",
                      text: str = "text", shards: int | None = None) -> DataFrame:
    """Encode the documents, each followed by ``end_id``, write the dataset to ``out_dir`` and return its manifest.

    shards: number of files; by default the session's number of shuffle partitions. A shard's ids are written as
    they are made, and its index holds a few numbers per document, so shards may be large.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_ids = _encoder(tokenizer)
        width = 2 if n_ids <= 1 << 16 else 4
        store, folder = fs.FileSystem.from_uri(out_dir)
        number = TaskContext.get().partitionId()
        name = f"{folder}/shard-{number:06d}-{uuid.uuid4().hex[:8]}"
        keys, has_key, sizes, out = [], [], [], None
        for batch in batches:
            if out is None:
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(f"{name}.bin")
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            has_key.append(batch.column(0).is_valid().to_numpy(zero_copy_only=False))
            for some in chunks(batch.column(1).to_pylist()):
                ids, counts = encoder.encode(some)
                ends = np.cumsum(counts)
                out.write(np.insert(ids, ends, end_id).astype(f"<u{width}").tobytes())
                sizes.append(counts + 1)
        if out is None:
            return
        out.close()
        sizes = np.concatenate(sizes)
        with store.open_output_stream(f"{name}.idx") as index:
            index.write(ShardIndex.pack(np.concatenate(keys), np.concatenate(has_key), sizes))
        yield pa.RecordBatch.from_pydict({"shard": pa.array([number], pa.int64()), "path": [name],
                                          "width": pa.array([width], pa.int32()),
                                          "documents": pa.array([len(sizes)], pa.int64()),
                                          "tokens": pa.array([int(sizes.sum())], pa.int64())})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]     # the second spreads the rows of a frequent key over shards
    written = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order, "text").mapInArrow(write, _MANIFEST)
    written.write.parquet(f"{out_dir.rstrip('/')}/manifest")
    return read_manifest(spark, out_dir)


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per shard, with the number of ids in all shards before it."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{out_dir.rstrip('/')}/manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document of a dataset: key, shard, row_no, first_token (in the shard), n_tokens and payload (its ids,
    32 bits each, little-endian). Each shard is read by one task; documents are found through the shard's index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(out_dir)
                yield from _read_shard(store, shard)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{out_dir.rstrip('/')}/manifest")
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return manifest.repartition(tasks, "shard").mapInArrow(read, _ROWS)


def _read_shard(store: fs.FileSystem, shard: dict) -> Iterator[pa.RecordBatch]:
    index, width = ShardIndex.load(store, f"{shard['path']}.idx"), shard["width"]
    distinct = pd.unique(index.keys[index.has_key])
    first, count = index.find(distinct)
    rows = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(int(count.sum()))
    rows = np.concatenate([np.flatnonzero(~index.has_key), rows])
    with store.open_input_file(f"{shard['path']}.bin") as f:
        at = 0
        while at < len(rows):
            base = index.offsets[rows[at]]
            stop = max(at + 1, int(np.searchsorted(index.offsets[rows + 1], base + _FLUSH_IDS)))
            some = rows[at:stop]
            f.seek(int(base) * width)
            ids = np.frombuffer(f.read(int(index.offsets[some[-1] + 1] - base) * width), f"<u{width}").astype("<u4")
            begin, end = index.offsets[some], index.offsets[some + 1]
            payload = pa.Array.from_buffers(pa.binary(), len(some), [
                None, pa.py_buffer((np.append(begin, end[-1]) - base).astype(np.int32) * np.int32(4)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                pa.array(index.keys[some], pa.int64(), mask=~index.has_key[some]),
                pa.array(np.full(len(some), shard["shard"]), pa.int64()), pa.array(some, pa.int64()),
                pa.array(begin, pa.int64()), pa.array(end - begin, pa.int64()), payload], names=[
                "key", "shard", "row_no", "first_token", "n_tokens", "payload"])
            at = stop


def read_documents_by_key(spark: SparkSession, out_dir: str, keys: list[int]) -> dict[int, list[np.ndarray]]:
    """The ids of a few documents, without reading the rest: one index and one range of ids per shard that has them."""
    found: dict[int, list[np.ndarray]] = {key: [] for key in keys}
    store, _ = fs.FileSystem.from_uri(out_dir)
    for shard in read_manifest(spark, out_dir).orderBy("shard").toLocalIterator():
        index = ShardIndex.load(store, f"{shard.path}.idx")
        for key, first, count in zip(keys, *(x.tolist() for x in index.find(np.array(keys, dtype=np.int64)))):
            for row in range(first, first + count):
                with store.open_input_file(f"{shard.path}.bin") as f:
                    f.seek(int(index.offsets[row]) * shard.width)
                    size = int(index.offsets[row + 1] - index.offsets[row]) * shard.width
                    found[key].append(np.frombuffer(f.read(size), f"<u{shard.width}"))
    return found


def token_file_rows(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' ids to files under the shared checkpoint folder, read them back, and return where each
    document starts among all ids, its number of ids and their checksum."""
    out_dir = scratch_dir(spark, "token-files")
    if "://" not in out_dir and out_dir.startswith("file:"):
        out_dir = "file://" + out_dir.removeprefix("file:")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), out_dir, tokenizer or read_tokenizer())
    rows = read_token_files(spark, out_dir).select(
        "key", "shard", "first_token", "n_tokens", F.crc32("payload").alias("ids_crc32"))
    return rows.join(F.broadcast(manifest.select("shard", "tokens_before")), "shard").select(     # one row per file
        F.col("key").alias("doc_id"), (F.col("tokens_before") + F.col("first_token")).alias("start"), "n_tokens",
        "ids_crc32")
