"""Token ids in flat binary shards, with a minimal perfect hash index over the document keys.

A store is a folder: ``ids/`` holds shard files of raw little-endian ids in
ascending key order, ``shards`` the position of each shard in the whole
stream, and ``index`` one row per bucket of keys.  A bucket's hash function
gives each of its n keys its own number below n; there lie the key's
fingerprint, shard, offset and length, so a lookup reads the same few cells
however many documents there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm import texts
from pricewise.llm.files import attempt_name, storage
from pricewise.llm.tokens import encoder

KEYS_PER_BUCKET = 50_000
_ONE = np.uint64(1)


class PerfectHash:
    """Minimal perfect hash: a key takes the first level where no other key shares its bit.

    ``sizes`` are the bits per level, ``bits`` all levels in 64-bit words and
    ``before`` the set bits before each word.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.append(0, np.bitwise_count(bits)[:-1]), dtype=np.int64)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (texts.mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct 64-bit values."""
        sizes, words = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            slot = cls._slot(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[slot]]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(1, np.uint64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; -1 where no level has it (any number is possible for unknown keys)."""
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slot = base + self._slot(keys[open_], level, size)
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            here = (self.bits[word] >> bit) & _ONE == _ONE
            below = np.bitwise_count(self.bits[word] & ((_ONE << bit) - _ONE))
            found[open_[here]] = (self.before[word] + below)[here]
            open_, base = open_[~here], base + size
        return found


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """64-bit keys of (doc_id, copy)."""
    ids, copy = (batch.column(batch.schema.get_field_index(x)).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("doc_id", "copy"))
    return texts.mixed(ids.view(np.uint64)) + np.uint64(0xD1342543DE82EF95) * copy.view(np.uint64)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write shards and index to the new ``folder``.

    ``docs`` has an integer ``doc_id`` and ``text``.  A null text is empty.
    Rows without a doc_id cannot be addressed and are left out.  Rows that
    repeat a doc_id are kept side by side and numbered from 0 in ``copy``.
    """
    spark = docs.sparkSession

    def write(batches):
        with encoder(tokenizer) as encode:
            yield from shard(batches, encode)

    def shard(batches, encode):
        last = int(end_id).to_bytes(4, "little")
        store, path = storage(f"{folder}/ids")
        store.create_dir(path, recursive=True)
        name = attempt_name(".bin")
        kind = np.dtype("<u2" if encode.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        offset, before, copy = 0, None, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch, _, _ in texts.blocks(batches):
                coded = [x + last for x in encode.encode(batch.column(1).to_pylist())]
                sizes = np.array([len(x) // 4 for x in coded], np.int64)
                out.write(np.frombuffer(b"".join(coded), "<u4").astype(kind).tobytes())
                copies = []
                for key in batch.column(0).to_pylist():
                    copy = copy + 1 if key == before else 0
                    before = key
                    copies.append(copy)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(copies, pa.int64()), pa.array([name] * len(sizes)), pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([kind.itemsize] * len(sizes), pa.int32())],
                    ["doc_id", "copy", "shard", "offset", "n_tokens", "id_bytes"],
                )
                offset += int(sizes.sum())

    # The entries name the files of the attempts that counted; others are never read.
    (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "doc_id long, copy long, shard string, offset long, n_tokens long, id_bytes int")
        .write.parquet(f"{folder}/entries")
    )
    entries = spark.read.parquet(f"{folder}/entries")
    # One row per shard file.
    shards = entries.groupBy("shard").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n_tokens"), F.first("id_bytes").alias("id_bytes"))
    running = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards.select("shard", "id_bytes", F.coalesce(F.sum("n_tokens").over(running), F.lit(0)).alias("shard_start")).write.parquet(f"{folder}/shards")

    buckets = -(-entries.count() // KEYS_PER_BUCKET) or 1

    def index(key, table):
        batch = table.combine_chunks().to_batches()[0]
        hashes = _keys(batch)
        function = PerfectHash.build(hashes)
        order = np.argsort(function.find(hashes))
        cells = [(hashes[order] >> np.uint64(32)).astype("<u4").tobytes()]
        cells += [batch.column(batch.schema.get_field_index(x)).to_numpy()[order].astype("<i8").tobytes() for x in ("offset", "n_tokens")]
        names = batch.column(batch.schema.get_field_index("shard")).take(pa.array(order)).to_pylist()
        return pa.table({"bucket": [key[0].as_py()], "buckets": [buckets], "sizes": [function.sizes.tobytes()], "bits": [function.bits.tobytes()], "fingerprints": [cells[0]], "offsets": [cells[1]], "lengths": [cells[2]], "shards": [names]})

    _with_bucket(entries, buckets).groupBy("bucket").applyInArrow(
        index, "bucket long, buckets long, sizes binary, bits binary, fingerprints binary, offsets binary, lengths binary, shards array<string>"
    ).write.parquet(f"{folder}/index")


def _with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    return keys.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(buckets)))


def find(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Shard, offset and length of each key (``doc_id``, ``copy``); keys that the store lacks are left out.

    An unknown key is taken for a stored one once in 4 billion times.
    """
    index = spark.read.parquet(f"{folder}/index")

    def look_up(wanted, tables):
        if not (wanted.num_rows and tables.num_rows):
            return pa.table({"doc_id": pa.array([], pa.int64()), "copy": pa.array([], pa.int64()), "shard": pa.array([], pa.string()), "offset": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
        row = tables.slice(0, 1).to_pylist()[0]
        batch = wanted.combine_chunks().to_batches()[0]
        hashes = _keys(batch)
        at = PerfectHash(np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], np.uint64)).find(hashes)
        prints = np.frombuffer(row["fingerprints"], "<u4")
        known = (at >= 0) & (prints[at] == (hashes >> np.uint64(32)).astype(np.uint32))
        at, batch = at[known], batch.filter(pa.array(known))
        offsets, lengths = (np.frombuffer(row[x], "<i8")[at] for x in ("offsets", "lengths"))
        return pa.table({"doc_id": batch.column(batch.schema.get_field_index("doc_id")), "copy": batch.column(batch.schema.get_field_index("copy")), "shard": pa.array(row["shards"]).take(pa.array(at)), "offset": offsets, "n_tokens": lengths})

    # Keys go to buckets by the rule and number that the index was built with.
    buckets = (index.select("buckets").first() or [1])[0]
    wanted = _with_bucket(keys.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("copy").cast("long").alias("copy")), buckets)
    return wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        look_up, "doc_id long, copy long, shard string, offset long, n_tokens long"
    )


def read_ids(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Stored ids of each key: ``doc_id``, ``copy``, ``start`` in the whole stream, ``n_tokens``, ``ids_crc32`` and raw 32-bit ``ids``."""

    def read(batches):
        store, path = storage(f"{folder}/ids")
        name, file = None, None
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                ids = []
                for shard, offset, size, width in zip(*(part.column(i).to_pylist() for i in range(3, 7))):
                    if shard != name:
                        name, file = shard, store.open_input_file(f"{path}/{shard}")
                    ids.append(np.frombuffer(file.read_at(size * width, offset * width), f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], part.column(5), pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "copy", "start", "n_tokens", "ids_crc32", "ids"],
                )

    shards = spark.read.parquet(f"{folder}/shards")
    return (
        find(spark, folder, keys)
        .join(shards, "shard")
        .select("doc_id", "copy", (F.col("shard_start") + F.col("offset")).alias("start"), "shard", "offset", "n_tokens", "id_bytes")
        .repartitionByRange("start")
        .sortWithinPartitions("start")
        .mapInArrow(read, "doc_id long, copy long, start long, n_tokens long, ids_crc32 long, ids binary")
    )
