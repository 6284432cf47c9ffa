"""Token files: the ids of many documents, each in as few bits as the vocabulary needs.

A file set is a Parquet folder whose rows are blocks.  A block holds whole
documents, its place in the token stream and one run of packed bits, in which
the id at position i begins at bit i * width.  Any block, and any id in it, can
be read without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyscope.llm.tokens import TextEncoder
from tallyscope.llm.words import give_back_memory, parts

LANES = 64
BLOCK = "shard int, first long, n_tokens long, width int, keys array<{key}>, lengths array<long>, bits binary"


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids in `width` bits each; 64 ids fill `width` 64-bit words."""
    rows = np.zeros((-(-len(ids) // LANES), LANES), dtype=np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(rows), width), dtype="<u8")
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= rows[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(bits: bytes, width: int, n: int) -> np.ndarray:
    """The first n ids of a packed run."""
    words = np.frombuffer(bits, "<u8").reshape(-1, width)
    rows = np.zeros((len(words), LANES), dtype=np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        rows[:, lane] = value & mask
    return rows.reshape(-1)[:n]


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write them in ascending order of their key to the new folder `path`.

    Null and empty texts have the end id alone; rows without a key come first,
    and repeated rows stay.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = TextEncoder(vocabulary, end_id), TaskContext.get().partitionId(), 0
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            for part in parts(batch):
                texts = encoder(part.column(1).to_pylist())
                ids = np.concatenate(texts)
                yield pa.record_batch({
                    "shard": pa.array([shard], pa.int32()), "first": [first], "n_tokens": [len(ids)],
                    "width": pa.array([width], pa.int32()), "keys": pa.array([part.column(0).to_pylist()], pa.list_(part.column(0).type)),
                    "lengths": [[len(t) for t in texts]], "bits": [pack_bits(ids, width)]})
                first += len(ids)
        del encoder
        give_back_memory()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    kind = documents.schema[key].dataType.simpleString()
    ordered.mapInArrow(encode, BLOCK.format(key=kind)).write.parquet(path)


def shard_offsets(blocks: DataFrame) -> DataFrame:
    """The number of ids before each shard."""
    # One row per shard, so that the running total needs no more than one task.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    return totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document its key, `start` (the ids of all documents before it), `n_tokens` and `ids`
    (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                shard, first, n, width, lengths = (row.column(c)[0].as_py() for c in ("shard", "first", "n_tokens", "width", "lengths"))
                ids = unpack_bits(row.column("bits")[0].as_py(), width, n).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "key": row.column("keys").flatten(), "shard": pa.array([shard] * len(lengths), pa.int32()),
                    "start": first + ends - lengths, "n_tokens": lengths,
                    "ids": [part.tobytes() for part in np.split(ids, ends[:-1])]})

    read = blocks.mapInArrow(unpack, f"key {kind}, shard int, start long, n_tokens long, ids binary")
    return (read.join(F.broadcast(shard_offsets(blocks)), "shard")
            .select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def read_token_parts(spark: SparkSession, path: str, start: int = 0, stop: int | None = None,
                     documents: list | None = None, key: str = "doc_id") -> DataFrame:
    """Like `read_token_files`, for the ids at positions from `start` up to `stop` and the given documents only.

    A document that the range cuts has the part within it.  Only blocks that
    hold something wanted are unpacked, and of these only the wanted ids.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    stop = (1 << 63) - 1 if stop is None else stop
    begin = F.col("before") + F.col("first")
    chosen = (blocks.join(F.broadcast(shard_offsets(blocks)), "shard").withColumn("begin", begin)
              .where((F.col("begin") < stop) & (F.col("begin") + F.col("n_tokens") > start)))
    if documents is not None:
        chosen = chosen.where(F.arrays_overlap("keys", F.array(*map(F.lit, documents)).cast(f"array<{kind}>")))
    wanted = None if documents is None else set(documents)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                begin, width, keys, lengths, bits = (column[row].as_py() for column in batch.columns)
                found, first = [], begin
                for name, length in zip(keys, lengths, strict=True):
                    low, high = max(first, start), min(first + length, stop)
                    first += length
                    if low < high and (wanted is None or name in wanted):
                        skipped = (low - begin) // LANES
                        run = bits[skipped * width * 8:-(-(high - begin) // LANES) * width * 8]
                        ids = unpack_bits(run, width, high - begin - skipped * LANES)[low - begin - skipped * LANES:]
                        found.append((name, low, high - low, ids.astype("<u4").tobytes()))
                if found:
                    names, starts, sizes, ids = zip(*found, strict=True)
                    yield pa.record_batch({"key": pa.array(names, batch.schema.field("keys").type.value_type),
                                           "start": starts, "n_tokens": sizes, "ids": ids})

    read = chosen.select("begin", "width", "keys", "lengths", "bits").mapInArrow(unpack, f"key {kind}, start long, n_tokens long, ids binary")
    return read.withColumnRenamed("key", key)
