"""Token ids of documents in a binary table of fixed-width ids.

Each id takes as many bits as the vocabulary needs.  A row of the table is one block: the documents it holds, where each
one's ids begin, and the packed ids as bytes.  Since all ids are equally wide, id ``i`` of a block begins at bit
``i * bits``: any document can be unpacked without those before it, and numpy unpacks many ids at a time.  A shard is
what one task wrote, and holds a range of document ids; shards are numbered in ascending document order, and each block
says how many ids its shard holds before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, starts, text_blocks, texts_of, tokenizer_file
from cardfolio.llm.pieces import piece_encoder
from cardfolio.session import work_dir

BLOCKS = ("shard int, before bigint, bits int, doc_ids array<bigint>, doc_starts array<bigint>, n_ids bigint, "
          "packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (at most 32), lowest bit first."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)  # 8 ids fill whole bytes
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        wide = rows[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (wide >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of packed bytes."""
    first = start * bits // 8
    raw = np.frombuffer(packed[first: -(-stop * bits // 8)] + bytes(8), np.uint8)
    at = np.arange(start, stop, dtype=np.int64) * bits - 8 * first
    byte, out = at >> 3, np.zeros(stop - start, np.uint64)
    for j in range(-(-(bits + 7) // 8)):
        out |= raw[byte + j].astype(np.uint64) << np.uint64(8 * j)
    return ((out >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def id_bits(tokenizer_json: str, end_id: int) -> int:
    """How many bits the highest id of a vocabulary takes."""
    told = json.loads(tokenizer_json)
    return max(1, end_id, *told["model"]["vocab"].values(), *(t["id"] for t in told["added_tokens"])).bit_length()


def write_token_table(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode whole texts, end each document with ``end_id`` and write the blocks to ``path``.

    Rows go to tasks by ranges of ``doc_id``, and rows that share an id stay together.  A null text counts as empty, a
    null id sorts first, an empty table gives no blocks.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer_json)  # one vocabulary file, of a size that the data don't change
    bits = id_bits(tokenizer_json, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = piece_encoder(shipped.value), TaskContext.get().partitionId(), 0
        for batch in text_blocks(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            begins = starts(lengths + 1)
            ended = np.full(begins[-1], end_id, np.uint32)
            ended[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "before": pa.array([before], pa.int64()),
                "bits": pa.array([bits], pa.int32()), "doc_ids": pa.array([batch.column("doc_id").to_pylist()]),
                "doc_starts": pa.array([begins[:-1]]), "n_ids": pa.array([begins[-1]]),
                "packed": pa.array([pack(ended, bits)], pa.binary())})
            before += int(begins[-1])

    (texts_of(docs).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit integers, lowest byte first, ready for ``numpy.frombuffer``.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
             .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            begins = np.array(block["doc_starts"], np.int64)
            ends = np.append(begins[1:], block["n_ids"])
            ids = unpack(block["packed"], block["bits"], 0, block["n_ids"])
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([block["shard"]] * len(begins), pa.int32()),
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "place": pa.array(block["before"] + begins), "n_tokens": pa.array(ends - begins),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())})

    docs = blocks.mapInArrow(decode, "shard int, doc_id bigint, place bigint, n_tokens bigint, ids binary")
    # One row per task that wrote a shard.
    return docs.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids")


def token_table_digest(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json",
                       tokenizer_folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Write all documents as packed ids, read them back and give each one's place, length and checksum."""
    with open(tokenizer_file(tokenizer, tokenizer_folder), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = work_dir(spark, "token-table")
    write_token_table(documents(spark, folder), path, tokenizer_json, end_id)
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
