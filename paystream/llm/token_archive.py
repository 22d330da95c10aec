"""Token ids of a corpus as a compressed table of independent blocks.

The archive is a folder that Spark reads and writes: ``blocks`` holds runs of
documents in ascending ``doc_id`` order as Huffman-coded ids, and ``code`` the
code lengths, made from the counts of all ids. Any block can be decoded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.huffman import HuffmanCode, code_lengths
from paystream.llm.inputs import map_batches, read_table, small_batches, staged
from paystream.llm.tokens import cached_tokenizer, id_type, release_tokenizers, tokenizer_file
from paystream.session import work_folder

BLOCK_IDS = 1 << 18
END_ID = 0
BLOCKS = ("part int, block int, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, "
          "checkpoints binary, stream binary")


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids``: the text's ids and END_ID, packed as the tokenizer's ``id_type``.

    A NULL text is empty, so it has the end id alone.
    """
    end = np.array([END_ID], id_type(tokenizer)).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def columns(batch: pa.RecordBatch) -> tuple:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        return batch.column("doc_id"), [ids + end for ids in cached_tokenizer(shared.value).encode(texts)]

    return map_batches(docs.select("doc_id", "text"), columns, "doc_id bigint, ids binary")


def id_counts(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; each task sums its rows first, so only its distinct ids are sent."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        total = np.zeros(1, np.int64)
        for batch in batches:
            for part in small_batches(batch):
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), kind)
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    found = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_archive(tokens: DataFrame, folder: str, kind: str) -> None:
    """Write ``doc_id`` and ``ids`` (packed as ``kind``) as an archive; rows without a ``doc_id`` come first."""
    width = np.dtype(kind).itemsize
    spark = tokens.sparkSession
    lengths = code_lengths(id_counts(tokens, kind))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        code, number, names, parts, held, part = HuffmanCode(lengths), 0, [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), kind)
            stream, checkpoints = code.encode(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([names], pa.list_(pa.int64())),
                pa.array([[len(p) // width for p in parts]], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                pa.array([checkpoints.tobytes()]), pa.array([stream])],
                names=["part", "block", "doc_ids", "doc_tokens", "n_ids", "checkpoints", "stream"])

        for batch in batches:
            for part, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                names.append(doc_id)
                parts.append(ids)
                held += len(ids) // width
                if held >= BLOCK_IDS:
                    yield block()
                    number, names, parts, held = number + 1, [], [], 0
        if names:
            yield block()

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(blocks, BLOCKS)
     .write.parquet(f"{folder}/blocks"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it in the archive), ``ids`` as unsigned 32-bit numbers."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first().lengths, np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # Two levels of running totals: over the parts, and over the blocks of each part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (blocks.select("part", "block", "n_ids").withColumn("within", within).join(F.broadcast(before), "part")
              .select("part", "block", (F.col("before_part") + F.col("within")).alias("block_start")))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tokenizers()
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = code.decode(block["stream"], np.frombuffer(block["checkpoints"], np.uint32), block["n_ids"])
                ends = np.cumsum(block["doc_tokens"])
                starts_ = ends - block["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(starts_ + block["block_start"]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts_, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def archived_token_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Archive the byte-level ids of every document, read it back and describe what each document got."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    archive = work_folder(spark, "token-archive")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_folder)
    write_archive(staged(token_ids(docs, tokenizer), "token-ids"), archive, id_type(tokenizer))

    def columns(batch: pa.RecordBatch) -> tuple:
        ids = batch.column("ids").to_pylist()
        return batch.column("doc_id"), batch.column("start"), [len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids]

    return map_batches(read_archive(spark, archive), columns,
                       "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
