"""Largest inner products, found with randomly rotated one-bit codes.

A code keeps the signs of a rotated unit vector and the share of the vector
they carry. From these, an inner product is estimated with a known error, so
only vectors that may belong to the result are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.inputs import map_batches, read_table, staged

CODE_BITS = 256
ERROR_WIDTH = 3.0
QUERY_BLOCK = 20_000
CODE_BLOCK = 25_000
PAIRS = 50_000


def rotation(size: int, bits: int) -> np.ndarray:
    """``size`` orthonormal rows of ``bits`` numbers, the same in every run."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(bits, size)))[0].T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def encode(vectors: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Packed signs, the vectors' norms, and the inner product of each unit vector with its code."""
    norm = np.linalg.norm(vectors, axis=1)
    bits = max(CODE_BITS, -(-vectors.shape[1] // 8) * 8)
    turned = (vectors / norm[:, None]) @ rotation(vectors.shape[1], bits)
    return [row.tobytes() for row in np.packbits(turned > 0, axis=1)], norm, np.abs(turned).sum(1) / np.sqrt(bits)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray, norm: np.ndarray,
                  carried: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and vectors, and inner products, of each query's ``k`` largest in a block.

    The best guesses are compared in full first. They set a limit that the
    upper bound of any other vector must reach for it to be compared as well.
    """
    bits = codes.shape[1] * 8
    signs = (np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(bits))
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 / carried**2 - 1, 0) / (bits - 1)) * norm
    turned = (queries @ rotation(queries.shape[1], bits)).astype(np.float32)
    length, first, found = np.linalg.norm(queries, axis=1), min(4 * k, len(codes)), []
    for start in range(0, len(queries), 32):
        some = queries[start:start + 32]
        guess = (turned[start:start + 32] @ signs.T) * (norm / carried)
        top = np.argpartition(-guess, first - 1, axis=1)[:, :first]
        known = np.einsum("qd,qcd->qc", some, vectors[top])
        least = np.partition(known, -k, axis=1)[:, -k, None] if first >= k else -np.inf
        likely = guess + length[start:start + 32, None] * error >= least
        np.put_along_axis(likely, top, True, 1)
        row, column = np.nonzero(likely)
        score = np.concatenate([(some[row[at:at + PAIRS]] * vectors[column[at:at + PAIRS]]).sum(1)
                                for at in range(0, len(row), PAIRS)])
        order = np.lexsort((ids[column], -score, row))
        place = np.arange(len(order)) - np.searchsorted(row, row[order])
        order = order[place < k]
        found.append((row[order] + start, column[order], score[order]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, itself left out.

    ``vectors`` holds ``vec_id`` and ``embedding``. NULL and zero vectors and
    those with NULL or non-finite parts take no part, nor do vectors of another
    length than most. Ties go to the smaller id. Equal vectors are searched
    once, so a vector that many rows share costs no more than any other. Rows
    that repeat an id count one by one. An empty table has no neighbours.
    """
    parts = F.col("embedding")
    finite = ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = staged(vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0)), "vectors")
    usual = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    clean = clean.where(F.size("embedding") == (usual.size if usual else 0))
    distinct = staged(clean.groupBy("embedding").agg(
        F.min("vec_id").alias("vector_id"), F.max("is_query").alias("is_query")), "distinct-vectors")
    members = staged(clean.join(distinct.select("embedding", "vector_id"), "embedding")
                     .select("vector_id", "vec_id", "is_query"), "vector-members")

    kind = distinct.schema["embedding"].dataType.simpleString()
    codes = map_batches(distinct.select("vector_id", "embedding"), lambda b: (
        b.column("vector_id"), b.column("embedding"), *encode(_matrix(b.column("embedding")))),
        f"vector_id bigint, embedding {kind}, code binary, norm double, carried double")
    asked = distinct.where("is_query").select("vector_id", "embedding")
    # Every block of queries meets every block of codes once, and only its best
    # matches leave that task. The vectors travel with their codes for this.
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    code_blocks = max(1, -(-distinct.count() // CODE_BLOCK))
    block = lambda count: F.pmod(F.xxhash64("vector_id"), F.lit(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    codes = codes.withColumns({"code_block": block(code_blocks), "query_block": all_of(query_blocks)})
    queries = asked.withColumns({"query_block": block(query_blocks), "code_block": all_of(code_blocks)})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "vector_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        packed = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(right.num_rows, -1)
        ids = right["vector_id"].to_numpy()
        row, column, score = best_in_block(
            _matrix(left["embedding"].combine_chunks()), _matrix(right["embedding"].combine_chunks()), ids, packed,
            right["norm"].to_numpy(), right["carried"].to_numpy(), k + 1)
        return pa.table({"query": left["vector_id"].to_numpy()[row], "vector_id": ids[column], "score": score})

    cell = ["query_block", "code_block"]
    found = queries.groupBy(*cell).cogroup(codes.groupBy(*cell)).applyInArrow(
        search, "query bigint, vector_id bigint, score double")
    rank = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    best = found.withColumn("r", rank("query", F.desc("score"), "vector_id")).where(F.col("r") <= k + 1).drop("r")
    first_members = members.withColumn("r", rank("vector_id", "vec_id")).where(F.col("r") <= k + 1)
    ranked = (best.join(first_members.select("vector_id", "vec_id"), "vector_id")
              .withColumn("r", rank("query", F.desc("score"), "vec_id")).where(F.col("r") <= k + 1)
              .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("r", "vec_id", "score"))).alias("near")))
    own = F.col("query_id")
    return (members.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector_id").alias("query"))
            .join(ranked, "query")
            .select("query_id", F.posexplode(F.slice(F.filter("near", lambda x: x["vec_id"] != own), 1, k)))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for each row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
