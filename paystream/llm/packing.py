"""Packing token runs into sequences of a fixed length, almost without gaps.

Only lengths matter for a packing, and there are at most as many lengths as the
sequence is long. So the plan is made from the number of runs of each length:
it names patterns of lengths and how many sequences use each. The runs then
find their places by their rank within their length, without meeting in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.inputs import map_batches, read_table, small_batches, staged
from paystream.llm.tokens import cached_tokenizer, id_type, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, part int, place bigint"


def plan(available: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of run lengths and the number of sequences that use each; every run is used once.

    The longest length left takes the single, pair or triple of other lengths
    that fills its gap exactly, as often as the counts allow. Sums of two
    lengths are looked up by complement, so no table of triples is needed.
    What has no exact complement is packed by best fit, longest first.
    """
    left = {length: n for length, n in available.items() if n > 0}
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> None:
        need = {length: pattern.count(length) for length in pattern}
        times = min(left[length] // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= times * n
            if not left[length]:
                del left[length]
        patterns.append((pattern, times))

    def enough(pattern: tuple[int, ...]) -> bool:
        return all(left.get(length, 0) >= pattern.count(length) for length in pattern)

    def complement(first: int) -> tuple[int, ...] | None:
        """Lengths that fill the gap beside ``first``: as few as possible, long ones before short ones."""
        gap = size - first
        if gap == 0 or enough((first, gap)):
            return (first, gap)[:1 + (gap > 0)]
        lengths = sorted((x for x in left if x < gap), reverse=True)
        for second in lengths:
            if 2 * second < gap:
                break
            if enough((first, second, gap - second)):
                return first, second, gap - second
        for second in lengths:
            if 3 * second < gap:
                break
            rest = gap - second
            for third in lengths[bisect.bisect_left(lengths, -min(second, rest - 1), key=lambda x: -x):]:
                if 2 * third < rest:
                    break
                if enough((first, second, third, rest - third)):
                    return first, second, third, rest - third
        return None

    residual: dict[int, int] = {}
    while left:
        longest = max(left)
        pattern = complement(longest)
        if pattern:
            use(pattern)
        else:
            residual[longest] = left.pop(longest)
    return patterns + best_fit(residual, size)


def best_fit(available: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths: alike sequences are kept and filled together."""
    by_gap: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    gaps: list[int] = []

    def put(pattern: tuple[int, ...], times: int) -> None:
        gap = size - sum(pattern)
        if gap not in by_gap or not by_gap[gap]:
            bisect.insort(gaps, gap)
        by_gap[gap][pattern] = by_gap[gap].get(pattern, 0) + times

    for length in sorted(available, reverse=True):
        n = available[length]
        while n:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                per = size // length
                if n >= per:
                    put((length,) * per, n // per)
                if n % per:
                    put((length,) * (n % per), 1)
                break
            pattern, times = by_gap[gaps[at]].popitem()
            if not by_gap[gaps[at]]:
                gaps.pop(at)
            used = min(n, times)
            if times > used:
                put(pattern, times - used)
            put((*pattern, length), used)
            n -= used
    return [(pattern, times) for gap in gaps for pattern, times in by_gap[gap].items()]


class Places:
    """Where the run of a given length and rank goes: its sequence and offset."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]):
        taken: dict[int, int] = defaultdict(int)
        slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        first = 0
        for pattern, times in patterns:
            offset = 0
            for length in pattern:
                slots[length].append((taken[length], first, offset))
                taken[length] += times
                offset += length
            first += times
        self.slots = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros((2, len(length)), np.int64)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            starts, firsts, offsets = self.slots[int(value)]
            slot = np.searchsorted(starts, rank[rows], side="right") - 1
            sequence[rows], offset[rows] = firsts[slot] + rank[rows] - starts[slot], offsets[slot]
        return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of each document's ids (END_ID included), cut only where a document exceeds ``size``.

    ``part`` and ``place`` number the pieces of one length within a task; the
    result has to be written before use, so that they stay as they are. With
    ``with_ids`` each piece also has its token ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = PIECES + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    kind = id_type(tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for some in small_batches(batch):
                encoded = cached_tokenizer(shared.value).encode([t or "" for t in some.column("text").to_pylist()])
                rows = []
                for doc_id, packed in zip(some.column("doc_id").to_pylist(), encoded):
                    ids = np.append(np.frombuffer(packed, kind), END_ID).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), size)):
                        run = ids[start:start + size]
                        rows.append((doc_id, piece, start, len(run), zlib.crc32(run.tobytes()), part, seen[len(run)],
                                     *[run.astype(np.int32)] * with_ids))
                        seen[len(run)] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
                         *[pa.list_(pa.int32())] * with_ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every written piece its ``sequence_id`` and ``offset``.

    The plan has at most a few patterns per length, so it is sent to all tasks.
    """
    counts = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan(total, size)))
    before = counts.select("length", "part", (
        F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)

    def columns(batch: pa.RecordBatch) -> tuple:
        rank = batch.column("before").to_numpy() + batch.column("place").to_numpy()
        return (*(batch.column(c) for c in kept), *places.value.find(batch.column("length").to_numpy(), rank))

    return map_batches(pieces.join(before, ["length", "part"]), columns,
                       f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack the ids of every document; a NULL or empty text is its end id alone."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizer_folder))
    return pack(staged(pieces, "token-pieces")).withColumn("length", F.col("length").cast("bigint"))
