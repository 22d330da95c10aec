"""The best documents for each of a set of queries, by integer BM25 scores.

Queries and blocks of documents each form a hierarchy of similar members, whose
nodes hold the largest value of every coordinate. The product of two nodes
bounds the score of all their pairs. Where it stays below the weakest score
that any query of the node would still take, the whole batch is skipped; the
other pairs are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.inputs import map_batches, read_table, staged, texts_of

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TO_TERMS = bytes(32 if c in SEPARATORS else low for c, low in enumerate(bytes(range(256)).lower()))

QUERY_CHARS = 100_000
BLOCK_VALUES = 4_000_000
LEAF = 16
# A score is below 2 ** 36 for each term, so doubles add up this many without rounding.
EXACT_TERMS = 1 << 17
PILOT_SHARE, PILOT_DOCUMENTS = 16, 50_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which terms of the vocabulary it has how often.

    Documents without any term are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast({term: k + 1 for k, term in enumerate(vocabulary)})

    def columns(batch: pa.RecordBatch) -> tuple:
        number, sizes, terms, times = shared.value.get, [], [], []
        for text in texts_of(batch):
            words = terms_of(text)
            found, count = np.unique(np.fromiter(filter(None, map(number, words)), np.int32), return_counts=True)
            sizes.append(len(words))
            terms.append((found - 1).astype(np.int32).tobytes())
            times.append(count.astype(np.int32).tobytes())
        return batch.column("doc_id"), pa.array(sizes, pa.int64()), terms, times

    return map_batches(docs, columns, "doc_id bigint, n bigint, terms binary, times binary").where("n > 0")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs; a task sends one row for each of its terms."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
            total += np.bincount(held, minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = counted.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(terms, np.int64)
    frequencies[found["term"]] = found["n"]
    return frequencies


def by_group(reduce: Callable, rows: np.ndarray, size: int) -> np.ndarray:
    """``reduce`` over every ``size`` rows; the last group may be smaller."""
    whole = len(rows) // size * size
    found = reduce(rows[:whole].reshape(-1, size, *rows.shape[1:]), axis=1)
    return np.concatenate([found, reduce(rows[whole:], axis=0)[None]]) if whole < len(rows) else found


class Hierarchy:
    """Rows in an order that puts similar ones side by side, and the maxima of their groups.

    ``levels[0]`` holds the maxima of LEAF rows each, and every further level
    those of two neighbours of the one below, up to a single node. Rows are
    similar if their products with the rows of ``guide`` are.
    """

    def __init__(self, rows: np.ndarray, guide: np.ndarray):
        self.order = self._ordered(rows @ guide.T, np.arange(len(rows)))
        self.rows = rows[self.order]
        self.levels = [by_group(np.max, self.rows, LEAF)]
        while len(self.levels[-1]) > 1:
            self.levels.append(by_group(np.max, self.levels[-1], 2))

    def _ordered(self, places: np.ndarray, own: np.ndarray) -> np.ndarray:
        """``own`` split in two along the line between two members far apart, and so on."""
        if len(own) <= LEAF:
            return own
        held = places[own]
        one = held[np.argmax(((held - held[0]) ** 2).sum(1))]
        other = held[np.argmax(((held - one) ** 2).sum(1))]
        own = own[np.argsort(held @ (one - other), kind="stable")]
        half = LEAF << ((len(own) - 1) // LEAF).bit_length() - 1
        return np.concatenate([self._ordered(places, own[:half]), self._ordered(places, own[half:])])


class DualSearch:
    """The ``best`` highest-scoring documents of each query, over one block of documents after another.

    Only scores that reach a query's ``floor`` are wanted.
    """

    def __init__(self, queries: Hierarchy, floor: np.ndarray, best: int):
        self.queries, self.best = queries, best
        self.weakest = floor[queries.order].astype(queries.rows.dtype)
        self.scores = [np.zeros(0, queries.rows.dtype) for _ in self.weakest]
        self.ids = [np.zeros(0, np.int64) for _ in self.weakest]

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        docs = Hierarchy(rows, self.queries.levels[0])
        ids = ids[docs.order]
        weakest = [by_group(np.min, self.weakest, LEAF)]
        while len(weakest[-1]) > 1:
            weakest.append(by_group(np.min, weakest[-1], 2))
        q, d, open_pairs = len(weakest) - 1, len(docs.levels) - 1, np.ones((1, 1), bool)
        while True:
            some_q, some_d = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
            if not len(some_q):
                return
            bound = self.queries.levels[q][some_q] @ docs.levels[d][some_d].T
            open_pairs[np.ix_(some_q, some_d)] &= bound >= weakest[q][some_q, None]
            if not q and not d:
                break
            split_q, split_d = q >= d, d >= q
            if split_q:
                q -= 1
                open_pairs = np.repeat(open_pairs, 2, axis=0)[:len(weakest[q])]
            if split_d:
                d -= 1
                open_pairs = np.repeat(open_pairs, 2, axis=1)[:, :len(docs.levels[d])]
        members = np.arange(len(ids)) // LEAF
        for leaf in np.flatnonzero(open_pairs.any(1)).tolist():
            near = np.flatnonzero(open_pairs[leaf][members])
            scores = self.queries.rows[leaf * LEAF:(leaf + 1) * LEAF] @ docs.rows[near].T
            for query, own in enumerate(scores, leaf * LEAF):
                taken = own >= self.weakest[query]
                if taken.any():
                    self._take(query, own[taken], ids[near[taken]])

    def _take(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[query], scores]), np.concatenate([self.ids[query], ids])
        first = np.lexsort((ids, -scores))[:self.best]
        self.scores[query], self.ids[query] = scores[first], ids[first]
        if len(first) == self.best:
            self.weakest[query] = max(self.weakest[query], scores[first[-1]])


FOUND = "query int, item_id bigint, doc_id bigint, score bigint"


def search(counted: DataFrame, item_ids: list, weights: np.ndarray, length_factor: tuple[int, int],
           floor: np.ndarray, best: int) -> DataFrame:
    """For each task and query, the documents that may be among the ``best``.

    ``weights`` has a row for each query and a column for each term.
    ``length_factor`` is the number of documents and of all their terms.
    """
    shared = counted.sparkSession.sparkContext.broadcast(Hierarchy(weights, weights))
    n_docs, n_terms = length_factor
    block = max(BLOCK_VALUES // weights.shape[1], LEAF)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = DualSearch(shared.value, floor, best)
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                terms = part.column("terms").to_pylist()
                row = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
                times = np.frombuffer(b"".join(part.column("times").to_pylist()), np.int32).astype(np.int64)
                length = np.array([50 + 50 * n * n_docs // n_terms for n in part.column("n").to_pylist()], np.int64)
                rows = np.zeros((len(terms), weights.shape[1]), weights.dtype)
                rows[row, np.frombuffer(b"".join(terms), np.int32)] = 10**9 * times // (1000 * times + 20 * length[row])
                found.add(part.column("doc_id").to_numpy(), rows)
        order = shared.value.order
        counts = [len(ids) for ids in found.ids]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(order, counts), pa.int32()),
            pa.array([item_ids[q] for q, n in zip(order, counts) for _ in range(n)], pa.int64()),
            pa.array(np.concatenate(found.ids), pa.int64()),
            pa.array(np.concatenate(found.scores).astype(np.int64))], names=["query", "item_id", "doc_id", "score"])

    return counted.mapInArrow(run, FOUND)


def ranked(found: DataFrame) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))


def best_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each row of ``items``.

    Items are taken in parts of about QUERY_CHARS characters, so what a task
    holds of them is bounded; almost every set of items is a single part.
    Equal scores rank by ``doc_id``. Items and documents without terms (NULL and
    empty texts among them) match nothing; a repeated item has its own rows.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("text is not null")
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / QUERY_CHARS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    results = [_best_for_part(docs, items.where(part == k), best) for k in range(parts)]
    result = results[0]
    for other in results[1:]:
        result = result.union(other)
    return result


def _best_for_part(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    queries = [(item_id, sorted(set(terms_of(text.encode())))) for item_id, text in items.collect()]
    queries = [(item_id, terms) for item_id, terms in queries if terms]
    vocabulary = sorted(set().union(*(terms for _, terms in queries)))
    counted = staged(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    if not queries or not n_docs:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    frequencies = document_frequencies(counted, len(vocabulary)).tolist()
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies]
    number = {term: k for k, term in enumerate(vocabulary)}
    weights = np.zeros((len(queries), len(vocabulary)), np.float64 if len(vocabulary) < EXACT_TERMS else np.int64)
    for row, (_, terms) in enumerate(queries):
        held = [number[term] for term in terms]
        weights[row, held] = [weight[k] for k in held]
    item_ids, size = [item_id for item_id, _ in queries], (n_docs, n_terms)

    # The best scores among some documents are a lower bound for those among all.
    floor = np.ones(len(queries), np.int64)
    share = max(PILOT_SHARE, n_docs // PILOT_DOCUMENTS)
    pilot = search(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), item_ids, weights, size, floor, best)
    for query, score in ranked(pilot).where(F.col("rank") == best).select("query", "score").collect():
        floor[query] = max(score, 1)
    return (ranked(search(counted, item_ids, weights, size, floor, best)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
