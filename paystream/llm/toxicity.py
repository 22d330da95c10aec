"""Toxicity scores by the nearest labelled examples under TF-IDF cosine.

Terms are words and the first letters of words, which join the inflected forms
of one stem. Only terms that labelled examples tie to toxicity take part, so a
long text is not judged by its ordinary words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.inputs import map_batches, read_table, staged
from paystream.llm.quality_rules import labelled_texts

EXAMPLES = 10_000
MIN_EXAMPLES = 4
MIN_LIFT = 5.0
STEMS = (4, 5, 6)
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
TOXIC_FROM = 0.7
WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> Counter:
    """Words of a text in lower case, and their stems marked by a dash, with their counts."""
    words = Counter(WORD.findall((text or "").lower()))
    terms = Counter(words)
    for word, n in words.items():
        for size in STEMS:
            if len(word) > size:
                terms[word[:size] + "-"] += n
    return terms


def telling_terms(examples: DataFrame) -> list[str]:
    """Terms over MIN_LIFT times as frequent among toxic examples as among the others.

    ``examples`` holds ``text`` and ``label``. Each term counts once a text; the
    counts are kept from chance by adding one to the other side.
    """
    def columns(batch: pa.RecordBatch) -> tuple:
        terms = [list(terms_of(t)) for t in batch.column("text").to_pylist()]
        return terms, batch.column("label")

    sizes = examples.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    if not sizes.toxic or sizes.toxic == sizes.n:
        return []
    per_term = (map_batches(examples.select("text", "label"), columns, "terms array<string>, label int")
                .select(F.explode("terms").alias("term"), "label")
                .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    lift = (F.col("toxic") / sizes.toxic) / ((F.col("n") - F.col("toxic") + 1) / (sizes.n - sizes.toxic))
    found = per_term.where((F.col("toxic") >= MIN_EXAMPLES) & (lift > MIN_LIFT)).select("term").collect()
    return sorted(row.term for row in found)


def term_counts(docs: DataFrame, terms: list[str], *kept: str) -> DataFrame:
    """Per document the telling terms it holds (places in ``terms``) and how often; ``kept`` columns stay."""
    place = {term: k for k, term in enumerate(terms)}
    whole = frozenset(t for t in terms if t[-1] != "-")
    stems = {size: frozenset(t[:-1] for t in terms if t[-1] == "-" and len(t) == size + 1) for size in STEMS}

    def columns(batch: pa.RecordBatch) -> tuple:
        found_terms, counts = [], []
        for text in batch.column("text").to_pylist():
            found: Counter = Counter()
            for word, n in Counter(WORD.findall((text or "").lower())).items():
                if word in whole:
                    found[place[word]] += n
                for size, known in stems.items():
                    if len(word) > size and word[:size] in known:
                        found[place[word[:size] + "-"]] += n
            ordered = sorted(found)
            found_terms.append(ordered)
            counts.append([found[t] for t in ordered])
        return (*(batch.column(c) for c in kept), pa.array(found_terms, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int32())))

    fields = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in docs.select(*kept).schema)
    return map_batches(docs.select("text", *kept), columns, f"{fields}terms array<int>, counts array<int>")


@dataclass
class ExampleIndex:
    """Labelled examples as an inverted index.

    The postings of term ``t`` are the places ``starts[t]`` to ``starts[t + 1]``
    of ``rows`` (examples that hold the term) and ``weights`` (its weight in
    them). Examples are in the order of their ids.
    """

    idf: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    base_rate: float

    @staticmethod
    def vector(terms: list[int], counts: list[int], idf: np.ndarray) -> np.ndarray:
        """The weights of a text's terms, of length one together."""
        out = (1 + np.log(np.maximum(counts, 1))) * idf[terms]
        return out / max(np.linalg.norm(out), 1e-12)

    @classmethod
    def build(cls, examples: list, idf: np.ndarray) -> ExampleIndex:
        """``examples``: rows of doc_id, label, terms and counts. Those without any term set the base rate."""
        bare = [e.label for e in examples if not e.terms]
        base = (sum(bare) + 0.5) / (len(bare) + 1)
        held = sorted((e for e in examples if e.terms), key=lambda e: e.doc_id)
        terms = np.array([t for e in held for t in e.terms], np.int64)
        rows = np.repeat(np.arange(len(held)), np.array([len(e.terms) for e in held], np.int64))
        weights = np.concatenate([np.zeros(0), *(cls.vector(e.terms, e.counts, idf) for e in held)])
        order = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        return cls(idf, starts, rows[order], weights[order], np.array([e.label for e in held]),
                   np.array([e.doc_id for e in held]), base)

    def nearest(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and similarities of the nearest examples that share a term; ties to smaller ids."""
        postings = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        query = self.vector(terms, counts, self.idf)
        similar = np.bincount(np.concatenate([self.rows[p] for p in postings]),
                              np.concatenate([self.weights[p] * q for p, q in zip(postings, query)]))
        least = np.partition(similar, -NEIGHBOURS)[-NEIGHBOURS] if len(similar) > NEIGHBOURS else 0
        rows = np.flatnonzero((similar > 0) & (similar >= least))
        rows = rows[np.argsort(-similar[rows], kind="stable")[:NEIGHBOURS]]
        return rows, similar[rows]

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """The vote of the nearest examples by similarity, drawn to the base rate, and their ids."""
        if not len(terms):
            return self.base_rate, []
        rows, near = self.nearest(terms, counts)
        vote = (near * self.labels[rows]).sum() + PRIOR_WEIGHT * self.base_rate
        return float(vote / (near.sum() + PRIOR_WEIGHT)), self.ids[rows].tolist()


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """Score every document: ``doc_id``, ``score``, ``predicted`` and the ``evidence`` (nearest examples).

    ``labels`` holds ``doc_id`` and ``toxic``; at most ``limit`` of them become
    examples. Inverse document frequencies cover all documents. An empty or
    NULL text, or one without telling terms, gets the share of toxic examples
    among such texts. Without labels, that is one half.
    """
    examples = staged(labelled_texts(docs, labels, "toxic", limit), "labelled-texts")
    terms = telling_terms(examples)
    described = staged(term_counts(docs, terms, "doc_id"), "telling-terms")
    held = {r.term: r.n for r in described.select(F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count("*").alias("n")).collect()}
    total = described.count()
    idf = np.log((1 + total) / (1 + np.array([held.get(k, 0) for k in range(len(terms))], float))) + 1
    index = ExampleIndex.build(term_counts(examples, terms, "doc_id", "label").collect(), idf)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def columns(batch: pa.RecordBatch) -> tuple:
        scored = [shared.value.score(t, c) for t, c in zip(batch.column("terms").to_pylist(),
                                                          batch.column("counts").to_pylist())]
        score = np.array([s for s, _ in scored])
        return (batch.column("doc_id"), score, pa.array(score >= TOXIC_FROM).cast(pa.int32()),
                pa.array([e for _, e in scored], pa.list_(pa.int64())))

    return map_batches(described, columns, "doc_id bigint, score double, predicted int, evidence array<bigint>")


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fixed third of the ids never teaches, to measure accuracy on."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    scores = toxicity_scores(read_table(spark, folder, "documents", "doc_id", "text"),
                             read_table(spark, folder, "labels").where(fold != 1))
    return scores.select("doc_id", (fold == 1).alias("held_out"), "score", "predicted")
