"""Text quality scores: random Fourier features, ridge regression, isotonic calibration.

Every document is described by statistics of its whole text. Cosines of random
projections of them approximate a Gaussian kernel, so that a linear fit follows
curved borders. Each partition sums its part of the normal equations; their size
depends on the number of features alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.inputs import map_batches, read_table, staged, texts_of
from paystream.llm.text_stats import text_stats

STATISTICS = ("log_words", "log_lines", "word_length", "distinct", "repeated", "repeated_lines",
              "symbols", "marks", "upper", "digits")
COSINES = 128
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SCORE_BINS = 1000
GOOD_FROM = 0.7


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of each text as one array; NULL counts as empty."""
    def columns(batch: pa.RecordBatch) -> tuple:
        s = text_stats(texts_of(batch))
        per_text = {k: np.add.reduceat(v, s.first_line) for k, v in s.line_counts.items()}
        lines = np.diff([*s.first_line, len(s.line_length)])
        words, size = np.maximum(s.n_words, 1), np.maximum(s.n_bytes, 1)
        letters = np.maximum(per_text["upper"] + per_text["lower"], 1)
        values = np.stack([
            np.log1p(s.n_words), np.log1p(lines), np.minimum(s.word_chars / words, 40),
            s.n_distinct_words / words, s.n_repeat_words / words, s.n_dup_lines / lines,
            np.sqrt(per_text["symbols"] / size), np.sqrt(per_text["marks"] / size),
            per_text["upper"] / letters, np.sqrt(per_text["digits"] / size)], 1)
        return batch.column("doc_id"), values.tolist()

    return map_batches(docs.select("doc_id", "text"), columns, "doc_id bigint, statistics array<double>")


@dataclass
class QualityModel:
    """Maps statistics to calibrated scores between 0 and 1."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(len(STATISTICS), COSINES)) / KERNEL_WIDTH
        phases = rng.uniform(0, 2 * np.pi, COSINES)
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        return np.hstack([np.cos(scaled @ directions + phases) * np.sqrt(2 / COSINES), np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(statistics) @ self.weights, 0, 1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.values)


def isotonic(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """The non-decreasing rates that fit ``positive`` of ``total`` best, by pooling neighbours."""
    pools: list[list[float]] = []
    for n, p in zip(total, positive):
        pools.append([float(p), float(n), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p2, n2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + p2, pools[-1][1] + n2, pools[-1][2] + k2]
    return np.concatenate([np.full(int(k), p / n) for p, n, k in pools])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit(described: DataFrame) -> QualityModel:
    """Fit to rows of ``statistics``, ``label`` (0 or 1) and ``calibrate`` (held out of the regression).

    Without any label, every score is 0.5.
    """
    picked = [F.element_at("statistics", k + 1) for k in range(len(STATISTICS))]
    moments = described.agg(*[F.avg(c) for c in picked], *[F.stddev_pop(c) for c in picked]).first()
    n = len(STATISTICS)
    if moments[0] is None:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(COSINES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    model = QualityModel(np.array(moments[:n]), np.maximum(moments[n:], 1e-6), np.zeros(COSINES + 1),
                         np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    size = COSINES + 1
    row, column = np.triu_indices(size)

    def equations(batches):
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z, y = model.cosines(_matrix(batch)), batch.column("label").to_numpy()
            left, right = left + z.T @ z, right + z.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(row, np.arange(size)), pa.int32()),
             pa.array(np.append(column, np.full(size, size)), pa.int32()),
             pa.array(np.append(left[row, column], right))], names=["i", "j", "v"])

    sums = (described.where("not calibrate").select("statistics", "label")
            .mapInArrow(equations, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    whole = np.zeros((size, size + 1))
    whole[sums.i, sums.j] = sums.v
    left = whole[:, :size] + np.triu(whole[:, :size], 1).T
    model.weights = np.linalg.solve(left + RIDGE * max(left[-1, -1], 1) * np.eye(size), whole[:, size])

    raw = map_batches(described.where("calibrate"), lambda b: (np.round(model.raw(_matrix(b)) * SCORE_BINS).astype(int),
                                                              b.column("label")), "bin bigint, label int")
    bins = raw.groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("p")).orderBy("bin").toPandas()
    if len(bins):
        model.steps = bins.bin.to_numpy() / SCORE_BINS
        model.values = isotonic(bins.n.to_numpy(), bins.p.to_numpy())
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, may_learn: F.Column, calibrate: F.Column) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` and ``predicted``.

    ``labels`` holds ``doc_id`` and ``quality``; labels that are NULL or where
    ``may_learn`` fails are not used. Rows where ``calibrate`` holds fit the
    calibration, the others the regression. Only ``text`` enters a score, and
    an empty one is scored like any other.
    """
    described = staged(describe(docs), "text-statistics")
    known = (labels.where(F.col("quality").isNotNull() & may_learn)
             .select("doc_id", F.col("quality").cast("int").alias("label"), calibrate.alias("calibrate")))
    model = fit(staged(described.join(known, "doc_id"), "labelled-statistics"))

    def columns(batch: pa.RecordBatch) -> tuple:
        score = model.score(_matrix(batch))
        return batch.column("doc_id"), score, pa.array(score >= GOOD_FROM).cast(pa.int32())

    return map_batches(described, columns, "doc_id bigint, score double, predicted int")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fixed quarter of the ids never teaches, to measure accuracy on."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    scores = quality_scores(read_table(spark, folder, "documents", "doc_id", "text"),
                            read_table(spark, folder, "labels"), fold != 2, fold == 0)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")
