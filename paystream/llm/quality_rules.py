"""Document filter: fixed counts, then the share of lines a sequence labeller calls content."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import line_crf
from paystream.llm.inputs import map_batches, read_table, small_batches, texts_of
from paystream.llm.text_stats import TextStats, text_stats

TRAINING_TEXTS = 2000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
VERDICT = "content_share double, base_failed boolean, kept boolean"


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents with their text, the same ones in every run.

    The chosen ids are few by construction, so they are broadcast and the
    texts are not shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_line_labeller(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> line_crf.LineCrf:
    """A line labeller learnt from documents marked good (``quality`` 1) or bad (0).

    Only the line codes of at most ``limit`` documents reach the driver.
    """
    def codes(batch: pa.RecordBatch) -> tuple:
        stats = text_stats(texts_of(batch))
        lines = np.split(line_crf.line_codes(stats), stats.first_line[1:])
        return [x.astype("<i2").tobytes() for x in lines], batch.column("label")

    found = map_batches(labelled_texts(docs, labels, "quality", limit), codes, "codes binary, label int").collect()
    return line_crf.train([(np.frombuffer(r.codes, "<i2").astype(np.int64), 1 - r.label) for r in found])


def content_shares(stats: TextStats, model: line_crf.LineCrf) -> list[float]:
    """Per text, the share of its bytes in lines decoded as content; 1 for a text without any."""
    emissions, codes = model.emissions(), line_crf.line_codes(stats).tolist()
    bounds, length, shares = [*stats.first_line.tolist(), len(codes)], stats.line_length, []
    for start, end in zip(bounds, bounds[1:]):
        states = np.array(model.decode(codes[start:end], emissions))
        total = length[start:end].sum()
        shares.append(float(length[start:end][states == 0].sum() / total) if total else 1.0)
    return shares


def judge(batch: pa.RecordBatch, model: line_crf.LineCrf) -> list:
    """The columns of MEASURES and VERDICT for a batch of documents."""
    stats = text_stats(texts_of(batch))
    failed = (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEAT_PERCENT * stats.n_words)
    share = np.array(content_shares(stats, model))
    return [stats.n_words, stats.word_chars, stats.n_symbols, stats.n_dup_lines, stats.n_repeat_words,
            share, failed, ~failed & (share >= MIN_CONTENT_SHARE)]


def quality_report(docs: DataFrame, model: line_crf.LineCrf) -> DataFrame:
    """One row per document with its counts, the content share and the decision.

    A NULL or empty text has no words, so it fails the fixed rules. Repeated
    rows each get their own row; other columns are ignored.
    """
    return map_batches(docs.select("doc_id", "text"), lambda batch: [batch.column("doc_id"), *judge(batch, model)],
                       f"doc_id bigint, {MEASURES}, {VERDICT}")


def keep_good_documents(docs: DataFrame, model: line_crf.LineCrf) -> DataFrame:
    """The documents that pass, with all their columns and without a shuffle."""
    def passed(batches):
        for batch in batches:
            for part in small_batches(batch):
                yield part.filter(pa.array(judge(part, model)[-1]))

    return docs.mapInArrow(passed, docs.schema)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document, with the line labeller learnt from the quality labels."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return quality_report(docs, train_line_labeller(docs, read_table(spark, folder, "labels"))).drop("content_share")
