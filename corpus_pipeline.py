"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept. Its result is written as Parquet and read again, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.llm.inputs import read_table, staged
from paystream.llm.jaccard_join import without_near_duplicates
from paystream.llm.mixing import mix
from paystream.llm.packing import pack, token_pieces
from paystream.llm.personal_data import redact, train_tagger
from paystream.llm.quality_rules import keep_good_documents, train_line_labeller
from paystream.llm.tokens import tokenizer_file


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, train_line_labeller(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Exact repeats of a row leave as well; different texts under one id are judged on their own.
    """
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs, train_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the target weights; one drawn in two epochs comes twice."""
    return mix(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of the documents into sequences of 2048.

    A row is a run of ``ids`` with the ``offset`` at which it lies in ``sequence_id``.
    """
    return pack(staged(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True), "token-pieces"))


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
