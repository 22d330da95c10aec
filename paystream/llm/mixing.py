"""Mixing documents to target weights given for a tree of domains, languages and sources.

A budget of tokens is handed down the tree by weight. A branch that cannot use
its share leaves the rest to its siblings; only what a whole family cannot use
goes back to the level above. Each leaf then takes whole passes over its
documents and a prefix of one more pass, in an order drawn by a seed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm.inputs import read_table, staged

LEVELS = ("domain", "language", "origin")
BUCKET_BITS = 16
# Scripts that put no spaces between words: each character counts as a word of its own.
UNSPACED = "\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}"
WORDS = f"[{UNSPACED}]|[^\\s{UNSPACED}]+"


@dataclass(frozen=True)
class Mixture:
    """Weights by name for each level (others weigh 1), the budget as a share of all tokens, and the seed."""

    weights: dict[str, dict[str, float]] = field(default_factory=lambda: {
        "domain": {"short": 1, "article": 4, "long": 3},
        "language": {"en": 4, "de": 2, "fr": 2, "es": 2},
        "origin": {}})
    budget_share: float = 0.8
    max_epochs: int = 2
    seed: int = 17


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Leaves (the columns of LEVELS and ``tokens``) with the tokens that each may give, as ``budget``.

    In each family, children are ordered by how soon they are full: by capacity
    per weight. Running sums then tell which of them are full, and the others
    share the rest by weight. Only one row per child takes part in this.
    """
    held = leaves.withColumn("capacity", F.col("tokens") * mixture.max_epochs)
    parents = None
    for depth, level in enumerate(LEVELS):
        above = list(LEVELS[:depth])
        weight = F.lit(1.0)
        for name, value in mixture.weights.get(level, {}).items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = held.groupBy(*above, level).agg(F.sum("capacity").alias("capacity"))
        nodes = (nodes.join(parents, above) if above else nodes.withColumn(
            "budget", F.sum("capacity").over(Window.partitionBy()) / mixture.max_epochs * mixture.budget_share))
        nodes = nodes.withColumn("weight", weight)
        family = Window.partitionBy(*above)
        so_far = family.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, 0)
        later = F.sum("weight").over(family) - F.sum("weight").over(so_far)
        needed = F.sum("capacity").over(so_far) + later * F.col("capacity") / F.col("weight")
        rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
        share = rest * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        parents = (nodes.where("weight > 0").withColumn("full", needed <= F.col("budget"))
                   .select(*above, level, F.when(F.col("full"), F.col("capacity"))
                           .otherwise(F.least(share, F.col("capacity"))).alias("budget")))
    return leaves.join(parents, list(LEVELS))


def word_count(text: Column) -> Column:
    """About the number of words; in scripts without spaces, of characters. At least one, also for NULL.

    Mostly Latin texts count by their spaces and line ends, which is far
    cheaper than a pattern; the pattern reads the others.
    """
    text = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \n"))
    gaps = sum(F.length(text) - F.length(F.replace(text, F.lit(sign))) for sign in (" ", "\n"))
    other = F.octet_length(text) > 1.2 * F.length(text)
    return F.when(other, F.greatest(F.regexp_count(text, F.lit(WORDS)), F.lit(1))).otherwise(gaps + 1)


def described(docs: DataFrame, tokens: Column) -> DataFrame:
    """Each row of ``docs`` as ``document``, beside ``mix``: its leaf and its number of tokens.

    NULL languages and sources form leaves of their own.
    """
    counted = docs.select(F.struct("*").alias("document"), tokens.cast("bigint").alias("tokens"))
    domain = F.when(F.col("tokens") < 200, "short").when(F.col("tokens") < 2000, "article").otherwise("long")
    return counted.select("document", F.struct(
        domain.alias("domain"), F.coalesce("document.lang", F.lit("unknown")).alias("language"),
        F.coalesce("document.source", F.lit("unknown")).alias("origin"), "tokens").alias("mix"))


def draw(seed: int, epoch: Column, doc_id: str = "doc_id") -> Column:
    """A document's place in the order of an epoch, from 0 up to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col(doc_id)), 1)


def mix(docs: DataFrame, mixture: Mixture = Mixture(), tokens: Column | None = None) -> DataFrame:
    """The rows drawn as ``document``, once for each ``epoch`` that takes them, with leaf and tokens in ``mix``.

    ``tokens`` is the number of tokens of a row, above zero; by default, words
    are counted. A leaf's last, partial epoch ends at a place found in two
    steps, by tokens in ranges of the order and then inside a single range, so
    that no task sees a whole leaf. Tables with a row per leaf are written
    first, so Spark knows their size and broadcasts them only while they are
    small. Rows that repeat a ``doc_id`` are drawn or left together. An empty
    table gives an empty mixture; columns of any name stay in ``document``.
    """
    names = [f"mix.{name}" for name in LEVELS]
    rows = described(docs, word_count(F.col("text")) if tokens is None else tokens)
    found = staged(rows.select("document.doc_id", *names, "mix.tokens"), "mixture-rows")
    leaves = staged(leaf_budgets(found.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), mixture)
                    .withColumn("full_epochs", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
                    .select(*LEVELS, "full_epochs", F.floor(F.col("budget") - F.col("full_epochs") * F.col("tokens"))
                            .cast("bigint").alias("rest")), "mixture-budgets")

    placed = (found.join(leaves, list(LEVELS)).where("rest > 0")
              .withColumn("at", draw(mixture.seed, F.col("full_epochs")))
              .withColumn("range", F.shiftright("at", 63 - BUCKET_BITS)))
    running = lambda *by: Window.partitionBy(*LEVELS).orderBy(*by)
    ranges = (placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("n"))
              .withColumn("until", F.sum("n").over(running("range"))))
    # The range in which the rest runs out, and what is left of it there.
    cut = staged(ranges.where("until > rest").groupBy(*LEVELS)
                 .agg(F.min_by(F.struct("range", (F.col("rest") - F.col("until") + F.col("n")).alias("left")), "range").alias("c"))
                 .select(*LEVELS, "c.range", "c.left"), "mixture-ranges")
    inside = (placed.join(cut, [*LEVELS, "range"])
              .withColumn("until", F.sum("tokens").over(running("at"))).where("until > left")
              .groupBy(*LEVELS).agg(F.min("at").alias("stop")))
    stops = (staged(leaves.join(inside, list(LEVELS), "left"), "mixture-leaves")
             .select(F.struct(*LEVELS).alias("leaf"), "full_epochs", "stop"))
    last = draw(mixture.seed, F.col("full_epochs"), "document.doc_id") < F.col("stop")
    return (rows.join(stops, F.struct(*names) == F.col("leaf"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("full_epochs"))))
            .where((F.col("epoch") < F.col("full_epochs")) | last).select("document", "epoch", "mix"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the default mixture draws, and in which epoch."""
    return mix(read_table(spark, folder, "documents")).select("document.doc_id", "epoch", "mix.*")
