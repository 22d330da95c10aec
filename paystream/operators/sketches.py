"""Distinct payments over any span of time, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.operators.windows import DEFAULT_WINDOW

# A sketch has 2 ** SKETCH_BITS registers: a standard error of 0.8%, at most 16 KB.
SKETCH_BITS = 14
ROLLING_HOURS = 24


def payment_summaries(payments: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Per bank and window: the number of payments, and a sketch of their ids.

    Summaries of any windows can be combined without the payments: add the
    counts and unite the sketches. A NULL id is in no sketch; all other ids are
    told apart exactly as written, the empty one included.
    """
    # A sketch ignores empty text, so every id gets a sign in front.
    written = F.concat(F.lit("="), F.col("payment_id"))
    return (payments.where("event_time is not null").groupBy("bank_code", F.window("event_time", window).alias("window"))
            .agg(F.count("*").alias("payments"), F.hll_sketch_agg(written, SKETCH_BITS).alias("ids"))
            .select("bank_code", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "payments", "ids"))


def rolling_distinct(summaries: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """Payments and distinct ids of the last ``hours`` hours, for each clock hour in which a bank has payments.

    Windows are united per hour first, so what is repeated for every span it
    belongs to is one row per bank and hour.
    """
    hourly = (summaries.groupBy("bank_code", F.window("window_start", "1 hour").alias("clock"))
              .agg(F.sum("payments").alias("payments"), F.hll_union_agg("ids").alias("ids"))
              .withColumn("hour", F.col("clock.start")))
    spans = hourly.select("bank_code", "payments", "ids", "hour", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("later"))
    end = F.timestamp_add("HOUR", F.col("later"), F.col("hour"))
    return (spans.groupBy("bank_code", end.alias("span_end"))
            .agg(F.sum("payments").alias("payments"), F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("distinct_payments"),
                 F.min("later").alias("latest"))
            .where("latest = 1")
            .select("bank_code", F.timestamp_add("HOUR", F.lit(-hours), F.col("span_end")).alias("span_start"), "span_end",
                    "payments", "distinct_payments"))


def summary_error(payments: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per bank, over all time: exact and estimated distinct ids, and the error as a share of the exact number."""
    exact = (payments.where("event_time is not null").select("bank_code", "payment_id").distinct()
             .groupBy("bank_code").agg(F.count("payment_id").alias("exact")))
    united = summaries.groupBy(F.col("bank_code").alias("bank")).agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("estimate"))
    error = F.coalesce(F.try_divide(F.abs(F.col("estimate") - F.col("exact")), F.col("exact")), F.lit(0.0))
    return (exact.join(united, F.col("bank_code").eqNullSafe(F.col("bank")))
            .select("bank_code", "exact", "estimate", error.alias("error")))
