"""Jobs over the stored metrics table.

The store has no key, and replayed runs append the same windows again, so
these operators either read it row by row (rates and alerts, as a dashboard
does), audit the repeats, or rewrite it without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.rates import DEFAULT_THRESHOLD
from paystream.operators.windows import failure_alerts, failure_rates
from paystream.schemas import METRICS_COLUMNS

WINDOW_KEY = ["bank_code", "window_start", "window_end"]
VALUES = ["total_amount", "success_count", "failed_count"]


def stored_failure_rates(stored: DataFrame) -> DataFrame:
    """One debug row per stored row, repeats included, whatever the window length."""
    return failure_rates(stored)


def stored_failure_alerts(stored: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """One alert per stored row whose failure rate is above ``threshold``."""
    return failure_alerts(stored, threshold)


def row_count(frame: DataFrame) -> DataFrame:
    """A one-row load check: the number of rows, NULL-filled ones included."""
    return frame.agg(F.count(F.lit(1)).alias("row_count"))


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """Windows stored more than once, with how many copies and distinct value sets.

    Two aggregates: the first collapses identical copies per (window, values)
    with a map-side partial count, the second counts them per window. NULL
    equals NULL in both groupings.
    """
    per_values = stored.groupBy(*WINDOW_KEY, *VALUES).agg(F.count(F.lit(1)).alias("n"))
    return (per_values.groupBy(*WINDOW_KEY)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") >= 2))


def resolved_metrics(stored: DataFrame) -> DataFrame:
    """One row per stored window key: the most complete copy.

    Replays of a window can store copies that saw more payments; the copy
    with the most decided payments wins, then the larger success count, then
    the larger total (a NULL total loses). Copies tied on all of these hold
    the same values. ``max_by`` aggregates partially, so a key with many
    copies is reduced before the shuffle.
    """
    decided = F.col("success_count") + F.col("failed_count")
    rank = F.struct(decided.alias("decided"), F.col("success_count"), F.col("total_amount"))
    best = F.max_by(F.struct(*[F.col(c) for c in VALUES]), rank)
    return (stored.groupBy(*WINDOW_KEY).agg(best.alias("__best"))
            .select(*WINDOW_KEY, *[F.col(f"__best.{c}").alias(c) for c in VALUES]))


def lost_payments(stored: DataFrame, complete: DataFrame) -> DataFrame:
    """Windows whose stored metrics lack payments that the complete metrics have.

    A stream drops payments that arrive after their window closed, and has no
    row yet for windows still open. Per bank and window this returns whether
    the window is stored at all, and the successes, failures and amount that
    are missing from it (negative where the store holds more). Windows that
    agree to the cent are left out. Replayed copies count once.

    Both sides are one row per window, so they are added up with opposite
    signs in one aggregate, where NULL banks match each other.
    """
    def side(metrics: DataFrame, sign: int) -> DataFrame:
        return metrics.select(*WINDOW_KEY, *[(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in VALUES],
                              F.lit(sign < 0).alias("stored"))

    lost = (side(complete, 1).unionByName(side(resolved_metrics(stored), -1)).groupBy(*WINDOW_KEY)
            .agg(F.max("stored").alias("stored"), F.sum("success_count").alias("lost_success"),
                 F.sum("failed_count").alias("lost_failed"), F.round(F.sum("total_amount"), 2).alias("lost_amount")))
    return lost.where("not stored or lost_success != 0 or lost_failed != 0 or lost_amount != 0")


def distinct_metrics(stored: DataFrame) -> DataFrame:
    """Each distinct stored row once; rows differing in any value all stay."""
    return stored.select(*METRICS_COLUMNS).distinct()


def merge_metrics(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store after upserting ``fresh`` window metrics.

    Stored rows whose (bank, window) key is among the fresh keys are all
    replaced by the fresh row; every other stored row stays with all its
    copies. NULL bank codes match each other. Running it again with the same
    fresh rows gives the same table.

    A null-safe left anti join on the window key plus a union. When the key
    set is small Spark broadcasts it; otherwise both sides shuffle once on
    the key, and AQE splits a key that replays have made hot. ``fresh`` is
    read twice (keys and rows), so callers pass it materialized.
    """
    fresh_rows = fresh.select(*METRICS_COLUMNS)
    keys = fresh_rows.select(*[F.col(k).alias(f"__{k}") for k in WINDOW_KEY]).distinct()
    condition = None
    for k in WINDOW_KEY:
        term = stored[k].eqNullSafe(keys[f"__{k}"])
        condition = term if condition is None else condition & term
    kept = stored.select(*METRICS_COLUMNS).join(keys, condition, "left_anti")
    return kept.unionByName(fresh_rows)
