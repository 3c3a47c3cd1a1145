"""Approximate aggregates with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the distinct-count sketch's size: off by about 0.6%, and exact but for chance up to some thousand items.
DISTINCT_LOG_K = 15
# Quantile sketch accuracy: rank error at most legs / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_callers(calls: DataFrame) -> DataFrame:
    """Estimated distinct callers per (day, contract), with exact call counts.

    A sketch grows with the callers it has seen, so the many contracts with few callers take next to no memory.
    """
    day = F.floor(F.col("ts") / F.lit(86400)).cast("long")
    return calls.groupBy(day.alias("day"), "contract").agg(
        F.count(F.lit(1)).alias("exact_calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trigger_address", DISTINCT_LOG_K)).alias("approx_callers"),
    )


def approx_amount_quantiles(inbound: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of inbound payment size per contract and asset."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = inbound.groupBy("contract", "asset").agg(F.count(F.lit(1)).alias("legs"), q.alias("q"))
    return per.select(
        "contract", "asset", "legs",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Items holding at least ``share`` of the rows, from one mergeable sketch.

    The sketch tracks ``tracked`` items whatever the number of rows; counts
    are off by less than 4 / ``tracked`` of the rows, and items within that
    distance below ``share`` may appear.
    """
    margin = 4 / tracked
    top = F.expr(f"approx_top_k({column}, {int(1 / (share - 2 * margin)) + 1}, {tracked})")
    found = df.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= (share - margin) * F.col("n")).select(F.col("t.item").alias(column), F.col("t.count").alias("est_calls"))


def approx_top_contracts(calls: DataFrame) -> DataFrame:
    """Contracts receiving at least 1% of all calls, with estimated call counts."""
    return heavy_hitters(calls, "contract").select("contract", F.col("est_calls").cast("long").alias("est_calls"))
