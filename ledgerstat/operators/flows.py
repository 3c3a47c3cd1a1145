"""Per-period inflow, outflow and usage of each contract and asset.

Counting rules:

* ``triggers_count`` and ``bounced_count`` count payment legs, not calls.
* When a key has inbound legs, its counts and ``num_users`` come from them
  and the outbound counts are dropped; an outbound-only key uses its own.
* ``num_users`` counts distinct callers (``trigger_address``) per period,
  contract and asset, so sums over keys count a caller once per key.
* Only *closed* periods are reported: every period below the newest period
  that has any leg, over all contracts and assets; the wall clock plays no part.

Plan shape: legs are first reduced to one row per (period, contract, asset,
direction, caller) -- a map-side-combined aggregate whose keys spread even
for a hot contract -- and then to one row per (period, contract, asset) with
conditional aggregates. Both directions are merged in that single second
aggregate, so no full outer join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.periods import period_of, period_start
from ledgerstat.operators.rates import price_at_period_end, price_by_grid, rate_grid
from ledgerstat.settings import period_seconds

FLOW_COLUMNS = [
    "period", "address", "asset", "amount", "triggers_count", "bounced_count", "num_users", "last_response_id",
]
MERGED_COLUMNS = [
    "period", "address", "asset", "amount_in", "amount_out", "triggers_count", "bounced_count", "num_users",
    "last_response_id",
]
STATS_COLUMNS = [
    "period", "period_start_date", "address", "asset", "amount_in", "amount_out", "usd_amount_in",
    "usd_amount_out", "triggers_count", "bounced_count", "num_users",
]


def _with_period(legs: DataFrame, timeframe) -> DataFrame:
    return legs.withColumn("period", period_of(F.col("ts"), timeframe)).withColumnRenamed("contract", "address")


def directed_flow(legs: DataFrame, timeframe, direction: str) -> DataFrame:
    """Flow of one direction ('in' or 'out') per period, contract and asset, all periods."""
    one = _with_period(legs.where(F.col("direction") == direction), timeframe)
    return one.groupBy("period", "address", "asset").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("triggers_count"),
        F.sum(F.when(F.col("bounced") == 1, 1).otherwise(0)).cast("long").alias("bounced_count"),
        F.count_distinct("trigger_address").alias("num_users"),
        F.max("response_id").alias("last_response_id"),
    ).select(*FLOW_COLUMNS)


def inflow(legs: DataFrame, timeframe) -> DataFrame:
    return directed_flow(legs, timeframe, "in")


def outflow(legs: DataFrame, timeframe) -> DataFrame:
    return directed_flow(legs, timeframe, "out")


def merge_flows(legs: DataFrame, timeframe) -> DataFrame:
    """Inflow and outflow merged per key, inbound counts winning when both exist. All periods."""
    per_caller = _with_period(legs, timeframe).groupBy(
        "period", "address", "asset", "direction", "trigger_address"
    ).agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.when(F.col("bounced") == 1, 1).otherwise(0)).cast("long").alias("bounced_legs"),
        F.max("response_id").alias("last_id"),
    )
    is_in = F.col("direction") == "in"
    is_out = F.col("direction") == "out"
    merged = per_caller.groupBy("period", "address", "asset").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0).cast("long")).alias("amount_in"),
        F.coalesce(F.sum(F.when(is_out, F.col("amount"))), F.lit(0).cast("long")).alias("amount_out"),
        F.sum(F.when(is_in, F.col("legs"))).alias("legs_in"),
        F.sum(F.when(is_out, F.col("legs"))).alias("legs_out"),
        F.sum(F.when(is_in, F.col("bounced_legs"))).alias("bounced_in"),
        F.sum(F.when(is_out, F.col("bounced_legs"))).alias("bounced_out"),
        F.count(F.when(is_in, F.lit(1))).alias("users_in"),
        F.count(F.when(is_out, F.lit(1))).alias("users_out"),
        F.max("last_id").alias("last_response_id"),
    )
    has_in = F.col("legs_in").isNotNull()
    return merged.select(
        "period", "address", "asset", "amount_in", "amount_out",
        F.when(has_in, F.col("legs_in")).otherwise(F.col("legs_out")).cast("long").alias("triggers_count"),
        F.when(has_in, F.col("bounced_in")).otherwise(F.col("bounced_out")).cast("long").alias("bounced_count"),
        F.when(has_in, F.col("users_in")).otherwise(F.col("users_out")).cast("long").alias("num_users"),
        "last_response_id",
    )


def newest_period(df: DataFrame):
    """The greatest period of ``df`` as a scalar subquery column."""
    return df.select(F.max("period")).scalar()


def closed_only(flows: DataFrame) -> DataFrame:
    """Keep periods below the newest period present in ``flows`` (a one-row scalar subquery)."""
    return flows.where(F.col("period") < newest_period(flows))


def closed_periods(legs: DataFrame, timeframe) -> DataFrame:
    """Each period with legs, its leg count, and whether it is closed."""
    per = _with_period(legs, timeframe).groupBy("period").agg(F.count(F.lit(1)).alias("legs"))
    return per.select("period", "legs", (F.col("period") < newest_period(per)).alias("closed"))


def period_marks(legs: DataFrame, timeframe) -> DataFrame:
    """(period, last_response_id): the newest response of each period with legs, one small row a period."""
    return _with_period(legs, timeframe).groupBy("period").agg(F.max("response_id").alias("last_response_id"))


def valued_stats(merged: DataFrame, unit_ticks: DataFrame, timeframe, span: tuple[int, int] | None = None) -> DataFrame:
    """Merged flows as stats, valued in USD at each period's end.

    If all periods lie within ``span``, its rates are laid out first, and the
    flows needn't be shuffled to find theirs.
    """
    amounts = {"usd_amount_in": "amount_in", "usd_amount_out": "amount_out"}
    if span is None:
        priced = price_at_period_end(merged, unit_ticks, timeframe, amounts)
    else:
        grid = rate_grid(unit_ticks, period_seconds(timeframe), span[0] + 1, span[1] + 1)
        priced = price_by_grid(merged, grid, F.col("period") + 1, amounts)
    return priced.withColumn("period_start_date", period_start(F.col("period"), timeframe)).select(*STATS_COLUMNS)


def flow_stats(legs: DataFrame, unit_ticks: DataFrame, timeframe) -> DataFrame:
    """Closed-period stats per (period, contract, asset), valued in USD at each period's end."""
    return valued_stats(closed_only(merge_flows(legs, timeframe)), unit_ticks, timeframe)


def high_water_mark(legs: DataFrame, timeframe) -> DataFrame:
    """The cursor a full rollup leaves: greatest last response id in closed periods, 0 if none."""
    closed = closed_only(period_marks(legs, timeframe))
    return closed.agg(F.coalesce(F.max("last_response_id"), F.lit(0).cast("long")).alias("cursor"))
