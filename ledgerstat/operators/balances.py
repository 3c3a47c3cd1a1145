"""Contract balances: latest values, self-issued tokens and hourly snapshots.

A balance at instant t is the value of the latest update at or before t. A
snapshot of hour H holds every balance at H's start (an opening balance),
without tokens the contract defined itself with no supply cap, valued in USD
at the unit rate in force at H's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.money import CENTS
from ledgerstat.operators.rates import price_by_grid, price_columns, rate_grid
from ledgerstat.operators.sequence import with_next_time
from ledgerstat.settings import BASE_BALANCE_ASSET, DAY_SECONDS, HOUR_SECONDS

SNAPSHOT_COLUMNS = ["period", "date", "address", "asset", "balance", "usd_balance"]
# Hours per bucket when carrying balances forward (30 days).
CARRY_BUCKET_HOURS = 720
# Hours whose snapshots are laid out by the same task.
WRITE_HOURS = 4


def base_as_null(asset):
    """The balance feed spells the base coin 'base'; everywhere else it is NULL."""
    return F.when(asset == BASE_BALANCE_ASSET, F.lit(None).cast("string")).otherwise(asset)


def latest_balances(updates: DataFrame, at_seconds=None) -> DataFrame:
    """(address, asset, balance) of the latest update, optionally at or before an instant."""
    u = updates
    if at_seconds is not None:
        u = u.where(F.unix_micros(F.col("updated_at")) <= F.lit(int(at_seconds) * 1_000_000))
    latest = u.groupBy("address", "asset").agg(F.max_by("balance", "updated_at").alias("balance"))
    return latest.select("address", base_as_null(F.col("asset")).alias("asset"), "balance")


def compacted(updates: DataFrame, at_seconds: int) -> DataFrame:
    """The updates that balances from ``at_seconds`` on depend on: the latest one of each balance by then, and all later ones."""
    later = F.unix_micros(F.col("updated_at")) > F.lit(int(at_seconds) * 1_000_000)
    latest = updates.where(~later).groupBy("address", "asset").agg(
        F.max_by("balance", "updated_at").alias("balance"), F.max("updated_at").alias("updated_at"))
    return latest.unionByName(updates.where(later))


def uncapped_definitions(definitions: DataFrame) -> DataFrame:
    cap = F.col("cap")
    return definitions.where(cap.isNull() | (cap == 0)).select("asset", F.col("definer_address").alias("address"))


def exclude_self_issued(balances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Drop balances of assets with no cap (NULL or 0) that the holder itself defined."""
    return balances.join(uncapped_definitions(definitions), ["asset", "address"], "left_anti")


def balance_snapshot(updates: DataFrame, definitions: DataFrame, unit_ticks: DataFrame, hour: int) -> DataFrame:
    """Snapshot of every contract balance at the start of ``hour``, valued in USD."""
    start = int(hour) * HOUR_SECONDS
    kept = exclude_self_issued(latest_balances(updates, start), definitions)
    snap = kept.withColumn("period", F.lit(int(hour)).cast("long")).withColumn(
        "date", F.timestamp_seconds(F.lit(start))
    )
    priced = price_columns(snap, unit_ticks, F.lit(start).cast("long"), {"usd_balance": "balance"})
    return priced.select(*SNAPSHOT_COLUMNS)


def hourly_balances(updates: DataFrame, first_hour: int, last_hour: int, length: int = HOUR_SECONDS, by_hours: bool = False) -> DataFrame:
    """Balance of every (address, asset) at the start of each hour in [first, last], carried forward.

    Updates are reduced to the last one per (address, asset, first hour it is
    visible in), so a hot contract costs at most one row per hour; each
    value then covers the hours until the pair's next visible value. Another
    ``length`` in seconds makes periods of that length of the hours.

    Rows are dealt to tasks before they are repeated for each hour: those of a
    contract together, so that sums per contract need no further shuffle, or
    ``by_hours``, those of a few hours together, for writing hour by hour.
    """
    visible = F.ceil(F.unix_micros(F.col("updated_at")) / F.lit(length * 1_000_000)).cast("long")
    per_hour = (
        updates.where(F.col("updated_at") <= F.timestamp_seconds(F.lit(int(last_hour) * length)))
        .groupBy("address", "asset", visible.alias("from_hour"))
        .agg(F.max_by("balance", "updated_at").alias("balance"))
    )
    spans = with_next_time(per_hour, ["address", "asset"], "from_hour", "until_hour", CARRY_BUCKET_HOURS)
    lo = F.greatest(F.col("from_hour"), F.lit(int(first_hour)))
    hi = F.least(F.coalesce(F.col("until_hour") - 1, F.lit(int(last_hour))), F.lit(int(last_hour)))
    spans = spans.where(lo <= hi).select("address", base_as_null(F.col("asset")).alias("asset"), "balance", lo.alias("lo"), hi.alias("hi"))
    if by_hours:
        block = F.explode(F.sequence(F.floor(F.col("lo") / WRITE_HOURS), F.floor(F.col("hi") / WRITE_HOURS)))
        start = F.col("block") * WRITE_HOURS
        spans = spans.withColumn("block", block).withColumns({
            "lo": F.greatest("lo", start), "hi": F.least("hi", start + (WRITE_HOURS - 1))}).hint("rebalance", "block")
    else:
        spans = spans.repartition("address")
    return spans.select("address", "asset", "balance", F.explode(F.sequence("lo", "hi")).alias("period"))


def snapshot_history(
    updates: DataFrame, definitions: DataFrame, unit_ticks: DataFrame, first_hour: int, last_hour: int, by_hours: bool = False
) -> DataFrame:
    """The hourly snapshots of every hour in [first, last], as one DataFrame; ``by_hours`` as in :func:`hourly_balances`."""
    kept = exclude_self_issued(hourly_balances(updates, first_hour, last_hour, by_hours=by_hours), definitions)
    snap = kept.withColumn("date", F.timestamp_seconds(F.col("period") * F.lit(HOUR_SECONDS)))
    grid = rate_grid(unit_ticks, HOUR_SECONDS, first_hour, last_hour)
    priced = price_by_grid(snap, grid, F.col("period"), {"usd_balance": "balance"})
    return priced.select(*SNAPSHOT_COLUMNS)


def tvl_change_causes(updates: DataFrame, definitions: DataFrame, unit_ticks: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Each day's change in USD value per contract and asset, split into what payments and what prices caused.

    Prices moved what was held when the day opened; the rest of the change
    came from deposits and withdrawals, at the day's closing price. A value is
    NULL if its price is missing, and so is a difference of such values.
    """
    first_day, last_day = int(first_day), int(last_day)
    held = exclude_self_issued(hourly_balances(updates, first_day, last_day + 1, DAY_SECONDS), definitions)
    # What a day closes with, the next one opens with.
    sides = held.select("address", "asset", F.inline(F.array(
        F.struct((F.col("period") - 1).alias("day"), F.col("balance").alias("closing"), F.lit(None).cast("long").alias("opening")),
        F.struct(F.col("period").alias("day"), F.lit(None).cast("long").alias("closing"), F.col("balance").alias("opening")))))
    days = sides.where(F.col("day").between(first_day, last_day)).groupBy("day", "address", "asset").agg(
        F.max("closing").alias("closing_balance"), F.coalesce(F.max("opening"), F.lit(0).cast("long")).alias("opening_balance")
    ).where("closing_balance is not null")
    grid = rate_grid(unit_ticks, DAY_SECONDS, first_day, last_day + 1)
    priced = price_by_grid(days, grid, F.col("day"), {"usd_opening": "opening_balance"})
    priced = price_by_grid(priced, grid, F.col("day") + 1, {"usd_closing": "closing_balance", "usd_between": "opening_balance"})
    less = lambda a, b: (F.col(a).cast(CENTS) - F.col(b).cast(CENTS)).cast("double")
    return priced.select(
        "day", "address", "asset", "opening_balance", "closing_balance", "usd_opening", "usd_closing",
        less("usd_closing", "usd_between").alias("usd_from_balances"), less("usd_between", "usd_opening").alias("usd_from_prices"))
