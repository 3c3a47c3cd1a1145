"""Exchange rates: validity intervals, unit rates and USD valuation.

A rate tick prices one whole coin or token of a pair from ``valid_from``
until the pair's next tick. The *unit rate* of an asset prices one smallest
unit: the base coin's is ``GBYTE_USD / 1e9``; another asset X uses ``X_USD``
divided by ``10^decimals`` when its catalogue decimals are above 0 (an asset
without metadata is priced as if it had 0 decimals). A zero rate, or no tick
in force, means unpriced (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.money import usd_value
from ledgerstat.functions.periods import period_end_seconds
from ledgerstat.operators.asof import attach_asof
from ledgerstat.operators.assets import newest_registrations
from ledgerstat.operators.sequence import with_next_time
from ledgerstat.session import stored
from ledgerstat.settings import BASE_UNITS_PER_COIN, BASE_USD_PAIR, USD_PAIR_SUFFIX

# Bucket used by the as-of lookups and interval building on rate ticks.
RATE_BUCKET_SECONDS = 86400


def distinct_ticks(rates: DataFrame) -> DataFrame:
    """Rate ticks with repeated rows once (copies share pair and valid_from)."""
    return rates.select("pair", "rate", "valid_from").dropDuplicates(["pair", "valid_from"])


def rate_intervals(rates: DataFrame) -> DataFrame:
    """One row per distinct tick with ``valid_to`` = the pair's next tick (NULL for the last)."""
    ticks = distinct_ticks(rates)
    out = with_next_time(ticks, ["pair"], "valid_from", "valid_to", RATE_BUCKET_SECONDS)
    return out.select("pair", "valid_from", "valid_to", "rate")


def _pair_asset(pair: Column) -> Column:
    """Asset id a USD pair prices; NULL for the base coin's pair."""
    return F.expr(f"substring(pair, 1, length(pair) - {len(USD_PAIR_SUFFIX)})")


def unit_rate_ticks(rates: DataFrame, metadata: DataFrame) -> DataFrame:
    """USD ticks per asset as unit rates: (asset, valid_from, unit_rate).

    ``asset`` is NULL for the base coin. ``unit_rate`` is NULL where the tick
    is 0 (unpriced while that tick is in force). Non-USD pairs are ignored.
    """
    ticks = distinct_ticks(rates).where(F.col("pair").endswith(USD_PAIR_SUFFIX))
    ticks = ticks.withColumn(
        "asset", F.when(F.col("pair") == BASE_USD_PAIR, F.lit(None).cast("string")).otherwise(_pair_asset(F.col("pair")))
    )
    dec = newest_registrations(metadata).select("asset", "decimals")
    joined = ticks.join(dec, "asset", "left")
    rate = F.when(F.col("rate") != 0, F.col("rate"))
    unit = (
        F.when(F.col("pair") == BASE_USD_PAIR, rate / F.lit(BASE_UNITS_PER_COIN))
        .when(F.col("decimals") > 0, rate / F.pow(F.lit(10.0), F.col("decimals")))
        .otherwise(rate)
    )
    return joined.select("asset", "valid_from", unit.alias("unit_rate"))


def unit_rates(rates: DataFrame, metadata: DataFrame, definitions: DataFrame, outputs: DataFrame, at=None) -> DataFrame:
    """Unit rate of each priced asset at instant ``at`` (default: the newest tick).

    Covers the base coin (asset NULL) and every asset id seen in the
    definitions or in outputs that has a USD pair. Unpriced assets have no row.
    """
    ticks = unit_rate_ticks(rates, metadata)
    if at is None:
        ticks_in_force = ticks.where(F.col("valid_from") <= distinct_ticks(rates).select(F.max("valid_from")).scalar())
    else:
        ticks_in_force = ticks.where(F.col("valid_from") <= F.lit(at))
    current = ticks_in_force.groupBy("asset").agg(F.max_by("unit_rate", "valid_from").alias("unit_rate"))
    known = (
        definitions.select("asset").unionByName(outputs.select("asset")).where(F.col("asset").isNotNull()).distinct()
    )
    base = current.where(F.col("asset").isNull())
    others = current.join(known, "asset", "left_semi")
    return base.unionByName(others).where(F.col("unit_rate").isNotNull()).select("asset", "unit_rate")


def price_columns(
    df: DataFrame,
    unit_ticks: DataFrame,
    at: Column,
    amounts: dict[str, str],
) -> DataFrame:
    """Add USD columns ``{usd_col: amount_col}`` valued at the unit rate in force at ``at``.

    ``df`` must have an ``asset`` column. The rate is looked up once per
    distinct (asset, at) and joined back.
    """
    staged = df.withColumn("_at", at)
    priced = attach_asof(staged, unit_ticks, ["asset"], "_at", "valid_from", ["unit_rate"], RATE_BUCKET_SECONDS)
    for usd_col, amount_col in amounts.items():
        priced = priced.withColumn(usd_col, usd_value(F.col(amount_col), F.col("unit_rate")))
    return priced.drop("_at", "unit_rate")


def price_at_period_end(df: DataFrame, unit_ticks: DataFrame, timeframe, amounts: dict[str, str]) -> DataFrame:
    """Value amounts at the unit rate in force when each row's period ends."""
    return price_columns(df, unit_ticks, period_end_seconds(F.col("period"), timeframe), amounts)


def rate_grid(unit_ticks: DataFrame, length: int, first: int, last: int) -> DataFrame:
    """(asset, mark, unit_rate): the rate in force at each multiple ``mark`` of ``length`` seconds from ``first`` to ``last``.

    It has one row for each priced asset and mark, and is stored, so that a
    join with it is a broadcast if its size allows, and no row that it prices
    is then shuffled.
    """
    spans = with_next_time(unit_ticks, ["asset"], "valid_from", "valid_to", RATE_BUCKET_SECONDS)
    mark_from = lambda time: F.ceil(time / F.lit(length)).cast("long")
    low = F.greatest(mark_from(F.col("valid_from")), F.lit(int(first)))
    high = F.least(F.coalesce(mark_from(F.col("valid_to")) - 1, F.lit(int(last))), F.lit(int(last)))
    spans = spans.where(F.col("unit_rate").isNotNull()).where(low <= high)
    return stored(spans.select("asset", F.explode(F.sequence(low, high)).alias("mark"), "unit_rate"), "rates")


def price_by_grid(df: DataFrame, grid: DataFrame, mark: Column, amounts: dict[str, str]) -> DataFrame:
    """Add USD columns as :func:`price_columns` does, from a :func:`rate_grid`."""
    rates = grid.select(F.col("asset").alias("_asset"), F.col("mark").alias("_mark"), F.col("unit_rate").alias("_rate"))
    priced = df.join(rates, df["asset"].eqNullSafe(rates["_asset"]) & (mark == rates["_mark"]), "left")
    for usd_col, amount_col in amounts.items():
        priced = priced.withColumn(usd_col, usd_value(F.col(amount_col), F.col("_rate")))
    return priced.drop("_asset", "_mark", "_rate")


def price_at_latest(df: DataFrame, rates: DataFrame, metadata: DataFrame, amounts: dict[str, str]) -> DataFrame:
    """Value amounts at the newest rate of each asset, whatever the row's period."""
    ticks = unit_rate_ticks(rates, metadata)
    latest = distinct_ticks(rates).select(F.max("valid_from")).scalar()
    return price_columns(df, ticks, F.lit(latest).cast("long"), amounts)


def value_in_usd_asof(legs: DataFrame, rates: DataFrame, metadata: DataFrame) -> DataFrame:
    """Value each leg at the unit rate in force at its own trigger time ``ts``."""
    ticks = unit_rate_ticks(rates, metadata)
    return price_columns(legs, ticks, F.col("ts"), {"usd_amount": "amount"})

