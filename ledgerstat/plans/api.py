"""The public queries over stored statistics and balance snapshots.

``stats`` is a table with the hourly or daily statistics columns (as built
by :func:`ledgerstat.operators.flows.flow_stats` or read back from storage),
``snapshots`` one with the balance snapshot columns. ``asset`` is already
resolved to an id: ``ALL`` means no filter and ``None`` the base coin (see
:func:`ledgerstat.operators.assets.resolve_asset`). USD sums skip NULLs
and are exact in cents, raw amounts appear only when one asset is chosen
(units differ between assets), and ``num_users`` sums count a caller once
per contract and asset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.money import sum_usd
from ledgerstat.functions.periods import asset_filter, in_range, normalize_limit
from ledgerstat.operators.assets import enrich, with_decimals_of
from ledgerstat.operators.ranking import rank_rows, rank_within
from ledgerstat.session import stored
from ledgerstat.settings import ALL

ACTIVITY_METRICS = ("usd_amount_in", "usd_amount_out", "triggers_count", "num_users")
COMBINED_METRICS = ACTIVITY_METRICS + ("usd_balance",)
MEASURES = ["usd_amount_in", "usd_amount_out", "triggers_count", "bounced_count", "num_users"]


def _null_long():
    return F.lit(None).cast("long")


def contract_activity(stats: DataFrame, metadata: DataFrame, address: str, start, end, asset=ALL) -> DataFrame:
    """One contract's statistics over a period range, with asset decimals and symbol."""
    rows = asset_filter(
        stats.where((F.col("address") == F.lit(address)) & in_range(F.col("period"), start, end)), asset
    )
    out = enrich(rows, metadata).select(
        "period", "address", "asset", "amount_in", "amount_out", *MEASURES, "decimals", "symbol"
    )
    return out.orderBy(F.col("period").asc(), F.col("asset").asc_nulls_first())


def contract_tvl(snapshots: DataFrame, metadata: DataFrame, address: str, start, end, asset=ALL) -> DataFrame:
    """One contract's hourly balances and USD value locked, with asset decimals and symbol."""
    rows = asset_filter(
        snapshots.where((F.col("address") == F.lit(address)) & in_range(F.col("period"), start, end)), asset
    )
    out = enrich(rows, metadata).select("period", "address", "asset", "balance", "usd_balance", "decimals", "symbol")
    return out.orderBy(F.col("period").asc(), F.col("asset").asc_nulls_first())


def total_tvl(snapshots: DataFrame, metadata: DataFrame, start, end, asset=ALL) -> DataFrame:
    """Value locked over all contracts per hour: USD, plus units and decimals for one asset."""
    rows = asset_filter(snapshots.where(in_range(F.col("period"), start, end)), asset)
    balance = F.sum("balance") if asset is not ALL else _null_long()
    out = rows.groupBy("period").agg(balance.alias("balance"), sum_usd(F.col("usd_balance")).alias("usd_balance"))
    return with_decimals_of(out, metadata, asset).select("period", "balance", "usd_balance", "decimals")


def total_activity(stats: DataFrame, metadata: DataFrame, start, end, asset=ALL) -> DataFrame:
    """Activity over all contracts per period; raw amounts and decimals only for one asset."""
    rows = asset_filter(stats.where(in_range(F.col("period"), start, end)), asset)
    one = asset is not ALL
    out = rows.groupBy("period").agg(
        (F.sum("amount_in") if one else _null_long()).alias("amount_in"),
        (F.sum("amount_out") if one else _null_long()).alias("amount_out"),
        sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"),
        sum_usd(F.col("usd_amount_out")).alias("usd_amount_out"),
        F.sum("triggers_count").alias("triggers_count"),
        F.sum("bounced_count").alias("bounced_count"),
        F.sum("num_users").alias("num_users"),
    )
    return with_decimals_of(out, metadata, asset).select(
        "period", "amount_in", "amount_out", *MEASURES, "decimals"
    )


def top_contracts_by_tvl(snapshots: DataFrame, metadata: DataFrame, hour: int, asset=ALL) -> DataFrame:
    """All contracts ranked by USD value locked at one hour; no limit."""
    rows = snapshots.where(F.col("period") == F.lit(int(hour)))
    if asset is not ALL:
        one = asset_filter(rows, asset)
        out = enrich(one, metadata).select("period", "address", "balance", "usd_balance", "decimals")
    else:
        out = rows.groupBy("period", "address").agg(
            _null_long().alias("balance"), sum_usd(F.col("usd_balance")).alias("usd_balance")
        ).withColumn("decimals", F.lit(None).cast("int"))
    ranked = rank_rows(out, [F.col("usd_balance").desc_nulls_last(), F.col("address").asc()])
    return ranked.select("period", "address", "balance", "usd_balance", "decimals", "rank")


def _activity_by_address(stats: DataFrame, start, end) -> DataFrame:
    return stats.where(in_range(F.col("period"), start, end)).groupBy("address").agg(
        sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"),
        sum_usd(F.col("usd_amount_out")).alias("usd_amount_out"),
        F.sum("triggers_count").alias("triggers_count"),
        F.sum("bounced_count").alias("bounced_count"),
        F.sum("num_users").alias("num_users"),
    )


def top_contracts_combined(
    stats: DataFrame, snapshots: DataFrame, metric: str, start, end, hour: int, limit=None
) -> DataFrame:
    """Activity over a range beside value locked at one hour, ranked by ``metric``.

    Only priced activity (USD in or out above 0) and positive balances take
    part. Among rows whose metric is 0 or NULL, a secondary metric orders:
    ``usd_amount_in`` when ranking by ``usd_balance``, else ``usd_balance``.
    """
    if metric not in COMBINED_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {COMBINED_METRICS}")
    n = normalize_limit(limit, falsy_means_all=True)
    active = stats.where((F.col("usd_amount_in") > 0) | (F.col("usd_amount_out") > 0))
    activity = _activity_by_address(active, start, end)
    tvl = (
        snapshots.where((F.col("period") == F.lit(int(hour))) & (F.col("usd_balance") > 0))
        .groupBy("address")
        .agg(sum_usd(F.col("usd_balance")).alias("usd_balance"))
    )
    both = activity.join(tvl, "address", "full_outer")
    filled = both.select(
        "address",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("usd_amount_in", "usd_amount_out")],
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("triggers_count", "bounced_count", "num_users")],
        F.coalesce(F.col("usd_balance"), F.lit(0.0)).alias("usd_balance"),
    )
    secondary = "usd_amount_in" if metric == "usd_balance" else "usd_balance"
    m = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
    order = [
        m.desc(),
        F.when(m == 0, F.col(secondary)).desc_nulls_last(),
        F.col("address").asc(),
    ]
    ranked = rank_rows(filled, order, n)
    return ranked.select("address", *MEASURES, "usd_balance", "rank")


def top_contracts(stats: DataFrame, metadata: DataFrame, metric: str, start, end, asset=ALL, limit=None) -> DataFrame:
    """Top contracts over a range by a metric, optionally for one asset."""
    if metric not in ACTIVITY_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {ACTIVITY_METRICS}")
    n = normalize_limit(limit)
    rows = asset_filter(stats.where(in_range(F.col("period"), start, end)), asset)
    one = asset is not ALL
    per = rows.groupBy("address").agg(
        (F.sum("amount_in") if one else _null_long()).alias("amount_in"),
        (F.sum("amount_out") if one else _null_long()).alias("amount_out"),
        sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"),
        sum_usd(F.col("usd_amount_out")).alias("usd_amount_out"),
        F.sum("triggers_count").alias("triggers_count"),
        F.sum("bounced_count").alias("bounced_count"),
        F.sum("num_users").alias("num_users"),
    )
    ranked = rank_rows(per, [F.col(metric).desc_nulls_last(), F.col("address").asc()], n)
    out = with_decimals_of(ranked, metadata, asset)
    return out.select("address", "amount_in", "amount_out", *MEASURES, "decimals", "rank")


def top_assets_by_tvl(snapshots: DataFrame, metadata: DataFrame, hour: int, limit=None) -> DataFrame:
    """Assets ranked by total USD value locked in all contracts at one hour."""
    n = normalize_limit(limit)
    per = snapshots.where(F.col("period") == F.lit(int(hour))).groupBy("period", "asset").agg(
        F.sum("balance").alias("total_balance"), sum_usd(F.col("usd_balance")).alias("total_usd_balance")
    )
    ranked = rank_rows(per, [F.col("total_usd_balance").desc_nulls_last(), F.col("asset").asc_nulls_first()], n)
    return enrich(ranked, metadata).select(
        "period", "asset", "total_balance", "total_usd_balance", "decimals", "symbol", "rank"
    )


def top_assets_by_volume(hourly_stats: DataFrame, metadata: DataFrame, hour: int, limit=None) -> DataFrame:
    """Assets ranked by USD paid into contracts during one hour (hourly statistics only)."""
    n = normalize_limit(limit)
    per = hourly_stats.where(F.col("period") == F.lit(int(hour))).groupBy("period", "asset").agg(
        F.sum("amount_in").alias("total_amount_in"), sum_usd(F.col("usd_amount_in")).alias("total_usd_amount_in")
    )
    ranked = rank_rows(per, [F.col("total_usd_amount_in").desc_nulls_last(), F.col("asset").asc_nulls_first()], n)
    return enrich(ranked, metadata).select(
        "period", "asset", "total_amount_in", "total_usd_amount_in", "decimals", "symbol", "rank"
    )


def _board_totals(stats: dict[str, DataFrame], snapshots: DataFrame, periods: dict[str, int]) -> DataFrame:
    """What all boards rank: one row per timeframe and contract, and one per timeframe and asset.

    Stats and snapshots are read once and meet in one aggregate. ``flows``, ``active`` and ``held`` count the stats,
    priced stats and balances behind a row; ``active_*`` are measures of priced stats only.
    """
    flows = [
        stats[t].where(F.col("period") == F.lit(int(p))).select(F.lit(t).alias("timeframe"), "address", "asset", *ACTIVITY_METRICS)
        for t, p in periods.items()
    ]
    held = snapshots.where(F.col("period") == F.lit(int(periods["hourly"]))).select(
        F.explode(F.array(*map(F.lit, periods))).alias("timeframe"), "address", "asset", "usd_balance", F.lit(True).alias("is_balance"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*flows, held])
    is_flow = F.col("is_balance").isNull()
    active = (F.col("usd_amount_in") > 0) | (F.col("usd_amount_out") > 0)
    return rows.groupingSets([["timeframe", "address"], ["timeframe", "asset"]], "timeframe", "address", "asset").agg(
        (F.grouping("address") == 1).alias("of_asset"),
        F.count_if(is_flow).alias("flows"), F.count_if(active).alias("active"), F.count_if(~is_flow).alias("held"),
        *[sum_usd(F.col(c)).alias(c) for c in ("usd_amount_in", "usd_amount_out", "usd_balance")],
        *[F.sum(c).alias(c) for c in ("triggers_count", "num_users")],
        *[F.sum(F.when(active, F.col(c))).alias(f"active_{c}") for c in ("triggers_count", "num_users")],
    )


def leaderboards(stats: dict[str, DataFrame], snapshots: DataFrame, periods: dict[str, int]) -> DataFrame:
    """All leaderboards with their default limits, one row per board, metric, timeframe and rank.

    ``stats`` and ``periods`` give the table and the one period for 'hourly'
    and 'daily'. ``address`` is NULL on boards of assets, ``asset`` on boards of contracts.
    Each board equals the query of its name; all are ranked together.
    """
    totals = stored(_board_totals(stats, snapshots, periods), "board-totals")
    hourly, no_second = F.col("timeframe") == "hourly", F.lit(None).cast("double")

    def entry(shown, board: str, metric: str, value, second=no_second):
        """A place on a board for the rows that it shows; among equal values, ``second`` orders."""
        return F.when(shown, F.struct(
            F.lit(board).alias("board"), F.lit(metric).alias("metric"), value.cast("double").alias("value"), second.alias("second")))

    def placed(rows: DataFrame, entries: list) -> DataFrame:
        each = rows.select("timeframe", "address", "asset", F.explode(F.array_compact(F.array(*entries))).alias("e"))
        return each.select("timeframe", "address", "asset", "e.*")

    measure = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("usd_amount_in", "usd_amount_out", "usd_balance")}
    measure |= {c: F.coalesce(F.col(f"active_{c}").cast("double"), F.lit(0.0)) for c in ("triggers_count", "num_users")}
    second = lambda m: F.when(measure[m] == 0, measure["usd_amount_in" if m == "usd_balance" else "usd_balance"])
    contracts, assets = totals.where("not of_asset"), totals.where("of_asset")
    endless = placed(contracts, [
        entry(hourly & (F.col("held") > 0), "top_contracts_by_tvl", "usd_balance", F.col("usd_balance")),
        *[entry((F.col("active") > 0) | (F.col("usd_balance") > 0), "top_contracts_combined", m, measure[m], second(m)) for m in COMBINED_METRICS],
    ])
    limited = placed(contracts, [entry(F.col("flows") > 0, "top_contracts", m, F.col(m)) for m in ACTIVITY_METRICS]).unionByName(placed(assets, [
        entry(hourly & (F.col("held") > 0), "top_assets_by_tvl", "total_usd_balance", F.col("usd_balance")),
        entry(hourly & (F.col("flows") > 0), "top_assets_by_volume", "total_usd_amount_in", F.col("usd_amount_in")),
    ]))
    order = [F.col("value").desc_nulls_last(), F.col("second").desc_nulls_last(), F.col("address").asc(), F.col("asset").asc_nulls_first()]
    groups = ["board", "metric", "timeframe"]
    ranked = rank_within(endless, groups, order).unionByName(rank_within(limited, groups, order, normalize_limit(None)))
    return ranked.select(*groups, F.col("rank").cast("int").alias("rank"), "address", "asset", "value")
