"""Analytical reports over calls, legs, statistics and snapshots.

Calls are *clean calls* (distinct responses whose trigger unit exists, with
the trigger time ``ts``); legs come from
:func:`ledgerstat.operators.legs.ledger_legs`; statistics and snapshots have
the stored-table columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.money import sum_usd
from ledgerstat.functions.periods import in_range
from ledgerstat.operators.legs import distinct_outputs, distinct_responses
from ledgerstat.operators.ranking import rank_rows, rank_within, running_max_before
from ledgerstat.session import stored
from ledgerstat.settings import DAY_SECONDS, HOUR_SECONDS

# Stand-in key for the base coin where a NULL asset must count as a value.
_BASE_KEY = ""
# Contracts in a group of those whose pairs are counted together, and the fewest groups, to keep all tasks busy.
CO_USAGE_GROUP = 1000
CO_USAGE_LEAST_GROUPS = 8


def _time_range(calls: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        calls = calls.where(F.col("ts") >= F.lit(int(start)))
    if end is not None:
        calls = calls.where(F.col("ts") <= F.lit(int(end)))
    return calls


def _day(ts_col="ts"):
    return F.floor(F.col(ts_col) / F.lit(DAY_SECONDS)).cast("long")


def late_responses(calls: DataFrame) -> DataFrame:
    """Calls whose hour is below the greatest hour seen among calls with smaller ids."""
    hours = calls.select("response_id", "contract", F.floor(F.col("ts") / F.lit(HOUR_SECONDS)).cast("long").alias("hour"))
    seen = running_max_before(hours, "response_id", "hour", "seen_hour")
    return seen.where(F.col("hour") < F.col("seen_hour")).select(
        "response_id", "contract", "hour", "seen_hour", (F.col("seen_hour") - F.col("hour")).alias("hours_late")
    )


def bounce_rates(calls: DataFrame, start=None, end=None) -> DataFrame:
    """Share of calls that failed, per contract (calls, not legs)."""
    per = _time_range(calls, start, end).groupBy("contract").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("bounced") == 1, F.lit(1))).alias("bounced"),
    )
    return per.withColumn("bounce_rate", F.col("bounced") / F.col("calls"))


def new_contracts_by_day(calls: DataFrame) -> DataFrame:
    """Contracts called for the first time, per day."""
    first = calls.groupBy("contract").agg(F.min("ts").alias("first_ts"))
    return first.groupBy(_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_contracts"))


def daily_active_callers(calls: DataFrame) -> DataFrame:
    """Distinct callers and calls per day over all contracts."""
    return calls.groupBy(_day().alias("day")).agg(
        F.count_distinct("trigger_address").alias("callers"), F.count(F.lit(1)).alias("calls")
    )


def top_callers(calls: DataFrame, start=None, end=None, k: int = 50) -> DataFrame:
    """Addresses making the most calls in a time range, with the distinct contracts they called."""
    per = _time_range(calls, start, end).groupBy("trigger_address").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("contract").alias("contracts")
    )
    return rank_rows(per, [F.col("calls").desc(), F.col("trigger_address").asc()], int(k))


def contract_co_usage(calls: DataFrame, start=None, end=None, min_shared: int = 2) -> DataFrame:
    """Pairs of contracts sharing at least ``min_shared`` distinct callers.

    Contracts are numbered in order and dealt into groups. Each task counts
    the pairs between two groups, so it holds no more pairs than two groups
    can form, however busy a caller is, and no pair is shuffled: only the
    callers' contracts in both groups are.
    """
    used = stored(_time_range(calls, start, end).select("trigger_address", "contract").distinct(), "used")
    names = used.select("contract").distinct().orderBy("contract").select("contract", F.monotonically_increasing_id().alias("id"))
    names = stored(names, "contracts")
    groups = max(CO_USAGE_LEAST_GROUPS, -(-names.count() // CO_USAGE_GROUP))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    sets = used.join(names, "contract").groupBy("trigger_address", group.alias("group")).agg(F.collect_list("id").alias("ids"))

    low, high = (sets.select("trigger_address", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "ids")]) for side in "ab")
    met = low.join(high, "trigger_address").where("group_a < group_b or (group_a = group_b and size(ids_a) > 1)")
    task = (F.col("group_b") * (F.col("group_b") + 1) / 2 + F.col("group_a")).cast("int")
    met = met.select(task.alias("task"), (F.col("group_a") == F.col("group_b")).alias("same"), "ids_a", "ids_b")
    met = met.repartitionById(groups * (groups + 1) // 2, F.col("task"))
    pairs = met.select("task", "same", "ids_b", F.explode("ids_a").alias("a")).select("task", "same", "a", F.explode("ids_b").alias("b"))
    pairs = pairs.where("a < b or not same").select("task", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    counted = pairs.groupBy("task", "a", "b").agg(F.count(F.lit(1)).alias("shared_callers")).where(F.col("shared_callers") >= int(min_shared))
    name = lambda side: names.select(F.col("id").alias(side), F.col("contract").alias(f"contract_{side}"))
    return counted.join(name("a"), "a").join(name("b"), "b").select("contract_a", "contract_b", "shared_callers")


def asset_volume_series(stats: DataFrame) -> DataFrame:
    """Per period and asset: raw and USD volume into and out of all contracts."""
    return stats.groupBy("period", "asset").agg(
        F.sum("amount_in").alias("total_amount_in"),
        F.sum("amount_out").alias("total_amount_out"),
        sum_usd(F.col("usd_amount_in")).alias("total_usd_amount_in"),
        F.count_distinct("address").alias("contracts"),
    )


def flow_outliers(hourly_stats: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours in which a contract's USD inflow exceeds its mean by more than ``sigmas`` std devs."""
    per = (
        hourly_stats.groupBy("period", "address")
        .agg(sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"))
        .where(F.col("usd_amount_in").isNotNull())
    )
    # In whole cents, equal hours have exactly their own mean and no deviation.
    cents = F.round(F.col("usd_amount_in") * 100)
    moments = per.groupBy("address").agg((F.avg(cents) / 100).alias("mean"), (F.stddev_pop(cents) / 100).alias("stddev"))
    above = (F.col("stddev") > 0) & (F.col("usd_amount_in") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
    return per.join(moments, "address").where(above).select(
        "period", "address", "usd_amount_in", "mean", "stddev"
    )


def contract_net_flow(stats: DataFrame, start, end) -> DataFrame:
    """Net raw and USD flow per contract and asset over a period range."""
    per = stats.where(in_range(F.col("period"), start, end)).groupBy("address", "asset").agg(
        F.sum("amount_in").alias("amount_in"),
        F.sum("amount_out").alias("amount_out"),
        sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"),
        sum_usd(F.col("usd_amount_out")).alias("usd_amount_out"),
    )
    usd_net = (F.col("usd_amount_in").cast("decimal(38,2)") - F.col("usd_amount_out").cast("decimal(38,2)")).cast("double")
    return per.select(
        "address", "asset", "amount_in", "amount_out", (F.col("amount_in") - F.col("amount_out")).alias("net_amount"),
        "usd_amount_in", "usd_amount_out", usd_net.alias("usd_net"),
    )


def tvl_history(snapshots: DataFrame) -> DataFrame:
    """USD value locked per contract and hour, summed over its assets."""
    return snapshots.groupBy("period", "address").agg(
        sum_usd(F.col("usd_balance")).alias("usd_balance"), F.count(F.lit(1)).alias("assets")
    )


def tvl_change_leaders(snapshots: DataFrame, h1: int, h2: int, k: int = 50) -> DataFrame:
    """Contracts whose USD value locked changed most between two hours."""
    two = snapshots.where(F.col("period").isin(int(h1), int(h2)))
    cents = F.col("usd_balance").cast("decimal(38,2)")
    per = two.groupBy("address").agg(
        F.coalesce(F.sum(F.when(F.col("period") == int(h1), cents)), F.lit(0).cast("decimal(38,2)")).alias("b"),
        F.coalesce(F.sum(F.when(F.col("period") == int(h2), cents)), F.lit(0).cast("decimal(38,2)")).alias("a"),
    )
    out = per.select(
        "address",
        F.col("b").cast("double").alias("usd_before"),
        F.col("a").cast("double").alias("usd_after"),
        (F.col("a") - F.col("b")).cast("double").alias("change"),
    )
    return rank_rows(out, [F.col("change").desc(), F.col("address").asc()], int(k))


def daily_contract_ranks(daily_stats: DataFrame) -> DataFrame:
    """Each day's ranking of contracts by USD paid in."""
    per = daily_stats.groupBy("period", "address").agg(sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"))
    ranked = rank_within(per, ["period"], [F.col("usd_amount_in").desc_nulls_last(), F.col("address").asc()])
    return ranked.select("period", "address", "usd_amount_in", "rank")


def top_contracts_per_asset(stats: DataFrame, start, end, k: int = 10) -> DataFrame:
    """For each asset, the contracts receiving most of it (raw units) over a range."""
    per = (
        stats.where(in_range(F.col("period"), start, end))
        .groupBy("asset", "address")
        .agg(F.sum("amount_in").alias("amount_in"), sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"))
        .where(F.col("amount_in") != 0)
    )
    ranked = rank_within(per, ["asset"], [F.col("amount_in").desc(), F.col("address").asc()], int(k))
    return ranked.select("asset", "address", "amount_in", "usd_amount_in", "rank")


def asset_tvl_share(snapshots: DataFrame, hour: int) -> DataFrame:
    """Each contract's share of an asset's locked holdings at one hour."""
    rows = snapshots.where(F.col("period") == F.lit(int(hour))).select("asset", "address", "balance")
    totals = rows.groupBy("asset").agg(F.sum(F.col("balance").cast("decimal(38,0)")).alias("_total"))
    joined = rows.join(totals, rows["asset"].eqNullSafe(totals["asset"])).select(rows["*"], totals["_total"])
    share = F.when(F.col("_total") != 0, F.col("balance") / F.col("_total").cast("double"))
    return joined.select("asset", "address", "balance", share.alias("share"))


def contract_profiles(calls: DataFrame, legs: DataFrame) -> DataFrame:
    """One summary row per called contract over the whole feed."""
    per = calls.groupBy("contract").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("bounced") == 1, F.lit(1))).alias("bounced"),
        F.count_distinct("trigger_address").alias("callers"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    assets_in = (
        legs.where(F.col("direction") == "in")
        .groupBy("contract")
        .agg(F.count_distinct(F.coalesce(F.col("asset"), F.lit(_BASE_KEY))).alias("assets_in"))
    )
    return per.join(assets_in, "contract", "left").select(
        "contract", "calls", "bounced", "callers", "first_seen", "last_seen",
        F.coalesce(F.col("assets_in"), F.lit(0).cast("long")).alias("assets_in"),
    )


def contract_payment_edges(responses: DataFrame, outputs: DataFrame) -> DataFrame:
    """Value flowing from one contract's response into calls of another contract."""
    calls = distinct_responses(responses)
    payers = calls.where(F.col("response_unit").isNotNull()).select(
        F.col("contract").alias("payer"), F.col("response_unit").alias("unit")
    )
    payees = calls.select(F.col("trigger_unit").alias("unit"), F.col("contract").alias("address")).distinct()
    outs = distinct_outputs(outputs)
    paid = payers.join(outs, "unit").join(payees, ["unit", "address"], "left_semi")
    edges = paid.where(F.col("payer") != F.col("address")).withColumnRenamed("address", "payee")
    return edges.groupBy("payer", "payee", "asset").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )


def response_latency(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Seconds between trigger unit and response unit, per contract."""
    calls = distinct_responses(responses)
    trig = units.select(F.col("unit").alias("trigger_unit"), F.col("timestamp").alias("t0"))
    resp = units.select(F.col("unit").alias("response_unit"), F.col("timestamp").alias("t1"))
    dated = calls.join(trig, "trigger_unit").join(resp, "response_unit")
    delay = F.col("t1") - F.col("t0")
    return dated.groupBy("contract").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
        F.count(F.when(delay >= HOUR_SECONDS, F.lit(1))).alias("late_responses"),
    )


def price_coverage(hourly_stats: DataFrame) -> DataFrame:
    """Per asset: stats rows, rows with no USD value at all, and raw inflow."""
    return hourly_stats.groupBy("asset").agg(
        F.count(F.lit(1)).alias("stats_rows"),
        F.count(F.when(F.col("usd_amount_in").isNull() & F.col("usd_amount_out").isNull(), F.lit(1))).alias(
            "unpriced_rows"
        ),
        F.sum("amount_in").alias("amount_in"),
    )


def stats_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hourly raw amounts summed per day beside each daily row; ``matches`` when equal."""
    per_day = hourly.groupBy(
        F.floor(F.col("period") / F.lit(24)).cast("long").alias("day"), "address", "asset"
    ).agg(F.sum("amount_in").alias("h_in"), F.sum("amount_out").alias("h_out"))
    d = daily.select(F.col("period").alias("day"), "address", "asset", "amount_in", "amount_out")
    cond = (d["day"] == per_day["day"]) & (d["address"] == per_day["address"]) & d["asset"].eqNullSafe(per_day["asset"])
    joined = d.join(per_day, cond, "left").select(
        d["day"], d["address"], d["asset"],
        F.coalesce(per_day["h_in"], F.lit(0).cast("long")).alias("hourly_amount_in"),
        d["amount_in"].alias("daily_amount_in"),
        F.coalesce(per_day["h_out"], F.lit(0).cast("long")).alias("hourly_amount_out"),
        d["amount_out"].alias("daily_amount_out"),
    )
    return joined.withColumn(
        "matches",
        (F.col("hourly_amount_in") == F.col("daily_amount_in")) & (F.col("hourly_amount_out") == F.col("daily_amount_out")),
    )
