"""Ready-to-run queries over a folder of ledger feeds, one function each.

Every function takes ``(spark, root)``, where ``root`` holds the feeds as
``<name>.parquet``, and returns a DataFrame. Parameters a caller would
normally pass take defaults derived from the data: period ranges cover the
whole feed, single-hour queries use the hour before the ledger's own clock
(its newest trigger time), and single-contract queries use the busiest
contract. Jobs that store tables write into a fresh folder under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.functions.periods import previous_period
from ledgerstat.operators import assets, balances, flows, gains, graph, models, quality, rates, reported, settlements, sketches, swaps, tracing
from ledgerstat.plans import api, callers, jobs, reports
from ledgerstat.plans.leg_store import LegStore
from ledgerstat.plans.ledger import DEFAULT_FIRST_HOUR, DEFAULT_LAST_HOUR, Ledger
from ledgerstat.session import new_work_path, path_exists, stored
from ledgerstat.settings import ALL
from ledgerstat.streaming import ledger_stream

WHOLE_RANGE = (0, 2**62)
# Calls before this instant (2024-04-22 UTC) train the bounce model.
BOUNCE_SPLIT_TS = 1713744000
# 2024-04-30 15:00 UTC.
LEADERBOARD_TIME = 1714489200


def _ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger.load(spark, root)


def _range(start, end) -> tuple:
    """The given bounds; a missing one leaves its side open."""
    return WHOLE_RANGE[0] if start is None else start, WHOLE_RANGE[1] if end is None else end


def _legs_dir(direction: str):
    def run(spark, root):
        return _ledger(spark, root).legs.where(F.col("direction") == direction).drop("direction")
    return run


# Legs and flows.

def ledger_legs(spark, root) -> DataFrame:
    """Write the legs table and return it as stored."""
    return jobs.write_legs(_ledger(spark, root).legs, new_work_path(spark, "legs"))


inbound_legs = _legs_dir("in")
outbound_legs = _legs_dir("out")


def inflow(spark, root, timeframe="hourly") -> DataFrame:
    return flows.inflow(_ledger(spark, root).legs, timeframe)


def outflow(spark, root, timeframe="hourly") -> DataFrame:
    return flows.outflow(_ledger(spark, root).legs, timeframe)


def merge_flows(spark, root, timeframe="hourly") -> DataFrame:
    return flows.merge_flows(_ledger(spark, root).legs, timeframe)


def closed_periods(spark, root, timeframe="hourly") -> DataFrame:
    return flows.closed_periods(_ledger(spark, root).legs, timeframe)


def responses_since(spark, root, cursor=0) -> DataFrame:
    return jobs.responses_since(_ledger(spark, root).t.responses, cursor)


def high_water_marks(spark, root) -> DataFrame:
    legs = _ledger(spark, root).legs
    h = flows.high_water_mark(legs, "hourly").select(F.lit("hourly").alias("timeframe"), "cursor")
    d = flows.high_water_mark(legs, "daily").select(F.lit("daily").alias("timeframe"), "cursor")
    return h.unionByName(d)


# Rollups and stored tables.

def hourly_flow_stats(spark, root) -> DataFrame:
    return jobs.full_rollup(_ledger(spark, root), new_work_path(spark, "store"), "hourly")


def daily_flow_stats(spark, root) -> DataFrame:
    return jobs.full_rollup(_ledger(spark, root), new_work_path(spark, "store"), "daily")


def incremental_flow_stats(spark, root, timeframe="hourly") -> DataFrame:
    """Run the incremental rollup twice into a fresh store: the first run catches up, the second finds nothing new."""
    ledger = _ledger(spark, root)
    store = new_work_path(spark, "store")
    jobs.incremental_rollup(ledger, store, timeframe)
    return jobs.incremental_rollup(ledger, store, timeframe)


def balance_snapshot(spark, root, hour=None) -> DataFrame:
    ledger = _ledger(spark, root)
    h = ledger.previous_hour() if hour is None else int(hour)
    store = new_work_path(spark, "store")
    jobs.write_snapshots(ledger.snapshot(h), store)
    return jobs.read_snapshots(spark, store)


def snapshot_history(spark, root, first_hour=DEFAULT_FIRST_HOUR, last_hour=DEFAULT_LAST_HOUR) -> DataFrame:
    return jobs.backfill_snapshots(_ledger(spark, root), new_work_path(spark, "store"), first_hour, last_hour)


def append_snapshot(spark, root, now=None) -> DataFrame:
    ledger = _ledger(spark, root)
    t = ledger.clock() if now is None else int(now)
    return jobs.append_snapshot(ledger, new_work_path(spark, "store"), t)


def refresh_asset_metadata(spark, root) -> DataFrame:
    return jobs.refresh_catalog(_ledger(spark, root), new_work_path(spark, "store")).select(*assets.CATALOG_COLUMNS)


def startup_catch_up(spark, root, now=None) -> DataFrame:
    ledger = _ledger(spark, root)
    t = ledger.clock() if now is None else int(now)
    return jobs.startup_catch_up(ledger, new_work_path(spark, "store"), t)


def export_stats_json(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    path = new_work_path(spark, "export")
    jobs.export_stats_json(ledger.stats("hourly"), path)
    return jobs.read_stats_json(spark, path)


def ingest_ledger(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    store = new_work_path(spark, "clean")
    clean = quality.clean_feeds(t.responses, t.units, t.outputs)
    for name, df in clean.items():
        df.write.mode("overwrite").parquet(f"{store}/{name}")
    return quality.ingest_summary(t.responses, t.units, t.outputs)


def validate_ledger(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    issues = quality.validate_ledger(t.responses, t.units, t.outputs)
    path = new_work_path(spark, "quarantine")
    issues.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exclude_self_issued(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    kept = balances.exclude_self_issued(balances.latest_balances(t.balance_updates), t.asset_definitions)
    return kept.select("address", "asset", "balance")


# Rates and assets.

def unit_rates(spark, root, at=None) -> DataFrame:
    t = _ledger(spark, root).t
    return rates.unit_rates(t.rates, t.asset_metadata, t.asset_definitions, t.outputs, at)


def rate_intervals(spark, root) -> DataFrame:
    return rates.rate_intervals(_ledger(spark, root).t.rates)


def value_in_usd(spark, root, timeframe="hourly") -> DataFrame:
    ledger = _ledger(spark, root)
    merged = flows.closed_only(flows.merge_flows(ledger.legs, timeframe))
    priced = rates.price_at_latest(
        merged, ledger.t.rates, ledger.t.asset_metadata, {"usd_amount_in": "amount_in", "usd_amount_out": "amount_out"}
    )
    return priced.withColumn("period_start_date", flows.period_start(F.col("period"), timeframe)).select(
        *flows.STATS_COLUMNS
    )


def value_in_usd_asof(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    inbound = ledger.legs.where(F.col("direction") == "in")
    priced = rates.value_in_usd_asof(inbound, ledger.t.rates, ledger.t.asset_metadata)
    return priced.select("response_id", "message_index", "output_index", "asset", "amount", "ts", "usd_amount")


def enrich_assets(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    return assets.enrich_assets(t.outputs, t.asset_metadata)


def resolve_asset(spark, root, inputs=None) -> DataFrame:
    """Resolve every asset id and every registered name, plus the base coin, as user input."""
    t = _ledger(spark, root).t
    if inputs is None:
        cand = (
            t.asset_metadata.select(F.col("name").alias("input"))
            .unionByName(t.asset_metadata.select(F.col("asset").alias("input")))
            .unionByName(t.asset_definitions.select(F.col("asset").alias("input")))
            .unionByName(spark.range(1).select(F.lit(None).cast("string").alias("input")))
        )
    else:
        cand = spark.createDataFrame([(v,) for v in inputs], assets.RESOLVE_SCHEMA)
    return assets.resolve_assets(cand, t.asset_metadata, t.asset_definitions)


def missing_assets(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return assets.missing_assets(ledger.legs, ledger.t.asset_metadata)


def asset_catalog(spark, root) -> DataFrame:
    return assets.asset_catalog(_ledger(spark, root).t.asset_metadata)


def symbol_collisions(spark, root) -> DataFrame:
    return assets.symbol_collisions(_ledger(spark, root).t.asset_metadata)


def price_coverage(spark, root) -> DataFrame:
    return reports.price_coverage(_ledger(spark, root).stats("hourly"))


# Public queries, answered from stored tables. Without a ``store``, the rows a
# query asks for are first made from the feeds and stored in a fresh folder.

def _with_stats(ledger, timeframe, store, address=None) -> str:
    """The store to read stats from."""
    if store is None:
        store = new_work_path(ledger.spark, "store")
        rows = ledger.stats(timeframe)
        jobs.write_stats(rows if address is None else rows.where(F.col("address") == F.lit(address)), store, timeframe)
    return store


def _stats(ledger, timeframe, store, start=None, end=None, address=None) -> DataFrame:
    """Stored stats of the periods ``start`` to ``end``; only their days are read."""
    return jobs.read_stats(ledger.spark, _with_stats(ledger, timeframe, store, address), timeframe, start, end)


def _snapshots(ledger, store, first, last, address=None) -> DataFrame:
    """Stored snapshots of the hours ``first`` to ``last``; no others are read."""
    if store is None:
        store = new_work_path(ledger.spark, "store")
        rows = ledger.snapshot(first) if first == last else ledger.snapshots(first, last)
        jobs.write_snapshots(rows if address is None else rows.where(F.col("address") == F.lit(address)), store)
    return jobs.read_snapshots(ledger.spark, store, first, last)


def _hour(ledger, hour, now) -> int:
    """``hour`` itself, or the hour before ``now`` (epoch seconds), by default the ledger's own clock."""
    if hour is not None:
        return int(hour)
    return ledger.previous_hour() if now is None else previous_period("hourly", now)


def contract_activity(spark, root, address=None, start=None, end=None, timeframe="hourly", asset=ALL, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    a = ledger.busiest_contract() if address is None else address
    stats = _stats(ledger, timeframe, store, start, end, a)
    return api.contract_activity(stats, ledger.t.asset_metadata, a, *_range(start, end), ledger.resolve(asset))


def contract_tvl(spark, root, address=None, start=DEFAULT_FIRST_HOUR, end=DEFAULT_LAST_HOUR, asset=ALL, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    a = ledger.busiest_contract() if address is None else address
    return api.contract_tvl(_snapshots(ledger, store, start, end, a), ledger.t.asset_metadata, a, start, end, ledger.resolve(asset))


def total_tvl(spark, root, start=DEFAULT_FIRST_HOUR, end=DEFAULT_LAST_HOUR, asset=ALL, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    return api.total_tvl(_snapshots(ledger, store, start, end), ledger.t.asset_metadata, start, end, ledger.resolve(asset))


def total_activity(spark, root, start=None, end=None, timeframe="hourly", asset=ALL, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    stats = _stats(ledger, timeframe, store, start, end)
    return api.total_activity(stats, ledger.t.asset_metadata, *_range(start, end), ledger.resolve(asset))


def top_contracts_by_tvl(spark, root, hour=None, asset=ALL, now=None, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    h = _hour(ledger, hour, now)
    return api.top_contracts_by_tvl(_snapshots(ledger, store, h, h), ledger.t.asset_metadata, h, ledger.resolve(asset))


def top_contracts_combined(
    spark, root, metric="usd_amount_in", start=None, end=None, timeframe="hourly", hour=None, limit=None, now=None, store=None,
) -> DataFrame:
    ledger = _ledger(spark, root)
    h = _hour(ledger, hour, now)
    stats, snapshots = _stats(ledger, timeframe, store, start, end), _snapshots(ledger, store, h, h)
    return api.top_contracts_combined(stats, snapshots, metric, *_range(start, end), h, limit)


def top_contracts(
    spark, root, metric="usd_amount_in", start=None, end=None, timeframe="hourly", asset=ALL, limit=None, now=None, store=None,
) -> DataFrame:
    """Without bounds, the period before ``now`` (epoch seconds), by default the ledger's own clock."""
    ledger = _ledger(spark, root)
    if start is None and end is None:
        start = end = previous_period(timeframe, ledger.clock() if now is None else now)
    stats = _stats(ledger, timeframe, store, start, end)
    return api.top_contracts(stats, ledger.t.asset_metadata, metric, *_range(start, end), ledger.resolve(asset), limit)


def top_assets_by_tvl(spark, root, hour=None, limit=None, now=None, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    h = _hour(ledger, hour, now)
    return api.top_assets_by_tvl(_snapshots(ledger, store, h, h), ledger.t.asset_metadata, h, limit)


def top_assets_by_volume(spark, root, hour=None, limit=None, now=None, store=None) -> DataFrame:
    ledger = _ledger(spark, root)
    h = _hour(ledger, hour, now)
    return api.top_assets_by_volume(_stats(ledger, "hourly", store, h, h), ledger.t.asset_metadata, h, limit)


def publish_leaderboards(spark, root, now=LEADERBOARD_TIME, store=None) -> DataFrame:
    """All leaderboards of the hour and day before ``now``; without a ``store``, its tables are made first."""
    ledger = _ledger(spark, root)
    if store is None:
        store = new_work_path(spark, "store")
        ledger.legs = jobs.write_legs(ledger.legs, jobs.legs_path(store))
        for timeframe in ("hourly", "daily"):
            jobs.write_stats(ledger.stats(timeframe), store, timeframe)
        jobs.write_snapshots(ledger.snapshot(previous_period("hourly", now)), store)
    return jobs.publish_leaderboards(spark, store, now, new_work_path(spark, "leaderboards"))


# Reports.

def late_responses(spark, root) -> DataFrame:
    return reports.late_responses(_ledger(spark, root).calls)


def stats_reconciliation(spark, root) -> DataFrame:
    legs = _ledger(spark, root).legs
    hourly = flows.closed_only(flows.merge_flows(legs, "hourly"))
    daily = flows.closed_only(flows.merge_flows(legs, "daily"))
    return reports.stats_reconciliation(hourly, daily)


def contract_net_flow(spark, root, start=None, end=None, timeframe="hourly") -> DataFrame:
    s, e = _range(start, end)
    return reports.contract_net_flow(_ledger(spark, root).stats(timeframe), s, e)


def tvl_history(spark, root, first_hour=DEFAULT_FIRST_HOUR, last_hour=DEFAULT_LAST_HOUR) -> DataFrame:
    return reports.tvl_history(_ledger(spark, root).snapshots(first_hour, last_hour))


def tvl_change_leaders(spark, root, h1=DEFAULT_FIRST_HOUR, h2=DEFAULT_LAST_HOUR, k=50) -> DataFrame:
    ledger = _ledger(spark, root)
    snaps = ledger.snapshot(h1).unionByName(ledger.snapshot(h2))
    return reports.tvl_change_leaders(snaps, h1, h2, k)


def daily_contract_ranks(spark, root) -> DataFrame:
    return reports.daily_contract_ranks(_ledger(spark, root).stats("daily"))


def top_contracts_per_asset(spark, root, start=None, end=None, timeframe="hourly", k=10) -> DataFrame:
    s, e = _range(start, end)
    return reports.top_contracts_per_asset(_ledger(spark, root).stats(timeframe), s, e, k)


def asset_tvl_share(spark, root, hour=None) -> DataFrame:
    ledger = _ledger(spark, root)
    h = ledger.previous_hour() if hour is None else int(hour)
    return reports.asset_tvl_share(ledger.snapshot(h), h)


def bounce_rates(spark, root, start=None, end=None) -> DataFrame:
    return reports.bounce_rates(_ledger(spark, root).calls, start, end)


def new_contracts_by_day(spark, root) -> DataFrame:
    return reports.new_contracts_by_day(_ledger(spark, root).calls)


def daily_active_callers(spark, root) -> DataFrame:
    return reports.daily_active_callers(_ledger(spark, root).calls)


def top_callers(spark, root, start=None, end=None, k=50) -> DataFrame:
    return reports.top_callers(_ledger(spark, root).calls, start, end, k)


def contract_co_usage(spark, root, start=None, end=None, min_shared=2) -> DataFrame:
    return reports.contract_co_usage(_ledger(spark, root).calls, start, end, min_shared)


def asset_volume_series(spark, root, timeframe="hourly") -> DataFrame:
    return reports.asset_volume_series(_ledger(spark, root).stats(timeframe))


def flow_outliers(spark, root) -> DataFrame:
    return reports.flow_outliers(_ledger(spark, root).stats("hourly"))


def contract_profiles(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return reports.contract_profiles(ledger.calls, ledger.legs)


def contract_payment_edges(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    return reports.contract_payment_edges(t.responses, t.outputs)


def response_latency(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    return reports.response_latency(t.responses, t.units)


def bounce_reasons(spark, root) -> DataFrame:
    t = _ledger(spark, root).t
    return callers.bounce_reasons(t.responses, t.units)


def contract_daily_retention(spark, root) -> DataFrame:
    return callers.contract_daily_retention(_ledger(spark, root).calls)


def caller_asset_mix(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return callers.caller_asset_mix(ledger.legs, ledger.unit_ticks)


def caller_profit(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return callers.caller_profit(ledger.calls, ledger.addressed_legs, ledger.unit_ticks)


def swap_implied_prices(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return swaps.swap_implied_prices(ledger.addressed_legs, ledger.unit_ticks)


def trace_funds(spark, root, source=None, start=0) -> DataFrame:
    """Without a source, money is followed from the contract with most responses."""
    t = _ledger(spark, root).t
    if source is None:
        calls = t.responses.select("response_id", "contract").distinct().groupBy("contract").count()
        busiest = calls.orderBy(F.desc("count"), "contract").first()
        source = busiest["contract"] if busiest else ""
    return tracing.trace_funds(t.responses, t.units, t.outputs, source, start)


def caller_funding_groups(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return tracing.caller_funding_groups(ledger.t.responses, ledger.t.units, ledger.t.outputs, ledger.calls)


def chain_settlements(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return settlements.chain_settlements(ledger.t.responses, ledger.t.units, ledger.t.outputs, ledger.unit_ticks)


def realised_gains(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return gains.realised_gains(gains.settled_payments(ledger.t.responses, ledger.t.units, ledger.t.outputs), ledger.unit_ticks)


def reported_values(spark, root) -> DataFrame:
    """Write the decoded numbers, one row per call and name, and sum them up by day."""
    t = _ledger(spark, root).t
    return reported.reported_values(stored(reported.decoded_values(t.responses, t.units), "reported"))


def round_trip_volume(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return callers.round_trip_volume(ledger.addressed_legs, ledger.unit_ticks)


def tvl_change_causes(spark, root, first_day=DEFAULT_FIRST_HOUR // 24, last_day=DEFAULT_LAST_HOUR // 24) -> DataFrame:
    ledger = _ledger(spark, root)
    return balances.tvl_change_causes(ledger.t.balance_updates, ledger.t.asset_definitions, ledger.unit_ticks, first_day, last_day)


def trigger_chains(spark, root) -> DataFrame:
    return graph.trigger_chains(_ledger(spark, root).t.responses)


def contract_call_components(spark, root) -> DataFrame:
    return graph.contract_call_components(_ledger(spark, root).t.responses)


def approx_distinct_callers(spark, root) -> DataFrame:
    return sketches.approx_distinct_callers(_ledger(spark, root).calls)


def approx_top_contracts(spark, root) -> DataFrame:
    return sketches.approx_top_contracts(_ledger(spark, root).calls)


def approx_amount_quantiles(spark, root) -> DataFrame:
    inbound = _ledger(spark, root).legs.where(F.col("direction") == "in")
    return sketches.approx_amount_quantiles(inbound)


def bounce_classifier(spark, root, split_ts=BOUNCE_SPLIT_TS) -> DataFrame:
    ledger = _ledger(spark, root)
    return models.bounce_classifier(ledger.calls, ledger.legs, split_ts)


def activity_forecast(spark, root) -> DataFrame:
    ledger = _ledger(spark, root)
    return models.activity_forecast(ledger.calls, ledger.stats("daily"))



# Streams. Each reads the feed files as streams, processes everything
# available (``availableNow``) and returns the table it appended to.

def _feed_glob(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}*.parquet"


def _run_legs_stream(spark, root, work: str) -> str:
    legs_path = f"{work}/legs"
    q = ledger_stream.start_legs_stream(
        spark, _feed_glob(root, "responses"), _feed_glob(root, "units"), _feed_glob(root, "outputs"),
        legs_path, f"{work}/_checkpoints/legs",
    )
    q.awaitTermination()
    return legs_path


def stream_ledger_legs(spark, root) -> DataFrame:
    work = new_work_path(spark, "stream")
    return LegStore(spark, _run_legs_stream(spark, root, work)).legs()


def _run_stats_stream(spark, root, timeframe, delay_seconds=49 * 3600, k=None):
    ledger = _ledger(spark, root)
    work = new_work_path(spark, "stream")
    legs_path = _run_legs_stream(spark, root, work)
    stats_path = f"{work}/stats_{timeframe}"
    board = f"{work}/top_contracts" if k else None
    q = ledger_stream.start_stats_stream(
        spark, legs_path, ledger.unit_ticks, timeframe, stats_path, f"{work}/_checkpoints/stats_{timeframe}",
        delay_seconds, board, k or 10,
    )
    q.awaitTermination()
    return stats_path, board


def stream_hourly_stats(spark, root, delay_seconds=49 * 3600) -> DataFrame:
    path, _ = _run_stats_stream(spark, root, "hourly", delay_seconds)
    return jobs._read_or_empty(spark, path, jobs.STATS_SCHEMA).select(*flows.STATS_COLUMNS)


def stream_daily_stats(spark, root, delay_seconds=49 * 3600) -> DataFrame:
    path, _ = _run_stats_stream(spark, root, "daily", delay_seconds)
    return jobs._read_or_empty(spark, path, jobs.STATS_SCHEMA).select(*flows.STATS_COLUMNS)


def stream_top_contracts(spark, root, delay_seconds=49 * 3600, k=10) -> DataFrame:
    _, board = _run_stats_stream(spark, root, "hourly", delay_seconds, k)
    schema = "address string, usd_amount_in double, rank int, period bigint"
    if not path_exists(spark, board):
        return spark.createDataFrame([], "period bigint, address string, usd_amount_in double, rank int")
    return spark.read.schema(schema).parquet(board).select("period", "address", "usd_amount_in", "rank")


def stream_balance_snapshots(spark, root, delay_seconds=3600, first_hour=DEFAULT_FIRST_HOUR) -> DataFrame:
    ledger = _ledger(spark, root)
    work = new_work_path(spark, "stream")
    path = f"{work}/balances_hourly"
    q = ledger_stream.start_snapshot_stream(
        spark, _feed_glob(root, "balance_updates"), ledger.t.asset_definitions, ledger.unit_ticks,
        f"{work}/latest_balances", path, f"{work}/_checkpoints/balances", first_hour, delay_seconds,
    )
    q.awaitTermination()
    return jobs._read_or_empty(spark, path, jobs.SNAPSHOT_SCHEMA).select(*balances.SNAPSHOT_COLUMNS)


def stream_drain_alerts(spark, root, delay_seconds=60) -> DataFrame:
    ledger = _ledger(spark, root)
    work = new_work_path(spark, "stream")
    q = ledger_stream.start_drain_alerts(
        spark, _feed_glob(root, "balance_updates"), ledger.t.asset_definitions, ledger.unit_ticks,
        f"{work}/recent_balances", f"{work}/alerts", f"{work}/_checkpoints/alerts", delay_seconds,
    )
    q.awaitTermination()
    return jobs._read_or_empty(spark, f"{work}/alerts", jobs.ALERTS_SCHEMA).select(*jobs.ALERTS_SCHEMA.names)


def stream_validate_ledger(spark, root) -> DataFrame:
    """Quarantine rows as they arrive, log the feeds, then add what only the feeds together show."""
    work = new_work_path(spark, "stream")
    logs, alone, running = {}, [], []
    for name in ("units", "outputs", "responses"):
        logs[name] = f"{work}/log_{name}"
        running.append(ledger_stream.start_feed_log(spark, _feed_glob(root, name), name, logs[name], f"{work}/_checkpoints/log_{name}"))
        if name != "units":
            alone.append(f"{work}/unusable_{name}")
            running.append(ledger_stream.start_row_checks(spark, _feed_glob(root, name), name, alone[-1], f"{work}/_checkpoints/unusable_{name}"))
    for query in running:
        query.awaitTermination()
    path = f"{work}/quarantine"
    ledger_stream.quarantined(spark, alone, logs).write.parquet(path)
    return spark.read.parquet(path)
