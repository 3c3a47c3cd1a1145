"""Continuous jobs over appended ledger feeds.

* :func:`start_legs_stream` reads the response, unit and output feeds as one
  stream and adds the legs that each batch completes to a
  :class:`~ledgerstat.plans.leg_store.LegStore`, whatever order the rows come
  in. Outputs carry no event time, so a stream-stream join would have to keep
  every row for ever; the store keeps only rows that can still matter.
* :func:`start_stats_stream` reads the stored legs as a stream and emits each
  hour (or day) once, when the watermark -- the newest leg time minus a
  delay -- passes the period's end. Legs are first reduced to one row for each
  caller, then to one for each contract and asset, so state and work of a
  busy contract are spread over its callers.
* :func:`start_snapshot_stream` keeps a table of the latest balances and
  writes the hourly snapshots whose start the watermark has passed.
* :func:`start_drain_alerts` appends an alert whenever a contract loses at
  least half of a holding within an hour.

Every writer is idempotent per batch (a batch's own folder, or dynamic
overwrite of the periods a batch emits), so a restart from the checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstat.functions.money import sum_usd
from ledgerstat.functions.periods import period_start
from ledgerstat.operators import balances, drains, flows, quality
from ledgerstat.operators.legs import LEG_COLUMNS
from ledgerstat.operators.ranking import rank_within
from ledgerstat.operators.rates import price_at_period_end, price_columns
from ledgerstat.plans.leg_store import COLUMNS, LEGS_SCHEMA, LegStore
from ledgerstat.sources.ledger import FEED_SCHEMAS, read_feed_stream
from ledgerstat.session import new_work_path, stored
from ledgerstat.settings import HOUR_SECONDS, period_seconds

def start_legs_stream(
    spark: SparkSession, responses_path: str, units_path: str, outputs_path: str, legs_path: str, checkpoint: str
) -> StreamingQuery:
    """Add legs to the store at ``legs_path`` as the three feeds grow; ``availableNow`` processes what is there and stops."""
    store = LegStore(spark, legs_path)
    paths = {"responses": responses_path, "units": units_path, "outputs": outputs_path}
    feeds = [read_feed_stream(spark, path, name).select(F.struct(*COLUMNS[name]).alias(name)) for name, path in paths.items()]
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if not store.has_batch(batch_id):  # else it was stopped after its last write
            rows = [batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in paths]
            store.take_in(batch_id, *rows)

    return (
        arriving.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def windowed_flows(legs: DataFrame, timeframe, delay_seconds: int) -> DataFrame:
    """Streaming per-period flows, emitted when the period closes: one aggregate per caller, and one over callers."""
    length = period_seconds(timeframe)
    ev = legs.withColumn("event_time", F.timestamp_seconds(F.col("ts"))).withWatermark(
        "event_time", f"{int(delay_seconds)} seconds"
    )
    per_caller = ev.groupBy(
        F.window("event_time", f"{length} seconds").alias("w"), F.col("contract").alias("address"), "asset", "direction", "trigger_address"
    ).agg(F.sum("amount").alias("amount"), F.count("*").alias("legs"), F.count_if(F.col("bounced") == 1).alias("bounced"))
    is_in, is_out = F.col("direction") == "in", F.col("direction") == "out"
    total = lambda side, column: F.coalesce(F.sum(F.when(side, F.col(column))), F.lit(0).cast("long"))
    agg = per_caller.groupBy(F.window(F.window_time("w"), f"{length} seconds").alias("w"), "address", "asset").agg(
        total(is_in, "amount").alias("amount_in"), total(is_out, "amount").alias("amount_out"),
        total(is_in, "legs").alias("legs_in"), total(is_out, "legs").alias("legs_out"),
        total(is_in, "bounced").alias("bounced_in"), total(is_out, "bounced").alias("bounced_out"),
        F.count_if(is_in).alias("users_in"), F.count_if(is_out).alias("users_out"),
    )
    either = lambda name: F.when(F.col("legs_in") > 0, F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))
    return agg.select(
        (F.unix_seconds(F.col("w.start")) / F.lit(length)).cast("long").alias("period"),
        "address", "asset", "amount_in", "amount_out",
        either("legs").alias("triggers_count"), either("bounced").alias("bounced_count"), either("users").alias("num_users"),
    )


def leaderboard(stats: DataFrame, k: int) -> DataFrame:
    """Per period: contracts ranked by USD inflow summed over assets; top ``k``."""
    per = stats.groupBy("period", "address").agg(sum_usd(F.col("usd_amount_in")).alias("usd_amount_in"))
    return rank_within(per, ["period"], [F.col("usd_amount_in").desc_nulls_last(), F.col("address").asc()], k).select(
        "period", "address", "usd_amount_in", "rank"
    )


def _overwrite_periods(df: DataFrame, path: str, partition: str = "period") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def start_stats_stream(
    spark: SparkSession,
    legs_path: str,
    unit_ticks: DataFrame,
    timeframe,
    stats_path: str,
    checkpoint: str,
    delay_seconds: int = 49 * 3600,
    leaderboard_path: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Emit each closed period's stats from the legs store at ``legs_path`` read as a stream.

    Each micro-batch holds only periods that just closed; they are priced at
    the unit rate in force at the period's end and written by replacing
    exactly those periods, so a replayed batch rewrites the same rows.
    """
    store = LegStore(spark, legs_path)
    legs = spark.readStream.schema(LEGS_SCHEMA).parquet(store.legs_path).select(*LEG_COLUMNS)
    closed = windowed_flows(legs, timeframe, delay_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each use of a batch runs its aggregates and their state again, so it is used once.
        path = new_work_path(spark, "closed")
        batch.write.parquet(path)
        closed_now = spark.read.schema(batch.schema).parquet(path)
        priced = price_at_period_end(
            closed_now, unit_ticks, timeframe, {"usd_amount_in": "amount_in", "usd_amount_out": "amount_out"}
        ).withColumn("period_start_date", period_start(F.col("period"), timeframe))
        rows = stored(priced.select(*flows.STATS_COLUMNS).withColumn("creation_date", F.current_timestamp()), "stats")
        _overwrite_periods(rows.hint("rebalance", "period"), stats_path)
        if leaderboard_path:
            # A batch holds every row of the periods it closes, so it ranks them completely.
            _overwrite_periods(leaderboard(rows, k), leaderboard_path)

    return (
        closed.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_snapshot_stream(
    spark: SparkSession,
    updates_path: str,
    definitions: DataFrame,
    unit_ticks: DataFrame,
    balances_path: str,
    snapshots_path: str,
    checkpoint: str,
    first_hour: int,
    delay_seconds: int = 3600,
) -> StreamingQuery:
    """Write each hour's snapshot once the update feed's watermark has passed the hour's start.

    The feed arrives in time order, so when the newest update time minus the
    delay reaches ``H * 3600``, every update at or before H's start has
    arrived. ``balances_path`` holds the latest balances at the last hour
    written and the updates since; a batch reads these and its own rows, and
    leaves the next version (there are two, used by turns). It writes the
    hours between the last update of the batches before it and its own, so a
    batch repeated after a stop writes the same hours again, and no others
    are ever rewritten.
    """
    updates = read_feed_stream(spark, updates_path, "balance_updates")
    schema = FEED_SCHEMAS["balance_updates"]

    def last_hour(seconds: int) -> int:
        return (int(seconds) - int(delay_seconds)) // HOUR_SECONDS

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, before = batch.select(*schema.names), None
        at = F.max(F.unix_seconds("updated_at"))
        if batch_id:
            kept = spark.read.schema(schema).parquet(f"{balances_path}/{(batch_id - 1) % 2}")
            rows, before = rows.unionByName(kept), kept.agg(at).first()[0]
        newest = rows.agg(at).first()[0]
        start = first_hour if before is None else max(first_hour, last_hour(before) + 1)
        upto = start - 1 if newest is None else last_hour(newest)
        if upto >= start:
            # Each task gets a few hours of some contracts, few enough to be sorted in memory.
            snaps = balances.snapshot_history(rows, definitions, unit_ticks, start, upto, by_hours=True).sortWithinPartitions("period", "address")
            _overwrite_periods(snaps.withColumn("creation_date", F.current_timestamp()), snapshots_path)
        balances.compacted(rows, upto * HOUR_SECONDS).write.mode("overwrite").parquet(f"{balances_path}/{batch_id % 2}")

    return (
        updates.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_drain_alerts(
    spark: SparkSession,
    updates_path: str,
    definitions: DataFrame,
    unit_ticks: DataFrame,
    recent_path: str,
    alerts_path: str,
    checkpoint: str,
    delay_seconds: int = 60,
) -> StreamingQuery:
    """Append an alert for each balance that drops to half of the last hour's peak or less.

    An alert is given once the newest update is ``delay_seconds`` later than
    its own; a fall that goes on alerts once. ``recent_path`` holds the last
    hour's updates and each balance's one before, in two versions used by
    turns. A batch reads one and leaves the other, and writes its alerts to a
    folder of its own, so a batch repeated after a stop changes nothing.
    """
    updates = read_feed_stream(spark, updates_path, "balance_updates")
    columns = FEED_SCHEMAS["balance_updates"].names
    kept_schema = "address string, asset string, updated_at timestamp, balance long, known boolean"
    at = F.unix_micros("updated_at")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, done = batch.select(*columns), None
        if batch_id:
            kept = spark.read.schema(kept_schema).parquet(f"{recent_path}/{(batch_id - 1) % 2}")
            newest = kept.agg(F.max(at)).first()[0]
            if newest is not None:
                done = newest - delay_seconds * 1_000_000
                rows = rows.where(at > F.lit(done))
            rows = kept.unionByName(rows, allowMissingColumns=True)
        newest = rows.agg(F.max(at)).first()[0]
        upto = (newest or 0) - delay_seconds * 1_000_000
        flagged = stored(drains.with_drains(rows), "drains")
        due = flagged.where("is_drain and not was_drain").where(at <= F.lit(upto))
        if done is not None:
            due = due.where(at > F.lit(done))
        due = due.select("address", balances.base_as_null(F.col("asset")).alias("asset"), F.col("updated_at").alias("alerted_at"),
                         "peak", "balance", (F.col("peak") - F.col("balance")).alias("lost"))
        due = balances.exclude_self_issued(due, definitions)
        priced = price_columns(due, unit_ticks, F.unix_seconds("alerted_at"), {"usd_lost": "lost"})
        priced.select("address", "asset", "alerted_at", "peak", "balance", "lost", "usd_lost").write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
        drains.remembered(flagged, upto).write.mode("overwrite").parquet(f"{recent_path}/{batch_id % 2}")

    return (
        updates.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_feed_log(spark: SparkSession, feed_path: str, name: str, log_path: str, checkpoint: str) -> StreamingQuery:
    """Append a feed's new files to an exactly-once log table (file sink commit protocol)."""
    return (
        read_feed_stream(spark, feed_path, name)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_row_checks(spark: SparkSession, feed_path: str, name: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Append rows of a feed that are unusable by themselves to the quarantine table in the batch in which they arrive."""
    return (
        quality.row_issues(read_feed_stream(spark, feed_path, name), name)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantined(spark: SparkSession, quarantine_paths: list[str], logs: dict[str, str]) -> DataFrame:
    """Rows quarantined on arrival, and those that the logged feeds show to be unusable together.

    A response counts as missing its trigger unit only against every unit
    logged so far, so this is asked once the input has been processed.
    """
    read = {n: spark.read.schema(FEED_SCHEMAS[n]).parquet(p) for n, p in logs.items()}
    alone = spark.read.schema(quality.ISSUES_SCHEMA).parquet(*quarantine_paths)
    return alone.unionByName(quality.cross_row_issues(read["responses"], read["units"], read["outputs"])).distinct()
