"""Jobs that store derived tables: rollups, snapshots, catalogue, exports.

Storage layout under a store folder (in the cluster's shared storage):

* ``legs``: payment legs, Parquet partitioned by ``day``, where a job stores them.
* ``stats_hourly`` and ``stats_daily``: Parquet partitioned by ``day``; a
  rerun replaces whole days (dynamic partition overwrite), so writes are
  idempotent and a crash between write and cursor update only repeats work.
* ``balances_hourly``: Parquet partitioned by ``period`` (the hour).
* ``asset_catalog``: the newest registration per asset.
* ``leg_log``: the legs found so far, see :mod:`ledgerstat.plans.leg_store`.
* ``_periods/<timeframe>`` and ``_rates/<timeframe>``: what the last incremental
  rollup found, one row per period with its newest response id, and the rates
  it used; two versions of each by turns.
* ``_cursor/<timeframe>``: the last response id covered by closed periods, and
  the batch of legs and the version that go with it.

Plain Parquet has no multi-partition atomic commit: one writer per table is
assumed, and cursors are advanced only after the data they cover is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstat.functions.periods import period_end_seconds, period_of, previous_period
from ledgerstat.operators import assets, flows
from ledgerstat.operators.balances import SNAPSHOT_COLUMNS
from ledgerstat.operators.flows import STATS_COLUMNS
from ledgerstat.operators.legs import distinct_responses
from ledgerstat.plans import api
from ledgerstat.plans.ledger import Ledger
from ledgerstat.plans.leg_store import LegStore
from ledgerstat.session import cut_lineage, path_exists
from ledgerstat.settings import DAY_SECONDS, HOUR_SECONDS, period_seconds, timeframe_name

STATS_SCHEMA = T.StructType([
    T.StructField("period", T.LongType()),
    T.StructField("period_start_date", T.TimestampType()),
    T.StructField("address", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("amount_in", T.LongType()),
    T.StructField("amount_out", T.LongType()),
    T.StructField("usd_amount_in", T.DoubleType()),
    T.StructField("usd_amount_out", T.DoubleType()),
    T.StructField("triggers_count", T.LongType()),
    T.StructField("bounced_count", T.LongType()),
    T.StructField("num_users", T.LongType()),
])
STORED_STATS_SCHEMA = T.StructType(
    STATS_SCHEMA.fields
    + [T.StructField("creation_date", T.TimestampType()), T.StructField("day", T.LongType())]
)
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("period", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("address", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("balance", T.LongType()),
    T.StructField("usd_balance", T.DoubleType()),
])
STORED_SNAPSHOT_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("creation_date", T.TimestampType())])
ALERTS_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("alerted_at", T.TimestampType()),
    T.StructField("peak", T.LongType()),
    T.StructField("balance", T.LongType()),
    T.StructField("lost", T.LongType()),
    T.StructField("usd_lost", T.DoubleType()),
])
CATALOG_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("registry_address", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])
CURSOR_SCHEMA = T.StructType([T.StructField("cursor", T.LongType())])
PROGRESS_SCHEMA = "cursor bigint, batch bigint, version bigint"
MARKS_SCHEMA = "period bigint, last_response_id bigint"
UNIT_TICKS_SCHEMA = "asset string, valid_from bigint, unit_rate double"


def stats_path(store: str, timeframe) -> str:
    return f"{store.rstrip('/')}/stats_{timeframe_name(timeframe)}"


def legs_path(store: str) -> str:
    return f"{store.rstrip('/')}/legs"


def snapshots_path(store: str) -> str:
    return f"{store.rstrip('/')}/balances_hourly"


def catalog_path(store: str) -> str:
    return f"{store.rstrip('/')}/asset_catalog"


def cursor_path(store: str, timeframe) -> str:
    return f"{store.rstrip('/')}/_cursor/{timeframe_name(timeframe)}"


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Create an empty table at ``path`` if none exists."""
    if not _exists(spark, path):
        w = spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(path)


def _day_of(period_col, timeframe):
    return period_col if timeframe_name(timeframe) == "daily" else F.floor(period_col / F.lit(24)).cast("long")


def _sorted_by_address(df: DataFrame, partition: str) -> DataFrameWriter:
    """A writer of files sorted by contract, so that a query for one contract skips most of what they hold."""
    sized = df.hint("rebalance", partition).sortWithinPartitions(partition, "address")
    return sized.write.mode("overwrite").option("parquet.bloom.filter.enabled#address", "true").partitionBy(partition)


def write_stats(stats: DataFrame, store: str, timeframe, whole: bool = False) -> None:
    """Store stats rows, replacing the days they cover, or the ``whole`` table; each row stamped with its load time."""
    stamped = stats.select(*STATS_COLUMNS).withColumn("creation_date", F.current_timestamp()).withColumn(
        "day", _day_of(F.col("period"), timeframe)
    )
    mode = "static" if whole else "dynamic"
    _sorted_by_address(stamped, "day").option("partitionOverwriteMode", mode).parquet(stats_path(store, timeframe))


def read_stats(spark: SparkSession, store: str, timeframe, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored stats of a timeframe, with the stats columns only; of periods ``first`` to ``last``, reading only their days."""
    rows = _read_or_empty(spark, stats_path(store, timeframe), STORED_STATS_SCHEMA)
    if first is not None:
        rows = rows.where((F.col("day") >= _day_of(F.lit(int(first)), timeframe)) & (F.col("period") >= int(first)))
    if last is not None:
        rows = rows.where((F.col("day") <= _day_of(F.lit(int(last)), timeframe)) & (F.col("period") <= int(last)))
    return rows.select(*STATS_COLUMNS)


def _progress(spark: SparkSession, store: str, timeframe) -> tuple[int, int, int]:
    """The stored cursor, and the batch of legs and the version of the last incremental rollup; zeros without one."""
    rows = _read_or_empty(spark, cursor_path(store, timeframe), PROGRESS_SCHEMA).collect()
    return tuple(int(v or 0) for v in rows[0]) if rows else (0, 0, 0)


def read_cursor(spark: SparkSession, store: str, timeframe) -> int:
    return _progress(spark, store, timeframe)[0]


def write_cursor(spark: SparkSession, store: str, timeframe, cursor: int, batch: int = 0, version: int = 0) -> None:
    """Store the cursor; ``batch`` and ``version`` 0 mean that the next incremental rollup starts afresh."""
    spark.createDataFrame([(int(cursor), int(batch), int(version))], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        cursor_path(store, timeframe)
    )


def full_rollup(ledger: Ledger, store: str, timeframe) -> DataFrame:
    """Roll the whole ledger up into closed periods, store them and the cursor; return the stored rows."""
    spark = ledger.spark
    # The rollup and its cursor both read the legs: materialise them once.
    legs = cut_lineage(ledger.legs)
    oldest, newest, cursor = _span_and_cursor(flows.period_marks(legs, timeframe))
    merged = flows.merge_flows(legs, timeframe).where(F.col("period") < newest)
    write_stats(flows.valued_stats(merged, ledger.unit_ticks, timeframe, (oldest, newest)), store, timeframe)
    write_cursor(spark, store, timeframe, cursor)
    return read_stats(spark, store, timeframe)


def _span_and_cursor(marks: DataFrame) -> tuple[int, int, int]:
    """The oldest period, the newest, which is still open, and the greatest response id of those before it."""
    marks = cut_lineage(marks)
    oldest, newest = marks.agg(F.min("period"), F.max("period")).first()
    cursor = marks.where(F.col("period") < F.lit(newest)).agg(F.max("last_response_id")).first()[0]
    return oldest or 0, newest or 0, cursor or 0


def _repriced_days(spark: SparkSession, store: str, timeframe, before: DataFrame, now: DataFrame) -> DataFrame:
    """Days with stored stats of assets whose unit rates have changed since the last rollup."""
    changed = before.exceptAll(now).unionAll(now.exceptAll(before)).groupBy("asset").agg(F.min("valid_from").alias("since"))
    changed = cut_lineage(changed)
    earliest = changed.agg(F.min("since")).first()[0]
    if earliest is None:
        return spark.createDataFrame([], "day bigint")
    # A period is valued at its end, so a tick can change the period that ends with it.
    stats = read_stats(spark, store, timeframe, first=max(0, earliest // period_seconds(timeframe) - 1))
    touched = stats.join(changed, stats["asset"].eqNullSafe(changed["asset"]) & (period_end_seconds(F.col("period"), timeframe) >= F.col("since")), "left_semi")
    return touched.select(_day_of(F.col("period"), timeframe).alias("day"))


def incremental_rollup(ledger: Ledger, store: str, timeframe) -> DataFrame:
    """Bring the stored stats up to date with the feeds; return the stored table.

    Only rows that are new since the last run are read from the feeds. The
    days with new legs are rolled up again from their stored legs, and so are
    days whose rates have changed and the day that was still open; no other
    day is read or written. A run that finds nothing new writes nothing.
    The cursor moves only after the write; a run stopped at any point and
    started again gives the same table.
    """
    spark = ledger.spark
    ensure_table(spark, stats_path(store, timeframe), STORED_STATS_SCHEMA, "day")
    log = LegStore(spark, f"{store.rstrip('/')}/leg_log")
    batch = log.take_in_feeds(ledger.t)
    _, done, version = _progress(spark, store, timeframe)
    earlier = lambda name, schema: _read_or_empty(spark, f"{store.rstrip('/')}/{name}/{timeframe_name(timeframe)}/{version}", schema)
    marks = earlier("_periods", MARKS_SCHEMA) if done else spark.createDataFrame([], MARKS_SCHEMA)
    ticks = cut_lineage(ledger.unit_ticks.select("asset", "valid_from", "unit_rate"))

    day = _day_of(period_of(F.col("ts"), timeframe), timeframe).alias("day")
    days = {r["day"] for r in log.legs(after=done, upto=batch).select(day).distinct().collect()}
    if done:
        if days:
            days |= {r["day"] for r in marks.select(_day_of(F.max("period"), timeframe).alias("day")).collect()} - {None}
        days |= {r["day"] for r in _repriced_days(spark, store, timeframe, earlier("_rates", UNIT_TICKS_SCHEMA), ticks).distinct().collect()}
    if not days:
        return read_stats(spark, store, timeframe)

    merged = cut_lineage(flows.merge_flows(log.legs(upto=batch, days=sorted(days)), timeframe))
    marks = marks.where(~_day_of(F.col("period"), timeframe).isin(sorted(days))).unionByName(
        merged.groupBy("period").agg(F.max("last_response_id").alias("last_response_id")))
    following = (version + 1) % 2
    for name, rows in (("_periods", marks), ("_rates", ticks)):
        rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/{name}/{timeframe_name(timeframe)}/{following}")
    _, newest, cursor = _span_and_cursor(marks)
    oldest = merged.agg(F.min("period")).first()[0]
    write_stats(flows.valued_stats(merged.where(F.col("period") < newest), ticks, timeframe, (oldest, newest)), store, timeframe)
    write_cursor(spark, store, timeframe, cursor, batch, following)
    return read_stats(spark, store, timeframe)


def _disagreements(stored: DataFrame, true: DataFrame) -> DataFrame:
    """Keys on which two stats tables differ, with what is wrong with the stored one."""
    others = F.struct(*[c for c in STATS_COLUMNS if c not in ("period", "address", "asset")])
    both = stored.select("period", "address", "asset", F.lit(True).alias("is_stored"), others.alias("row")).unionByName(
        true.select("period", "address", "asset", F.lit(False).alias("is_stored"), others.alias("row")))
    keys = both.groupBy("period", "address", "asset").agg(
        F.count_if("is_stored").alias("copies"),
        F.max(F.when(F.col("is_stored"), F.col("row"))).alias("stored"),
        F.max(F.when(~F.col("is_stored"), F.col("row"))).alias("true"),
    )
    problem = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("true").isNull(), "surplus")
        .when((F.col("copies") > 1) | ~F.col("stored").eqNullSafe(F.col("true")), "wrong")
    )
    return keys.withColumn("problem", problem).where("problem is not null").select(
        "period", "address", "asset", "problem",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("amount_in", "amount_out") for side in ("stored", "true")],
    )


def repair_stats(ledger: Ledger, store: str, timeframe) -> DataFrame:
    """Correct stored stats that disagree with the ledger; return the rows that did.

    Only days with a fault are written again. If the ledger has nothing at
    all for such a day, the whole table is replaced. Raises ``RuntimeError``
    if the corrected table still disagrees.
    """
    spark = ledger.spark
    true = cut_lineage(ledger.stats(timeframe))
    faults = cut_lineage(_disagreements(read_stats(spark, store, timeframe), true))
    day = _day_of(F.col("period"), timeframe).alias("day")
    days = faults.select(day).distinct()
    if days.limit(1).count():
        gone = days.join(true.select(day), "day", "left_anti").limit(1).count() > 0
        rows = true if gone else true.withColumn("day", day).join(days, "day", "left_semi")
        write_stats(rows, store, timeframe, whole=gone)
        if _disagreements(read_stats(spark, store, timeframe), true).limit(1).count():
            raise RuntimeError("the stored stats changed during their repair")
    return faults


def write_legs(legs: DataFrame, path: str) -> DataFrame:
    """Store legs by day of their trigger unit; return the stored table."""
    dated = legs.withColumn("day", F.floor(F.col("ts") / DAY_SECONDS).cast("long"))
    dated.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return legs.sparkSession.read.schema(dated.schema).parquet(path).select(*legs.columns)


def write_snapshots(snapshots: DataFrame, store: str) -> None:
    """Store snapshot hours, replacing only the hours present in ``snapshots``."""
    stamped = snapshots.select(*SNAPSHOT_COLUMNS).withColumn("creation_date", F.current_timestamp())
    _sorted_by_address(stamped, "period").option("partitionOverwriteMode", "dynamic").parquet(snapshots_path(store))


def read_snapshots(spark: SparkSession, store: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored snapshots, or those of hours ``first`` to ``last``."""
    rows = _read_or_empty(spark, snapshots_path(store), STORED_SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
    if first is not None:
        rows = rows.where(F.col("period") >= int(first))
    return rows if last is None else rows.where(F.col("period") <= int(last))


def last_snapshot_hour(spark: SparkSession, store: str) -> int:
    value = read_snapshots(spark, store).agg(F.max("period")).first()[0]
    return int(value or 0)


def append_snapshot(ledger: Ledger, store: str, now: int) -> DataFrame:
    """Take the snapshot of the current hour if it is newer than the last stored one.

    Missed hours stay missing. Refuses to run without any asset metadata.
    Returns the appended rows (empty when nothing was due).
    """
    spark = ledger.spark
    hour = int(now) // HOUR_SECONDS
    if hour <= last_snapshot_hour(spark, store):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    if ledger.t.asset_metadata.limit(1).count() == 0:
        raise RuntimeError("no asset metadata yet; refusing to snapshot balances")
    write_snapshots(ledger.snapshot(hour), store)
    return read_snapshots(spark, store).where(F.col("period") == F.lit(hour))


def backfill_snapshots(ledger: Ledger, store: str, first_hour: int, last_hour: int) -> DataFrame:
    """Write the snapshot of every hour in [first, last], replacing those hours only."""
    write_snapshots(ledger.snapshots(first_hour, last_hour), store)
    return read_snapshots(ledger.spark, store).where(F.col("period").between(first_hour, last_hour))


def refresh_catalog(ledger: Ledger, store: str) -> DataFrame:
    """Upsert the asset registrations into the stored catalogue.

    Each refresh writes a new version and names it as current last, so a stop
    at any point leaves the catalogue as it was or as it should be.
    """
    spark = ledger.spark
    current = _current_catalog_version(spark, store)
    refreshed = assets.refresh_asset_metadata(read_catalog(spark, store), ledger.t.asset_metadata)
    refreshed.write.mode("overwrite").parquet(f"{catalog_path(store)}/version-{current + 1}")
    spark.createDataFrame([(current + 1,)], CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(f"{catalog_path(store)}/current")
    return read_catalog(spark, store)


def _current_catalog_version(spark: SparkSession, store: str) -> int:
    return _read_or_empty(spark, f"{catalog_path(store)}/current", CURSOR_SCHEMA).agg(F.max("cursor")).first()[0] or 0


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The stored asset catalogue; empty before the first refresh."""
    return _read_or_empty(spark, f"{catalog_path(store)}/version-{_current_catalog_version(spark, store)}", CATALOG_SCHEMA)


def startup_catch_up(ledger: Ledger, store: str, now: int) -> DataFrame:
    """Create missing tables, refresh the catalogue, run both rollups, then take the due snapshot.

    Returns one row per target with its mark: the stored cursor for
    'hourly' and 'daily', the newest stored snapshot hour for 'snapshot'.
    """
    spark = ledger.spark
    ensure_table(spark, stats_path(store, "hourly"), STORED_STATS_SCHEMA, "day")
    ensure_table(spark, stats_path(store, "daily"), STORED_STATS_SCHEMA, "day")
    ensure_table(spark, snapshots_path(store), STORED_SNAPSHOT_SCHEMA, "period")
    refresh_catalog(ledger, store)
    incremental_rollup(ledger, store, "hourly")
    incremental_rollup(ledger, store, "daily")
    append_snapshot(ledger, store, now)
    marks = [
        ("hourly", read_cursor(spark, store, "hourly")),
        ("daily", read_cursor(spark, store, "daily")),
        ("snapshot", last_snapshot_hour(spark, store)),
    ]
    return spark.createDataFrame(marks, "target string, mark bigint")


def export_stats_json(stats: DataFrame, path: str) -> None:
    """Write stats as JSON lines with every field present (NULLs as JSON null), timestamps in ISO UTC."""
    (
        stats.select(*STATS_COLUMNS)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .json(path)
    )


def read_stats_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(path)


def publish_leaderboards(spark: SparkSession, store: str, now: float, path: str) -> DataFrame:
    """Write all leaderboards of the hour and day before ``now`` as JSON lines; return them as written.

    They are answered from the stored stats and snapshots; only the
    partitions of that hour and day are read.
    """
    hour, day = previous_period("hourly", now), previous_period("daily", now)
    boards = api.leaderboards(
        {"hourly": read_stats(spark, store, "hourly", hour, hour), "daily": read_stats(spark, store, "daily", day, day)},
        read_snapshots(spark, store, hour, hour), {"hourly": hour, "daily": day},
    )
    boards.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(boards.schema).json(path)


def responses_since(responses: DataFrame, cursor: int = 0) -> DataFrame:
    """Responses with id strictly above ``cursor``, repeated rows once; nothing else filters them."""
    cols = ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit", "bounced", "response", "creation_date"]
    return distinct_responses(responses.where(F.col("response_id") > F.lit(int(cursor))), cols)
