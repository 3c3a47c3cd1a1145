"""As-of lookup: for each probe, the latest tick at or before its instant.

Spark has no as-of join, so it is composed from windows that never hold an
unbounded group:

1. Time is cut into buckets of ``bucket_seconds``. Within one (key, bucket),
   ticks and probes are merged in time order and each probe takes the last
   tick before it. Such a group holds at most one bucket of one key's ticks
   and distinct probe instants.
2. For probes with no tick earlier in their own bucket, the carry-in is the
   last tick of the nearest earlier bucket: ticks are first reduced to one
   row per (key, bucket) (partial aggregation), so the per-key window that
   carries them forward holds one row per bucket, bounded by the time span
   and not by the data volume.

Probes are de-duplicated on (key, instant) first, so a hot key with many
legs at the same instant costs one lookup; callers join the result back on
(key, instant) with an equi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _key_cond(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def asof_lookup(
    probes: DataFrame,
    ticks: DataFrame,
    keys: list[str],
    probe_time: str,
    tick_time: str,
    values: list[str],
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Return distinct (keys, probe_time) with ``values`` of the tick in force.

    A tick is in force at instant t when it is the tick with the greatest
    ``tick_time <= t`` for the same keys (NULL keys match NULL). Probes with
    no such tick get NULL values. Times are numbers in seconds (fractions
    allowed); equal tick times must carry equal values.
    """
    B = F.lit(bucket_seconds)
    p = probes.select(*keys, F.col(probe_time).alias("_t")).distinct()
    t = ticks.select(*keys, F.col(tick_time).alias("_t"), F.struct(*[F.col(v) for v in values]).alias("_v"))

    merged = (
        t.select(*keys, "_t", F.lit(0).alias("_kind"), "_v")
        .unionByName(p.select(*keys, "_t", F.lit(1).alias("_kind"), F.lit(None).cast(t.schema["_v"].dataType).alias("_v")))
        .withColumn("_b", F.floor(F.col("_t") / B))
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = (
        merged.withColumn("_local", F.last("_v", ignorenulls=True).over(in_bucket))
        .where(F.col("_kind") == 1)
        .select(*keys, "_t", "_b", "_local")
    )

    last_per_bucket = (
        merged.groupBy(*keys, "_b")
        .agg(F.max_by(F.col("_v"), F.when(F.col("_kind") == 0, F.col("_t"))).alias("_last"))
    )
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_bucket.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier)).select(*keys, "_b", "_carry")

    cond = _key_cond(local, carry, keys) & (local["_b"] == carry["_b"])
    joined = local.join(carry, cond, "left").select(
        *[local[k] for k in keys], local["_t"], local["_local"], carry["_carry"]
    )
    found = F.coalesce(F.col("_local"), F.col("_carry"))
    return joined.select(*keys, F.col("_t").alias(probe_time), *[found[v].alias(v) for v in values])


def attach_asof(
    rows: DataFrame,
    ticks: DataFrame,
    keys: list[str],
    row_time: str,
    tick_time: str,
    values: list[str],
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Left-join ``rows`` with the tick values in force at each row's ``row_time``."""
    found = asof_lookup(rows, ticks, keys, row_time, tick_time, values, bucket_seconds)
    cond = _key_cond(rows, found, keys) & (rows[row_time] == found[row_time])
    return rows.join(found, cond, "left").select(rows["*"], *[found[v] for v in values])
