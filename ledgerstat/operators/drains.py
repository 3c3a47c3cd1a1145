"""Drains: balances that lose at least half of their value within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_MICROS = 3600 * 1_000_000
PAIR = ["address", "asset"]


def with_drains(updates: DataFrame) -> DataFrame:
    """Balance updates with ``peak``, the highest balance in the hour before each, ``is_drain``, and ``was_drain`` of the update before.

    ``updates`` may have a column ``known``: whether an update is a drain, where
    that was found earlier. Time is cut into hours, and every update is also
    seen by the hour after its own; what lies further back reaches an hour as
    one balance. So no task holds more than two hours of a balance's updates.
    """
    at = F.unix_micros("updated_at")
    known = F.col("known") if "known" in updates.columns else F.lit(None).cast("boolean")
    rows = updates.select(*PAIR, "updated_at", "balance", known.alias("known"), at.alias("at"), F.floor(at / F.lit(SPAN_MICROS)).alias("hour"))
    rows = rows.dropDuplicates([*PAIR, "updated_at"])

    by_hour = Window.partitionBy(*PAIR).orderBy("hour")
    seen = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("hour", F.col("hour") + F.col("later"))
    last = rows.groupBy(*PAIR, "hour").agg(F.max_by("balance", "at").alias("balance"))
    back = by_hour.rangeBetween(Window.unboundedPreceding, -2)
    carried = last.select(*PAIR, "hour", F.last("balance").over(back).alias("carried"))

    times = Window.partitionBy(*PAIR, "hour").orderBy("at")
    within = F.max("balance").over(times.rangeBetween(-SPAN_MICROS, -1))
    entering = F.last("balance").over(times.rangeBetween(Window.unboundedPreceding, -SPAN_MICROS))
    peaks = seen.select("*", within.alias("within"), entering.alias("entering")).where("later = 0").join(carried, [*PAIR, "hour"])
    peaks = peaks.withColumn("peak", F.greatest("within", F.coalesce("entering", "carried")))
    # Compared by difference, as twice a balance could exceed a long.
    fell = F.coalesce((F.col("peak") > 0) & (F.col("balance") <= F.col("peak") - F.col("balance")), F.lit(False))
    peaks = peaks.select(*PAIR, "updated_at", "at", "hour", "balance", "peak", F.coalesce("known", fell).alias("is_drain"))

    ends = peaks.groupBy(*PAIR, "hour").agg(F.max_by("is_drain", "at").alias("ended"))
    ends = ends.select(*PAIR, "hour", F.lag("ended").over(by_hour).alias("ended"))
    before = F.coalesce(F.lag("is_drain").over(times), F.col("ended"), F.lit(False))
    return peaks.join(ends, [*PAIR, "hour"]).select(*PAIR, "updated_at", "balance", "peak", "is_drain", before.alias("was_drain"))


def remembered(flagged: DataFrame, upto_micros: int) -> DataFrame:
    """The updates that drains after ``upto_micros`` depend on: each pair's last one an hour before, and all since.

    ``known`` is set where no later arrival can change it.
    """
    at = F.unix_micros("updated_at")
    columns = [*PAIR, "updated_at", "balance", F.when(at <= F.lit(upto_micros), F.col("is_drain")).alias("known")]
    since = at > F.lit(upto_micros - SPAN_MICROS)
    last = flagged.where(~since).groupBy(*PAIR).agg(F.max_by(F.struct("updated_at", "balance", "is_drain"), "updated_at").alias("u"))
    return flagged.where(since).select(*columns).unionByName(last.select(*PAIR, "u.*").select(*columns))
