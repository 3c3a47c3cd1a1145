"""Leaderboard ranks without an unpartitioned window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead:

* with a limit k, ``orderBy(...).limit(k)`` keeps at most k rows per task
  (a top-k plan), and only those k rows are numbered;
* without a limit, the rows are sorted globally (range partitioning), the
  sorted result is checkpointed to the shared folder so its partitioning is
  fixed, each row takes its position inside its partition, and a table with
  one row per partition supplies each partition's offset.

Ranks are 1-based and dense in position (no ties): callers pass a total
order, ending with a unique key as tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstat.session import cut_lineage
from ledgerstat.settings import MAX_LIMIT


def _positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in the total ``order``."""
    ordered = cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, never by data volume.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return ordered.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_offset") + local).drop(
        "_part", "_mid", "_offset"
    )


def rank_rows(df: DataFrame, order: list[Column], limit: int | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` in ``order``; keep only ranks up to ``limit`` when given."""
    if limit is not None:
        top = df.orderBy(*order).limit(int(limit)).coalesce(1)
        w = Window.partitionBy(F.lit(0)).orderBy(*order)
        return top.withColumn(name, F.row_number().over(w))
    return _positions(df, order).withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_pos")


def rank_within(
    df: DataFrame, groups: list[str], order: list[Column], limit: int | None = None, name: str = "rank"
) -> DataFrame:
    """Add a 1-based ``rank`` inside each group; keep ranks up to ``limit`` when given.

    With a limit that a leaderboard can have, Spark cuts each group to it
    before the shuffle. Otherwise a rank is the position in the global
    (groups, order) sort minus the group's first position. No group is ever
    gathered into one task.
    """
    if limit is not None and limit <= MAX_LIMIT:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col(name) <= limit)
    pos = _positions(df, [F.col(g).asc_nulls_first() for g in groups] + list(order))
    cond = None
    firsts = pos.groupBy(*groups).agg(F.min("_pos").alias("_first"))
    for g in groups:
        c = pos[g].eqNullSafe(firsts[g])
        cond = c if cond is None else cond & c
    out = pos.join(firsts, cond, "inner").select(
        pos["*"], (pos["_pos"] - firsts["_first"] + 1).cast("int").alias(name)
    ).drop("_pos")
    if limit is not None:
        out = out.where(F.col(name) <= limit)
    return out


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows strictly earlier in ``order_col``.

    A prefix maximum without a global window: rows are sorted and
    checkpointed; each partition takes its running maximum locally, and a
    table with one row per partition carries the maxima of all earlier
    partitions. ``order_col`` must be unique.
    """
    ordered = cut_lineage(df.orderBy(order_col).withColumn("_part", F.spark_partition_id()))
    local = ordered.withColumn(
        "_local_max",
        F.max(value_col).over(
            Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    part_max = ordered.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    carry = part_max.withColumn(
        "_carry", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", "_carry")
    joined = local.join(F.broadcast(carry), "_part")
    return joined.withColumn(out_col, F.greatest(F.col("_local_max"), F.col("_carry"))).drop(
        "_part", "_local_max", "_carry"
    )
