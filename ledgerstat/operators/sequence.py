"""Next-event lookup within an ordered series, without one task per series.

``lead`` over ``partitionBy(series)`` would put every event of a series in
one task. Here the series is cut into time buckets: ``lead`` runs inside each
(series, bucket), and the last event of a bucket takes the first event of the
next non-empty bucket from a per-series table that has one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_time(df: DataFrame, keys: list[str], time_col: str, out_col: str, bucket_seconds: int = 86400) -> DataFrame:
    """Add ``out_col`` = the next distinct ``time_col`` of the same keys (NULL for the last).

    Rows must be unique on (keys, time_col).
    """
    b = F.floor(F.col(time_col) / F.lit(bucket_seconds))
    staged = df.withColumn("_nb", b)
    inner = Window.partitionBy(*keys, "_nb").orderBy(time_col)
    staged = staged.withColumn("_lead", F.lead(time_col).over(inner))

    firsts = staged.groupBy(*keys, "_nb").agg(F.min(time_col).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_nb")
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(by_bucket)).drop("_first")

    cond = None
    for k in keys:
        c = staged[k].eqNullSafe(firsts[k])
        cond = c if cond is None else cond & c
    cond = cond & (staged["_nb"] == firsts["_nb"])
    out = staged.join(firsts, cond, "left").select(
        staged["*"], F.coalesce(staged["_lead"], firsts["_next_first"]).alias(out_col)
    )
    return out.drop("_nb", "_lead")
