"""Sorted slices: windows over long series without one task for each series.

Rows are sorted over the whole table and cut into slices of even size, one for
each partition. A window runs within a slice and series; what goes on from one
slice to the next is one small row for each slice and series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.session import stored

SLICE = "_slice"


def sliced(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with the number of its slice in the sort order of ``order``; stored, as another run could cut elsewhere."""
    return stored(df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id()), "slices")
