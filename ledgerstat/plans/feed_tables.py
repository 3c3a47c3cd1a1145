"""The feeds as tables in buckets by unit, so that legs are found without moving the outputs.

Outputs are the largest feed, and every query on legs joins them with calls
by unit. Stored once in buckets by unit, each row a single time, they stay
where they are from then on: only the much smaller calls are shuffled, into
the buckets of the outputs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.operators.legs import CALL_COLUMNS, match_outputs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.sources.ledger import LedgerTables

#: The column whose hash decides the bucket of a row.
BUCKETED_BY = {"responses": "trigger_unit", "units": "unit", "outputs": "unit"}


def store_feeds(feeds: LedgerTables, database: str, buckets: int) -> None:
    """Store responses, units and outputs as tables of ``database``, repeated rows once, replacing earlier ones.

    Choose ``buckets`` so that one bucket of the outputs, grown as far as it
    is going to, fits a task: some hundreds of megabytes.
    """
    for name, column in BUCKETED_BY.items():
        rows = getattr(feeds, name).repartition(buckets, column).distinct()
        rows.write.mode("overwrite").format("parquet").bucketBy(buckets, column).sortBy(column).saveAsTable(f"{database}.{name}")


class BucketedLedger(Ledger):
    """A ledger whose responses, units and outputs come from :func:`store_feeds`; the other feeds are small."""

    def __init__(self, spark: SparkSession, others: LedgerTables, database: str):
        super().__init__(spark, replace(others, **{name: spark.table(f"{database}.{name}") for name in BUCKETED_BY}))

    @cached_property
    def calls(self) -> DataFrame:
        dates = self.t.units.select(F.col("unit").alias("trigger_unit"), F.col("timestamp").alias("ts"))
        return self.t.responses.select(*CALL_COLUMNS).join(dates, "trigger_unit")

    @cached_property
    def addressed_legs(self) -> DataFrame:
        return match_outputs(self.calls, self.t.outputs)

    @cached_property
    def legs(self) -> DataFrame:
        return self.addressed_legs.drop("recipient")
