"""A ledger's feeds and the derived tables every query starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.operators import assets, balances, flows, legs, rates
from ledgerstat.settings import HOUR_SECONDS
from ledgerstat.sources.ledger import LedgerTables

# Default span of the snapshot backfill: the hours of April 2024.
DEFAULT_FIRST_HOUR = 475536
DEFAULT_LAST_HOUR = 476255


class Ledger:
    """Lazy derived tables of one ledger. Nothing runs until an action."""

    def __init__(self, spark: SparkSession, tables: LedgerTables):
        self.spark = spark
        self.t = tables

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(spark, LedgerTables.load(spark, root))

    @cached_property
    def calls(self) -> DataFrame:
        """Clean calls: distinct responses whose trigger unit exists, with ``ts``."""
        return legs.clean_calls(self.t.responses, self.t.units)

    @cached_property
    def legs(self) -> DataFrame:
        return legs.ledger_legs(self.t.responses, self.t.units, self.t.outputs)

    @cached_property
    def addressed_legs(self) -> DataFrame:
        return legs.addressed_legs(self.t.responses, self.t.units, self.t.outputs)

    @cached_property
    def unit_ticks(self) -> DataFrame:
        return rates.unit_rate_ticks(self.t.rates, self.t.asset_metadata)

    def stats(self, timeframe) -> DataFrame:
        """Closed-period statistics of the timeframe, valued in USD."""
        return flows.flow_stats(self.legs, self.unit_ticks, timeframe)

    def snapshot(self, hour: int) -> DataFrame:
        return balances.balance_snapshot(self.t.balance_updates, self.t.asset_definitions, self.unit_ticks, hour)

    def snapshots(self, first_hour: int = DEFAULT_FIRST_HOUR, last_hour: int = DEFAULT_LAST_HOUR) -> DataFrame:
        return balances.snapshot_history(
            self.t.balance_updates, self.t.asset_definitions, self.unit_ticks, first_hour, last_hour
        )

    def resolve(self, asset):
        """Resolve a user-supplied asset id or symbol (``ALL`` and ``None`` pass through)."""
        return assets.resolve_asset(self.spark, self.t.asset_metadata, self.t.asset_definitions, asset)

    # Parameter defaults derived from the data.

    def clock(self) -> int:
        """The ledger's own "now": the newest trigger unit time, in epoch seconds; 0 without calls."""
        return int(self.calls.agg(F.max("ts")).first()[0] or 0)

    def previous_hour(self) -> int:
        return self.clock() // HOUR_SECONDS - 1

    def busiest_contract(self) -> str:
        """The contract with most calls (ties: smallest address); empty without calls."""
        row = (
            self.calls.groupBy("contract")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("contract").asc())
            .first()
        )
        return row["contract"] if row else ""


__all__ = ["Ledger", "DEFAULT_FIRST_HOUR", "DEFAULT_LAST_HOUR"]
