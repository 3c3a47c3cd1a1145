"""Declared schemas and readers for the ledger feeds.

Every feed is read with an explicit schema (no inference), so a file with a
drifted type fails at the scan instead of deep inside a join. Any DataFrame
with these columns works with the operators; the readers are a convenience.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("contract", T.StringType()),
    T.StructField("trigger_address", T.StringType()),
    T.StructField("trigger_unit", T.StringType()),
    T.StructField("response_unit", T.StringType()),
    T.StructField("bounced", T.IntegerType()),
    T.StructField("response", T.StringType()),
    T.StructField("creation_date", T.TimestampType()),
])

UNITS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("main_chain_index", T.LongType()),
])

OUTPUTS = T.StructType([
    T.StructField("unit", T.StringType()),
    T.StructField("message_index", T.IntegerType()),
    T.StructField("output_index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("amount", T.LongType()),
])

BALANCE_UPDATES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("balance", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

ASSET_DEFINITIONS = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("cap", T.LongType()),
    T.StructField("definer_address", T.StringType()),
    T.StructField("is_private", T.IntegerType()),
])

ASSET_METADATA = T.StructType([
    T.StructField("asset", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("registry_address", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

RATES = T.StructType([
    T.StructField("pair", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("valid_from", T.LongType()),
])

FEED_SCHEMAS = {
    "responses": RESPONSES,
    "units": UNITS,
    "outputs": OUTPUTS,
    "balance_updates": BALANCE_UPDATES,
    "asset_definitions": ASSET_DEFINITIONS,
    "asset_metadata": ASSET_METADATA,
    "rates": RATES,
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed as a stream of appended Parquet files.

    ``path`` is a folder (or glob) that new files are appended to.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class LedgerTables:
    """The seven feeds of one ledger, as DataFrames."""

    responses: DataFrame
    units: DataFrame
    outputs: DataFrame
    balance_updates: DataFrame
    asset_definitions: DataFrame
    asset_metadata: DataFrame
    rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "LedgerTables":
        return cls(**{name: read_feed(spark, root, name) for name in FEED_SCHEMAS})
