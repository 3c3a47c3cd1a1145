"""The asset catalogue: registrations, display metadata and symbol lookup."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstat.settings import ALL, BASE_DECIMALS, BASE_SYMBOL

CATALOG_COLUMNS = ["asset", "name", "decimals", "registry_address", "registered_at"]


def newest_registrations(metadata: DataFrame) -> DataFrame:
    """One row per asset: its registration with the greatest ``registered_at``."""
    newest = metadata.groupBy("asset").agg(
        F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c != "asset"]), "registered_at").alias("r")
    )
    return newest.select("asset", "r.*")


def refresh_asset_metadata(current: DataFrame | None, registrations: DataFrame) -> DataFrame:
    """Upsert registrations into a catalogue; each asset keeps its newest registration.

    Assets without a new registration keep their catalogue row. Applying the
    same registrations twice changes nothing.
    """
    regs = registrations.select(*CATALOG_COLUMNS)
    if current is not None:
        regs = current.select(*CATALOG_COLUMNS).unionByName(regs)
    return newest_registrations(regs)


def asset_catalog(metadata: DataFrame) -> DataFrame:
    """Every asset with a registration, with its current symbol (name) and decimals."""
    return newest_registrations(metadata).select("asset", "name", "decimals")


def enrich(df: DataFrame, metadata: DataFrame, asset_col: str = "asset") -> DataFrame:
    """Add ``decimals`` and ``symbol`` for the row's asset.

    The base coin (NULL) gets 9 and 'GBYTE'; an asset without metadata gets
    NULL for both. The catalogue join is a left join on the asset id; AQE
    broadcasts the catalogue when its measured size is small.
    """
    cat = newest_registrations(metadata).select(
        F.col("asset").alias("_cat_asset"), F.col("decimals").alias("_cat_decimals"), F.col("name").alias("_cat_name")
    )
    joined = df.join(cat, df[asset_col] == cat["_cat_asset"], "left")
    is_base = F.col(asset_col).isNull()
    return joined.withColumn(
        "decimals", F.when(is_base, F.lit(BASE_DECIMALS)).otherwise(F.col("_cat_decimals")).cast("int")
    ).withColumn(
        "symbol", F.when(is_base, F.lit(BASE_SYMBOL)).otherwise(F.col("_cat_name"))
    ).drop("_cat_asset", "_cat_decimals", "_cat_name")


def with_decimals_of(df: DataFrame, metadata: DataFrame, asset) -> DataFrame:
    """Add ``decimals`` of one requested asset to every row (NULL when no asset is chosen)."""
    if asset is ALL:
        return df.withColumn("decimals", F.lit(None).cast("int"))
    staged = df.withColumn("_req_asset", F.lit(asset).cast("string"))
    return enrich(staged, metadata, "_req_asset").drop("_req_asset", "symbol")


def enrich_assets(outputs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Decimals and symbol of every distinct asset seen in payments, NULL (base coin) included."""
    seen = outputs.select("asset").distinct()
    return enrich(seen, metadata).select("asset", "decimals", "symbol")


def missing_assets(legs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Non-base assets moved in contract payments that have no metadata row."""
    moved = legs.select("asset").where(F.col("asset").isNotNull()).distinct()
    return moved.join(metadata.select("asset"), "asset", "left_anti")


RESOLVE_SCHEMA = T.StructType([T.StructField("input", T.StringType())])


def resolve_assets(inputs: DataFrame, metadata: DataFrame, definitions: DataFrame) -> DataFrame:
    """Map user-supplied asset ids or symbols (column ``input``) to asset ids.

    NULL gives NULL (the base coin). An input equal to a known asset id gives
    itself; otherwise the smallest asset id whose newest registration's name
    equals it exactly; otherwise the input passes through unchanged.
    """
    inputs = inputs.select("input").distinct()
    ids = definitions.select("asset").unionByName(metadata.select("asset")).distinct().withColumn("_is_id", F.lit(True))
    by_name = (
        newest_registrations(metadata)
        .where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("_name"))
        .agg(F.min("asset").alias("_by_name"))
    )
    out = (
        inputs.join(ids, inputs["input"] == ids["asset"], "left")
        .join(by_name, inputs["input"] == by_name["_name"], "left")
    )
    resolved = F.when(F.col("input").isNull(), F.lit(None).cast("string")).when(
        F.col("_is_id"), F.col("input")
    ).otherwise(F.coalesce(F.col("_by_name"), F.col("input")))
    return out.select("input", resolved.alias("asset"))


def resolve_asset(spark: SparkSession, metadata: DataFrame, definitions: DataFrame, value):
    """Resolve one query parameter: ``ALL`` and ``None`` pass through, a string is looked up."""
    if value is ALL or value is None:
        return value
    one = spark.createDataFrame([(str(value),)], RESOLVE_SCHEMA)
    return resolve_assets(one, metadata, definitions).first()["asset"]


def _folded(text: Column) -> Column:
    """Simple case folding: lower case, with one letter for those that it leaves apart, such as the two small sigmas."""
    apart = [c for c in map(chr, range(sys.maxunicode + 1)) if c.lower() == c != c.casefold() and len(c.casefold()) == 1]
    # Three letters that fold to one letter, but have longer forms in Python's full folding.
    more = {"\u1fd3": "\u0390", "\u1fe3": "\u03b0", "\ufb05": "\ufb06"}
    return F.translate(F.lower(text), "".join([*apart, *more]), "".join([*(c.casefold() for c in apart), *more.values()]))


def symbol_collisions(metadata: DataFrame) -> DataFrame:
    """Symbols naming more than one asset, exactly or up to case and surrounding white space."""
    named = newest_registrations(metadata).where(F.col("name").isNotNull())
    key = _folded(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""))
    grouped = named.groupBy(key.alias("key")).agg(
        F.count("asset").alias("assets"),
        F.count_distinct("name").alias("exact_names"),
        F.min("asset").alias("smallest_asset"),
    )
    return grouped.where(F.col("assets") >= 2)
