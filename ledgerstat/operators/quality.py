"""Row-level checks on the raw ledger feeds: what a rollup cannot use, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit", "bounced", "response", "creation_date"]
OUTPUT_COLUMNS = ["unit", "message_index", "output_index", "address", "asset", "amount"]
ISSUES_SCHEMA = "table_name string, row_key string, reason string"


def _output_key():
    return F.concat_ws(":", F.col("unit"), F.col("message_index").cast("string"), F.col("output_index").cast("string"))


def _broken_rows() -> dict:
    """For each feed, the key of a row, the fault that a row can have by itself, and when it has it."""
    return {
        "responses": (F.col("response_id").cast("string"), "bad_bounced", ~F.coalesce(F.col("bounced").isin(0, 1), F.lit(False))),
        "outputs": (_output_key(), "bad_amount", ~F.coalesce(F.col("amount") > 0, F.lit(False))),
    }


def row_issues(feed: DataFrame, name: str) -> DataFrame:
    """Rows of one feed that are unusable whatever else arrives; works on streams too."""
    key, reason, broken = _broken_rows()[name]
    return feed.where(broken).select(F.lit(name).alias("table_name"), key.alias("row_key"), F.lit(reason).alias("reason"))


def cross_row_issues(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Rows that are unusable because of what other rows say, or because their trigger unit is missing."""
    known = units.select(F.col("unit").alias("trigger_unit"))
    missing = responses.select("response_id", "trigger_unit").join(known, "trigger_unit", "left_anti")
    found = [missing.select(F.lit("responses").alias("table_name"), F.col("response_id").cast("string").alias("row_key"), F.lit("missing_trigger_unit").alias("reason"))]
    for name, feed, columns, keys, reason in (
        ("responses", responses, RESPONSE_COLUMNS, ["response_id"], "conflicting_response"),
        ("outputs", outputs, OUTPUT_COLUMNS, ["unit", "message_index", "output_index"], "conflicting_output"),
    ):
        versions = feed.select(*columns).distinct().groupBy(*keys).count().where("count > 1")
        found.append(versions.select(F.lit(name).alias("table_name"), _broken_rows()[name][0].alias("row_key"), F.lit(reason).alias("reason")))
    return reduce(DataFrame.unionByName, found)


def validate_ledger(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every distinct raw row a rollup cannot use, once per broken rule."""
    alone = row_issues(responses, "responses").unionByName(row_issues(outputs, "outputs"))
    return alone.unionByName(cross_row_issues(responses, units, outputs)).distinct()


def ingest_summary(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per feed: rows read, repeated copies, quarantined distinct rows and rows kept; each feed is read once."""
    def counts(df: DataFrame, name: str, columns: list[str], bad: Column, known: DataFrame | None = None) -> DataFrame:
        kinds = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        kinds = kinds if known is None else kinds.join(known, "trigger_unit", "left")
        total = lambda column: F.coalesce(column, F.lit(0).cast("long"))
        return kinds.agg(total(F.sum("n")).alias("rows_read"), F.count(F.lit(1)).alias("kinds"), F.count_if(bad).alias("quarantined")).select(
            F.lit(name).alias("table_name"), "rows_read", (F.col("rows_read") - F.col("kinds")).alias("repeated_rows"), "quarantined",
            (F.col("kinds") - F.col("quarantined")).alias("rows_kept"))

    known = units.select(F.col("unit").alias("trigger_unit")).distinct().withColumn("known", F.lit(True))
    broken = _broken_rows()
    return reduce(DataFrame.unionByName, [
        counts(responses, "responses", RESPONSE_COLUMNS, broken["responses"][2] | F.col("known").isNull(), known),
        counts(units, "units", ["unit", "timestamp", "main_chain_index"], F.col("timestamp").isNull()),
        counts(outputs, "outputs", OUTPUT_COLUMNS, broken["outputs"][2]),
    ])


def clean_feeds(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> dict[str, DataFrame]:
    """Distinct usable rows of each feed, and the quarantined rows with their reason."""
    r = responses.select(*RESPONSE_COLUMNS).distinct()
    known = units.select(F.col("unit").alias("trigger_unit")).distinct()
    bad_bounced = ~F.col("bounced").isin(0, 1) | F.col("bounced").isNull()
    r_ok = r.join(known, "trigger_unit", "left_semi").where(~bad_bounced)
    u = units.select("unit", "timestamp", "main_chain_index").distinct()
    u_ok = u.where(F.col("timestamp").isNotNull())
    o = outputs.select(*OUTPUT_COLUMNS).distinct()
    o_ok = o.where(F.col("amount") > 0)
    bad = [
        ("responses", r.join(known, "trigger_unit", "left_anti"), F.col("response_id").cast("string"), "missing_trigger_unit"),
        ("responses", r.where(bad_bounced), F.col("response_id").cast("string"), "bad_bounced"),
        ("units", u.where(F.col("timestamp").isNull()), F.col("unit"), "null_timestamp"),
        ("outputs", o.where(~(F.col("amount") > 0) | F.col("amount").isNull()), _output_key(), "bad_amount"),
    ]
    # The row itself goes along as JSON, so that it can be mended and loaded again.
    rows = [
        df.select(F.lit(name).alias("table_name"), key.alias("row_key"), F.lit(reason).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df, key, reason in bad
    ]
    return {"responses": r_ok, "units": u_ok, "outputs": o_ok, "quarantine": reduce(DataFrame.unionByName, rows)}
