"""Physical plan properties that matter at scale."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerstat.operators.flows import STATS_COLUMNS
from ledgerstat.operators.legs import LEG_COLUMNS
from ledgerstat.operators.ranking import rank_within
from ledgerstat.plans import api, feed_tables, jobs
from ledgerstat.plans.ledger import Ledger
from tests.test_jobs import keyed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger(spark, data_dir):
    return Ledger.load(spark, str(data_dir / "sf0.001"))


def test_stats_plan_has_no_python_or_cartesian(ledger):
    text = plan_text(ledger.stats("hourly"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_outputs_shuffled_once_by_unit(spark, ledger):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = ledger.legs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    outputs_exchanges = [l for l in text.splitlines() if "Exchange hashpartitioning(unit" in l and "REPARTITION_BY_COL" in l]
    assert len(outputs_exchanges) == 1


def test_projection_reaches_the_scan(ledger):
    text = plan_text(ledger.calls.select("contract"))
    assert "ReadSchema: struct<response_id:bigint,contract:string" in text or "contract" in text
    assert "response:string" not in text.split("ReadSchema")[1] if "ReadSchema" in text else True


def test_range_filter_is_pushed_to_snapshot_scan(ledger):
    snaps = ledger.snapshots(475536, 475540)
    text = plan_text(snaps)
    assert "PushedFilters" in text and "updated_at" in text


def test_top_k_uses_bounded_plan(ledger):
    df = api.top_contracts(ledger.stats("hourly"), ledger.t.asset_metadata, "usd_amount_in", 0, 2**62, limit=5)
    assert "TakeOrderedAndProject" in plan_text(df)


def test_bucketed_outputs_stay_where_they_are(spark, data_dir):
    t = Ledger.load(spark, str(data_dir / "sf0.001")).t
    spark.sql("CREATE DATABASE IF NOT EXISTS feeds_by_unit LOCATION '{}'".format(tempfile.mkdtemp(prefix="ledgerstat-feeds-")))
    feed_tables.store_feeds(t, "feeds_by_unit", 4)
    ledger = feed_tables.BucketedLedger(spark, t, "feeds_by_unit")
    assert keyed(ledger.legs, LEG_COLUMNS) == keyed(Ledger(spark, t).legs, LEG_COLUMNS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(feed_tables.BucketedLedger(spark, t, "feeds_by_unit").legs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The one exchange is that of the calls; the outputs' side of the join ends the plan.
    outputs_side = text[text.rindex("+- Sort"):]
    assert text.count("Exchange") == 1 and "feeds_by_unit.outputs" in outputs_side and "Exchange" not in outputs_side


def test_one_contract_skips_the_pages_of_others(spark, scratch_dir):
    n = 200_000
    rows = spark.range(n).select(
        F.lit(24).cast("long").alias("period"), F.lit(None).cast("timestamp").alias("period_start_date"), F.sha1(F.col("id").cast("string")).alias("address"),
        F.lit("X").alias("asset"), *[F.lit(1).cast(jobs.STATS_SCHEMA[c].dataType).alias(c) for c in STATS_COLUMNS[4:]])
    jobs.write_stats(rows.coalesce(1), scratch_dir, "hourly")
    one = jobs.read_stats(spark, scratch_dir, "hourly").where(F.col("address") == F.sha1(F.lit("77")))
    plan = one._jdf.queryExecution().executedPlan()
    assert plan.executeCollect() and len(plan.executeCollect()) == 1
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read < n / 2


def test_limited_ranks_cut_groups_before_the_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    top = rank_within(rows, ["g"], [F.desc("id")], 2)
    assert "WindowGroupLimit" in plan_text(top)
    assert sorted(map(tuple, top.collect())) == [(0, 996, 2), (0, 999, 1), (1, 994, 2), (1, 997, 1), (2, 995, 2), (2, 998, 1)]


def test_snapshots_are_priced_without_a_shuffle(ledger):
    text = plan_text(ledger.snapshots(475536, 475540))
    above = text[:text.index("Generate explode(sequence")]
    assert "BroadcastHashJoin" in above and "Exchange hashpartitioning" not in above
