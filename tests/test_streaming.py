"""Streams against the batch results they must equal once all input is processed."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerstat.plans import runs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.plans.leg_store import LegStore
from ledgerstat.streaming import ledger_stream
from tests.ledger_fixture import H, tables, ts


def keyed(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


STATS = ["period", "address", "asset", "amount_in", "amount_out", "usd_amount_in", "usd_amount_out",
         "triggers_count", "bounced_count", "num_users"]


def test_stream_legs_equal_batch_legs(spark, data_dir):
    root = str(data_dir / "odd")
    got = runs.stream_ledger_legs(spark, root)
    cols = got.columns
    assert keyed(got, cols) == keyed(Ledger.load(spark, root).legs, cols)


def test_stream_hourly_equals_batch_up_to_watermark(spark, data_dir):
    root = str(data_dir / "sf0.01")
    delay = 49 * 3600
    ledger = Ledger.load(spark, root)
    w = ledger.legs.agg(F.max("ts")).first()[0] - delay
    expected = ledger.stats("hourly").where((F.col("period") + 1) * 3600 <= w)
    got = runs.stream_hourly_stats(spark, root, delay)
    assert keyed(got, STATS) == keyed(expected, STATS)


def test_stream_restart_changes_nothing(spark, data_dir):
    """Stop after part of the input, restart on the full input: same final table."""
    from ledgerstat.streaming import ledger_stream

    src = str(data_dir / "sf0.001")
    work = tempfile.mkdtemp(prefix="ledgerstat-restart-")
    feeds = f"{work}/feeds"
    for name in ["units", "outputs", "responses"]:
        os.makedirs(f"{feeds}/{name}")
    # First run sees units and outputs but only half of the responses.
    responses = spark.read.parquet(f"{src}/responses.parquet")
    cut = responses.agg(F.expr("percentile_approx(response_id, 0.5)")).first()[0]
    spark.read.parquet(f"{src}/units.parquet").write.mode("overwrite").parquet(f"{feeds}/units/a")
    spark.read.parquet(f"{src}/outputs.parquet").write.mode("overwrite").parquet(f"{feeds}/outputs/a")
    responses.where(F.col("response_id") <= cut).write.mode("overwrite").parquet(f"{feeds}/responses/a")
    legs_path, ck = f"{work}/legs", f"{work}/ck"
    q = ledger_stream.start_legs_stream(spark, f"{feeds}/responses/*", f"{feeds}/units/*", f"{feeds}/outputs/*", legs_path, ck)
    q.awaitTermination()
    responses.where(F.col("response_id") > cut).write.mode("overwrite").parquet(f"{feeds}/responses/b")
    q = ledger_stream.start_legs_stream(spark, f"{feeds}/responses/*", f"{feeds}/units/*", f"{feeds}/outputs/*", legs_path, ck)
    q.awaitTermination()
    got = LegStore(spark, legs_path).legs()
    expected = Ledger.load(spark, src).legs
    assert keyed(got, got.columns) == keyed(expected, got.columns)


def test_stream_validate_equals_batch(spark, data_dir):
    from ledgerstat.operators.quality import validate_ledger

    root = str(data_dir / "odd")
    got = runs.stream_validate_ledger(spark, root)
    t = Ledger.load(spark, root).t
    expected = validate_ledger(t.responses, t.units, t.outputs)
    cols = ["table_name", "row_key", "reason"]
    assert keyed(got, cols) == keyed(expected, cols)


def test_snapshot_stream_completes_hours_that_a_stop_left_out(spark, scratch_dir, monkeypatch):
    t, last = tables(spark), H + 4
    later = spark.createDataFrame([("C", "base", 5, ts(last * 3600 + 10))], t.balance_updates.schema)
    ledger = Ledger(spark, replace(t, balance_updates=t.balance_updates.unionByName(later)))
    ledger.t.balance_updates.write.parquet(f"{scratch_dir}/feed")
    write = ledger_stream._overwrite_periods

    def stopped(rows, path, partition="period"):
        write(rows.where(F.col("period") == last), path, partition)
        raise RuntimeError("stopped after writing only the last hour")

    def run():
        ledger_stream.start_snapshot_stream(
            spark, f"{scratch_dir}/feed", ledger.t.asset_definitions, ledger.unit_ticks, f"{scratch_dir}/log",
            f"{scratch_dir}/snapshots", f"{scratch_dir}/checkpoint", last - 3, 0).awaitTermination()

    monkeypatch.setattr(ledger_stream, "_overwrite_periods", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ledger_stream, "_overwrite_periods", write)
    run()
    columns = ["period", "address", "asset", "balance", "usd_balance"]
    stored = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/snapshots").select(columns).collect()}
    assert stored == {tuple(r) for r in ledger.snapshots(last - 3, last).select(columns).collect()}
    assert len({r[0] for r in stored}) > 1


def test_snapshot_stream_keeps_latest_balances_only(spark, data_dir, scratch_dir):
    """Batches of a few days each: the same snapshots as in one go, from a table that doesn't grow with the feed."""
    ledger = Ledger.load(spark, str(data_dir / "sf0.001"))
    updates = ledger.t.balance_updates
    days = [r[0] for r in updates.select(F.to_date("updated_at").alias("d")).distinct().orderBy("d").collect()]
    bounds = [days[0], *days[-24::8], None]
    for low, high in zip(bounds, bounds[1:]):
        rows = updates.where(F.to_date("updated_at") >= low)
        (rows if high is None else rows.where(F.to_date("updated_at") < high)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        ledger_stream.start_snapshot_stream(
            spark, f"{scratch_dir}/feed", ledger.t.asset_definitions, ledger.unit_ticks, f"{scratch_dir}/latest", f"{scratch_dir}/snapshots",
            f"{scratch_dir}/checkpoint", 475536, 0).awaitTermination()
    columns = ["period", "address", "asset", "balance", "usd_balance"]
    last = updates.agg(F.max(F.unix_seconds("updated_at"))).first()[0] // 3600
    assert keyed(spark.read.parquet(f"{scratch_dir}/snapshots"), columns) == keyed(ledger.snapshots(475536, last), columns)
    kept = spark.read.parquet(f"{scratch_dir}/latest/{(len(bounds) - 2) % 2}")
    held = updates.select("address", "asset").distinct().count()
    assert kept.count() <= held + updates.where(F.unix_seconds("updated_at") > last * 3600).count() < updates.count()


def test_legs_arrive_in_any_order_and_once(spark, scratch_dir):
    """Units, outputs and calls of the sample come in small batches, shuffled, with copies, and one batch is repeated."""
    t = tables(spark)
    feeds = {"responses": t.responses, "units": t.units, "outputs": t.outputs}
    store = LegStore(spark, scratch_dir)
    for batch in range(5):
        part = {n: f.where(F.pmod(F.xxhash64(*[c for c in f.columns if c != "response"]), F.lit(5)).isin(batch, (batch + 3) % 5)) for n, f in feeds.items()}
        for _ in range(1 + (batch == 2)):
            store.take_in(batch, **part)
    got = store.legs()
    assert keyed(got, got.columns) == keyed(Ledger(spark, t).legs, got.columns)


def test_settled_rows_leave_the_leg_store(spark, data_dir, scratch_dir):
    t = Ledger.load(spark, str(data_dir / "sf0.001")).t
    store = LegStore(spark, scratch_dir, keep_seconds=3600)
    store.take_in(0, t.responses, t.units, t.outputs)
    assert spark.read.parquet(f"{scratch_dir}/kept/0/outputs").count() < 0.1 * t.outputs.count()
    assert spark.read.parquet(f"{scratch_dir}/kept/0/responses").count() < 0.1 * t.responses.count()
