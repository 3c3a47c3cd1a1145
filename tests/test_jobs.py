"""Stored tables: incremental rollups, snapshots, catalogue and JSON export."""

import pytest
from pyspark.sql import functions as F

from ledgerstat.plans import jobs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.sources.ledger import LedgerTables
from tests.ledger_fixture import H, T0, tables

STATS = ["period", "address", "asset", "amount_in", "amount_out", "usd_amount_in", "usd_amount_out",
         "triggers_count", "bounced_count", "num_users"]


def keyed(df, cols=STATS):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


def grown(spark, root, max_id):
    """The feeds as they stood when responses up to ``max_id`` had been recorded."""
    t = LedgerTables.load(spark, root)
    return Ledger(spark, LedgerTables(
        responses=t.responses.where(F.col("response_id") <= max_id), units=t.units, outputs=t.outputs,
        balance_updates=t.balance_updates, asset_definitions=t.asset_definitions,
        asset_metadata=t.asset_metadata, rates=t.rates,
    ))


@pytest.mark.parametrize("timeframe", ["hourly", "daily"])
def test_incremental_equals_full_after_each_run(spark, data_dir, scratch_dir, timeframe):
    root = str(data_dir / "sf0.001")
    ids = sorted(r[0] for r in spark.read.parquet(f"{root}/responses.parquet").select("response_id").distinct().collect())
    store = f"{scratch_dir}/store"
    for cut in (ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1], ids[-1]):
        ledger = grown(spark, root, cut)
        stored = jobs.incremental_rollup(ledger, store, timeframe)
        assert keyed(stored) == keyed(ledger.stats(timeframe))


def test_incremental_picks_up_late_calls(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    first = Ledger(spark, tables(spark, [(6, "A", "U1", "T6", None, 0, 10800)], [("T6", 0, 0, "A", None, 1)]))
    jobs.incremental_rollup(first, store, "hourly")
    # A late call for hour H+1 arrives with a higher id than calls of later hours.
    late = [(6, "A", "U1", "T6", None, 0, 10800), (7, "A", "U1", "T7", None, 0, 3700), (8, "A", "U4", "T8", None, 0, 14400)]
    outs = [("T6", 0, 0, "A", None, 1), ("T7", 0, 0, "A", None, 1000000000), ("T8", 0, 0, "A", None, 3)]
    second = Ledger(spark, tables(spark, late, outs))
    stored = jobs.incremental_rollup(second, store, "hourly")
    assert keyed(stored) == keyed(second.stats("hourly"))
    assert (H + 1, "A", None, 1000000000) in [(r[0], r[1], r[2], r[3]) for r in keyed(stored)]
    assert jobs.read_cursor(spark, store, "hourly") == 7


def test_full_rollup_cursor_and_rerun(spark, data_dir, scratch_dir):
    ledger = Ledger.load(spark, str(data_dir / "sf0.001"))
    store = f"{scratch_dir}/store"
    once = keyed(jobs.full_rollup(ledger, store, "hourly"))
    twice = keyed(jobs.full_rollup(ledger, store, "hourly"))
    assert once == twice
    from ledgerstat.operators import flows
    assert jobs.read_cursor(spark, store, "hourly") == flows.high_water_mark(ledger.legs, "hourly").first()[0]


def test_append_snapshot_guard(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    store = f"{scratch_dir}/store"
    now = (H + 2) * 3600 + 59
    first = jobs.append_snapshot(ledger, store, now)
    assert first.count() == 4
    assert jobs.append_snapshot(ledger, store, now).count() == 0
    assert jobs.read_snapshots(spark, store).count() == 4
    later = jobs.append_snapshot(ledger, store, now + 3 * 3600)
    assert {r["period"] for r in jobs.read_snapshots(spark, store).collect()} == {H + 2, H + 5}
    assert later.count() == 4


def test_append_snapshot_refuses_without_metadata(spark, scratch_dir):
    t = tables(spark)
    empty = LedgerTables(**{**t.__dict__, "asset_metadata": t.asset_metadata.limit(0)})
    with pytest.raises(RuntimeError):
        jobs.append_snapshot(Ledger(spark, empty), f"{scratch_dir}/store", (H + 2) * 3600)


def test_json_export_keeps_null_asset(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    path = f"{scratch_dir}/json"
    jobs.export_stats_json(ledger.stats("hourly"), path)
    text = "".join(r[0] for r in spark.read.text(path).collect())
    assert '"asset":null' in text and '"usd_amount_in":null' in text
    assert keyed(jobs.read_stats_json(spark, path)) == keyed(ledger.stats("hourly"))
    back = jobs.read_stats_json(spark, path).where(F.col("period") == H).first()
    assert back["period_start_date"].timestamp() == T0


def test_refresh_catalog_is_idempotent(spark, data_dir, scratch_dir):
    ledger = Ledger.load(spark, str(data_dir / "odd"))
    store = f"{scratch_dir}/store"
    cols = ["asset", "name", "decimals", "registry_address", "registered_at"]
    once = keyed(jobs.refresh_catalog(ledger, store), cols)
    twice = keyed(jobs.refresh_catalog(ledger, store), cols)
    assert once == twice
    assert len(once) == ledger.t.asset_metadata.select("asset").distinct().count()


def test_startup_catch_up_twice_gives_same_marks(spark, data_dir, scratch_dir):
    ledger = Ledger.load(spark, str(data_dir / "sf0.001"))
    store = f"{scratch_dir}/store"
    now = ledger.clock()
    a = sorted(jobs.startup_catch_up(ledger, store, now).collect())
    b = sorted(jobs.startup_catch_up(ledger, store, now).collect())
    assert a == b
    assert dict(a)["snapshot"] == now // 3600
