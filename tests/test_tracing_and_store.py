"""Fund tracing against a plain loop; repair and leaderboards on a small stored ledger."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerstat.operators.tracing import payments, trace_funds
from ledgerstat.plans import api, jobs, runs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.sources.ledger import LedgerTables
from tests.ledger_fixture import H, tables


def test_trace_funds_follows_time_order(spark, data_dir):
    t = LedgerTables.load(spark, str(data_dir / "odd"))
    source = t.responses.groupBy("contract").count().orderBy(F.desc("count")).first()["contract"]
    got = {r["address"]: (r["reached_at"], r["payments"]) for r in trace_funds(t.responses, t.units, t.outputs, source).collect()}
    rows = {(r["sender"], r["recipient"], r["ts"], r["unit"], r["message_index"], r["output_index"])
            for r in payments(t.responses, t.units, t.outputs).collect()}
    reached, moved = {source: 0}, True
    while moved:
        moved = False
        for sender, recipient, ts, *_ in rows:
            if reached.get(sender, ts + 1) <= ts < reached.get(recipient, ts + 1):
                reached[recipient], moved = ts, True
    carried = [r for r in rows if reached.get(r[0], r[2] + 1) <= r[2]]
    expected = {a: (at, len({r[3:] for r in carried if r[1] == a})) for a, at in reached.items() if a != source}
    assert got == expected and len(got) > 10


def test_trace_funds_from_the_hand_worked_ledger(spark):
    t = tables(spark)
    # U2 pays A after A's last payment to U1 and U3, then A refunds U2.
    got = trace_funds(t.responses, t.units, t.outputs, "U2").select("address").collect()
    assert {r["address"] for r in got} == {"A", "B"}
    assert trace_funds(t.responses, t.units, t.outputs, "nobody").count() == 0


@pytest.mark.parametrize("unseen", [1, 4])
def test_repair_restores_what_a_rollup_missed(spark, scratch_dir, unseen):
    ledger = Ledger(spark, tables(spark))
    partial = replace(ledger.t, responses=ledger.t.responses.where(F.col("response_id") != unseen))
    jobs.full_rollup(Ledger(spark, partial), scratch_dir, "hourly")
    true = {tuple(r) for r in ledger.stats("hourly").collect()}
    stored = {tuple(r) for r in jobs.read_stats(spark, scratch_dir, "hourly").collect()}
    key = lambda rows: {(r[0], r[2], r[3]) for r in rows}
    faults = jobs.repair_stats(ledger, scratch_dir, "hourly").collect()
    assert {(f["period"], f["address"], f["asset"]) for f in faults} == key(true ^ stored) != set()
    assert {f["problem"] for f in faults} <= {"missing", "wrong"}
    assert {tuple(r) for r in jobs.read_stats(spark, scratch_dir, "hourly").collect()} == true
    assert jobs.repair_stats(ledger, scratch_dir, "hourly").count() == 0


def test_repair_removes_surplus_days(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    jobs.full_rollup(ledger, scratch_dir, "hourly")
    old = jobs.read_stats(spark, scratch_dir, "hourly").where(F.col("period") == H).withColumn("period", F.col("period") - 240)
    jobs.write_stats(old, scratch_dir, "hourly")
    assert {r["problem"] for r in jobs.repair_stats(ledger, scratch_dir, "hourly").collect()} == {"surplus"}
    assert jobs.read_stats(spark, scratch_dir, "hourly").count() == ledger.stats("hourly").count()


def test_leaderboards_come_from_the_stored_hour_and_day(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    jobs.full_rollup(ledger, scratch_dir, "hourly")
    jobs.full_rollup(ledger, scratch_dir, "daily")
    jobs.write_snapshots(ledger.snapshot(H + 1), scratch_dir)
    boards = jobs.publish_leaderboards(spark, scratch_dir, (H + 2) * 3600, f"{scratch_dir}/boards").collect()
    # The day isn't closed, so only value locked appears on its boards.
    assert {(b["board"], b["timeframe"]) for b in boards if b["timeframe"] == "daily"} == {("top_contracts_combined", "daily")}
    legs = [b for b in boards if (b["board"], b["metric"]) == ("top_contracts", "triggers_count")]
    assert [(b["rank"], b["address"], b["asset"], b["value"]) for b in legs] == [(1, "B", None, 1.0)]
    tvl = api.top_contracts_by_tvl(ledger.snapshot(H + 1), ledger.t.asset_metadata, H + 1).collect()
    assert [(r["rank"], r["address"], r["usd_balance"]) for r in tvl] == [
        (b["rank"], b["address"], b["value"]) for b in sorted(boards, key=lambda b: b["rank"]) if b["board"] == "top_contracts_by_tvl"]
    assert '"asset":null' in "".join(r["value"] for r in spark.read.text(f"{scratch_dir}/boards").collect())


def test_leaderboards_equal_the_queries_of_their_names(spark):
    # Made-up rows with ties, zeros, unpriced amounts, the base coin and contracts that only hold or only move money.
    rng = random.Random(6)
    money = lambda: rng.choice([None, 0.0, 1.5, 2.25, 7.0])
    periods = {"hourly": 48, "daily": 2}
    keys = [(f"C{c:02}", a) for c in range(70) for a in (None, "x", "y") if rng.random() < 0.6]
    flow = "period long, address string, asset string, amount_in long, amount_out long, usd_amount_in double, usd_amount_out double, " \
        "triggers_count long, bounced_count long, num_users long"
    stats = {t: spark.createDataFrame([
        (p - rng.randint(0, 1), c, a, 5, 6, money(), money(), rng.randint(1, 4), 0, rng.randint(1, 3)) for c, a in keys if c < "C60"], flow)
        for t, p in periods.items()}
    snapshots = spark.createDataFrame([(48 - rng.randint(0, 1), c, a, 9, money()) for c, a in keys if c > "C09"],
                                      "period long, address string, asset string, balance long, usd_balance double")
    metadata = spark.createDataFrame([], "asset string, name string, decimals int, registry_address string, registered_at timestamp")
    boards = {}
    for b in api.leaderboards(stats, snapshots, periods).collect():
        boards.setdefault((b["board"], b["metric"], b["timeframe"]), []).append((b["rank"], b["address"] or b["asset"], b["value"]))

    want = {("top_contracts_by_tvl", "usd_balance", "hourly"): api.top_contracts_by_tvl(snapshots, metadata, 48),
            ("top_assets_by_tvl", "total_usd_balance", "hourly"): api.top_assets_by_tvl(snapshots, metadata, 48),
            ("top_assets_by_volume", "total_usd_amount_in", "hourly"): api.top_assets_by_volume(stats["hourly"], metadata, 48)}
    for t, p in periods.items():
        want |= {("top_contracts", m, t): api.top_contracts(stats[t], metadata, m, p, p) for m in api.ACTIVITY_METRICS}
        want |= {("top_contracts_combined", m, t): api.top_contracts_combined(stats[t], snapshots, m, p, p, 48) for m in api.COMBINED_METRICS}
    assert boards.keys() == want.keys()
    for key, query in want.items():
        of = "asset" if "assets" in key[0] else "address"
        assert sorted(boards[key]) == sorted((r["rank"], r[of], r[key[1]]) for r in query.collect()), key


def test_stored_reads_prune_partitions(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    jobs.full_rollup(ledger, scratch_dir, "hourly")
    plan = jobs.read_stats(spark, scratch_dir, "hourly", H, H)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def scans(df):
    """The file scans of the plan, with their filters and columns."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "FileScan parquet" in line]


@pytest.fixture
def long_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_public_queries_read_only_the_stored_partitions_they_need(spark, data_dir, long_plans):
    root = str(data_dir / "sf0.001")
    ledger = Ledger.load(spark, root)
    contract, hour = ledger.busiest_contract(), ledger.previous_hour()
    by_day = {
        "contract_activity": runs.contract_activity(spark, root, contract, hour - 48, hour),
        "total_activity": runs.total_activity(spark, root, hour - 48, hour),
        "top_contracts": runs.top_contracts(spark, root),
        "top_assets_by_volume": runs.top_assets_by_volume(spark, root),
    }
    by_hour = {
        "contract_tvl": runs.contract_tvl(spark, root, contract, hour - 3, hour),
        "total_tvl": runs.total_tvl(spark, root, hour - 3, hour),
        "top_assets_by_tvl": runs.top_assets_by_tvl(spark, root),
    }
    for queries, column in ((by_day, "day"), (by_hour, "period")):
        for name, df in queries.items():
            assert any(f"PartitionFilters: [isnotnull({column}" in s for s in scans(df)), name
            assert not any("unit" in s.split("ReadSchema")[-1] for s in scans(df)), name
    for name in ("contract_activity", "contract_tvl"):
        assert any("EqualTo(address" in s for s in scans((by_day | by_hour)[name])), name


def test_a_given_store_answers_like_the_feeds(spark, data_dir, scratch_dir):
    root = str(data_dir / "sf0.001")
    ledger = Ledger.load(spark, root)
    now = (ledger.previous_hour() + 1) * 3600
    jobs.full_rollup(ledger, scratch_dir, "hourly")
    jobs.write_snapshots(ledger.snapshot(ledger.previous_hour()), scratch_dir)
    for query in (runs.top_contracts_combined, runs.top_contracts, runs.top_assets_by_tvl, runs.top_contracts_by_tvl, runs.top_assets_by_volume):
        stored = query(spark, root, now=now, store=scratch_dir).collect()
        assert stored == query(spark, root, now=now).collect(), query.__name__
