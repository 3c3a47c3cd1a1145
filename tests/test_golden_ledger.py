"""Every rollup rule and public query on the hand-worked ledger."""

import pytest
from pyspark.sql import functions as F

from ledgerstat.plans import api
from ledgerstat.plans.ledger import Ledger
from ledgerstat.settings import ALL
from tests.ledger_fixture import H, tables


@pytest.fixture(scope="module")
def ledger(spark):
    return Ledger(spark, tables(spark))


def rows(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)


STAT_COLS = ["period", "address", "asset", "amount_in", "amount_out", "usd_amount_in", "usd_amount_out",
             "triggers_count", "bounced_count", "num_users"]


def test_hourly_stats(ledger):
    got = rows(ledger.stats("hourly"), STAT_COLS)
    assert got == sorted([
        (H, "A", None, 4000000000, 900000000, 80.0, 18.0, 4, 1, 2),
        (H, "A", "X", 0, 500, 0.0, 7.5, 2, 0, 1),
        (H + 1, "B", "Y", 40, 0, None, None, 1, 0, 1),
    ], key=repr)


def test_daily_stats_withhold_open_day(ledger):
    assert ledger.stats("daily").count() == 0


def test_period_start_date(ledger):
    first = ledger.stats("hourly").where(F.col("period") == H).first()
    assert first["period_start_date"].timestamp() == H * 3600


def test_snapshot(ledger):
    got = rows(ledger.snapshot(H + 2), ["address", "asset", "balance", "usd_balance"])
    assert got == sorted([
        ("A", None, 3100000000, 62.0),
        ("B", "X", 200, 3.0),
        ("B", "Y", 40, None),
        ("C", None, 0, 0.0),
    ], key=repr)


def test_snapshot_history_matches_single_hours(ledger):
    hist = ledger.snapshots(H, H + 3)
    for h in range(H, H + 4):
        one = rows(ledger.snapshot(h), ["address", "asset", "balance", "usd_balance"])
        assert rows(hist.where(F.col("period") == h), ["address", "asset", "balance", "usd_balance"]) == one


def test_contract_activity_by_symbol(ledger, spark):
    asset = ledger.resolve("XTOK")
    assert asset == "X"
    df = api.contract_activity(ledger.stats("hourly"), ledger.t.asset_metadata, "A", H, H + 1, asset)
    got = df.collect()
    assert len(got) == 1
    r = got[0]
    assert (r["period"], r["asset"], r["amount_out"], r["usd_amount_out"], r["decimals"], r["symbol"]) == (
        H, "X", 500, 7.5, 2, "XTOK")


def test_contract_activity_order_base_first(ledger):
    df = api.contract_activity(ledger.stats("hourly"), ledger.t.asset_metadata, "A", H, H + 1, ALL)
    got = [(r["period"], r["asset"], r["decimals"], r["symbol"]) for r in df.collect()]
    assert got == [(H, None, 9, "GBYTE"), (H, "X", 2, "XTOK")]


def test_contract_tvl(ledger):
    df = api.contract_tvl(ledger.snapshot(H + 2), ledger.t.asset_metadata, "B", H + 2, H + 2, ALL)
    got = [(r["asset"], r["balance"], r["usd_balance"], r["decimals"], r["symbol"]) for r in df.collect()]
    assert got == [("X", 200, 3.0, 2, "XTOK"), ("Y", 40, None, None, None)]


def test_total_tvl(ledger):
    df = api.total_tvl(ledger.snapshot(H + 2), ledger.t.asset_metadata, H + 2, H + 2, ALL)
    assert [(r["period"], r["balance"], r["usd_balance"], r["decimals"]) for r in df.collect()] == [
        (H + 2, None, 65.0, None)]


def test_total_activity(ledger):
    df = api.total_activity(ledger.stats("hourly"), ledger.t.asset_metadata, H, H + 1, ALL)
    got = rows(df, ["period", "usd_amount_in", "usd_amount_out", "triggers_count", "bounced_count", "num_users"])
    assert got == sorted([(H, 80.0, 25.5, 6, 1, 3), (H + 1, None, None, 1, 0, 1)], key=repr)


def test_total_activity_one_asset_has_amounts(ledger):
    df = api.total_activity(ledger.stats("hourly"), ledger.t.asset_metadata, H, H + 1, None)
    got = rows(df, ["period", "amount_in", "amount_out", "decimals"])
    assert got == [(H, 4000000000, 900000000, 9)]


def test_top_contracts_by_tvl(ledger):
    df = api.top_contracts_by_tvl(ledger.snapshot(H + 2), ledger.t.asset_metadata, H + 2, ALL)
    got = sorted([(r["rank"], r["address"], r["usd_balance"]) for r in df.collect()])
    assert got == [(1, "A", 62.0), (2, "B", 3.0), (3, "C", 0.0)]


def test_top_contracts_combined(ledger):
    df = api.top_contracts_combined(ledger.stats("hourly"), ledger.snapshot(H + 2), "usd_amount_in", H, H + 1, H + 2)
    got = sorted([(r["rank"], r["address"], r["usd_amount_in"], r["usd_amount_out"], r["triggers_count"],
                   r["bounced_count"], r["num_users"], r["usd_balance"]) for r in df.collect()])
    assert got == [(1, "A", 80.0, 25.5, 6, 1, 3, 62.0), (2, "B", 0.0, 0.0, 0, 0, 0, 3.0)]


def test_top_contracts(ledger):
    df = api.top_contracts(ledger.stats("hourly"), ledger.t.asset_metadata, "usd_amount_in", H, H + 1)
    got = sorted([(r["rank"], r["address"], r["usd_amount_in"]) for r in df.collect()])
    assert got == [(1, "A", 80.0), (2, "B", None)]


def test_top_contracts_rejects_unknown_metric(ledger):
    with pytest.raises(ValueError):
        api.top_contracts(ledger.stats("hourly"), ledger.t.asset_metadata, "amount_in", H, H + 1)


def test_top_assets_by_tvl(ledger):
    df = api.top_assets_by_tvl(ledger.snapshot(H + 2), ledger.t.asset_metadata, H + 2)
    got = sorted([(r["rank"], r["asset"], r["total_usd_balance"], r["symbol"]) for r in df.collect()])
    assert got == [(1, None, 62.0, "GBYTE"), (2, "X", 3.0, "XTOK"), (3, "Y", None, None)]


def test_top_assets_by_volume(ledger):
    df = api.top_assets_by_volume(ledger.stats("hourly"), ledger.t.asset_metadata, H)
    got = sorted([(r["rank"], r["asset"], r["total_usd_amount_in"]) for r in df.collect()])
    assert got == [(1, None, 80.0), (2, "X", 0.0)]


def test_late_call_creates_new_row(spark):
    # A late call for hour H+1 arrives with a higher id than call 5 (hour H+2).
    late = [(6, "A", "U1", "T6", None, 0, 3700), (7, "A", "U1", "T7", None, 0, 10800)]
    outs = [("T6", 0, 0, "A", None, 1000000000), ("T7", 0, 0, "A", None, 1)]
    ledger = Ledger(spark, tables(spark, late, outs))
    got = rows(ledger.stats("hourly"), ["period", "address", "asset", "amount_in"])
    assert (H + 1, "A", None, 1000000000) in got
    assert (H + 2, "B", None, 1000000000) in got
