"""Cases that once gave wrong results: late and repriced rows, open days, one-sided ranges, odd limits."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerstat.functions.periods import normalize_limit
from ledgerstat.operators import assets, models, quality
from ledgerstat.plans import jobs, reports, runs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.sources.ledger import LedgerTables
from tests.ledger_fixture import H, tables, ts
from tests.test_jobs import keyed


def feeds(t, **changed):
    return LedgerTables(**{n: changed.get(n, getattr(t, n)) for n in (
        "responses", "units", "outputs", "balance_updates", "asset_definitions", "asset_metadata", "rates")})


@pytest.mark.parametrize("timeframe", ["hourly", "daily"])
def test_rollup_follows_late_units_outputs_and_prices(spark, scratch_dir, timeframe):
    t = tables(spark, [(6, "B", "U1", "T6", None, 0, 90000)], [("T6", 0, 0, "B", None, 1)])
    decimals = spark.createDataFrame([("X", "XTOK", 4, "REG", ts(H * 3600))], t.asset_metadata.schema)
    rate = spark.createDataFrame([("GBYTE_USD", 30.0, 100)], t.rates.schema)
    steps = [
        feeds(t, units=t.units.where("unit <> 'T1'"), outputs=t.outputs.where("unit <> 'R3'")),
        feeds(t, outputs=t.outputs.where("unit <> 'R3'")),
        t,
        feeds(t, asset_metadata=t.asset_metadata.unionByName(decimals)),
        feeds(t, asset_metadata=t.asset_metadata.unionByName(decimals), rates=t.rates.unionByName(rate)),
    ]
    seen = []
    for step in steps:
        ledger = Ledger(spark, step)
        stored = keyed(jobs.incremental_rollup(ledger, f"{scratch_dir}/store", timeframe))
        assert stored == keyed(ledger.stats(timeframe))
        seen.append(stored)
    assert all(a != b for a, b in zip(seen, seen[1:]))


def test_rollup_writes_nothing_when_nothing_is_new(spark, scratch_dir, monkeypatch):
    ledger = Ledger(spark, tables(spark))
    jobs.incremental_rollup(ledger, scratch_dir, "hourly")
    monkeypatch.setattr(jobs, "write_stats", lambda *a: pytest.fail("stats were written"))
    monkeypatch.setattr(jobs, "write_cursor", lambda *a: pytest.fail("the cursor was written"))
    jobs.incremental_rollup(ledger, scratch_dir, "hourly")


def test_catalogue_survives_a_stop_while_it_is_refreshed(spark, scratch_dir):
    ledger = Ledger(spark, tables(spark))
    before = jobs.refresh_catalog(ledger, scratch_dir).collect()
    # A run stopped after writing part of the next version, before naming it as current.
    jobs.read_catalog(spark, scratch_dir).limit(0).write.parquet(f"{jobs.catalog_path(scratch_dir)}/version-2")
    assert jobs.read_catalog(spark, scratch_dir).collect() == before
    empty = feeds(ledger.t, asset_metadata=ledger.t.asset_metadata.limit(0))
    assert jobs.refresh_catalog(Ledger(spark, empty), scratch_dir).collect() == before


def test_equal_hours_are_no_outliers(spark):
    stats = spark.createDataFrame([(h, "A", 0.10) for h in range(10)] + [(h, "B", 500.0 if h == 29 else 1.0 + h % 2) for h in range(30)],
                                  "period long, address string, usd_amount_in double")
    assert [(r.period, r.address) for r in reports.flow_outliers(stats).collect()] == [(29, "B")]


def test_forecast_ignores_the_open_day_for_usd(spark):
    calls = spark.createDataFrame([("C", d * 86400) for d in range(6)], "contract string, ts long")
    daily = spark.createDataFrame([(d, "C", 100.0) for d in range(5)], "period long, address string, usd_amount_in double")
    out = models.activity_forecast(calls, daily).first()
    assert out["day"] == 6
    assert out["forecast_usd_in"] == pytest.approx(100.0) and out["forecast_calls"] == pytest.approx(1.0)


def test_one_sided_ranges(spark, data_dir):
    root = str(data_dir / "sf0.001")
    every = [r.period for r in runs.total_activity(spark, root).collect()]
    middle = sorted(every)[len(every) // 2]
    assert {r.period for r in runs.total_activity(spark, root, end=middle).collect()} == {p for p in every if p <= middle}
    assert {r.period for r in runs.total_activity(spark, root, start=middle).collect()} == {p for p in every if p >= middle}


def test_infinite_limits():
    assert normalize_limit("Infinity") == 1000 and normalize_limit(float("inf")) == 1000
    with pytest.raises(ValueError):
        normalize_limit("-Infinity")


def test_no_calls_at_all(spark):
    t = tables(spark)
    ledger = Ledger(spark, feeds(t, responses=t.responses.limit(0)))
    assert (ledger.clock(), ledger.busiest_contract()) == (0, "")
    assert ledger.snapshot(ledger.previous_hour()).count() == 0


def test_sigma_at_the_end_of_a_symbol(spark):
    rows = [("a1", "ΛΟΓΟΣ", 0, "R", ts(0)), ("a2", "λογοσ", 0, "R", ts(0)), ("a3", " λογος", 0, "R", ts(0))]
    t = tables(spark)
    found = assets.symbol_collisions(spark.createDataFrame(rows, t.asset_metadata.schema)).collect()
    assert [(r.assets, r.exact_names) for r in found] == [(3, 3)]


def test_letters_that_lower_case_leaves_apart(spark):
    # Micro sign and Greek mu, long and round s, two forms of beta: the same letters but for case.
    names = ["\u00b5BTC", "\u03bcbtc", "\u017fun", "Sun", "\u03d0x", "\u0392X", "\u00df", "ss"]
    t = tables(spark)
    rows = [(f"a{i}", name, 0, "R", ts(0)) for i, name in enumerate(names)]
    found = assets.symbol_collisions(spark.createDataFrame(rows, t.asset_metadata.schema)).collect()
    assert sorted((r.key, r.assets) for r in found) == [("sun", 2), ("\u03b2x", 2), ("\u03bcbtc", 2)]


def test_quarantined_rows_keep_their_values(spark):
    # Deliberately broken: an output of nothing, made up for the test.
    t = tables(spark, (), [("T5", 0, 9, "B", "X", 0)])
    clean = quality.clean_feeds(t.responses, t.units, t.outputs)
    row = clean["quarantine"].where(F.col("reason") == "bad_amount").first()
    assert json.loads(row.row) == {"unit": "T5", "message_index": 0, "output_index": 9, "address": "B", "asset": "X", "amount": 0}
