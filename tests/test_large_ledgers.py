"""What keeps queries within bounds on large ledgers: rows repeated or paired aren't shuffled, and nothing is worked out twice."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from ledgerstat.operators import balances, models, settlements, sketches
from ledgerstat.plans import reports, runs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.streaming import ledger_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def above(text: str, node: str) -> str:
    """The part of a plan that comes after its last ``node`` has run."""
    return text[: text.index(node)]


def test_pairs_of_contracts_are_counted_where_they_are_made(spark, monkeypatch):
    monkeypatch.setattr(reports, "CO_USAGE_GROUP", 3)
    calls = spark.range(400).select(
        F.concat(F.lit("U"), F.col("id") % 7).alias("trigger_address"), F.concat(F.lit("C"), F.pmod(F.xxhash64("id"), F.lit(30))).alias("contract"), F.col("id").alias("ts"))
    got = reports.contract_co_usage(calls)
    assert "hashpartitioning" not in above(plan(got), "Generate explode(ids_b")
    used = {(r[0], r[1]) for r in calls.select("trigger_address", "contract").collect()}
    by = {}
    for caller, contract in used:
        by.setdefault(contract, set()).add(caller)
    expected = {(a, b, len(by[a] & by[b])) for a in by for b in by if a < b and len(by[a] & by[b]) >= 2}
    assert {tuple(r) for r in got.collect()} == expected and expected


def test_value_locked_is_summed_without_shuffling_hours(spark, data_dir):
    text = plan(runs.tvl_history(spark, str(data_dir / "sf0.001")))
    assert "Exchange hashpartitioning" not in above(text, "Generate explode(sequence")


def test_hours_laid_out_together_hold_the_same_balances(spark, data_dir):
    updates = Ledger.load(spark, str(data_dir / "sf0.001")).t.balance_updates
    rows = lambda **how: sorted(map(str, balances.hourly_balances(updates, 475537, 475550, **how).collect()))
    assert rows(by_hours=True) == rows()


def test_chains_are_linked_by_numbers(spark, data_dir, monkeypatch):
    kinds, link = [], settlements.connected_components
    monkeypatch.setattr(settlements, "connected_components", lambda edges, a, b: kinds.extend(dict(edges.dtypes).values()) or link(edges, a, b))
    t = Ledger.load(spark, str(data_dir / "sf0.001")).t
    settlements.chain_units(t.responses, t.units)
    assert kinds == ["bigint", "bigint"]


def test_bounce_model_trains_on_stored_rows(spark, data_dir, monkeypatch):
    seen, fit = [], Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: seen.append(plan(df)) or fit(self, df))
    runs.bounce_classifier(spark, str(data_dir / "sf0.001"))
    assert "Exchange" not in seen[0] and "Join" not in seen[0]


def test_distinct_callers_of_quiet_contracts_are_exact(spark):
    calls = spark.range(60_000).select((F.col("id") % 20).cast("string").alias("contract"), F.sha1(F.col("id").cast("string")).alias("trigger_address"), F.lit(0).alias("ts"))
    assert all(abs(r["approx_callers"] - 3000) <= 3 for r in sketches.approx_distinct_callers(calls).collect())


def test_closed_periods_leave_the_state_once(spark, data_dir, monkeypatch):
    plans, price = [], ledger_stream.price_at_period_end
    monkeypatch.setattr(ledger_stream, "price_at_period_end", lambda df, *a: plans.append(plan(df)) or price(df, *a))
    assert runs.stream_hourly_stats(spark, str(data_dir / "sf0.001")).count()
    assert plans and not any("StateStore" in p for p in plans)
