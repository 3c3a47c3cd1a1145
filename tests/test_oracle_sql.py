"""Spark plans against independent DuckDB statements over the same feeds."""

import math

import duckdb
import pytest

from ledgerstat.plans.ledger import Ledger
from ledgerstat.plans.sql import reference_sql
from ledgerstat.sources.ledger import FEED_SCHEMAS

FOLDERS = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}") if abs(v) < 1 else round(v, 6)
    if hasattr(v, "timestamp"):
        return int(v.timestamp())
    return v


def same_rows(got, expected):
    g = sorted([tuple(norm(v) for v in r) for r in got], key=repr)
    e = sorted([tuple(norm(v) for v in r) for r in expected], key=repr)
    return g == e, len(g), len(e)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("timeframe,length", [("hourly", 3600), ("daily", 86400)])
def test_flow_stats(spark, data_dir, folder, timeframe, length):
    root = str(data_dir / folder)
    got = Ledger.load(spark, root).stats(timeframe).collect()
    exp = duck(root).sql(reference_sql("flow_stats", length=length)).fetchall()
    ok, n_got, n_exp = same_rows(got, exp)
    assert ok, (n_got, n_exp)
    assert n_got > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_legs(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = Ledger.load(spark, root).legs.collect()
    exp = duck(root).sql(reference_sql("ledger_legs")).fetchall()
    ok, n_got, n_exp = same_rows(got, exp)
    assert ok, (n_got, n_exp)


def test_control_totals_are_consistent(spark, data_dir):
    """Hourly raw amounts add up to daily ones over days closed in both."""
    from pyspark.sql import functions as F

    ledger = Ledger.load(spark, str(data_dir / "sf0.01"))
    daily = ledger.stats("daily")
    last_day = daily.agg(F.max("period")).first()[0]
    hourly = ledger.stats("hourly").where(F.floor(F.col("period") / 24) <= last_day)
    h = hourly.agg(F.sum("amount_in"), F.sum("amount_out")).first()
    d = daily.agg(F.sum("amount_in"), F.sum("amount_out")).first()
    assert tuple(h) == tuple(d)
    assert not math.isnan(float(h[0]))



SIMPLE = ["inflow", "outflow", "bounce_rates", "daily_active_callers", "price_coverage", "rate_intervals", "asset_catalog",
          "bounce_reasons", "contract_daily_retention", "caller_asset_mix", "caller_profit", "swap_implied_prices",
          "closed_periods", "missing_assets", "unit_rates", "value_in_usd", "value_in_usd_asof", "contract_net_flow", "asset_volume_series",
          "daily_contract_ranks", "top_contracts_per_asset", "stats_reconciliation", "contract_payment_edges", "response_latency",
          "responses_since", "validate_ledger", "ingest_ledger", "tvl_history", "tvl_change_leaders", "asset_tvl_share"]
