"""Reports against pandas brute force over the feeds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerstat.operators import assets, balances, graph, quality, rates, sketches
from ledgerstat.plans import reports
from ledgerstat.plans.ledger import Ledger


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request, spark, data_dir):
    root = str(data_dir / request.param)
    ledger = Ledger.load(spark, root)
    pd_t = {n: pd.read_parquet(f"{root}/{n}.parquet") for n in
            ["responses", "units", "outputs", "balance_updates", "asset_definitions", "asset_metadata", "rates"]}
    return ledger, pd_t


def clean_calls_pd(t):
    cols = ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit", "bounced"]
    r = t["responses"][cols].drop_duplicates()
    u = t["units"][["unit", "timestamp"]].rename(columns={"unit": "trigger_unit", "timestamp": "ts"})
    return r.merge(u, on="trigger_unit")


def as_set(df, cols):
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return out


def pd_set(pdf, cols):
    out = set()
    for r in pdf[cols].itertuples(index=False):
        out.add(tuple(None if (isinstance(v, float) and np.isnan(v)) else (round(float(v), 6) if isinstance(v, float) else (int(v) if isinstance(v, (np.integer,)) else v)) for v in r))
    return out


def test_late_responses(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t).sort_values("response_id")
    c["hour"] = c["ts"] // 3600
    c["seen_hour"] = c["hour"].cummax().shift(1)
    late = c[c["hour"] < c["seen_hour"]].copy()
    late["hours_late"] = late["seen_hour"] - late["hour"]
    cols = ["response_id", "contract", "hour", "seen_hour", "hours_late"]
    assert as_set(reports.late_responses(ledger.calls), cols) == pd_set(late.astype({"seen_hour": "int64", "hours_late": "int64"}), cols)


def test_bounce_rates_and_profiles(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t)
    g = c.groupby("contract").agg(calls=("response_id", "size"), bounced=("bounced", "sum")).reset_index()
    g["bounce_rate"] = g["bounced"] / g["calls"]
    cols = ["contract", "calls", "bounced", "bounce_rate"]
    assert as_set(reports.bounce_rates(ledger.calls), cols) == pd_set(g, cols)
    prof = reports.contract_profiles(ledger.calls, ledger.legs)
    callers = c.groupby("contract")["trigger_address"].nunique().to_dict()
    assert {r["contract"]: r["callers"] for r in prof.collect()} == callers


def test_daily_active_callers_and_new_contracts(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t)
    c["day"] = c["ts"] // 86400
    g = c.groupby("day").agg(callers=("trigger_address", "nunique"), calls=("response_id", "size")).reset_index()
    assert as_set(reports.daily_active_callers(ledger.calls), ["day", "callers", "calls"]) == pd_set(g, ["day", "callers", "calls"])
    first = (c.groupby("contract")["ts"].min() // 86400).value_counts()
    got = {r["day"]: r["new_contracts"] for r in reports.new_contracts_by_day(ledger.calls).collect()}
    assert got == {int(k): int(v) for k, v in first.items()}


def test_top_callers(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t)
    g = c.groupby("trigger_address").agg(calls=("response_id", "size"), contracts=("contract", "nunique")).reset_index()
    g = g.sort_values(["calls", "trigger_address"], ascending=[False, True]).head(50)
    g["rank"] = range(1, len(g) + 1)
    cols = ["trigger_address", "calls", "contracts", "rank"]
    assert as_set(reports.top_callers(ledger.calls), cols) == pd_set(g, cols)


def test_contract_co_usage(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t)[["trigger_address", "contract"]].drop_duplicates()
    m = c.merge(c, on="trigger_address")
    m = m[m["contract_x"] < m["contract_y"]]
    g = m.groupby(["contract_x", "contract_y"]).size().reset_index(name="shared_callers")
    g = g[g["shared_callers"] >= 2].rename(columns={"contract_x": "contract_a", "contract_y": "contract_b"})
    cols = ["contract_a", "contract_b", "shared_callers"]
    assert as_set(reports.contract_co_usage(ledger.calls), cols) == pd_set(g, cols)


def test_trigger_chains(feeds):
    ledger, t = feeds
    r = t["responses"].drop_duplicates("response_id")
    parent_of = r.dropna(subset=["response_unit"]).groupby("response_unit")["response_id"].min().to_dict()
    by_id = r.set_index("response_id")
    exp = set()
    for rid, row in by_id.iterrows():
        p = parent_of.get(row["trigger_unit"])
        cur, depth = rid, 0
        while parent_of.get(by_id.loc[cur, "trigger_unit"]) is not None:
            cur = parent_of[by_id.loc[cur, "trigger_unit"]]
            depth += 1
        exp.add((int(rid), None if p is None else int(p), int(cur), depth, by_id.loc[cur, "trigger_address"]))
    cols = ["response_id", "parent_response_id", "root_response_id", "depth", "root_caller"]
    assert as_set(graph.trigger_chains(ledger.t.responses), cols) == exp


def test_contract_call_components(feeds):
    ledger, t = feeds
    edges = {(r["src"], r["dst"]) for r in graph.contract_call_edges(ledger.t.responses).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    label = {}
    for n, root in comp.items():
        label.setdefault(root, []).append(n)
    exp = {(n, min(label[comp[n]]), len(label[comp[n]])) for n in nodes}
    assert as_set(graph.contract_call_components(ledger.t.responses), ["address", "component", "size"]) == exp


def test_rate_intervals(feeds):
    ledger, t = feeds
    r = t["rates"].drop_duplicates(["pair", "valid_from"]).sort_values(["pair", "valid_from"])
    r["valid_to"] = r.groupby("pair")["valid_from"].shift(-1)
    got = {(x["pair"], x["valid_from"]): x["valid_to"] for x in rates.rate_intervals(ledger.t.rates).collect()}
    exp = {(p, int(v)): (None if np.isnan(n) else int(n)) for p, v, n in r[["pair", "valid_from", "valid_to"]].itertuples(index=False)}
    assert got == exp


def test_exclude_self_issued_and_snapshot(feeds):
    ledger, t = feeds
    b = t["balance_updates"].drop_duplicates()
    latest = b.sort_values("updated_at").groupby(["address", "asset"]).tail(1)
    latest = latest.assign(asset=latest["asset"].where(latest["asset"] != "base", None))
    d = t["asset_definitions"]
    unc = d[d["cap"].isna() | (d["cap"] == 0)][["asset", "definer_address"]]
    keys = set(map(tuple, unc.values))
    kept = latest[[ (a, ad) not in keys for a, ad in zip(latest["asset"], latest["address"])]]
    got = as_set(balances.exclude_self_issued(balances.latest_balances(ledger.t.balance_updates), ledger.t.asset_definitions),
                 ["address", "asset", "balance"])
    assert got == {(a, s, int(v)) for a, s, v in kept[["address", "asset", "balance"]].itertuples(index=False)}


def test_catalog_and_collisions(feeds):
    ledger, t = feeds
    m = t["asset_metadata"].sort_values("registered_at").groupby("asset").tail(1)
    got = {r["asset"]: (r["name"], r["decimals"]) for r in assets.asset_catalog(ledger.t.asset_metadata).collect()}
    assert got == {a: (n, None if pd.isna(d) else int(d)) for a, n, d in m[["asset", "name", "decimals"]].itertuples(index=False)}
    named = m.dropna(subset=["name"]).copy()
    named["key"] = named["name"].str.strip().str.lower()
    g = named.groupby("key").agg(assets=("asset", "size"), exact_names=("name", "nunique"), smallest_asset=("asset", "min")).reset_index()
    g = g[g["assets"] >= 2]
    cols = ["key", "assets", "exact_names", "smallest_asset"]
    assert as_set(assets.symbol_collisions(ledger.t.asset_metadata), cols) == pd_set(g, cols)


def test_approximations_within_bounds(feeds):
    ledger, t = feeds
    c = clean_calls_pd(t)
    c["day"] = c["ts"] // 86400
    exact = c.groupby(["day", "contract"])["trigger_address"].nunique().to_dict()
    for r in sketches.approx_distinct_callers(ledger.calls).collect():
        e = exact[(r["day"], r["contract"])]
        assert abs(r["approx_callers"] - e) <= max(1 if e < 50 else 0, 0.05 * e)
    n = len(c)
    counts = c["contract"].value_counts()
    got = {r["contract"]: r["est_calls"] for r in sketches.approx_top_contracts(ledger.calls).collect()}
    for contract, k in counts.items():
        if k >= 0.01 * n:
            assert contract in got
        if k < 0.009 * n:
            assert contract not in got
        if contract in got:
            assert abs(got[contract] - k) <= 0.001 * n


def test_amount_quantiles_rank_tolerance(feeds):
    ledger, t = feeds
    legs = ledger.legs.where(F.col("direction") == "in").select("contract", "asset", "amount").toPandas()
    legs["asset"] = legs["asset"].fillna("\0base")
    got = sketches.approx_amount_quantiles(ledger.legs.where(F.col("direction") == "in")).toPandas()
    got["asset"] = got["asset"].fillna("\0base")
    groups = {k: np.sort(g["amount"].to_numpy()) for k, g in legs.groupby(["contract", "asset"])}
    for r in got.itertuples(index=False):
        vals = groups[(r.contract, r.asset)]
        n = len(vals)
        assert r.legs == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert lo - tol <= target <= hi + tol


def test_validate_ledger_counts(feeds):
    ledger, t = feeds
    issues = quality.validate_ledger(ledger.t.responses, ledger.t.units, ledger.t.outputs)
    r = t["responses"].drop_duplicates()
    missing = set(r[~r["trigger_unit"].isin(t["units"]["unit"])]["response_id"].astype(str))
    got = {x["row_key"] for x in issues.where(F.col("reason") == "missing_trigger_unit").collect()}
    assert got == missing
