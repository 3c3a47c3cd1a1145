"""Building blocks against brute force on small rows built here (odd rows included)."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerstat.functions.money import round_cents, sum_usd
from ledgerstat.functions.periods import normalize_limit
from ledgerstat.operators.asof import asof_lookup
from ledgerstat.operators.ranking import rank_rows, rank_within, running_max_before
from ledgerstat.operators.sequence import with_next_time


def test_round_cents_follows_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (0.625,), (None,), (0.0,), (1234567.125,)], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    assert got == [1.0, 2.67, 0.13, 0.63, None, 0.0, 1234567.13]


def test_sum_usd_is_exact_and_null_when_all_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None)], "k string, v double")
    got = dict(df.groupBy("k").agg(sum_usd(F.col("v")).alias("s")).collect())
    assert got == {"a": 0.3, "b": None}


@pytest.mark.parametrize("raw,expected", [
    (None, 50), (0, 50), ("", 50), ("abc", 50), (5000, 1000), (2.7, 2), ("12", 12), (-0.5, 50), (1000, 1000),
])
def test_normalize_limit(raw, expected):
    assert normalize_limit(raw) == expected


def test_normalize_limit_negative_and_all():
    with pytest.raises(ValueError):
        normalize_limit(-1)
    assert normalize_limit(None, falsy_means_all=True) is None
    assert normalize_limit(0, falsy_means_all=True) is None
    assert normalize_limit("x", falsy_means_all=True) == 50


def _asof_brute(ticks, probes):
    out = {}
    for key, t in probes:
        best = None
        for k2, tt, v in ticks:
            if k2 == key and tt <= t and (best is None or tt > best[0]):
                best = (tt, v)
        out[(key, t)] = None if best is None else best[1]
    return out


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(3)
    keys = [None, "a", "b", "c"]
    ticks, seen = [], set()
    for _ in range(300):
        k, t = rnd.choice(keys), rnd.randrange(0, 20 * 86400)
        if (k, t) in seen:
            continue
        seen.add((k, t))
        # Zero-valued and NULL ticks are ticks too: they mean "unpriced from here on".
        ticks.append((k, t, rnd.choice([None, 0.0, rnd.random()])))
    probes = [(rnd.choice(keys + ["d"]), rnd.randrange(-86400, 22 * 86400)) for _ in range(400)]
    probes += [(k, t) for k, t, _ in ticks[:50]]
    tdf = spark.createDataFrame(ticks, "asset string, valid_from long, v double")
    pdf = spark.createDataFrame(probes, "asset string, at long")
    got = {(r["asset"], r["at"]): r["v"] for r in asof_lookup(pdf, tdf, ["asset"], "at", "valid_from", ["v"], 86400).collect()}
    assert got == _asof_brute(ticks, probes)


def test_with_next_time_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = sorted({(rnd.choice(["p", "q", None]), rnd.randrange(0, 10 * 86400)) for _ in range(300)}, key=repr)
    df = spark.createDataFrame(rows, "pair string, t long")
    got = {(r["pair"], r["t"]): r["nxt"] for r in with_next_time(df, ["pair"], "t", "nxt", 86400).collect()}
    exp = {}
    for p, t in rows:
        later = [t2 for p2, t2 in rows if p2 == p and t2 > t]
        exp[(p, t)] = min(later) if later else None
    assert got == exp


def test_rank_rows_without_and_with_limit(spark):
    rnd = random.Random(7)
    rows = [(f"a{i:03d}", rnd.choice([None, 1.0, 2.0, rnd.random()])) for i in range(200)]
    df = spark.createDataFrame(rows, "address string, v double").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("address").asc()]
    pdf = pd.DataFrame(rows, columns=["address", "v"])
    pdf["_null"] = pdf["v"].isna()
    pdf = pdf.sort_values(["_null", "v", "address"], ascending=[True, False, True]).reset_index(drop=True)
    expected = {a: i + 1 for i, a in enumerate(pdf["address"])}
    got = {r["address"]: r["rank"] for r in rank_rows(df, order).collect()}
    assert got == expected
    top = {r["address"]: r["rank"] for r in rank_rows(df, order, 7).collect()}
    assert top == {a: r for a, r in expected.items() if r <= 7}


def test_rank_within_groups(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([None, "x", "y"]), f"a{i:03d}", rnd.randrange(5)) for i in range(150)]
    df = spark.createDataFrame(rows, "asset string, address string, n long")
    got = {(r["asset"], r["address"]): r["rank"] for r in
           rank_within(df, ["asset"], [F.col("n").desc(), F.col("address").asc()]).collect()}
    exp = {}
    for g in [None, "x", "y"]:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        for i, r in enumerate(members):
            exp[(g, r[1])] = i + 1
    assert got == exp


def test_running_max_before(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randrange(100)) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "id long, h long")
    got = {r["id"]: r["m"] for r in running_max_before(df, "id", "h", "m").collect()}
    ordered = sorted(rows)
    exp, best = {}, None
    for i, h in ordered:
        exp[i] = best
        best = h if best is None else max(best, h)
    assert got == exp
