"""What an incremental rollup reads and writes as the feed folders grow."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerstat.plans import jobs
from ledgerstat.plans.ledger import Ledger
from ledgerstat.plans.leg_store import LegStore
from ledgerstat.sources.ledger import read_feed
from tests.test_jobs import keyed


@pytest.fixture
def reads(monkeypatch):
    """Rows of responses, units and outputs that each batch takes in, and the days whose legs are read again."""
    seen = {"rows": [], "days": []}
    take_in, legs = LegStore.take_in, LegStore.legs

    def counted(self, batch, responses, units, outputs, first=0):
        seen["rows"].append((responses.count(), units.count(), outputs.count()))
        take_in(self, batch, responses, units, outputs, first)

    def watched(self, after=-1, upto=None, days=None):
        seen["days"] += [] if days is None else [days]
        return legs(self, after, upto, days)

    monkeypatch.setattr(LegStore, "take_in", counted)
    monkeypatch.setattr(LegStore, "legs", watched)
    return seen


def test_a_run_reads_only_what_is_new(spark, data_dir, scratch_dir, reads):
    source, root = str(data_dir / "sf0.001"), f"{scratch_dir}/the feeds"
    whole = Ledger.load(spark, source).t
    ids = [r[0] for r in whole.responses.select("response_id").distinct().orderBy("response_id").collect()]
    cut = ids[int(len(ids) * 0.9)]
    early = whole.responses.where(F.col("response_id") <= cut)
    used = early.select(F.explode(F.array("trigger_unit", "response_unit")).alias("unit")).distinct()
    # One call in fifty waits for its trigger unit, and one in forty for all outputs of its response unit.
    late_units = early.where("response_id % 50 = 7").select(F.col("trigger_unit").alias("unit"))
    late_outputs = early.where("response_id % 40 = 3").select(F.col("response_unit").alias("unit"))
    parts = {
        "responses": [early, whole.responses.where(F.col("response_id") > cut)],
        "units": [whole.units.join(used, "unit", "left_semi").join(late_units, "unit", "left_anti")],
        "outputs": [whole.outputs.join(used, "unit", "left_semi").join(late_outputs, "unit", "left_anti")],
    }
    for name, late in (("units", late_units), ("outputs", late_outputs)):
        feed = getattr(whole, name)
        parts[name].append(feed.join(used, "unit", "left_anti").unionByName(feed.join(late, "unit", "left_semi")))
    for name in ("balance_updates", "asset_definitions", "asset_metadata", "rates"):
        read_feed(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    sizes = []
    for at in range(2):
        for name, feed in parts.items():
            feed[at].select(*getattr(whole, name).columns).write.mode("append").parquet(f"{root}/{name}.parquet")
        sizes.append(tuple(feed[at].count() for feed in parts.values()))
        ledger = Ledger.load(spark, root)
        for timeframe in ("hourly", "daily"):
            assert keyed(jobs.incremental_rollup(ledger, f"{scratch_dir}/store", timeframe)) == keyed(ledger.stats(timeframe))
            assert jobs.read_cursor(spark, f"{scratch_dir}/store", timeframe) > 0
    assert reads["rows"] == sizes and 0 < sizes[1][2] < 0.3 * sizes[0][2]

    rolled = len(reads["days"])
    jobs.incremental_rollup(ledger, f"{scratch_dir}/store", "hourly")
    assert len(reads["rows"]) == 2 and len(reads["days"]) == rolled


def test_a_new_price_touches_only_days_it_values(spark, data_dir, scratch_dir, reads):
    ledger = Ledger.load(spark, str(data_dir / "sf0.001"))
    jobs.incremental_rollup(ledger, scratch_dir, "daily")
    days = sorted(r[0] for r in jobs.read_stats(spark, scratch_dir, "daily").where("asset is null").select("period").distinct().collect())
    tick = spark.createDataFrame([("GBYTE_USD", 99.0, days[-3] * 86400 + 86399)], ledger.t.rates.schema)
    priced = Ledger(spark, replace(ledger.t, rates=ledger.t.rates.unionByName(tick)))
    assert keyed(jobs.incremental_rollup(priced, scratch_dir, "daily")) == keyed(priced.stats("daily"))
    assert set(reads["days"][-1]) <= set(days[-4:]) and days[-3] in reads["days"][-1]
