"""Funding groups, settlements, gains, reported values, round trips, drains and causes of value changes, against plain loops."""

import json
import math
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from ledgerstat.operators.reported import reported_numbers
from ledgerstat.plans import runs
from ledgerstat.plans.sql import reference_sql
from ledgerstat.sources.ledger import FEED_SCHEMAS

FOLDERS = ["sf0.001", "odd"]


class Feeds:
    """The feeds of a folder as lists of tuples, repeated rows once, and what plain loops need of them."""

    def __init__(self, root):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone='UTC'")
        for name in FEED_SCHEMAS:
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
        self.calls = self.con.sql("SELECT DISTINCT response_id, contract, trigger_address, trigger_unit, response_unit, bounced FROM responses").fetchall()
        self.times = dict(self.con.sql("SELECT unit, timestamp FROM units").fetchall())
        self.outputs = self.con.sql("SELECT DISTINCT unit, message_index, output_index, address, asset, amount FROM outputs").fetchall()
        self.ticks = defaultdict(list)
        for asset, valid_from, rate in self.con.sql(f"SELECT * FROM ({reference_sql('unit_rate_ticks')}) ORDER BY valid_from").fetchall():
            self.ticks[asset].append((valid_from, rate))

    def usd(self, amount, asset, at):
        rate = next((r for t, r in reversed(self.ticks[asset]) if at is not None and t <= at), None)
        return None if rate is None else Decimal(float(amount) * rate).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def payments(self):
        senders = defaultdict(set)
        for _, contract, caller, trigger, response, _ in self.calls:
            senders[trigger].add(caller)
            senders[response].add(contract)
        return [(s, self.times[o[0]], *o) for o in self.outputs if o[0] in self.times for s in senders[o[0]] if s != o[3]]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return str(data_dir / request.param)


def same(got, expected):
    plain = lambda row: tuple(round(float(v), 2) + 0.0 if isinstance(v, (float, Decimal)) else v for v in row)
    assert sorted(map(plain, got), key=repr) == sorted(map(plain, expected), key=repr)
    assert expected


def test_realised_gains(spark, root):
    feeds = Feeds(root)
    into = {(c[3], c[1]) for c in feeds.calls if c[5]}
    back = {c[4] for c in feeds.calls if c[5]}
    events = set()
    for sender, ts, unit, m, o, to, asset, amount in feeds.payments():
        if (unit, to) not in into and unit not in back:
            events |= {((to, asset), ts, 0, unit, m, o, amount), ((sender, asset), ts, 1, unit, m, o, amount)}
    lots, expected = defaultdict(deque), []
    for pair, ts, is_sent, unit, m, o, amount in sorted(events, key=lambda e: e[1:6]):
        if not is_sent:
            lots[pair].append([ts, amount])
            continue
        left, now, then = amount, [], []
        while left and lots[pair]:
            lot = lots[pair][0]
            part = min(left, lot[1])
            now.append(feeds.usd(part, pair[1], ts))
            then.append(feeds.usd(part, pair[1], lot[0]))
            left, lot[1] = left - part, lot[1] - part
            if not lot[1]:
                lots[pair].popleft()
        total = (None,) * 3 if None in now + then else (sum(now), sum(then), sum(now) - sum(then))
        expected.append((*pair, unit, m, o, ts, amount, amount - left, *total))
    same(runs.realised_gains(spark, root).collect(), expected)


def test_gains_do_not_depend_on_slices(spark, data_dir):
    """One address's long history is cut into many slices; sums carry over from each to the next."""
    root = str(data_dir / "sf0.001")
    one = sorted(map(repr, runs.realised_gains(spark, root).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(repr, runs.realised_gains(spark, root).collect())) == one
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_chain_settlements(spark, root):
    feeds = Feeds(root)
    up = {}

    def top(unit):
        while up.setdefault(unit, unit) != unit:
            unit = up[unit]
        return unit

    for call in feeds.calls:
        up[top(call[3])] = top(call[4] or call[3])
    roles, chains = {}, defaultdict(list)
    for i, contract, caller, trigger, response, _ in feeds.calls:
        chains[top(trigger)].append(i)
        for unit, role in ((response, (0, i, contract)), (trigger, (1, i, caller))):
            if unit:
                roles[unit] = min(roles.get(unit, role), role)
    started, net = defaultdict(list), defaultdict(int)
    for unit in roles:
        if unit in feeds.times:
            started[top(unit)].append(feeds.times[unit])
    for unit, _, _, address, asset, amount in feeds.outputs:
        if unit in roles and address != roles[unit][2]:
            net[top(unit), address, asset] += amount
            net[top(unit), roles[unit][2], asset] -= amount
    expected = []
    for (chain, address, asset), amount in net.items():
        usd = feeds.usd(abs(amount), asset, min(started[chain], default=None))
        expected.append((min(chains[chain]), len(chains[chain]), address, asset, amount, usd if usd is None or amount >= 0 else -usd))
    same(runs.chain_settlements(spark, root).collect(), expected)


def test_caller_funding_groups(spark, root):
    feeds = Feeds(root)
    contracts, start, first = {c[1] for c in feeds.calls}, {}, {}
    for _, _, caller, trigger, _, _ in feeds.calls:
        if trigger in feeds.times and caller not in contracts:
            start[caller] = min(start.get(caller, math.inf), feeds.times[trigger])
    for sender, ts, _, _, _, to, _, _ in feeds.payments():
        if sender not in contracts and to in start and ts < start[to]:
            first[to] = min(first.get(to, (ts, sender)), (ts, sender))
    ends = {}
    for caller in start:
        at, steps = caller, 0
        while at in first:
            at, steps = first[at][1], steps + 1
        ends[caller] = at, steps
    size = defaultdict(int)
    for at, _ in ends.values():
        size[at] += 1
    expected = [(c, *reversed(first.get(c, (None, None))), *ends[c], size[ends[c][0]]) for c in start]
    same(runs.caller_funding_groups(spark, root).collect(), expected)


def test_chains_of_any_length_are_followed_to_their_end(spark):
    from ledgerstat.operators.tracing import chain_ends

    links = [(i, i - 1 if i else None) for i in range(50)]
    got = chain_ends(spark.createDataFrame(links, "node long, next long")).collect()
    assert {tuple(r) for r in got} == {(i, 0, i) for i in range(50)}


def test_reported_values(spark, root):
    feeds = Feeds(root)
    series = defaultdict(list)
    for i, contract, unit, response in feeds.con.sql("SELECT DISTINCT response_id, contract, trigger_unit, response FROM responses").fetchall():
        if response and unit in feeds.times:
            try:
                read = json.loads(response)
            except ValueError:
                continue
            for name, value in (read.get("responseVars") or {}).items():
                if type(value) in (int, float):
                    series[feeds.times[unit] // 86400, contract, name].append((feeds.times[unit], i, float(value)))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in runs.reported_values(spark, root).collect()}
    assert got and got.keys() == series.keys()
    for key, found in series.items():
        values = [v for *_, v in sorted(found)]
        assert got[key][:5] == (len(values), values[0], values[-1], min(values), max(values))
        assert math.isclose(got[key][5], math.fsum(values) / len(values), rel_tol=1e-9, abs_tol=1e-9)


# Responses made up for this test.
@pytest.mark.parametrize("response, numbers", [
    ('{"responseVars": {"a": 1, "b": 2.5e3, "c": "3", "d": true, "e": null, "f": [4], "g": {"a": 5}}}', {"a": 1.0, "b": 2500.0}),
    ('{"responseVars": {"a": 1, "a": 2, "b": 3, "b": "x"}}', {"a": 2.0}),
    ('{"responseVars": {"pric\\u0065": 12345678901234567890}}', {"price": 12345678901234567890.0}),
    ('[{"responseVars": {"a": 1}}]', {}), ('{"responseVars": [1]}', {}), ('{"responseVars": {"a": NaN}}', {}),
    ('{"responseVars": {"a": 1}} x', {}), ("not JSON", {}), ("", {}), ('{"error": "x"}', {}),
])
def test_only_numbers_of_the_variables_count(response, numbers):
    assert reported_numbers(response) == numbers


def test_round_trip_volume(spark, root):
    feeds = Feeds(root)
    sent, back, newest = defaultdict(int), defaultdict(int), 0
    for _, contract, caller, trigger, response, _ in feeds.calls:
        for unit, _, _, address, asset, amount in by_unit(feeds, trigger) if trigger in feeds.times else ():
            if address == contract:
                sent[feeds.times[trigger] // 86400, contract, asset, caller] += amount
        for unit, _, _, address, asset, amount in by_unit(feeds, response) if trigger in feeds.times and response else ():
            if address != contract:
                back[feeds.times[trigger] // 86400, contract, asset, address] += amount
    newest = max(k[0] for k in [*sent, *back])
    groups = defaultdict(list)
    for key, amount in sent.items():
        groups[key[:3]].append((amount, min(amount, back.get(key, 0))))
    expected = []
    for (day, contract, asset), parts in groups.items():
        if day < newest:
            paid, trips = map(sum, zip(*parts))
            usd = [feeds.usd(x, asset, (day + 1) * 86400) for x in (paid, trips)]
            expected.append((day, contract, asset, paid, trips, len(parts), sum(t > 0 for _, t in parts), *usd))
    same(runs.round_trip_volume(spark, root).collect(), expected)


def by_unit(feeds, unit):
    if not hasattr(feeds, "index"):
        feeds.index = defaultdict(list)
        for o in feeds.outputs:
            feeds.index[o[0]].append(o)
    return feeds.index[unit]


def drain_alerts(feeds, delay=60):
    rows = feeds.con.sql("SELECT DISTINCT address, asset, epoch_us(updated_at), balance, updated_at FROM balance_updates ORDER BY ALL").fetchall()
    own = set(feeds.con.sql("SELECT definer_address, asset FROM asset_definitions WHERE coalesce(cap, 0) = 0").fetchall())
    newest, series, out = max(r[2] for r in rows), defaultdict(list), []
    for address, asset, at, balance, when in rows:
        series[address, asset].append((at, balance, when))
    for (address, asset), updates in series.items():
        was = False
        for i, (at, balance, when) in enumerate(updates):
            past = [b for t, b, _ in updates[:i] if t >= at - 3600_000_000] + [b for t, b, _ in updates[:i] if t <= at - 3600_000_000][-1:]
            is_drain = bool(past) and max(past) > 0 and 2 * balance <= max(past)
            if is_drain and not was and at <= newest - delay * 1_000_000 and (address, asset) not in own:
                key = None if asset == "base" else asset
                lost = max(past) - balance
                out.append((address, key, at, max(past), balance, lost, feeds.usd(lost, key, at // 1_000_000)))
            was = is_drain
    return out


def in_micros(alerts):
    from pyspark.sql import functions as F

    return alerts.withColumn("alerted_at", F.unix_micros("alerted_at")).collect()


def test_drain_alerts(spark, root):
    same(in_micros(runs.stream_drain_alerts(spark, root)), drain_alerts(Feeds(root)))


def test_drain_alerts_over_many_runs_are_those_of_one(spark, data_dir, scratch_dir):
    from ledgerstat.plans.ledger import Ledger
    from ledgerstat.streaming.ledger_stream import start_drain_alerts

    root = str(data_dir / "sf0.001")
    ledger = Ledger.load(spark, root)
    updates = ledger.t.balance_updates.toPandas().sort_values("updated_at", kind="stable")
    for part in range(4):
        rows = updates.iloc[len(updates) * part // 4:len(updates) * (part + 1) // 4]
        spark.createDataFrame(rows, ledger.t.balance_updates.schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        start_drain_alerts(
            spark, f"{scratch_dir}/feed", ledger.t.asset_definitions, ledger.unit_ticks,
            f"{scratch_dir}/recent", f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/alerts").drop("batch")
    same(in_micros(got), drain_alerts(Feeds(root)))


def test_tvl_change_causes(spark, root):
    feeds = Feeds(root)
    held = {}
    for period, _, address, asset, balance, usd in feeds.con.sql(
            f"FROM ({reference_sql('snapshots', first=475536, last=476256)}) WHERE period % 24 = 0").fetchall():
        held[period // 24, address, asset] = balance, usd
    expected = []
    for (day, address, asset), (balance, _) in held.items():
        if day > 19814:
            opening = held.get((day - 1, address, asset), (0, None))[0]
            first, between, last = (feeds.usd(b, asset, d * 86400) for b, d in ((opening, day - 1), (opening, day), (balance, day)))
            less = lambda a, b: None if a is None or b is None else a - b
            expected.append((day - 1, address, asset, opening, balance, first, last, less(last, between), less(between, first)))
    same(runs.tvl_change_causes(spark, root).collect(), expected)
