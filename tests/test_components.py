"""Connected components and call chains on graphs built here."""

import random

import pytest

from ledgerstat.operators import graph
from ledgerstat.operators.components import connected_components


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def found(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    rows = connected_components(df, "x", "y").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graph_and_loops(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(900, 900), (7, 7), (1, 2), (1, 2)]
    assert found(spark, edges) == brute(edges)


def test_long_line_needs_few_rounds(spark, monkeypatch):
    from ledgerstat.operators import components

    rounds = []
    cut = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    order = list(range(400))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(found(spark, edges).values()) == {0}
    assert len(rounds) <= 14


def test_no_edges(spark):
    assert found(spark, []) == {}


def test_ring_of_calls_is_an_error(spark):
    rows = [(1, "A", "B", "u2", "u1", 0), (2, "B", "A", "u1", "u2", 0)]
    calls = spark.createDataFrame(rows, "response_id long, contract string, trigger_address string, trigger_unit string, response_unit string, bounced int")
    with pytest.raises(ValueError, match="ring"):
        graph.trigger_chains(calls)
