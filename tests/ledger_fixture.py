"""A hand-worked ledger of five calls, small enough to check every number by hand.

All addresses, units and assets are made up for the tests. H is the hour
starting 2024-01-01 00:00 UTC; each response unit is 10 s after its trigger,
so dating by the wrong unit would move call 3 into the next hour.
"""

import datetime as dt

from ledgerstat.sources.ledger import FEED_SCHEMAS, LedgerTables

H = 473352
T0 = H * 3600
UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


RESPONSES = [
    # response_id, contract, trigger_address, trigger_unit, response_unit, bounced, offset
    (1, "A", "U1", "T1", "R1", 0, 10),
    (2, "A", "U1", "T2", None, 0, 20),
    (3, "A", "U2", "T3", "R3", 1, 3599),
    (4, "B", "U2", "T4", "R4", 0, 3600),
    (5, "B", "U3", "T5", None, 0, 7200),
]

OUTPUTS = [
    # unit, message_index, output_index, address, asset, amount
    ("T1", 0, 0, "A", None, 2000000000),
    ("T1", 0, 1, "U1", None, 7),
    ("R1", 0, 0, "U1", "X", 300),
    ("R1", 0, 1, "U3", "X", 200),
    ("R1", 0, 2, "A", None, 5),
    ("T2", 0, 0, "A", None, 500000000),
    ("T2", 0, 1, "A", None, 500000000),
    ("T3", 0, 0, "A", None, 1000000000),
    ("R3", 0, 0, "U2", None, 900000000),
    ("T4", 0, 0, "B", "Y", 40),
    ("R4", 0, 0, "B", "Y", 1),
    ("T5", 0, 0, "B", None, 1000000000),
]


def tables(spark, extra_responses=(), extra_outputs=()):
    resp = [
        (rid, c, ta, tu, ru, b, '{"responseVars": {}}', ts(T0 + off + 10))
        for rid, c, ta, tu, ru, b, off in list(RESPONSES) + list(extra_responses)
    ]
    units = []
    for rid, c, ta, tu, ru, b, off in list(RESPONSES) + list(extra_responses):
        units.append((tu, T0 + off, rid))
        if ru:
            units.append((ru, T0 + off + 10, rid))
    outs = list(OUTPUTS) + list(extra_outputs)
    updates = [
        ("A", "base", 3100000000, ts(T0 + 100)),
        ("A", "X", 9000000, ts(T0 + 100)),
        ("B", "X", 200, ts(T0 + 3700)),
        ("B", "Y", 40, ts(T0 + 3700)),
        ("C", "base", 0, ts(T0 - 86400)),
    ]
    definitions = [("X", None, "A", 0), ("Y", 1000, "B", 0)]
    metadata = [("X", "XTOK", 2, "REG", ts(T0 - 86400))]
    rates = [("GBYTE_USD", 20.0, 0), ("X_USD", 1.5, 0)]
    mk = lambda rows, name: spark.createDataFrame(rows, FEED_SCHEMAS[name])
    return LedgerTables(
        responses=mk(resp, "responses"),
        units=mk(units, "units"),
        outputs=mk(outs, "outputs"),
        balance_updates=mk(updates, "balance_updates"),
        asset_definitions=mk(definitions, "asset_definitions"),
        asset_metadata=mk(metadata, "asset_metadata"),
        rates=mk(rates, "rates"),
    )
