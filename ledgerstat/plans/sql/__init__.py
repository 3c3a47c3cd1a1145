"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``.sql`` file computes one query over the raw feeds registered as views
under their own names. The statements are independent formulations used to
check the Spark plans; they are not executed by the library.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _round_cents(x: str) -> str:
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) * 8 = floor(({x}) * 8) THEN round({x}, 2) "
        f"ELSE printf('%.2f', {x})::DOUBLE END"
    )


def reference_sql(name: str, **params) -> str:
    """The statement of ``name`` with its building blocks and parameters filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    parts = {
        "ledger_legs": lambda: reference_sql("ledger_legs"),
        "unit_rate_ticks": lambda: reference_sql("unit_rate_ticks"),
        "priced_legs": lambda: reference_sql("priced_legs"),
        "unit_rates": lambda: reference_sql("unit_rates"),
        "april_snapshots": lambda: reference_sql("snapshots", first=475536, last=476255),
        "flow_stats_hourly": lambda: reference_sql("flow_stats", length=3600),
        "flow_stats_daily": lambda: reference_sql("flow_stats", length=86400),
        "round_in": lambda: _round_cents("amount_in * unit_rate"),
        "round_out": lambda: _round_cents("amount_out * unit_rate"),
        "round_balance": lambda: _round_cents("balance * unit_rate"),
        "round_amount": lambda: _round_cents("amount * unit_rate"),
    }
    values = {}
    for key, make in parts.items():
        if "{" + key + "}" in text:
            values[key] = make()
    values.update(params)
    # Strip comment lines so placeholders inside comments never leak in.
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    for key, value in values.items():
        body = body.replace("{" + key + "}", str(value))
    return body
