"""Payment legs: the ledger joined into one row per payment into or out of a called contract.

A *call* is a response row; its trigger unit dates it. An *in* leg is an
output of the trigger unit paid to the called contract; an *out* leg is an
output of the response unit paid to anyone but the contract (its change to
itself is not a leg). Both directions are dated by the trigger unit.

Plan shape: responses are de-duplicated by id (map-side partial dedup), joined
to units on the trigger unit, then each call is expanded into the (at most
two) units whose outputs it owns, and joined ONCE with the de-duplicated
outputs on ``unit``. Outputs -- the largest feed -- are therefore shuffled
only once, by unit, which spreads well even when one contract is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_COLUMNS = ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit", "bounced"]
LEG_COLUMNS = [
    "response_id", "direction", "contract", "trigger_address", "bounced", "ts",
    "unit", "message_index", "output_index", "asset", "amount",
]
OUTPUT_COLUMNS = ["unit", "message_index", "output_index", "address", "asset", "amount"]


def distinct_responses(responses: DataFrame, columns=None) -> DataFrame:
    """Responses with repeated identical rows once (a hash aggregate on all kept columns)."""
    cols = columns or CALL_COLUMNS
    return responses.select(*cols).distinct()


def distinct_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs with repeated identical rows once.

    The data is hash-partitioned by ``unit`` first: that one shuffle
    satisfies both this de-duplication and the join on ``unit`` that
    follows in :func:`ledger_legs`.
    """
    return outputs.select(*OUTPUT_COLUMNS).repartition("unit").distinct()


def clean_calls(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Calls usable by a rollup: distinct responses whose trigger unit exists.

    Adds ``ts``, the trigger unit's timestamp in epoch seconds.
    """
    u = units.select(F.col("unit").alias("trigger_unit"), F.col("timestamp").alias("ts"))
    # Partitioning by trigger unit first lets one shuffle serve the
    # de-duplication and the join with units.
    calls = responses.select(*CALL_COLUMNS).repartition("trigger_unit").distinct()
    return calls.join(u, "trigger_unit", "inner")


def ledger_legs(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """One row per payment leg into ('in') or out of ('out') a called contract."""
    return addressed_legs(responses, units, outputs).drop("recipient")


def addressed_legs(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """The legs of :func:`ledger_legs` with ``recipient``, the address each one pays."""
    return match_outputs(clean_calls(responses, units), distinct_outputs(outputs))


def match_outputs(calls: DataFrame, outs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each dated call with the outputs that are its legs, and ``more`` columns of either side."""
    owned = calls.select(
        "response_id", "contract", "trigger_address", "bounced", "ts", *[c for c in more if c in calls.columns],
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("direction"), F.col("trigger_unit").alias("unit")),
                F.struct(F.lit("out").alias("direction"), F.col("response_unit").alias("unit")),
            )
        ).alias("owned"),
    ).select("*", "owned.direction", "owned.unit").drop("owned").where(F.col("unit").isNotNull())
    joined = owned.join(
        outs,
        (owned["unit"] == outs["unit"])
        & (
            ((owned["direction"] == "in") & (outs["address"] == owned["contract"]))
            | ((owned["direction"] == "out") & (outs["address"] != owned["contract"]))
        ),
        "inner",
    )
    return joined.select(
        owned["response_id"], owned["direction"], owned["contract"], owned["trigger_address"],
        owned["bounced"], owned["ts"], owned["unit"], outs["message_index"], outs["output_index"],
        outs["asset"], outs["amount"], outs["address"].alias("recipient"), *more,
    )


def inbound_legs(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Payments calls make to the contracts they call (``ledger_legs`` direction 'in')."""
    return _one_direction(ledger_legs(responses, units, outputs), "in")


def outbound_legs(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Payments contracts send in their responses to anyone but themselves."""
    return _one_direction(ledger_legs(responses, units, outputs), "out")


def _one_direction(legs: DataFrame, direction: str) -> DataFrame:
    return legs.where(F.col("direction") == direction).drop("direction")
