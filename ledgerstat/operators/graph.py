"""Call graphs: chains of contract-to-contract calls and clusters of contracts.

Both are iterative joins. Each round's result is checkpointed to the shared
folder so plans stay small and a lost executor only repeats one round; the
driver sees one number per round (how much is left to do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.operators.components import connected_components
from ledgerstat.operators.legs import distinct_responses
from ledgerstat.session import cut_lineage


def call_parents(responses: DataFrame) -> DataFrame:
    """Each distinct call with its parent: the call whose response unit is its trigger unit."""
    calls = distinct_responses(responses, ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit"])
    parents = calls.where(F.col("response_unit").isNotNull()).groupBy(
        F.col("response_unit").alias("trigger_unit")
    ).agg(F.min("response_id").alias("parent_response_id"))
    return calls.join(parents, "trigger_unit", "left").select(
        "response_id", "contract", "trigger_address", "parent_response_id"
    )


def trigger_chains(responses: DataFrame) -> DataFrame:
    """Follow each call's parents to the user call that started its chain.

    Pointer jumping: every call keeps a pointer to an ancestor and the number
    of steps to it; each round replaces the pointer with the pointer's own
    pointer, so chains of length d resolve in about log2(d) rounds.
    """
    calls = call_parents(responses)
    state = cut_lineage(
        calls.select(
            "response_id",
            F.coalesce("parent_response_id", "response_id").alias("anc"),
            F.when(F.col("parent_response_id").isNull(), 0).otherwise(1).alias("depth"),
        )
    )
    rounds_left = state.count().bit_length() + 1
    while True:
        hop = state.select(F.col("response_id").alias("anc"), F.col("anc").alias("anc2"), F.col("depth").alias("d2"))
        nxt = state.join(hop, "anc", "left").select(
            "response_id",
            F.coalesce("anc2", "anc").alias("anc"),
            (F.col("depth") + F.coalesce(F.col("d2"), F.lit(0))).alias("depth"),
            F.coalesce(F.col("anc2") != F.col("anc"), F.lit(False)).alias("_moved"),
        )
        nxt = cut_lineage(nxt)
        moved = nxt.where("_moved").limit(1).count()
        state = nxt.drop("_moved")
        rounds_left -= 1
        ring = state.where("response_id = anc and depth > 0").limit(1).count()
        if ring or (moved and not rounds_left):
            raise ValueError("calls trigger each other in a ring; their chains have no first call")
        if moved == 0:
            break
    roots = calls.select(F.col("response_id").alias("anc"), F.col("trigger_address").alias("root_caller"))
    return (
        state.join(roots, "anc", "left")
        .join(calls.select("response_id", "parent_response_id"), "response_id")
        .select(
            "response_id", "parent_response_id", F.col("anc").alias("root_response_id"),
            F.col("depth").cast("int").alias("depth"), "root_caller",
        )
    )


def contract_call_edges(responses: DataFrame) -> DataFrame:
    """Undirected edges between different contracts where one's call triggered the other's."""
    calls = call_parents(responses)
    parent = calls.select(F.col("response_id").alias("parent_response_id"), F.col("contract").alias("caller_contract"))
    linked = calls.join(parent, "parent_response_id").where(F.col("caller_contract") != F.col("contract"))
    a, b = F.col("caller_contract"), F.col("contract")
    return linked.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct()


def contract_call_components(responses: DataFrame) -> DataFrame:
    """Connected clusters of contracts that call each other, labelled by their smallest address."""
    labels = cut_lineage(connected_components(contract_call_edges(responses), "src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")
