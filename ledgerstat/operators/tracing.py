"""Where money can have gone: addresses linked to a source by payments in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.operators.legs import distinct_outputs, distinct_responses
from ledgerstat.session import cut_lineage, stored


def payments(responses: DataFrame, units: DataFrame, outputs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Outputs with a known sender and time: a caller sends its trigger unit, a contract its response unit.

    ``more`` names further columns of the outputs to keep.
    """
    sent = distinct_responses(responses, ["contract", "trigger_address", "trigger_unit", "response_unit"]).select(F.explode(F.array(
        F.struct(F.col("trigger_unit").alias("unit"), F.col("trigger_address").alias("sender")),
        F.struct(F.col("response_unit").alias("unit"), F.col("contract").alias("sender")),
    )).alias("s")).select("s.*").where("unit is not null").distinct()
    dated = sent.join(units.select("unit", F.col("timestamp").alias("ts")), "unit")
    paid = distinct_outputs(outputs).select("unit", "message_index", "output_index", F.col("address").alias("recipient"), *more)
    return dated.join(paid, "unit").where("sender <> recipient")


def trace_funds(responses: DataFrame, units: DataFrame, outputs: DataFrame, source: str, start: int = 0) -> DataFrame:
    """Every address that money leaving ``source`` from ``start`` on can have reached, and when first.

    A payment carries funds if its sender was reached at or before its time,
    in whatever asset. Each round follows the payments of the addresses whose
    time improved in the round before, until none does: as many rounds as the
    longest of the earliest chains has payments.
    """
    spark = responses.sparkSession
    paid = cut_lineage(payments(responses, units, outputs).where((F.col("ts") >= start) & (F.col("recipient") != source)))
    reached = spark.createDataFrame([(source, start, True)], "address string, reached_at long, moved boolean")
    while reached.where("moved").limit(1).count():
        front = reached.where("moved").select(F.col("address").alias("sender"), "reached_at")
        found = paid.join(front, "sender").where("ts >= reached_at").groupBy(F.col("recipient").alias("address")).agg(F.min("ts").alias("found_at"))
        earlier = F.coalesce(F.col("found_at") < F.col("reached_at"), F.col("reached_at").isNull())
        reached = cut_lineage(reached.drop("moved").join(found, "address", "full_outer").select(
            "address", F.least("reached_at", "found_at").alias("reached_at"), F.coalesce(earlier, F.lit(False)).alias("moved")))
    carried = paid.join(reached.select(F.col("address").alias("sender"), "reached_at"), "sender").where("ts >= reached_at")
    return carried.groupBy(F.col("recipient").alias("address")).agg(
        F.min("ts").alias("reached_at"), F.count_distinct("unit", "message_index", "output_index").alias("payments"))


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, origin, steps) for ``links`` of (node, next): where each node's chain ends, and how many links it has.

    Every node keeps a pointer up its chain and doubles its reach in each
    round, so chains of length d take about log2(d) rounds. A NULL ``next``
    ends a chain; chains must not run in rings.
    """
    at_end = F.col("next").isNull()
    state = cut_lineage(links.select(
        "node", F.coalesce("next", "node").alias("origin"), F.when(at_end, 0).otherwise(1).alias("steps"), (~at_end).alias("open")))
    while state.where("open").limit(1).count():
        ahead = state.where("steps > 0").select(F.col("node").alias("origin"), F.col("origin").alias("further"), F.col("steps").alias("more"))
        state = cut_lineage(state.join(ahead, "origin", "left").select(
            "node", F.coalesce("further", "origin").alias("origin"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("open")))
    return state.select("node", "origin", "steps")


def caller_funding_groups(responses: DataFrame, units: DataFrame, outputs: DataFrame, calls: DataFrame) -> DataFrame:
    """Callers grouped by the address that first gave them money, directly or through other callers.

    A caller's funder sent the earliest payment it got before its first call;
    contracts are no callers and fund nobody.
    """
    contracts = responses.select("contract").distinct()
    starts = calls.groupBy(F.col("trigger_address").alias("caller")).agg(F.min("ts").alias("start"))
    starts = stored(starts.join(contracts, starts["caller"] == contracts["contract"], "left_anti"), "callers")
    paid = payments(responses, units, outputs).join(starts.withColumnRenamed("caller", "recipient"), "recipient").where("ts < start")
    paid = paid.join(contracts, paid["sender"] == contracts["contract"], "left_anti")
    first = paid.groupBy(F.col("recipient").alias("caller")).agg(F.min(F.struct("ts", "sender")).alias("first"))
    funded = stored(starts.join(first, "caller", "left").select(
        "caller", F.col("first.sender").alias("funder"), F.col("first.ts").alias("funded_at")), "funded")

    ends = chain_ends(funded.select(F.col("caller").alias("node"), F.col("funder").alias("next")))
    sizes = stored(ends.groupBy("origin").agg(F.count("*").alias("group_size")), "groups")
    return funded.join(ends.withColumnRenamed("node", "caller"), "caller").join(sizes, "origin").select(
        "caller", "funder", "funded_at", "origin", F.col("steps").cast("int").alias("steps"), "group_size")
