"""What the parties to a chain of contract calls gained or lost, once all payments of the chain are added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.operators.components import connected_components
from ledgerstat.operators.legs import distinct_outputs, distinct_responses
from ledgerstat.operators.rates import price_columns
from ledgerstat.session import stored


def chain_units(responses: DataFrame, units: DataFrame) -> DataFrame:
    """(unit, sender, chain_id, calls, ts) for every unit of a chain: units linked by calls, directly or through others.

    ``chain_id`` is the smallest response id of the chain, ``ts`` its earliest
    known time. A response unit is sent by its contract, others by their caller.
    """
    calls = distinct_responses(responses, ["response_id", "contract", "trigger_address", "trigger_unit", "response_unit"])
    roles = calls.select("response_id", F.inline(F.array(
        F.struct(F.col("response_unit").alias("unit"), F.lit(0).alias("role"), F.col("contract").alias("sender")),
        F.struct(F.col("trigger_unit").alias("unit"), F.lit(1).alias("role"), F.col("trigger_address").alias("sender")),
    ))).where("unit is not null")
    # Every unit goes by its first call, so only numbers are linked, and most calls only to themselves.
    owners = stored(roles.groupBy("unit").agg(
        F.min(F.struct("role", "response_id", "sender")).alias("owner"), F.count_if(F.col("role") == 1).alias("calls"),
        F.min("response_id").alias("first"), F.max("response_id").alias("last"),
    ).join(units.select("unit", "timestamp"), "unit", "left").select("unit", "owner.sender", "calls", "first", "last", "timestamp"), "units")
    of_calls = responses.select("response_id", F.explode(F.array("trigger_unit", "response_unit")).alias("unit"))
    shared = of_calls.join(owners.where("last > first").select("unit", "first"), "unit").select("first", "response_id")
    own = owners.select("first", F.col("first").alias("response_id"))
    links = connected_components(own.unionByName(shared).distinct(), "first", "response_id")
    members = owners.join(links.select(F.col("node").alias("first"), F.col("component").alias("chain_id")), "first")
    chains = members.groupBy("chain_id").agg(F.sum("calls").alias("calls"), F.min("timestamp").alias("ts"))
    return members.select("unit", "sender", "chain_id").join(chains, "chain_id")


def chain_settlements(responses: DataFrame, units: DataFrame, outputs: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """Per chain, address and asset: received less sent, in smallest units and in USD at the chain's start.

    The amounts of a chain add up to 0 for each asset. Failed calls count, and so do refunds.
    """
    paid = chain_units(responses, units).join(distinct_outputs(outputs), "unit").where("address <> sender")
    sides = paid.select("chain_id", "calls", "ts", "asset", F.inline(F.array(
        F.struct("address", "amount"), F.struct(F.col("sender").alias("address"), (-F.col("amount")).alias("amount")))))
    net = sides.groupBy("chain_id", "calls", "ts", "address", "asset").agg(F.sum("amount").alias("net_amount"))
    priced = price_columns(net.withColumn("size", F.abs("net_amount")), unit_ticks, F.col("ts"), {"usd": "size"})
    usd = F.when(F.col("net_amount") < 0, -F.col("usd")).otherwise(F.col("usd"))
    return priced.select("chain_id", "calls", "address", "asset", "net_amount", usd.alias("usd_net"))
