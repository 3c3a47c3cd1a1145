"""Reports on the people and programs that call contracts: why their calls fail,
whether they return, what they pay in and what they get back.

Calls and legs are those of :mod:`ledgerstat.operators.legs`. Wherever distinct
callers are counted, rows are first reduced to one per caller, so that a busy
contract spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstat.functions.money import CENTS
from ledgerstat.operators.flows import closed_only
from ledgerstat.operators.rates import price_at_period_end, price_columns
from ledgerstat.session import stored
from ledgerstat.settings import DAY_SECONDS

RETURN_DAYS = 7


def error_message(response):
    """The string under the top-level key "error" of a JSON object; NULL if there is none."""
    error = F.try_variant_get(F.try_parse_json(response), "$.error", "variant")
    return F.when(F.schema_of_variant(error) == "STRING", F.try_variant_get(error, "$", "string"))


def bounce_reasons(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Failed calls per contract and error message, all figures in messages read as '#'.

    Responses are cut down to their message before any shuffle, as they can be long.
    """
    failed = responses.where("bounced = 1").select(
        "response_id", "contract", "trigger_address", F.col("trigger_unit").alias("unit"),
        F.regexp_replace(error_message(F.col("response")), "[0-9]+", "#").alias("reason"),
    ).dropDuplicates(["response_id"])
    dated = failed.join(units.select("unit", F.col("timestamp").alias("ts")), "unit")
    per_caller = dated.groupBy("contract", "reason", "trigger_address").agg(
        F.count("*").alias("calls"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return per_caller.groupBy("contract", "reason").agg(
        F.sum("calls").alias("calls"), F.count("*").alias("callers"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def contract_daily_retention(calls: DataFrame) -> DataFrame:
    """Share of each day's callers of a contract who call it again within seven days.

    ``retention`` is NULL while those seven days aren't over. The window holds
    one row for each day on which one caller calls one contract.
    """
    days = calls.select(F.floor(F.col("ts") / DAY_SECONDS).cast("long").alias("day"), "contract", "trigger_address").distinct()
    next_day = F.lead("day").over(Window.partitionBy("contract", "trigger_address").orderBy("day"))
    per_day = days.withColumn("back", next_day <= F.col("day") + RETURN_DAYS).groupBy("day", "contract").agg(
        F.count("*").alias("callers"), F.count_if("back").alias("returned")
    )
    newest = F.floor(calls.select(F.max("ts")).scalar() / DAY_SECONDS)
    over = F.col("day") + RETURN_DAYS < newest
    return per_day.withColumn("retention", F.when(over, F.col("returned") / F.col("callers")))


def caller_asset_mix(legs: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """Per caller, the assets it pays contracts in and their share of its USD spending."""
    paid = price_columns(legs.where("direction = 'in'"), unit_ticks, F.col("ts"), {"usd": "amount"})
    mix = paid.groupBy(F.col("trigger_address").alias("caller"), "asset").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount"), F.sum(F.col("usd").cast(CENTS)).alias("cents")
    )
    total = F.sum("cents").over(Window.partitionBy("caller")).cast("double")
    usd = F.col("cents").cast("double")
    return mix.select("caller", "asset", "payments", "amount", usd.alias("usd_amount"), F.when(total != 0, usd / total).alias("usd_share"))


def caller_profit(calls: DataFrame, addressed_legs: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """What each caller paid to contracts, what any contract paid to it, and the difference, in USD.

    A side without legs is 0; a side none of whose legs has a price is NULL.
    """
    priced = price_columns(addressed_legs, unit_ticks, F.col("ts"), {"usd": "amount"})
    is_in = F.col("direction") == "in"
    sides = priced.select(
        F.when(is_in, F.col("trigger_address")).otherwise(F.col("recipient")).alias("caller"),
        F.when(is_in, "paid").otherwise("received").alias("side"), F.col("usd").cast(CENTS).alias("usd"),
    )
    # Contracts also pay addresses that never call; the callers' own rows tell them apart.
    callers = calls.select(F.col("trigger_address").alias("caller"), F.lit("call").alias("side"), F.lit(None).cast(CENTS).alias("usd"))

    def total(side: str):
        ours = F.col("side") == side
        return F.when(F.count_if(ours) == 0, F.lit(0).cast(CENTS)).otherwise(F.sum(F.when(ours, F.col("usd")))).alias(side)

    sums = sides.unionByName(callers).groupBy("caller").agg(
        total("paid"), total("received"), F.count_if(F.col("side") == "call").alias("calls"),
        F.count_if((F.col("side") != "call") & F.col("usd").isNull()).alias("unpriced_legs"),
    )
    return sums.where("calls > 0").select(
        "caller", F.col("paid").cast("double").alias("usd_paid"), F.col("received").cast("double").alias("usd_received"),
        (F.col("received") - F.col("paid")).cast("double").alias("usd_net"), "unpriced_legs",
    )


def round_trip_volume(addressed_legs: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """Per closed day, contract and asset: how much callers paid in, and how much of it they got straight back.

    A caller's round trip is the lesser of what it sent and what the contract
    paid it that day, whichever call the payment answers.
    """
    sent = F.col("direction") == "in"
    per_party = addressed_legs.groupBy(
        F.floor(F.col("ts") / DAY_SECONDS).cast("long").alias("period"), F.col("contract").alias("address"), "asset",
        F.when(sent, F.col("trigger_address")).otherwise(F.col("recipient")).alias("party"),
    ).agg(F.sum(F.when(sent, F.col("amount"))).alias("sent"), F.coalesce(F.sum(F.when(~sent, F.col("amount"))), F.lit(0)).alias("returned"))
    # Stored, as the newest day is asked for first.
    per_party = closed_only(stored(per_party, "parties")).where("sent is not null").withColumn("back", F.least("sent", "returned"))
    volume = per_party.groupBy("period", "address", "asset").agg(
        F.sum("sent").alias("amount_in"), F.sum("back").alias("round_trip_amount"),
        F.count("*").alias("callers"), F.count_if(F.col("back") > 0).alias("round_trip_callers"))
    priced = price_at_period_end(volume, unit_ticks, "daily", {"usd_amount_in": "amount_in", "usd_round_trip": "round_trip_amount"})
    return priced.withColumnRenamed("period", "day")
