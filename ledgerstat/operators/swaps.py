"""Prices implied by swaps: calls that pay a contract in one asset and get another back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.operators.asof import attach_asof
from ledgerstat.operators.rates import RATE_BUCKET_SECONDS
from ledgerstat.settings import DAY_SECONDS


def swaps(addressed_legs: DataFrame) -> DataFrame:
    """One row per swap: its time and what was ``given`` and ``got``, each an asset and an amount.

    The base coin that a call pays beside another asset is its fee and isn't
    part of the swap. Failed calls and those with several assets on one side are no swaps.
    """
    given = F.col("direction") == "in"
    got = (F.col("direction") == "out") & (F.col("recipient") == F.col("trigger_address"))
    legs = addressed_legs.where((F.col("bounced") == 0) & (given | got))
    base = F.col("asset").isNull()

    def side(name: str, chosen) -> list:
        return [
            F.count_if(chosen & base).alias(f"{name}_base_legs"),
            F.sum(F.when(chosen & base, F.col("amount"))).alias(f"{name}_base"),
            F.sum(F.when(chosen & ~base, F.col("amount"))).alias(f"{name}_token"),
            F.min(F.when(chosen, F.col("asset"))).alias(f"{name}_asset"),
            F.max(F.when(chosen, F.col("asset"))).alias(f"{name}_last_asset"),
        ]

    calls = legs.groupBy("response_id", "ts").agg(*side("given", given), *side("got", got))
    one_given = "(given_asset = given_last_asset or (given_asset is null and given_base_legs > 0))"
    one_got = "((got_asset = got_last_asset and got_base_legs = 0) or (got_asset is null and got_base_legs > 0))"
    pair = lambda name: F.struct(
        F.col(f"{name}_asset").alias("asset"),
        F.when(F.col(f"{name}_asset").isNull(), F.col(f"{name}_base")).otherwise(F.col(f"{name}_token")).alias("amount"),
    ).alias(name)
    return calls.where(f"{one_given} and {one_got} and not given_asset <=> got_asset").select("ts", pair("given"), pair("got"))


def swap_implied_prices(addressed_legs: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """Daily USD price of one smallest unit of each swapped asset, beside its listed price.

    Each side of a swap is worth what the other side was at the time; sides
    whose counterpart has no price are left out.
    """
    sides = swaps(addressed_legs).select(
        "ts", F.explode(F.array(F.struct(F.col("given").alias("own"), F.col("got").alias("other")),
                                F.struct(F.col("got").alias("own"), F.col("given").alias("other")))).alias("s"),
    ).select("ts", F.col("s.own.asset").alias("own_asset"), F.col("s.own.amount").alias("own_amount"), "s.other.*")
    valued = attach_asof(sides, unit_ticks, ["asset"], "ts", "valid_from", ["unit_rate"], RATE_BUCKET_SECONDS)
    daily = valued.where("unit_rate is not null").groupBy(
        F.floor(F.col("ts") / DAY_SECONDS).cast("long").alias("day"), F.col("own_asset").alias("asset")
    ).agg(
        F.count("*").alias("swaps"), F.sum("own_amount").alias("amount"), F.sum(F.col("amount") * F.col("unit_rate")).alias("usd")
    ).withColumn("day_end", (F.col("day") + 1) * DAY_SECONDS)
    listed = attach_asof(daily, unit_ticks, ["asset"], "day_end", "valid_from", ["unit_rate"], RATE_BUCKET_SECONDS)
    implied = F.when(F.col("amount") != 0, F.col("usd") / F.col("amount"))
    return listed.select("day", "asset", "swaps", "amount", implied.alias("implied_rate"), F.col("unit_rate").alias("listed_rate"))
