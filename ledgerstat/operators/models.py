"""Learned models over calls: bounce scoring and next-day activity forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.functions.money import sum_usd
from ledgerstat.session import stored
from ledgerstat.settings import DAY_SECONDS

# Prior weight (in calls) pulling sparse groups' bounce rates toward the global rate.
SMOOTHING = 20.0
FOLDS = 5


def call_features(calls: DataFrame, legs: DataFrame) -> DataFrame:
    """Per call: what is known when it is made -- contract, caller, time, and what its trigger unit pays in."""
    inbound = legs.where(F.col("direction") == "in").groupBy("response_id").agg(
        F.sum(F.when(F.col("asset").isNull(), F.col("amount"))).alias("base_in"),
        F.sum(F.when(F.col("asset").isNotNull(), F.col("amount"))).alias("token_in"),
        F.count(F.lit(1)).alias("legs_in"),
        F.count_distinct(F.coalesce(F.col("asset"), F.lit(""))).alias("assets_in"),
    )
    f = calls.select("response_id", "contract", "trigger_address", "ts", "bounced").join(inbound, "response_id", "left")
    base = F.coalesce(F.col("base_in"), F.lit(0)).cast("double")
    token = F.coalesce(F.col("token_in"), F.lit(0)).cast("double")
    return f.select(
        "response_id", "contract", "trigger_address", "ts", "bounced",
        F.log10(base + 1).alias("log_base"),
        F.log10(token + 1).alias("log_token"),
        F.coalesce(F.col("legs_in"), F.lit(0)).cast("double").alias("legs_in"),
        F.coalesce(F.col("assets_in"), F.lit(0)).cast("double").alias("assets_in"),
        F.floor(F.log10(base + 1)).cast("int").alias("base_bucket"),
        ((F.col("ts") % DAY_SECONDS) / 3600.0).alias("hour_of_day"),
    )


def _group_stats(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys).agg(
        F.sum("bounced").cast("double").alias(f"{name}_s"), F.count(F.lit(1)).cast("double").alias(f"{name}_n")
    )


def _fold_stats(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys, "_fold").agg(
        F.sum("bounced").cast("double").alias(f"{name}_fs"), F.count(F.lit(1)).cast("double").alias(f"{name}_fn")
    )


def bounce_classifier(calls: DataFrame, legs: DataFrame, split_ts: int) -> DataFrame:
    """Train on calls before ``split_ts`` and score every later call with ``p_bounce``.

    Features are target-encoded bounce rates of the contract, the caller and
    the (contract, payment-size bucket) pair, learned on training calls only,
    plus payment sizes and time of day; a gradient-boosted tree model combines
    them.
    """
    feats = call_features(calls, legs)
    # Folds for out-of-fold target encoding of the training calls.
    feats = stored(feats.withColumn("_fold", F.pmod(F.xxhash64("response_id"), F.lit(FOLDS))), "features")
    train = feats.where(F.col("ts") < F.lit(int(split_ts)))
    test = feats.where(F.col("ts") >= F.lit(int(split_ts)))
    prior = train.select(F.avg("bounced")).scalar()

    encodings = [
        (["contract"], "r_contract"),
        (["trigger_address"], "r_caller"),
        (["contract", "base_bucket"], "r_contract_size"),
    ]

    def encode(df: DataFrame, is_train: bool) -> DataFrame:
        """Smoothed bounce rate per group; a training row sees only the other folds' labels."""
        out = df
        for keys, name in encodings:
            out = out.join(_group_stats(train, keys, name), keys, "left")
            s = F.coalesce(F.col(f"{name}_s"), F.lit(0.0))
            n = F.coalesce(F.col(f"{name}_n"), F.lit(0.0))
            if is_train:
                out = out.join(_fold_stats(train, keys, name), [*keys, "_fold"], "left")
                s = s - F.coalesce(F.col(f"{name}_fs"), F.lit(0.0))
                n = n - F.coalesce(F.col(f"{name}_fn"), F.lit(0.0))
            out = out.withColumn(name, (s + F.lit(SMOOTHING) * prior) / (n + F.lit(SMOOTHING))).withColumn(
                f"{name}_n", n
            )
            out = out.drop(f"{name}_s", f"{name}_fs", f"{name}_fn")
        return out

    inputs = [
        "r_contract", "r_caller", "r_contract_size", "r_contract_n", "r_caller_n", "r_contract_size_n",
        "log_base", "log_token", "legs_in", "assets_in", "hour_of_day",
    ]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    # Training reads its rows again and again, so they are made once.
    examples = stored(encode(train, True).select(*inputs, F.col("bounced").cast("double").alias("label")), "examples")
    model = Pipeline(stages=[assembler, gbt]).fit(examples)
    scored = model.transform(encode(test, False))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("response_id", p.alias("p_bounce"))


def activity_forecast(calls: DataFrame, daily_stats: DataFrame, halflife_days: float = 3.0) -> DataFrame:
    """Forecast each contract's calls and USD inflow for the day after its history ends.

    An exponentially weighted mean of the daily values (days without calls
    count as zero), weighting the latest day most. Each contract's series
    has at most one row per day, so its group is bounded by the history span.
    """
    day = F.floor(F.col("ts") / F.lit(DAY_SECONDS)).cast("long")
    per_day_calls = calls.groupBy("contract", day.alias("day")).agg(F.count(F.lit(1)).alias("calls"))
    per_day_usd = daily_stats.groupBy(F.col("address").alias("contract"), F.col("period").alias("day")).agg(
        sum_usd(F.col("usd_amount_in")).alias("usd_in")
    )
    series = per_day_calls.join(per_day_usd, ["contract", "day"], "full_outer")
    last_day = series.select(F.max("day")).scalar()
    # USD is known for closed days only, so its series ends with the last of these.
    last_usd_day = per_day_usd.select(F.max("day")).scalar()
    half = F.lit(halflife_days)

    def weight(last):
        return F.when(F.col("day") <= last, F.pow(F.lit(0.5), (last - F.col("day")) / half)).otherwise(0.0)

    def mass(last):
        """Weights of all days from the contract's first to the last, those without calls included."""
        span = F.greatest(last - F.min("day") + 1, F.lit(0)).cast("double")
        return (1 - F.pow(F.lit(0.5), span / half)) / (1 - F.pow(F.lit(0.5), 1 / half))

    out = series.groupBy("contract").agg(
        (F.sum(F.coalesce("calls", F.lit(0)) * weight(last_day)) / mass(last_day)).alias("forecast_calls"),
        F.coalesce(F.try_divide(F.sum(F.coalesce("usd_in", F.lit(0.0)) * weight(last_usd_day)), mass(last_usd_day)), F.lit(0.0)).alias("forecast_usd_in"),
    )
    return out.select("contract", (F.lit(last_day) + 1).cast("long").alias("day"), "forecast_calls", "forecast_usd_in")
