"""Held-out quality of the learned models."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerstat.operators import models
from ledgerstat.plans.ledger import Ledger

SPLIT = 1713744000


def test_bounce_classifier_held_out(spark, data_dir):
    ledger = Ledger.load(spark, str(data_dir / "sf0.01"))
    scored = models.bounce_classifier(ledger.calls, ledger.legs, SPLIT)
    test = ledger.calls.where(F.col("ts") >= SPLIT).select("response_id", "bounced")
    joined = scored.join(test, "response_id").withColumn("label", F.col("bounced").cast("double"))
    assert joined.count() == test.count() == scored.count()
    assert joined.where((F.col("p_bounce") < 0) | (F.col("p_bounce") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bounce", labelCol="label").evaluate(joined)
    mean_p, rate = joined.agg(F.avg("p_bounce"), F.avg("label")).first()
    assert auc >= 0.72
    assert abs(mean_p - rate) <= 0.02


def test_activity_forecast_constant_series(spark):
    # Made-up calls: one contract called twice a day for five days.
    calls = spark.createDataFrame(
        [(i, "C", "U", d * 86400 + 60 * i, 0) for d in range(5) for i in range(2)],
        "response_id long, contract string, trigger_address string, ts long, bounced int",
    )
    daily = spark.createDataFrame([], "period long, address string, usd_amount_in double")
    out = models.activity_forecast(calls, daily).first()
    assert out["day"] == 5
    assert abs(out["forecast_calls"] - 2.0) < 1e-9
