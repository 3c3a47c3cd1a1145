"""Gains on amounts paid away, each matched to the oldest amounts received (first in, first out).

What an address received of an asset is laid end to end on a line, in order of
time. Each amount it paid away uses up the next stretch of that line, as far as
it has been received by then, so lots and payments meet where their stretches
overlap. Running sums give the ends of all stretches; no queue is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstat.functions.money import CENTS
from ledgerstat.operators.legs import distinct_responses
from ledgerstat.operators.rates import price_columns
from ledgerstat.operators.slices import SLICE, sliced
from ledgerstat.operators.tracing import payments
from ledgerstat.session import stored

#: Order in which lots arrive and are used up; lots come before payments of the same second.
ORDER = ["ts", "is_sent", "payment"]
PAYMENT = ["unit", "message_index", "output_index"]
_BEFORE = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, 0)


def settled_payments(responses: DataFrame, units: DataFrame, outputs: DataFrame) -> DataFrame:
    """Payments but for those that a failed call undid: what it paid its contract, and what the contract sent back."""
    failed = distinct_responses(responses, ["contract", "trigger_unit", "response_unit", "bounced"]).where("bounced = 1")
    paid = payments(responses, units, outputs, ["asset", "amount"])
    into = failed.select(F.col("trigger_unit").alias("unit"), F.col("contract").alias("recipient"))
    return paid.join(into, ["unit", "recipient"], "left_anti").join(failed.select(F.col("response_unit").alias("unit")), "unit", "left_anti")


def _stretch_ends(events: DataFrame) -> DataFrame:
    """Each event with ``end``: where its stretch ends on the line of what was received."""
    rows = sliced(events, ["pair", *ORDER])
    amount = F.col("amount").cast("decimal(20,0)")
    got = F.when(F.col("is_sent") == 0, amount).otherwise(0)
    owed = F.when(F.col("is_sent") == 1, amount).otherwise(-amount)
    here = Window.partitionBy(SLICE, "pair").orderBy(*ORDER).rowsBetween(*_SO_FAR)
    rows = rows.withColumns({"got": F.sum(got).over(here), "owed": F.sum(owed).over(here)})
    rows = rows.withColumn("peak", F.max("owed").over(here))

    earlier = Window.partitionBy("pair").orderBy(SLICE).rowsBetween(*_BEFORE)
    before = rows.groupBy(SLICE, "pair").agg(F.sum(got).alias("got"), F.sum(owed).alias("owed"), F.max("peak").alias("peak"))
    before = before.select(
        SLICE, "pair", "peak", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("got", "owed")]
    ).withColumn("peak_before", F.max(F.col("owed_before") + F.col("peak")).over(earlier)).drop("peak")

    # What was owed beyond all lots so far, at its highest, is what never found a lot.
    unmatched = F.greatest(F.lit(0), F.col("peak_before"), F.col("owed_before") + F.col("peak"))
    received = F.col("got_before") + F.col("got")
    used = received + F.col("owed_before") + F.col("owed") - unmatched
    return rows.join(before, [SLICE, "pair"]).select("pair", *ORDER, F.when(F.col("is_sent") == 1, used).otherwise(received).alias("end"))


def matched_parts(events: DataFrame) -> DataFrame:
    """(pair, payment, ts, lot_ts, part): each part of a payment that comes from one lot.

    ``events`` has one row for each amount received or sent: ``pair`` (whose
    amount, of what), the columns of ``ORDER`` and ``amount``.
    """
    lot, sent = F.when(F.col("is_sent") == 0, F.col("ts")), F.when(F.col("is_sent") == 1, F.struct(*ORDER))
    # A payment that found no lot ends where the one before it did; the earliest at an end is the one that got there.
    ends = _stretch_ends(events).where("end > 0").groupBy("pair", "end").agg(F.min(lot).alias("lot_ts"), F.min(sent).alias("sent"))
    ends = sliced(ends, ["pair", "end"])

    # Each piece between two ends belongs to the next lot and the next payment that end at or after it.
    back = Window.partitionBy(SLICE, "pair").orderBy(F.desc("end"))
    later = Window.partitionBy("pair").orderBy(F.desc(SLICE))
    upto = lambda column: F.last(column, ignorenulls=True).over(back.rowsBetween(*_SO_FAR)).alias(column)
    first = lambda column: F.min_by(column, F.when(F.col(column).isNotNull(), F.col("end"))).alias(column)
    beyond = lambda column: F.last(column, ignorenulls=True).over(later.rowsBetween(*_BEFORE)).alias(f"{column}_beyond")
    carried = ends.groupBy(SLICE, "pair").agg(first("lot_ts"), first("sent"), F.max("end").alias("end"))
    carried = carried.select(SLICE, "pair", beyond("lot_ts"), beyond("sent"), F.lead("end").over(later).alias("start_before"))
    pieces = ends.select(SLICE, "pair", "end", upto("lot_ts"), upto("sent"), F.lead("end").over(back).alias("start")).join(carried, [SLICE, "pair"])
    return pieces.select(
        "pair", F.coalesce("sent", "sent_beyond").alias("sent"), F.coalesce("lot_ts", "lot_ts_beyond").alias("lot_ts"),
        (F.col("end") - F.coalesce("start", "start_before", F.lit(0))).alias("part"),
    ).where("sent is not null").select("pair", "sent.payment", "sent.ts", "lot_ts", "part")


def _numbered(paid: DataFrame) -> DataFrame:
    """``paid`` with ``payment``, each row's number in order of time, and ``is_lot``: false where another sender's row stands for the same lot.

    Matching moves its rows many times, so they carry this number instead of the ids of their units.
    """
    lot = Window.partitionBy(*PAYMENT, "recipient", "asset", "ts", "amount").orderBy("sender")
    rows = paid.select("sender", "recipient", "asset", "ts", *PAYMENT, "amount", (F.row_number().over(lot) == 1).alias("is_lot"))
    return stored(rows.orderBy("ts", *PAYMENT).withColumn("payment", F.monotonically_increasing_id()), "payments")


def realised_gains(paid: DataFrame, unit_ticks: DataFrame) -> DataFrame:
    """One row for each payment in ``paid``: how much of it was received before, its value then and when paid away.

    The three USD columns are 0 where nothing was received before, and NULL
    where a part has no price at either time.
    """
    paid = _numbered(paid)
    side = lambda who, is_sent: (F.struct(F.col(who).alias("address"), "asset").alias("pair"), F.lit(is_sent).alias("is_sent"), "ts", "payment", "amount")
    parts = matched_parts(paid.select(*side("sender", 1)).unionByName(paid.where("is_lot").select(*side("recipient", 0))))
    parts = parts.select("payment", "pair.asset", "ts", "lot_ts", "part")
    parts = price_columns(parts, unit_ticks, F.col("ts"), {"proceeds": "part"})
    parts = price_columns(parts, unit_ticks, F.col("lot_ts"), {"cost": "part"})

    unpriced = F.count_if(F.col("proceeds").isNull() | F.col("cost").isNull()) > 0
    usd = lambda column: F.when(~unpriced, F.sum(F.col(column).cast(CENTS))).alias(column)
    sums = parts.groupBy("payment").agg(F.sum("part").cast("long").alias("matched_amount"), usd("proceeds"), usd("cost"))
    known = lambda value: F.when(F.col("matched_amount").isNull(), 0.0).otherwise(value.cast("double"))
    return paid.join(sums, "payment", "left").select(
        F.col("sender").alias("address"), "asset", *PAYMENT, "ts", "amount", F.coalesce("matched_amount", F.lit(0)).cast("long").alias("matched_amount"),
        known(F.col("proceeds")).alias("usd_proceeds"), known(F.col("cost")).alias("usd_cost"), known(F.col("proceeds") - F.col("cost")).alias("usd_gain"))
