"""Periods (hours or days since the epoch), asset filters and limits."""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstat.settings import ALL, DEFAULT_LIMIT, MAX_LIMIT, period_seconds


def period_of(seconds: Column, timeframe) -> Column:
    """Period number of an epoch-seconds column: integer division, UTC-aligned."""
    return F.floor(seconds / F.lit(period_seconds(timeframe))).cast("long")


def period_start(period: Column, timeframe) -> Column:
    """Start of a period as a UTC timestamp."""
    return F.timestamp_seconds(period * F.lit(period_seconds(timeframe)))


def period_end_seconds(period: Column, timeframe) -> Column:
    return (period + 1) * F.lit(period_seconds(timeframe))


def current_period(timeframe, now: float | None = None) -> int:
    """``floor(now / length)`` for an injectable ``now`` in epoch seconds."""
    now = time.time() if now is None else now
    return int(math.floor(now / period_seconds(timeframe)))


def previous_period(timeframe, now: float | None = None) -> int:
    return current_period(timeframe, now) - 1


def in_range(period: Column, start, end) -> Column:
    """Inclusive range on a period column."""
    return period.between(F.lit(start), F.lit(end))


def asset_filter(df: DataFrame, asset, column: str = "asset") -> DataFrame:
    """Three-state asset filter: ``ALL`` keeps all, ``None`` the base coin, else that id."""
    if asset is ALL:
        return df
    return df.where(F.col(column).eqNullSafe(F.lit(asset).cast("string")))


def normalize_limit(limit, *, falsy_means_all: bool = False):
    """Normalise a requested top-N size.

    Truncated toward zero; absent, 0 or not a number gives 50 (or no limit at
    all with ``falsy_means_all`` when absent or 0); above 1000 gives 1000; a
    negative limit raises ``ValueError``.
    """
    if limit is None or (isinstance(limit, str) and limit.strip() == ""):
        return None if falsy_means_all else DEFAULT_LIMIT
    try:
        value = float(limit)
        if math.isnan(value):
            raise ValueError
        n = int(max(min(value, MAX_LIMIT), -MAX_LIMIT))  # truncation toward zero, infinities included
    except (TypeError, ValueError):
        return DEFAULT_LIMIT
    if value < 0 and n == 0:
        n = 0
    if n < 0:
        raise ValueError(f"limit must not be negative: {limit!r}")
    if n == 0:
        return None if falsy_means_all else DEFAULT_LIMIT
    return min(n, MAX_LIMIT)
