"""USD arithmetic: rounding to cents and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,2)"


def round_cents(x: Column) -> Column:
    """Round a double to cents from its exact binary value, ties up.

    This is how a JavaScript ``toFixed(2)`` rounds: 1.005 (stored as
    1.00499...) gives 1.00, 2.675 gives 2.67, while exact ties such as 0.125
    and 0.625 go up to 0.13 and 0.63. A tie can only be exact in binary when
    ``x * 8`` is whole; those go through ``round`` (half up). Everything else
    goes through ``format_number``, which rounds the exact binary value.
    """
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when((x * 8) % 1 == 0, F.round(x, 2))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")).cast("double"))
    )


def usd_value(amount: Column, unit_rate: Column) -> Column:
    """``amount`` smallest units at ``unit_rate`` USD each, rounded to cents; NULL when unpriced."""
    return round_cents(amount.cast("double") * unit_rate)


def sum_usd(x: Column) -> Column:
    """Sum of cent values, exact (decimal), NULLs skipped, NULL if all NULL."""
    return F.sum(x.cast(CENTS)).cast("double")
