"""Numbers that contracts report in their responses, such as prices, as daily series."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstat.settings import DAY_SECONDS

VARIABLES = "responseVars"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def reported_numbers(response: str) -> dict[str, float]:
    """The numbers among the variables of one response; nothing if it has none or isn't a JSON object.

    Python reads it, as Spark's JSON functions refuse objects that have a name twice; here the last holds.
    """
    try:
        # Whole numbers are read as such, so that they aren't mistaken for the booleans, which are integers too.
        parsed = json.loads(response, parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return {}
    variables = parsed.get(VARIABLES) if isinstance(parsed, dict) else None
    if not isinstance(variables, dict):
        return {}
    return {name.encode("utf-8", "replace").decode(): value for name, value in variables.items() if isinstance(value, float)}


def decoded_values(responses: DataFrame, units: DataFrame) -> DataFrame:
    """(response_id, contract, ts, name, value): one row for each call and number that it reported."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (response_id, contract, unit, name, value)
                for response_id, contract, unit, response in batch.itertuples(index=False)
                for name, value in reported_numbers(response).items()
            ]
            yield pd.DataFrame(found, columns=["response_id", "contract", "unit", "name", "value"])

    # Decoded before any shuffle, as responses can be long.
    numbers = responses.where("response is not null").select("response_id", "contract", "trigger_unit", "response").mapInPandas(
        decode, "response_id long, contract string, unit string, name string, value double")
    dated = numbers.dropDuplicates(["response_id", "name"]).join(units.select("unit", F.col("timestamp").alias("ts")), "unit")
    return dated.select("response_id", "contract", "ts", "name", "value")


def reported_values(decoded: DataFrame) -> DataFrame:
    """Daily series per contract and name from the rows of :func:`decoded_values`."""
    order = F.struct("ts", "response_id")
    return decoded.groupBy(F.floor(F.col("ts") / DAY_SECONDS).cast("long").alias("day"), "contract", "name").agg(
        F.count("*").alias("calls"), F.min_by("value", order).alias("first_value"), F.max_by("value", order).alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))
