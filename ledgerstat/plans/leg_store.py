"""Payment legs kept in a store that grows with the feeds.

Each batch of new responses, units and outputs is matched within itself and
with the rows kept from earlier batches, and adds only the legs it completes:
no row of an old leg is read again. What is kept is small. A call and its
units are kept until the call is complete (its trigger unit and the outputs
of its units have arrived), and then for as long as the ledger takes to
record late calls, as one unit can be part of several. So the kept rows grow
with the traffic of two days, not with the age of the ledger; beyond these,
only rows stay that never found their counterparts.

Folders under the store's path:

* ``legs/batch=<n>/day=<d>``: the legs of each batch, by day of the trigger unit;
* ``kept/<n mod 2>/<feed>``: the rows kept after batch n, two versions by turns,
  so that a batch that is stopped and repeated starts from the same rows;
* ``files`` and ``taken``: the feed files and response ids taken in by batches
  of :meth:`LegStore.take_in_feeds`; a batch counts once it is in ``taken``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.operators.legs import CALL_COLUMNS, LEG_COLUMNS, OUTPUT_COLUMNS, match_outputs
from ledgerstat.session import cut_lineage, path_exists
from ledgerstat.settings import DAY_SECONDS, HOUR_SECONDS
from ledgerstat.sources.ledger import FEED_SCHEMAS, LedgerTables

COLUMNS = {"responses": CALL_COLUMNS, "units": ["unit", "timestamp"], "outputs": OUTPUT_COLUMNS}
LEGS_SCHEMA = (
    "response_id bigint, direction string, contract string, trigger_address string, bounced int, ts bigint, unit string, "
    "message_index int, output_index int, asset string, amount bigint, batch bigint, day bigint"
)
FILES_SCHEMA = "feed string, path string, modificationTime timestamp, length bigint, batch bigint"
TAKEN_SCHEMA = "batch bigint, response_id bigint"
#: Late calls are recorded up to two days after their trigger unit.
KEEP_SECONDS = 49 * HOUR_SECONDS


class LegStore:
    """The legs found so far and the rows still waiting for others, under one folder."""

    def __init__(self, spark: SparkSession, path: str, keep_seconds: int = KEEP_SECONDS):
        self.spark, self.path, self.keep_seconds = spark, path.rstrip("/"), keep_seconds

    @property
    def legs_path(self) -> str:
        return f"{self.path}/legs"

    def _read(self, name: str, schema) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def legs(self, after: int = -1, upto: int | None = None, days: list[int] | None = None) -> DataFrame:
        """Legs of the batches behind ``after``, to ``upto``, on ``days``; no others are read."""
        rows = self._read("legs", LEGS_SCHEMA).where(F.col("batch") > after)
        if upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        return (rows if days is None else rows.where(F.col("day").isin(days))).select(*LEG_COLUMNS)

    def has_batch(self, batch: int) -> bool:
        return path_exists(self.spark, f"{self.legs_path}/batch={batch}/_SUCCESS")

    def _with_kept(self, name: str, new: DataFrame, batch: int, first: int) -> DataFrame:
        """New and kept rows once each, with ``new_<name>``; a copy of a kept row isn't new."""
        columns, flag = COLUMNS[name], f"new_{name}"
        rows = new.select(*columns, F.lit(True).alias(flag))
        if batch > first:
            schema = [f for f in FEED_SCHEMAS[name].fields if f.name in columns]
            kept = self._read(f"kept/{(batch - 1) % 2}/{name}", type(FEED_SCHEMAS[name])(schema))
            rows = rows.unionByName(kept.select(*columns, F.lit(False).alias(flag)))
        key = "trigger_unit" if name == "responses" else "unit"
        return rows.repartition(key).groupBy(*columns).agg(F.bool_and(flag).alias(flag))

    def take_in(self, batch: int, responses: DataFrame, units: DataFrame, outputs: DataFrame, first: int = 0) -> None:
        """Add the legs that new rows complete. Batches are numbered from ``first`` without gaps.

        A batch may be repeated with the same rows, or with more, until the next one is taken in.
        """
        calls = self._with_kept("responses", responses, batch, first)
        dates = self._with_kept("units", units, batch, first)
        outs = cut_lineage(self._with_kept("outputs", outputs, batch, first))
        dated = dates.select(F.col("unit").alias("trigger_unit"), F.col("timestamp").alias("ts"), "new_units")
        calls = cut_lineage(calls.join(dated, "trigger_unit", "left"))

        arrived = outs.select("unit").distinct()
        there = lambda column: arrived.select(F.col("unit").alias(column), F.lit(True).alias(f"{column}_there"))
        complete = F.col("ts").isNotNull() & F.col("trigger_unit_there") & (F.col("response_unit").isNull() | F.col("response_unit_there"))
        recent = F.col("ts") >= calls.select(F.max("ts") - self.keep_seconds).scalar()
        state = calls.join(there("trigger_unit"), "trigger_unit", "left").join(there("response_unit"), "response_unit", "left")
        state = cut_lineage(state.select(*CALL_COLUMNS, F.coalesce(complete & ~recent, F.lit(False)).alias("done")))
        own_units = state.select("done", F.explode(F.array("trigger_unit", "response_unit")).alias("unit")).where("unit is not null")
        released = own_units.groupBy("unit").agg(F.bool_and("done").alias("done")).where("done").select("unit")
        for name, rows in (("responses", state.where("not done")), ("units", dates.join(released, "unit", "left_anti")), ("outputs", outs.join(released, "unit", "left_anti"))):
            rows.select(*COLUMNS[name]).write.mode("overwrite").parquet(f"{self.path}/kept/{batch % 2}/{name}")

        legs = match_outputs(calls.where("ts is not null"), outs, ["new_responses", "new_units", "new_outputs"])
        legs = legs.where("new_responses or new_units or new_outputs").select(*LEG_COLUMNS, F.floor(F.col("ts") / DAY_SECONDS).cast("long").alias("day"))
        legs.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.legs_path}/batch={batch}")

    def _unseen(self, name: str, feed: DataFrame, batch: int) -> tuple[DataFrame, DataFrame | None, int]:
        """The rows of a feed's files that no batch to ``batch`` took in, these files, and their number.

        A file that was changed counts as a new one. A feed that isn't read from files is new as a whole.
        """
        # Spark names local files with three slashes in this list and with one everywhere else.
        paths = [p.replace("file:///", "file:/") for p in feed.inputFiles()]
        if not paths:
            return feed, None, 1
        files = self.spark.read.format("binaryFile").load([unquote(p) for p in paths]).select(F.lit(name).alias("feed"), "path", "modificationTime", "length")
        seen = self._read("files", FILES_SCHEMA).where(F.col("batch") <= batch)
        unseen = files.join(seen, files.columns, "left_anti")
        fresh = {r["path"] for r in unseen.select("path").collect()}
        new = [p for p in paths if unquote(p) in fresh]
        if 0 < len(new) < len(paths):
            try:
                feed = feed.where(F.col("_metadata.file_path").isin(new))
            except AnalysisException:  # the rows no longer tell which file they are from
                pass
        return feed, unseen, len(new)

    def take_in_feeds(self, feeds: LedgerTables) -> int:
        """Take in what the feeds hold beyond earlier runs; return the number of the last batch, 0 without any.

        New responses are those with ids above all taken in before. New units
        and outputs come from files not read before, so a run that finds
        nothing new reads no row of any feed.
        """
        last, mark = self._read("taken", TAKEN_SCHEMA).agg(F.max("batch"), F.max("response_id")).first()
        last = last or 0
        responses = feeds.responses if mark is None else feeds.responses.where(F.col("response_id") > mark)
        newest = responses.agg(F.max("response_id")).first()[0]
        units, unit_files, new_units = self._unseen("units", feeds.units, last)
        outputs, output_files, new_outputs = self._unseen("outputs", feeds.outputs, last)
        if newest is None and not new_units and not new_outputs:
            return last
        empty = lambda df, wanted: df if wanted else df.limit(0)
        batch = last + 1
        self.take_in(batch, responses, empty(units, new_units), empty(outputs, new_outputs), first=1)
        for files in (unit_files, output_files):
            if files is not None:
                files.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{self.path}/files")
        self.spark.createDataFrame([(batch, newest or mark)], TAKEN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/taken")
        return batch
