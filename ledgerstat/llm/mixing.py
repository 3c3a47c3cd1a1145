"""Mixing of sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture over its share
of the corpus. Each document's number of copies is drawn from a Poisson
distribution with that mean by inverting its distribution function at a
number hashed from the document's id and a seed; a document may so be absent
or repeated. The copies are then shuffled over all partitions. A run can be
repeated exactly, and each document is drawn on its own, so one source with a
large part of the rows needs no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstat.llm.text import Packed, free_name, table
from ledgerstat.session import cut_lineage

#: Shares in proportion to size to this power: small sources gain, large ones lose.
TEMPERATURE = 0.7
SEED = 17
#: Highest mean of one draw. A document of a source with a higher rate is drawn several times, and the counts are added.
MAX_MEAN = 100
#: Steps are broadcast up to this many sources (20 MB at most, with 211 steps each), joined by key beyond.
BROADCAST_SOURCES = 10_000


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, rate): mean copies of a document so that the mixture has the size of the corpus.

    ``weights`` gives target weights by source; sources that it lacks get none.
    Without it, weights follow the sources' sizes (characters) to the power
    ``temperature``. NULL is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.char_length(text_col), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "given string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").fillna(0.0, ["weight"])
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size"))
    return weighted.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, draws, steps): the probabilities that one of ``draws`` gives at most 0, 1, 2, ... copies, up to all but certainty.

    The sum of Poisson numbers is one too, so no source needs more steps than a mean of ``MAX_MEAN`` does.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_MEAN)).cast("int")
    rates = rates.withColumn("draws", draws).withColumn("rate", F.col("rate") / F.col("draws"))
    counts = F.sequence(F.lit(0), F.ceil(F.col("rate") + 9 * F.sqrt("rate") + 20).cast("int"))
    order = Window.partitionBy("source").orderBy("k")
    logs = F.sum(F.log(F.greatest("k", F.lit(1)))).over(order)
    chance = F.when(F.col("rate") == 0, (F.col("k") == 0).cast("double")).otherwise(F.exp(F.col("k") * F.log("rate") - F.col("rate") - logs))
    exploded = rates.select("source", "draws", "rate", F.explode(counts).alias("k")).withColumn("p", chance)
    upto = exploded.withColumn("upto", F.sum("p").over(order))
    return upto.groupBy("source", "draws").agg(F.sort_array(F.collect_list("upto")).alias("steps"))


def mixed(
    docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    temperature: float = TEMPERATURE, seed: int = SEED, copy_col: str | None = None,
) -> DataFrame:
    """The rows of ``docs``, each as often as drawn, in random order.

    ``copy_col`` names a further column that numbers a row's copies from 1.
    Rows that repeat an id are drawn alike, and so are rows without an id that
    repeat a text. NULL or empty texts count as one
    character. No rows, or weights for none of the sources, give no rows.
    """
    steps = cut_lineage(poisson_steps(source_rates(docs, source_col, text_col, weights, temperature)))
    if steps.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    own_source = free_name(docs, "_source")
    packed = Packed(docs.withColumn(own_source, F.col(source_col)), id_col, text_col)
    packed.names.remove(own_source)
    drawn = packed.df.join(steps, packed.df["_others"][own_source].eqNullSafe(steps["source"]))
    spread = lambda *more: F.when(F.col("_id").isNull(), F.xxhash64("_text", F.lit(seed), *more)).otherwise(F.xxhash64("_id", F.lit(seed), *more))
    uniform = lambda bits: (F.shiftrightunsigned(bits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    further = F.transform(F.sequence(F.lit(2), F.col("draws")), lambda n: uniform(spread(n, F.lit(2))))
    at = F.when(F.col("draws") > 1, F.concat(F.array(uniform(spread())), further)).otherwise(F.array(uniform(spread())))
    copies = F.aggregate("_at", F.lit(0), lambda n, x: n + F.size(F.filter("steps", lambda upto: upto < x)))
    drawn = drawn.withColumn("_at", at).withColumn("_copies", copies).where("_copies > 0")
    drawn = drawn.select("_id", "_text", "_others", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    shuffled = drawn.withColumn("_order", spread("_copy", F.lit(1))).repartition("_order").sortWithinPartitions("_order")
    return packed.unpacked(shuffled, *([F.col("_copy").alias(copy_col)] if copy_col else []))


def mixed_query(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed anew, with sources weighted by size to the power 0.7."""
    return mixed(table(spark, root, "documents"), copy_col="copy_no")
