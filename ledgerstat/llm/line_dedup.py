"""Removal of lines that many documents share: headers, footers, notices, menus.

Lines are normalised and hashed to 128 bits; the hashes are counted over
distinct documents; lines over the threshold go, and what is left of each
document is put together in its order. Only hashes are shuffled for the
count, and partial aggregates bring a line on every page down to one row a
task. Texts are shuffled once, by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import SPACE_CHARS, Packed, ascii_lower, stored, table

MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def _hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _nameless(doc_id: Column, text: Column) -> Column:
    """What tells documents without an id apart: a hash of the text. NULL for all others."""
    return F.when(doc_id.isNull(), F.xxhash64(text))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """(doc_id, nameless, hashes): for each document the hashes of the lines that it loses.

    A line goes if its key has at least ``min_chars`` characters and at least
    ``min_docs`` documents have it, except in the largest id of these.
    Documents without an id come last, by a hash of their text, ``nameless``.
    """
    doc = ["doc_id", "nameless"]
    texts = docs.select(F.col(id_col).alias("doc_id"), _nameless(F.col(id_col), F.col(text_col)).alias("nameless"), F.col(text_col).alias("text"))
    lines = (
        texts.select(*doc, F.explode_outer(_lines(F.col("text"))).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select(*doc, line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars).select(*doc, _hash(F.col("key")).alias("hash"))
    )
    shared = lines.groupBy("hash").agg(
        F.count_distinct(F.struct(*doc)).alias("n"), F.max("doc_id").alias("keeper"), F.max("nameless").alias("nameless_keeper"))
    # Read from storage, this side has no aggregate below the join, so Spark can split the partition of a line on every page.
    shared = stored(shared.where(F.col("n") >= min_docs).select("hash", "keeper", "nameless_keeper"), "shared-lines")
    keeps = F.col("doc_id").eqNullSafe(F.col("keeper")) & (F.col("keeper").isNotNull() | (F.col("nameless") == F.col("nameless_keeper")))
    return lines.distinct().join(shared, "hash").where(~keeps).groupBy(*doc).agg(F.collect_list("hash").alias("hashes"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """``docs`` without the lines that many documents share.

    ``counts`` names two more columns to return: each document's lines before
    the removal and the lines removed. A NULL or empty text has one empty line
    and comes back empty. Rows repeating an id count as one document and lose
    the same lines; so do rows without an id that repeat a text.
    """
    packed = Packed(docs, id_col, text_col)
    gone = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    same = packed.df["_id"].eqNullSafe(gone["doc_id"]) & _nameless(packed.df["_id"], packed.df["_text"]).eqNullSafe(gone["nameless"])
    joined = packed.df.join(gone, same, "left").withColumn("_lines", _lines(F.col("_text")))
    kept = F.filter("_lines", lambda x: ~F.array_contains(F.col("hashes"), _hash(line_key(x))))
    out = joined.withColumn("_kept", F.when(F.col("hashes").isNull(), F.col("_lines")).otherwise(kept))
    before, after = F.size("_lines").cast("long"), F.size("_kept")
    more = [before.alias(counts[0]), (before - after).alias(counts[1])] if counts else []
    return packed.unpacked(out.withColumn("_text", F.array_join("_kept", "\n")), *more)


def shared_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many go, and the SHA-256 of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
