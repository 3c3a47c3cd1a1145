"""A corpus cleaned for training, in stages that are each written and read again.

Documents of low quality go, then lines that many documents share, all but one
of each group of near-duplicates, and documents that contain benchmark items;
the rest is mixed so that small sources weigh more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.decontamination import without_benchmark
from ledgerstat.llm.line_dedup import drop_repeated_lines
from ledgerstat.llm.mixing import mixed
from ledgerstat.llm.quality import good_documents
from ledgerstat.llm.simhash_dedup import keep_one_of_each
from ledgerstat.llm.text import table
from ledgerstat.session import new_work_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in many documents."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to bring sources to their target weights."""
    return mixed(docs, copy_col="copy_no")


STAGES = [
    ("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates),
    ("decontamination", decontamination), ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored in the shared folder."""
    docs, path = table(spark, sf_dir, "documents"), new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
