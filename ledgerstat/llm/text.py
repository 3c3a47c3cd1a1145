"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.session import new_work_path

#: ASCII white space, as a regular expression and as characters.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: Text between words: every ASCII character that is neither a letter nor a digit.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: The column of a row's own number, see ``keyed``.
ROW = "_row_key"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: smaller than a checkpoint, and as safe."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def run_offset(ordered: Column, at: Column, same) -> Column:
    """How many entries straight before ``at`` in a sorted array belong to the same run.

    ``same(entry)`` says whether an entry belongs to the run of the entry at
    ``at``. The length is found by halving steps, so long runs stay cheap.
    """
    steps = F.lit([1 << k for k in range(30, -1, -1)])
    back = lambda far, step: F.when(same(F.get(ordered, at - far - step)), far + step).otherwise(far)
    return F.when(same(F.get(ordered, at - 1)), F.aggregate(steps, F.lit(0), back)).otherwise(0)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Replace an array of hashes by codes that tell repeats apart.

    The n-th occurrence of a value gets a code of its own, so set operations
    on the codes count repeats as multiset operations on the values would.
    """
    df = df.withColumn(column, F.sort_array(column))
    entries = F.col(column)
    return df.withColumn(column, F.transform(entries, lambda x, i: F.xxhash64(x, run_offset(entries, i, lambda y: y == x))))


class Packed:
    """Documents with only id and text as plain columns; the others travel in one struct.

    Joins and new columns then can't clash with names that a table brings.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        self.names, self.id_col, self.text_col = docs.columns, id_col, text_col
        others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
        self.df = docs.select(
            F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
            (F.struct(*others) if others else F.lit(True)).alias("_others"),
        )

    def unpacked(self, df: DataFrame, *more: Column) -> DataFrame:
        """The given columns again, in their order, then ``more``."""
        own = {self.id_col: F.col("_id"), self.text_col: F.col("_text")}
        return df.select(*[own.get(c, F.col("_others")[c]).alias(c) for c in self.names], *more)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: What a column of a table's own is called while the rows have numbers, should it have their name.
ROW_GIVEN = "_row_key_given"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, whatever its id.

    The rows are stored with their numbers, as a second reading could deal others.
    """
    return stored(docs.withColumnRenamed(ROW, ROW_GIVEN).withColumn(ROW, F.monotonically_increasing_id()), "rows")


def unkeyed(rows: DataFrame) -> DataFrame:
    """Rows as from ``keyed`` without their numbers."""
    return rows.drop(ROW).withColumnRenamed(ROW_GIVEN, ROW)


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of ``rows``, as from ``keyed``, but for those whose numbers are in ``gone`` (one column)."""
    gone = gone.toDF("_gone")
    return unkeyed(rows.join(gone, rows[ROW] == gone["_gone"], "left_anti"))
