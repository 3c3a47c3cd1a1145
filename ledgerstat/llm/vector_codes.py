"""Vectors compressed to short codes by product quantisation with Orchard search.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a codebook of its own. Codebooks are fitted to all vectors
by rounds of assigning and averaging. The nearest entry is found by Orchard's
search: every entry keeps a list of the others by distance; the list of the
best entry so far is followed, a nearer entry passes on to its own list, and
the search ends at entries more than twice as far from the best one as the
point is, as these can't be nearer. Everything is exact integer arithmetic,
so results don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import stored, table
from ledgerstat.llm.vectors import matrix, whole_vectors

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, all entries by distance from it, and their squared distances."""
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest(points: np.ndarray, entries: np.ndarray, order: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point and the squared distance; of equally near ones the first.

    All points search side by side; each turn measures one more entry for
    every point that isn't done.
    """
    best = np.zeros(len(points), np.int64)
    least = ((points - entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    active = np.arange(len(points))
    while len(active):
        seen = np.take_along_axis(visited[active], order[best[active]], axis=1)
        at = seen.argmin(axis=1)
        places = np.arange(len(active))
        # Twice the distance is four times its square. Entries as far as that can still tie.
        more = ~seen[places, at] & (gaps[best[active], at] <= 4 * least[active])
        active, at = active[more], at[more]
        other = order[best[active], at]
        visited[active, other] = True
        far = ((points[active] - entries[other]) ** 2).sum(axis=1)
        nearer = (far < least[active]) | (far == least[active]) & (other < best[active])
        best[active[nearer]], least[active[nearer]] = other[nearer], far[nearer]
    return best, least


def parts_of(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts: (part, row, component); short last parts are filled with zeros."""
    width = -(-vectors.shape[1] // parts)
    filled = np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1])))
    return filled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as (part, entry, component), fitted to all rows of ``vectors`` (id, v).

    They start from the vectors of the smallest ids, or from all if there are fewer.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = parts_of(np.array([r["v"] for r in first], np.int64), parts)
    for _ in range(rounds):
        lists = [neighbour_lists(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch], books=books, lists=lists) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, points in enumerate(parts_of(matrix(batch.column("v")), parts)):
                    near, _ = nearest(points, books[part], *lists[part])
                    np.add.at(total[part], near, points)
                    count[part] += np.bincount(near, minlength=len(books[part]))
            at = np.arange(total.size)
            yield pa.RecordBatch.from_pydict({"at": at, "total": total.ravel(), "n": np.repeat(count.ravel(), books.shape[2])})

        added = vectors.select("v").mapInArrow(sums, "at long, total long, n long").groupBy("at").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0")
        at, total, count = np.array(added.collect(), np.int64).T
        books = books.copy()
        books.ravel()[at] = total // count
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits a part, and ``error``, the squared distance to what the code stands for, in place of v."""
    lists = [neighbour_lists(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(points, *rest) for points, *rest in (
                (points, books[part], *lists[part]) for part, points in enumerate(parts_of(matrix(batch.column("v")), len(books))))]
            digits = np.array([near for near, _ in found], np.uint8).T.tobytes().hex()
            size = 2 * len(books)
            codes = [digits[i * size:(i + 1) * size] for i in range(batch.num_rows)]
            others = {name: batch.column(name) for name in batch.schema.names if name != "v"}
            yield pa.RecordBatch.from_pydict({**others, "code": codes, "error": sum(least for _, least in found)})

    kept = [f for f in vectors.schema.fields if f.name != "v"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return vectors.mapInArrow(encode, f"{schema}, code string, error long")


def decoded(code: Column, books: np.ndarray, scale: int = SCALE) -> Column:
    """The vector that a code stands for."""

    @F.pandas_udf("array<double>")
    def decode(codes: pd.Series) -> pd.Series:
        return codes.map(lambda c: np.concatenate([book[i] for book, i in zip(books, bytes.fromhex(c))]) / scale, na_action="ignore")

    return decode(code)


def compressed(rows: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", group_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, code, error, label_error) of every usable vector, and the codebooks.

    ``label_error`` is the error summed over the rows with the same
    ``group_col``, NULLs together; NULL beyond 64 bits. Left out are rows
    whose vector is missing, empty, of another length than that of the
    smallest id, or holds a NULL or non-finite component. Repeated rows and
    rows without an id are coded like any other.
    """
    vectors = stored(whole_vectors(rows, id_col, vec_col, SCALE, {"label": F.col(group_col)}), "vectors")
    books = fit(vectors)
    codes = stored(encoded(vectors, books), "codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(F.col("id").alias("vec_id"), "code", "error", "label_error"), books


def vector_codes_query(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with a hash of the codebooks they refer to."""
    codes, books = compressed(table(spark, root, "embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()))
