"""Hard negatives for contrastive training: rows of other labels nearly as alike as a true match.

Vectors are cut into two halves with a codebook each; the pairs of entries
are cells. An anchor's score with any row of a cell is at most the sum of two
half bounds: its inner product with the entry, plus its length times the
entry's radius. A heap walks the cells by falling bound (the multi-sequence
order), and the walk ends once no cell left can change any window of scores
that is asked for, so results are exact.

Rows are dealt to blocks of bounded size, cell by cell, with cells larger
than a block split over several. Anchors first ask the block with the highest
bound. What they find there raises their thresholds, and only blocks that can
still beat these are asked too.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstat.llm.text import stored
from ledgerstat.llm.vectors import matrix, whole_vectors

SCALE = 256
#: Partners returned for an anchor, and for each pair of anchor and partner.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores between this share of the positive's score, in percent, and all of it.
LEAST_PERCENT = 80
#: Entries of a half's codebook, and the rows that they are fitted to.
ENTRIES, SAMPLE = 16, 20_000
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 65_536
ANY = 1 << 62

#: What travels with an anchor: its windows of scores, and the hits in them as window, score and id.
ANCHOR = "anchor long, vec binary, label long, same boolean, lows array<long>, highs array<long>"
FOUND = f"{ANCHOR}, block int, hits array<array<long>>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def half_codebooks(sample: np.ndarray, rounds: int = 8) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by rounds of assigning and averaging."""
    books = []
    for half in np.array_split(sample.astype(float), 2, axis=1):
        book = half[:: max(1, len(half) // ENTRIES)][:ENTRIES].copy()
        for _ in range(rounds):
            near = nearest_entries(half, book)[0]
            for i in np.unique(near):
                book[i] = half[near == i].mean(axis=0)
        books.append(book)
    return books


def nearest_entries(half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    near = ((book ** 2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
    return near, np.linalg.norm(half - book[near], axis=1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of places in two falling sequences, by falling sum."""
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, i, j
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Block:
    """Some rows sorted by cell, with the radii of the entries that they use."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray], dtype: str):
        rows = rows.sort_values("cell", kind="stable")
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), unpacked(rows["vec"], dtype)
        cells, starts = np.unique(rows["cell"], return_index=True)
        self.spans = {divmod(c, ENTRIES): slice(a, b) for c, a, b in zip(cells.tolist(), starts.tolist(), [*starts[1:].tolist(), len(rows)])}
        self.halves = []
        for half, book, near in zip(np.array_split(self.vectors, 2, axis=1), books, np.divmod(rows["cell"].to_numpy(), ENTRIES)):
            radii = np.zeros(len(book))
            np.maximum.at(radii, near, np.linalg.norm(half - book[near], axis=1))
            used = np.unique(near)
            self.halves.append((used, book[used], radii[used]))

    def bounds(self, vector: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each half, the entries in use by falling bound of the score, and the bounds, rounded up."""
        order, falling = [], []
        for half, (used, book, radii) in zip(np.array_split(vector, 2), self.halves):
            high = book @ half + np.linalg.norm(half) * radii + 1
            by = np.argsort(-high, kind="stable")
            order.append(used[by].tolist())
            falling.append(high[by].tolist())
        return order, falling

    def search(self, anchor: int, vector: np.ndarray, label: int, same: bool, lows: np.ndarray, highs: np.ndarray, most: int) -> list[list[int]]:
        """The best ``most`` rows of each window as window, score and id.

        ``lows`` are raised to the worst score in a window once it is full.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in lows]
        (first, second), falling = self.bounds(vector)
        for bound, i, j in cells_by_bound(*falling):
            if bound < lows.min():
                break
            here = self.spans.get((first[i], second[j]))
            if here is None:
                continue
            scores = self.vectors[here] @ vector
            fits = np.flatnonzero((scores >= lows.min()) & (scores <= highs.max()))
            fits = fits[((self.labels[here][fits] == label) == same) & (self.ids[here][fits] != anchor)]
            scores, ids = scores[fits].astype(np.int64), self.ids[here][fits]
            for w in range(len(lows)) if len(fits) else ():
                inside = np.flatnonzero((scores >= lows[w]) & (scores <= highs[w]))
                best = inside[np.lexsort((ids[inside], -scores[inside]))[:most]]
                found[w] = sorted(found[w] + list(zip((-scores[best]).tolist(), ids[best].tolist())))[:most]
                if len(found[w]) == most:
                    lows[w] = -found[w][-1][0]
        return [[w, -score, other] for w, own in enumerate(found) for score, other in own]


def unpacked(column: pd.Series, dtype: str) -> np.ndarray:
    """Vectors as floating-point numbers, which hold whole values and their scores exactly up to 2**53."""
    return np.frombuffer(b"".join(column), dtype).reshape(len(column), -1).astype(float)


class Index:
    """All rows by cell and block, and what tells which blocks can matter to an anchor."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` has id, v and label; ids and labels are set."""
        largest = vectors.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0]
        self.dtype = dtype = "<i2" if largest is None or largest < 1 << 15 else "<i4"
        sample = vectors.orderBy(F.xxhash64("id", "v")).limit(SAMPLE).select("v").toPandas()["v"]
        self.books = books = half_codebooks(np.array(sample.tolist(), np.int64).reshape(len(sample), -1))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch.column("v"))
                (i, far), (j, away) = (nearest_entries(half, book) for half, book in zip(np.array_split(rows, 2, axis=1), books))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "label": batch.column("label"), "vec": [v.tobytes() for v in rows.astype(dtype)],
                    "cell": (i * ENTRIES + j).astype(np.int32), "far": far, "away": away, "number": batch.column("number")})

        # Blocks are dealt by a number of each row's own, kept with it, so that a second reading deals them alike.
        rows = vectors.select("id", "label", "v", F.monotonically_increasing_id().alias("number"))
        rows = stored(rows.mapInArrow(place, "id long, label long, vec binary, cell int, far double, away double, number long"), "cells")
        cells = np.array(rows.groupBy("cell").agg(F.count("*"), F.max("far"), F.max("away")).orderBy("cell").collect()).reshape(-1, 4)
        self.cells, self.radii, size = cells[:, 0].astype(int), cells[:, 2:], cells[:, 1].astype(int)
        start = np.cumsum(size) - size
        #: The cells of each block, one block after the other, and where each block begins.
        spans = [range(a // BLOCK_ROWS, (a + n - 1) // BLOCK_ROWS + 1) for a, n in zip(start.tolist(), size.tolist())]
        self.members = np.repeat(np.arange(len(size)), [len(s) for s in spans])
        self.begins = np.unique([b for s in spans for b in s], return_index=True)[1]
        of_cell = lambda values: F.get(F.array(*[F.lit(v) for v in np.bincount(self.cells, values, ENTRIES ** 2).astype(int).tolist()]), F.col("cell"))
        place_of = of_cell(start) + F.pmod(F.col("number"), of_cell(size))
        self.rows = rows.select("id", "label", "vec", "cell", F.floor(place_of / BLOCK_ROWS).cast("int").alias("block"))

    def blocks(self, vec: Column, lows: Column) -> Column:
        """Blocks that can hold a score of the lowest of ``lows``, by falling bound."""
        books, radii, dtype, members, begins = self.books, self.radii, self.dtype, self.members, self.begins
        entries = np.divmod(self.cells, ENTRIES)

        @F.pandas_udf("array<int>")
        def reachable(vecs: pd.Series, lows: pd.Series) -> pd.Series:
            out = []
            for vector, least in zip(unpacked(vecs, dtype), lows):
                high = sum(book[near] @ half + np.linalg.norm(half) * reach + 1
                           for half, book, near, reach in zip(np.array_split(vector, 2), books, entries, radii.T))
                high = np.maximum.reduceat(high[members], begins)
                order = np.argsort(-high, kind="stable")
                out.append(order[high[order] >= min(least)].astype(np.int32))
            return pd.Series(out)

        return reachable(vec, lows)

    def ask(self, anchors: DataFrame, chunks: int, most: int) -> DataFrame:
        """Search the ``block`` of each row of ``anchors``; they return with their hits and raised ``lows``."""
        books, dtype = self.books, self.dtype

        def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(rows):
                return asked.assign(hits=[[]] * len(asked)).drop(columns="chunk")
            block, lows = Block(rows, books, dtype), [np.array(low, np.int64) for low in asked["lows"]]
            hits = [block.search(anchor, vector, label, same, low, np.array(high, np.int64), most) for anchor, vector, label, same, low, high in zip(
                asked["anchor"], unpacked(asked["vec"], dtype), asked["label"], asked["same"], lows, asked["highs"])]
            return asked.assign(lows=lows, hits=hits).drop(columns="chunk")

        names = [c.split()[0] for c in ANCHOR.split(", ")] + ["block"]
        anchors = anchors.select(*names, F.pmod(F.xxhash64("anchor"), F.lit(chunks)).cast("int").alias("chunk"))
        rows = self.rows.join(anchors.select("block").distinct(), "block", "left_semi")
        rows = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        return anchors.groupBy("block", "chunk").cogroup(rows.groupBy("block", "chunk")).applyInPandas(search, FOUND)

    def best(self, anchors: DataFrame, chunks: int, most: int) -> DataFrame:
        """(anchor, window, rank, score, id): the ``most`` best rows of each anchor's windows."""
        blocks = self.blocks(F.col("vec"), F.col("lows"))
        near = stored(self.ask(anchors.withColumn("block", F.get(blocks, F.lit(0))).where("block is not null"), chunks, most), "nearest-block")
        others = near.withColumnRenamed("block", "done").withColumn("block", F.explode(blocks)).where("block <> done")
        hits = near.select("anchor", "hits").unionByName(self.ask(others, chunks, most).select("anchor", "hits"))
        hits = hits.select("anchor", F.explode("hits").alias("hit")).select(
            "anchor", F.col("hit")[0].alias("window"), F.col("hit")[1].alias("score"), F.col("hit")[2].alias("id"))
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    An anchor's positives are its five best other rows of the same label. For
    each, the five best rows of other labels are returned that score at most
    as high, and at least 80% as high, as the positive. Scores are inner
    products of vectors as whole numbers; of equal ones the smaller id comes
    first. Rows without an id, a label or a usable vector (see
    ``whole_vectors``) take no part. Of rows that repeat an anchor's id, the
    one with the smallest label and vector asks, and none is a partner.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, id_col, vec_col, SCALE, {"label": F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)), "asks": anchors})
    vectors = stored(vectors.where("id is not null and label is not null"), "vectors")
    asking = vectors.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("own"))
    count = asking.count()
    if not count:
        return spark.createDataFrame([], RESULT)
    index, chunks = Index(vectors), -(-count // BLOCK_ANCHORS)
    dtype = index.dtype
    pack = F.pandas_udf(lambda v: v.map(lambda x: x.astype(dtype).tobytes()), "binary")
    asking = stored(asking.select(F.col("id").alias("anchor"), pack("own.v").alias("vec"), "own.label"), "anchors")
    everything = lambda bound: F.array(F.lit(bound).cast("long"))
    positives = stored(index.best(asking.select("*", F.lit(True).alias("same"), everything(-ANY).alias("lows"), everything(ANY).alias("highs")), chunks, POSITIVES), "positives")

    # Below 0, no score is both at most as high and at least 80% as high.
    least = F.expr(f"(score * {LEAST_PERCENT} + 99) div 100")
    windows = positives.where("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", least.alias("low"), "score", "id"))).alias("w"))
    asked = asking.join(windows, "anchor")
    negatives = index.best(asked.select("anchor", "vec", "label", F.lit(False).alias("same"), F.col("w.low").alias("lows"), F.col("w.score").alias("highs")), chunks, NEGATIVES)
    pairs = windows.select("anchor", F.posexplode("w").alias("window", "p")).select("anchor", "window", F.col("p.id").alias("positive"), F.col("p.score").alias("reached"))
    return negatives.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("reached").alias("positive_score"), F.col("score").alias("negative_score"))
