"""Removal of long byte strings that stand more than once anywhere in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the first of its grams of
``GRAM`` bytes with the smallest hash. Consecutive strings with the same anchor
are a segment. Anchors depend on content alone, so equal strings have equal
anchors at the same distance, wherever they stand.

1. Segments whose anchor stands nowhere else hold no repeats, and go.
2. The others are counted by content. All strings of a segment that occurs
   twice are repeats.
3. Where one anchor has several contents, as at the edges of a repeat or beside
   an edit, one segment of each is taken apart: first into the cores that
   ``STEP`` neighbouring strings have in common, and only where a core repeats,
   into single strings.
4. What the repeats cover is cut from each text.

So most of the corpus is handled as one short row for some 70 bytes. No group
is gathered in one task, and equal segments are merged before anything is done
with their strings. Texts move compressed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import stored, table

LENGTH = 200
GRAM = 64
#: Neighbouring strings that are compared by their common core first.
STEP = 10
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def gram_hashes(data: np.ndarray, gram: int = GRAM, base: int = BASE) -> np.ndarray:
    """A hash of each run of ``gram`` bytes, from differences of one running sum."""
    size = 1 << (len(data) + 1).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * _powers(base, size)[:len(data)])])
    hashes = (sums[gram:] - sums[:-gram]) * _powers(pow(base, -1, 1 << 64), size)[:len(sums) - gram]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(base)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks."""
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, anchor's distance from there, number of strings and content hash of each segment of a text."""
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    gram = min(GRAM, length)
    grams = gram_hashes(np.frombuffer(data, np.uint8), gram)
    # The place in the low half makes the first of equal grams the smallest.
    ranked = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(anchors)))
    at = anchors[starts]
    content = [
        xxhash.xxh3_64_intdigest(data[a:a + n + length - 1], seed=lead * length + n)
        for a, n, lead in zip(starts.tolist(), sizes.tolist(), (at - starts).tolist())
    ]
    return grams[at].view(np.int64), starts, at - starts, sizes, np.array(content, np.uint64).view(np.int64)


def cores(data: bytes, start: int, lead: int, n: int, length: int = LENGTH) -> Iterator[tuple]:
    """The strings of a segment, up to ``STEP`` at a time: those that start ``low`` to ``high`` bytes before ``at``.

    With these go a hash of what all ``STEP`` strings of such a set share, and the bytes before and after it.
    """
    anchor, step = start + lead, min(STEP, length)
    nearest = lead - n + 1
    for cell in range(nearest // step, lead // step + 1):
        at = anchor - cell * step
        end = at + length - step + 1
        yield (at, max(nearest - cell * step, 0), min(lead - cell * step, step - 1),
               xxhash.xxh3_128_digest(data[at:end]), data[max(at - step + 1, 0):at], data[end:end + step - 1])


def packed(data: pd.Series) -> pd.Series:
    return data.map(zstandard.ZstdCompressor().compress)


def unpacked(data: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, data)


def repeated_places(texts: DataFrame, moved: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, n): runs of n string starts whose strings occur more than once.

    ``texts`` has key and data, ``moved`` the same with data compressed.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [segments(d, length) for d in batch["data"]]
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * 5
            keys = np.repeat(batch["key"].to_numpy(), [len(p[0]) for p in parts])
            yield pd.DataFrame(dict(zip(("key", "anchor", "start", "lead", "n", "content"), (keys, *columns))))

    every = stored(texts.mapInPandas(cut, "key long, anchor long, start int, lead int, n int, content long"), "segments")
    shared = stored(every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchors")
    every = stored(every.join(shared, "anchor"), "shared")
    kinds = stored(every.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "start", "lead", "n")).alias("one")), "kinds")
    whole = every.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"]).select("key", "start", "n")

    several = kinds.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor")
    taken = kinds.join(several, "anchor").select("one.*", (F.col("times") == 1).alias("open"))
    taken = taken.groupBy("key").agg(F.collect_list(F.struct("start", "lead", "n", "open")).alias("parts"))

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "open", "at", "low", "high", "core", "before", "after"]
        for batch in batches:
            yield pd.DataFrame([
                (key, p["open"], *core) for key, data, parts in zip(batch["key"], unpacked(batch["data"]), batch["parts"])
                for p in parts for core in cores(data, p["start"], p["lead"], p["n"], length)
            ], columns=names)

    sets = stored(moved.join(taken, "key").select("key", "data", "parts").mapInPandas(
        take_apart, "key long, open boolean, at int, low int, high int, core binary, before binary, after binary"), "cores")
    met = sets.groupBy("core").agg(F.count("*").alias("times"), F.max("open").alias("open")).where("times > 1 and open").select("core")
    single = sets.join(met, "core").select("*", F.explode(F.sequence("low", "high")).alias("back"))
    # A string is its core with the last bytes before it and the first bytes after it.
    before = F.expr("substring(before, length(before) - back + 1, back)")
    after = F.expr(f"substring(after, 1, {min(STEP, length) - 1} - back)")
    single = stored(single.select(
        "key", (F.col("at") - F.col("back")).alias("start"), "open",
        F.xxhash64("core", "back", before, after).alias("h"), F.xxhash64(after, before, "back", "core").alias("g")), "strings")
    twice = single.groupBy("h", "g").agg(F.count("*").alias("times"), F.max("open").alias("open")).where("times > 1 and open").select("h", "g")
    return whole.unionByName(single.where("open").join(twice, ["h", "g"]).select("key", "start", F.lit(1).alias("n")))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else too, in the same text or another; strings overlap freely and don't
    cross texts. All copies go, the first included. ``kept`` is what is left,
    as bytes; it may start or end inside a character. NULL texts count as
    empty. Repeated rows are texts of their own, so they remove each other.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "data"))
    moved = rows.select("doc_id", "key", F.octet_length("data").cast("long").alias("n_bytes"), F.pandas_udf(packed, "binary")("data").alias("data"))
    found = repeated_places(rows.select("key", "data"), moved.select("key", "data"), length)
    spans = found.groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(unpacked(data), spans):
            if own is None or not len(own):
                out.append((0, 0, text))
                continue
            edge = np.zeros(len(text) + 1, np.int64)
            np.add.at(edge, [s["start"] for s in own], 1)
            np.add.at(edge, [s["start"] + s["n"] - 1 + length for s in own], -1)
            gone = np.cumsum(edge)[:-1] > 0
            begins = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), begins, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    joined = moved.join(spans, "key", "left").select("doc_id", "n_bytes", cut("data", "spans").alias("c"))
    return joined.select("doc_id", "n_bytes", "c.*")


def repeated_bytes_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many repeats cover, and the SHA-256 of the rest."""
    return cut_repeats(table(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
