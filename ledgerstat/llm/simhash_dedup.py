"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Fingerprints have 64 bits. Anchors are the words of a code in which every
64-bit value has a word at most one bit away: a Hamming code over bits 1 to
63, with bit 0 free. Two fingerprints that differ in at most two bits have a
midpoint one bit from each; the midpoint's anchor is one bit further. So both
fingerprints lie within covering radius 1 plus 1 (half the threshold, rounded
up) of a common anchor, and copying each fingerprint to all anchors within
two bits (33 at most) brings every linked pair together. Around one anchor
lie at most 2081 different fingerprints, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import ROW, keyed, table, without
from ledgerstat.operators.components import connected_components
from ledgerstat.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' XXH64 values (seed 42).
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(size))))
    ones, count = np.zeros(64, np.int64), 0
    while chunk := [xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, 1 << 15)]:
        hashes = np.array(chunk, np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(chunk)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): every document's fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("bits"))


def anchors(bits: Column) -> Column:
    """All code words at most two bits from ``bits``.

    The code words are the values whose set bits' positions have the exclusive
    or 0. That of ``bits`` is ``s``: flipping bit s leads to a code word, and so
    does flipping any two bits whose positions have the exclusive or s.
    """
    s = F.lit(0)
    for k in range(6):
        of = sum(1 << i for i in range(64) if i >> k & 1)
        mask = of - (1 << 64) if of >> 63 else of
        s = s.bitwiseOR(F.when(F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2 == 1, 1 << k).otherwise(0))
    bit = F.lit([(1 << i) - (1 << 64) * (i == 63) for i in range(64)])
    two = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: bits.bitwiseXOR(F.get(bit, i)).bitwiseXOR(F.get(bit, i.bitwiseXOR(s))))
    return F.array_union(F.array(bits.bitwiseXOR(F.get(bit, s))), two)


def spanning_links(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members of each cluster of fingerprints, one fewer than it has members."""
    left, links = np.ones(len(bits), bool), []
    for start in range(len(bits)):
        stack = [start] if left[start] else []
        left[start] = False
        while stack:
            at = stack.pop()
            near = np.flatnonzero(left & (np.bitwise_count(bits ^ bits[at]) <= max_bits))
            left[near] = False
            links += [(int(bits[at]), int(bits[j])) for j in near]
            stack += near.tolist()
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are merged first, so a group of copies counts as one member.
    NULL texts count as empty; documents without words are linked to each
    other. Rows repeating an id are rows of one document. A row without an id
    links others like any row and never names a component; one of such rows
    alone has no name.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, words))
    members = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return groups.map(lambda bits: [{"a": a, "b": b} for a, b in spanning_links(bits, MAX_BITS)])

    met = (
        members.select("bits", F.explode_outer(anchors(F.col("bits"))).alias("anchor"))
        .groupBy("anchor").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    )
    links = met.select(F.explode(linked("members")).alias("l")).select("l.a", "l.b")
    # Fingerprints are linked, not ids, so that rows without an id connect others too.
    roots = cut_lineage(members.join(connected_components(links, "a", "b"), F.col("bits") == F.col("node")).select("bits", "component", "first_id"))
    names = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = roots.join(names, "component").select(F.col("bits").alias("of"), "component_id")
    named = members.join(grouped, F.col("bits") == F.col("of"), "left").select(
        "bits", F.when(F.col("of").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each near-duplicate group.

    Of rows repeating that id one stays; a row without an id stays only if no row of its group has one.
    """
    rows = keyed(docs)
    found = near_duplicates(rows, ROW, text_col).select(F.col("doc_id").alias(ROW), "component_id")
    found = cut_lineage(found.join(rows.select(ROW, F.col(id_col).alias("id")), ROW))
    first = F.min(F.struct(F.col("id").isNull(), "id", ROW))
    kept = found.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return without(rows, found.join(kept, ROW, "left_anti").select(ROW))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, root, "documents"))
