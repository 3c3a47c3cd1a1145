"""Licence notices in files, found through a positional index of rare words.

Each template is posted under the rarest word of its key phrase, with its
position. A file's words are looked up in these postings, so only templates
whose rare word it holds are looked at, however many there are. Where the next
rare words stand at the same relative positions, the template may start, and
it counts if its key phrase stands there word for word. The rest of the
template may differ; the score tells how much of it was found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import table

#: Phrases that name a licence; their places are counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices and names of licences, each with the phrase that must stand word for word.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "for any purpose with or without fee"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
]
RARE_WORDS = 2
#: Templates taken from a table at most; every Python worker holds them.
MAX_TEMPLATES = 10_000

#: A-Z in lower case, letters, digits and bytes above 127 kept, all else a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]
    key_at: int
    rare: tuple[tuple[int, bytes], ...]
    counted: bool


def build_templates(phrases: dict[str, str], notices: list[tuple[str, str, str]]) -> list[Template]:
    """Templates with their rarest words: those of the fewest templates, the longer first."""
    texts = [(label, p, p, True) for p, label in phrases.items()] + [(*n, False) for n in notices]
    df = Counter(w for _, text, _, _ in texts for w in set(text.encode().split()))
    out = []
    for label, text, key, counted in texts:
        words, key_words = tuple(text.encode().split()), tuple(key.encode().split())
        key_at = next(i for i in range(len(words)) if words[i:i + len(key_words)] == key_words)
        # Rare words come from the key phrase, so that other changes to the notice don't hide it.
        by_rarity = sorted(range(len(key_words)), key=lambda i: (df[key_words[i]], -len(key_words[i])))
        rare = tuple((key_at + i, key_words[i]) for i in by_rarity[:RARE_WORDS])
        out.append(Template(label, words, key_words, key_at, rare, counted))
    return out


def posted(templates: list[Template]) -> dict[bytes, list[Template]]:
    """Templates under the rarest word of each."""
    postings: dict[bytes, list[Template]] = {}
    for t in templates:
        postings.setdefault(t.rare[0][1], []).append(t)
    return postings


def places(words: list[bytes], postings: dict[bytes, list[Template]]) -> Iterator[tuple[Template, int, float]]:
    """(template, position of its key phrase, share of its words in place) for every place found."""
    if postings.keys().isdisjoint(words):
        return
    stands = lambda i, word: 0 <= i < len(words) and words[i] == word
    for at, word in enumerate(words):
        for t in postings.get(word, ()):
            start = at - t.rare[0][0]
            key = start + t.key_at
            if all(stands(start + offset, w) for offset, w in t.rare) and key >= 0 and tuple(words[key:key + len(t.key)]) == t.key:
                yield t, key, sum(stands(start + i, w) for i, w in enumerate(t.words)) / len(t.words)


def notices_from(templates: DataFrame, label_col: str = "label", text_col: str = "text", key_col: str = "key_phrase") -> list[tuple[str, str, str]]:
    """Notices from a table of licence texts, such as a public collection, for :func:`license_scan`.

    Texts and key phrases are put in lower case and without punctuation. A row
    without a label, or whose key phrase has no words or doesn't stand in its
    text, raises ``ValueError``; so does a table of more than ``MAX_TEMPLATES`` rows.
    """
    rows = templates.select(label_col, text_col, key_col).limit(MAX_TEMPLATES + 1).collect()
    if len(rows) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} licence templates")
    plain = lambda text: b" ".join((text or "").encode().translate(TO_WORDS).split()).decode()
    notices = [(label, plain(text), plain(key)) for label, text, key in rows]
    for label, text, key in notices:
        if not label or not key or f" {key} " not in f" {text} ":
            raise ValueError(f"licence template {label!r} lacks its key phrase {key!r}")
    return notices


def license_scan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES,
) -> DataFrame:
    """Licences of every row of ``docs``.

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and
    last_word (the first words of the first and the last of these, from 0),
    base_labels, labels (those of ``notices`` too; sorted, joined by commas)
    and score: the largest share of a template found, 0 if none. NULL texts
    count as empty and have 0 words. Repeated rows each give a row.
    """
    postings = posted(build_templates(phrases, notices))
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(text: str | None) -> tuple:
        words = (text or "").encode().translate(TO_WORDS).split()
        found = list(places(words, postings))
        base = [at for t, at, _ in found if t.counted]
        labels = lambda only_base: ",".join(sorted({t.label for t, _, _ in found if t.counted or not only_base}))
        return len(words), len(base), min(base, default=None), max(base, default=None), labels(True), labels(False), max((s for *_, s in found), default=0.0)

    @F.pandas_udf(columns)
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in columns.split(", ")]
        for batch in texts:
            rows = pd.DataFrame([scan(t) for t in batch], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col).alias("doc_id"), scanned(F.col(text_col)).alias("s")).select("doc_id", "s.*")


def license_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in any document."""
    return license_scan(table(spark, root, "documents"))
