"""Operators with one right answer, compared with plain loops over a small corpus with odd rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerstat.llm import decontamination, licenses, line_dedup, order_minhash, personal_data, repeated_bytes, simhash_dedup
from tests.llm import corpus

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def data():
    return corpus.rows()


def test_near_duplicate_groups(spark, data):
    prints = {i: simhash_dedup.fingerprint(t) for i, t, *_ in data}
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    found = by_id(simhash_dedup.near_duplicates(corpus.table(spark, data)))
    assert found == {i: (f"{p:016x}", find(i)) for i, p in prints.items()}
    kept = simhash_dedup.keep_one_of_each(corpus.table(spark, data))
    assert kept.columns == [c.split()[0] for c in corpus.SCHEMA.split(", ")]
    assert {r.doc_id for r in kept.collect()} == {find(i) for i in prints}


def test_rows_are_dropped_whatever_their_ids(spark):
    rng = __import__("random").Random(6)
    one, two, item = (corpus.sentence(rng, 50) for _ in range(3))
    docs = corpus.table(spark, [(i, t, None, None, n) for n, (i, t) in enumerate(
        [(4, one), (2, one), (2, one), (None, one), (None, two), (None, two), (7, item), (None, item), (7, "Another text")])])
    kept = [(r.doc_id, r.text) for r in simhash_dedup.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(2, one), (None, two), (7, item), (7, "Another text")], key=str)
    left = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(r.hashes for r in left.collect()) == [0, 1, 2, 3, 4, 5, 8]


def test_anchors_join_all_pairs_within_two_bits(spark):
    values = [0, -1, 0x123456789ABCDEF, -(1 << 63)]
    flips = [0] + [1 << i for i in range(64)] + [1 << i | 1 << (i + 7) % 64 for i in range(64)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = [(v, signed((v & (1 << 64) - 1) ^ f)) for v in values for f in flips]
    met = spark.createDataFrame(pairs, "a long, b long").where(F.arrays_overlap(simhash_dedup.anchors(F.col("a")), simhash_dedup.anchors(F.col("b"))))
    assert met.count() == len(pairs)


def test_lines_shared_by_many_documents(spark, data):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, t, *_ in data:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    want = {}
    for i, t, *_ in data:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_repeated_lines(corpus.table(spark, data), counts=("before", "dropped"))
    assert by_id(found.select("doc_id", "text", "before", "dropped")) == want
    assert sum(dropped for *_, dropped in want.values()) == 6


def test_repeated_bytes(spark, data):
    texts = {i: (t or "").encode()[:30_000].decode(errors="ignore") for i, t, *_ in data}
    seen = Counter(t.encode()[k:k + 200] for t in texts.values() for k in range(len(t.encode()) - 199))
    want = {}
    for i, t in texts.items():
        b, gone = t.encode(), set()
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        want[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(b) if k not in gone))
    docs = corpus.table(spark, [(i, texts[i] if t is not None else None, *rest) for i, t, *rest in data])
    assert {k: (*v[:3], bytes(v[3])) for k, v in by_id(repeated_bytes.cut_repeats(docs)).items()} == want
    assert sum(v[1] for v in want.values()) > 3000


def test_benchmark_items_in_documents(spark, data):
    items = [(1, " ".join(data[3][1].split()[:30])), (2, "nothing like it in any of the documents here at all"), (3, ""), (4, None), (5, "word " * 50)]
    near = data[5][1].split()
    long = corpus.sentence(__import__("random").Random(9), 80).split()
    more = [(1000, f"Before. {items[0][1].upper()}!! After", None, None, None), (1001, " ".join(near + long[:40] + ["changed"] + long[41:] + near), None, None, None)]
    items.append((6, ", ".join(long)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(corpus.table(spark, data + more), bench).collect()}
    repeated = next(i for i, t, *_ in data if t and t.startswith("word word"))
    assert set(found) >= {(data[3][0], 1), (1000, 1), (1001, 6), (repeated, 5)}
    assert not {d for d, _ in found} - {data[3][0], 1000, 1001, repeated}
    assert found[1000, 1].start_word == 1 and found[1000, 1].similarity == 1
    assert 0.8 <= found[1001, 6].similarity < 1
    left = {r.doc_id for r in decontamination.without_benchmark(corpus.table(spark, data + more), bench).collect()}
    assert left == {r[0] for r in data + more} - {d for d, _ in found}


def test_licence_phrases(spark, data):
    texts = ["The MIT-License. mit license", "GNU General Public\nLicense v3; Apache License", "général public license", "mit", None,
             "Permission is granted, free of charge, to any person obtaining a copy of this thing"]
    docs = corpus.table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    found = by_id(licenses.license_scan(docs))
    assert [v[:5] for _, v in sorted(found.items())] == [
        (5, 2, 1, 3, "mit"), (7, 2, 1, 5, "apache,gpl"), (3, 0, None, None, ""), (1, 0, None, None, ""), (0, 0, None, None, ""), (15, 0, None, None, "")]
    assert [v[5] for _, v in sorted(found.items())] == ["mit", "apache,gpl", "", "", "", "mit"]
    assert 0.5 < found[5][6] < 1


def test_personal_data(spark):
    # All names, addresses and numbers here are made up for the test.
    texts = ["a@b.c%d@e.f.g @x a@b", "1.2.3.4.5.6.7.256 256.1.1.1 0010.1.1.1", "card 4111 1111-1111 1111, 4111111111111112", "call +1 (555) 010-0199. or +12",
             None, "é a.b@c.d é", "9" * 30_000, "a." * 20_000 + "@b" + ".c" * 20_000]
    patterns = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
                "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and sum(
                    sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(re.sub(r"\D", "", m)[::-1])) % 10 == 0),
                "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15)}
    want = {i: [(k, m.start(), m.end()) for k, (p, ok) in patterns.items() for m in re.finditer(p, t or "") if ok(m.group())] for i, t in enumerate(texts)}
    docs = corpus.table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found == want and len(want[0]) == 2 and len(want[7]) == 1


def test_terms_that_give_a_person_away(spark):
    # A made-up person whose surname only stands next to one address, in different letters.
    rng = __import__("random").Random(4)
    data = [(i, f"{corpus.sentence(rng, 9)} Quillfeather wrote from q@mail.example {corpus.sentence(rng, 9)}", None, None, None) for i in range(8)]
    data += [(100 + i, corpus.sentence(rng, 60), None, None, None) for i in range(60)] + [(999, "Ask Quillfeather.", None, None, None)]
    texts = {r.doc_id: r.text for r in personal_data.sanitised(corpus.table(spark, data)).collect()}
    assert texts[999] in ("Ask .", "Ask [term].")
    assert "Quillfeather" not in "".join(texts.values()) and "[email]" in texts[0]
    assert all(texts[i] == t for i, t, *_ in data if 100 <= i < 999)


def test_terms_seen_in_few_passages_or_next_to_one_kind(spark):
    # Made-up people and addresses: a name next to one address in two passages, and a word next to many different addresses.
    rng = __import__("random").Random(5)
    text = lambda n: corpus.sentence(rng, n)
    data = [(i, f"{text(20)} Quillfeather q@mail.example {text(20)}", None, None, None) for i in range(2)]
    data += [(10 + i, f"{text(20)} mailbox p{i}@mail.example {text(20)}", None, None, None) for i in range(12)]
    data += [(100 + i, f"{text(40)} common", None, None, None) for i in range(1500)]
    data += [(5000, "common q@mail.example common", None, None, None), (5001, "mailbox, common", None, None, None)]
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(corpus.table(spark, data)).collect()}
    telling = {value for found in spans.values() for kind, value in found if kind in ("general", "removed")}
    assert {"Quillfeather", "mailbox"} <= telling and "common" not in telling
    assert [value for _, value in spans[5001]] == ["mailbox"]
    texts = {r.doc_id: r.text for r in personal_data.sanitised(corpus.table(spark, data)).collect()}
    assert "Quillfeather" not in texts[0] and "[email]" in texts[0] and texts[5000] == "common [email] common"


def test_fingerprints_of_edited_texts(spark, data):
    found = by_id(order_minhash.edited_fingerprints(corpus.table(spark, data)))
    texts = [t or "" for _, t, *_ in data]
    for (i, *_), t, after in zip(data, texts, texts[1:] + texts[:1]):
        edited = t[:len(t) - len(t) // 4] + after[:len(t) // 4]
        assert found[i][:2] == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i][4] <= 1 and (found[i][5] == 1 if t == after else found[i][5] < 1)
    assert len({found[i][2] for i, t, *_ in data}) == len(set(" ".join(t.split(" ")) for t in texts))
    unrelated = [found[i] for i, t, *_ in data[:39] if len(t) > 200]  # the others have copies or shared passages as neighbours
    assert len(unrelated) > 25 and all(v[4] > v[5] for v in unrelated)


@pytest.mark.parametrize("operator", [
    simhash_dedup.near_duplicates, line_dedup.drop_repeated_lines, repeated_bytes.cut_repeats, licenses.license_scan,
    personal_data.find_personal_data, order_minhash.edited_fingerprints])
def test_empty_and_repeated_rows(spark, operator):
    assert operator(corpus.table(spark, [])).count() == 0
    twice = [(1, "one text", "s", "c", 1)] * 2 + [(2, None, None, None, None)]
    assert operator(corpus.table(spark, twice)).count() == 3
