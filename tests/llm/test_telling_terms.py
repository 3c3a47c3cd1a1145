"""Terms that give people away, on a corpus whose names are known."""

import random

from ledgerstat.llm import personal_data
from tests.llm import corpus


def test_precision_and_recall_on_known_names(spark, monkeypatch):
    # Made-up people: each stands beside an address of their own in two to five passages, and sometimes alone elsewhere.
    rng = random.Random(8)
    names = [f"Surname{i:03}" for i in range(80)]
    # Words seen once in the corpus stand beside the addresses too, as in any real text.
    rare = iter(f"rare{i:05}" for i in range(10**5))
    around = lambda: f"{corpus.sentence(rng, 12)} {next(rare)} {corpus.sentence(rng, 2)}"
    texts = [f"{around()} {name} {name.lower()}@mail.example {around()}" for name in names for _ in range(rng.randint(2, 5))]
    texts += [f"{around()} u{i}@mail.example {around()}" for i in range(200)] + [corpus.sentence(rng, 60) for _ in range(1500)]
    docs = corpus.table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])

    def terms():
        found = personal_data.find_personal_data(docs).collect()
        return sorted((r.doc_id, s.start, s.value) for r in found for s in r.spans if s.kind in ("general", "removed"))

    found = terms()
    values = {value for *_, value in found}
    assert not any(v.startswith("rare") for v in values)
    assert len(values & set(names)) >= 0.95 * len(names) and len(values & set(names)) >= 0.95 * len(values)
    # More terms than may be broadcast are joined by key, with the same result.
    monkeypatch.setattr(personal_data, "TERM_BLOCK", 0)
    assert terms() == found
