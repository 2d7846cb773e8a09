"""Divergence of sources against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from slotwise.llm import divergence

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows, least, top=50):
    """Every row of the result, from (text, lang, source) with no shortcut."""
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        langs[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda count, n: 1 + (1_000_000_000 * (count + 5)) // (n + 5 * len(kept))
        p = {s: {t: share(counts[lang, s][t], whole[s]) for t in kept} for s in sources}
        q = {t: share(sum(counts[lang, s][t] for s in sources), sum(whole.values())) for t in kept}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            found |= {(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)}
            found |= {(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(terms)[:top], 1)}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_plain_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("text", "lang", "source").collect()]
    found = [tuple(r) for r in divergence.source_divergence(spark, base).collect()]
    wanted = expected(rows, 30)
    assert len(found) == len(wanted) and set(found) == wanted
    assert {r[2] for r in found} == {"pair", "term"}


def test_ties_and_odd_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)  # so that tasks hand their counts on more than once
    monkeypatch.setattr(divergence, "HELD_SHARES", 40)
    # Made-up texts: many terms of equal counts, letters of several scripts, and sources that hold nothing.
    ties = " ".join(f"t{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(130))
    rows = [(ties, "a", "one"), ("Ärger ärger \U0001f600 漢字 x1y", "a", "two"), (None, "a", "three"), ("", None, None),
            ("only text", None, "solo"), (ties + " taa", "a", None), ("word " * 50_000, "b", "long")] * 3
    given = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    found = [tuple(r) for r in divergence.divergence(given, f"{scratch}/terms", least=1).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 1)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.divergence(none, f"{scratch}/terms").collect() == []
