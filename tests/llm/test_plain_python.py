"""Whole results over tables with odd rows, against plain Python that takes no shortcut."""

import hashlib
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from slotwise.llm import chat, licenses, personal_data, quality, secrets, urls

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def digest(found: dict[str, list[tuple[int, int]]]) -> str:
    """Checksum of all spans by start, then by the order of the kinds."""
    spans = sorted((start, rank, end, kind) for rank, (kind, own) in enumerate(found.items()) for start, end in own)
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()


def places(pattern: str, text: str, keep=lambda m: True, flags=re.ASCII) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text, flags) if keep(m)]


def test_secrets(spark, data_dir, texts):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = secrets.secret_findings(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        own = {"assign": places(assign, text, lambda m: len(m[2]) >= 12, re.ASCII | re.IGNORECASE),
               "access": places("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 18),
               "hex": places("[0-9a-f]+", text, lambda m: len(m[0]) >= 16)}
        assert [row[f"n_{k}"] for k in own] == [len(v) for v in own.values()]
        assert row["base_sha256"] == digest(own)


def luhn(number: str) -> bool:
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(number)))) % 10 == 0


def test_personal_data(spark, data_dir, texts):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = personal_data.document_personal_data(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        own = {"email": places(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
               "ip": places(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: max(map(int, m[0].split("."))) <= 255),
               "card": places(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
               "phone": places(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m)) <= 15)}
        assert [row[f"n_{k}"] for k in own] == [len(v) for v in own.values()]
        assert row["base_sha256"] == digest(own)


def test_licences(spark, data_dir, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = licenses.document_licenses(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].translate(LOWER))
        hits = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in hits]
        assert (row["n_words"], row["n_base"]) == (len(words), len(hits))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_addresses(spark, data_dir):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").collect()}
    found = urls.page_verdicts(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(pages)
    for row in found:
        m = re.search(r"(?s)://([^/?#]*)([^?#]*)", pages[row["page_id"]] or "")
        host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row["host"], row["path"], row["rule"]) == (host, path, max(fits, key=len, default=None))
        if row["rule"]:
            assert row["verdict"] == next(v for (h, p), v in rules.items() if h + p == row["rule"])


def test_conversations(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/conversations.parquet")
    turns = {}
    for r in rows.collect():
        turns.setdefault(r["conv_id"], []).append((r["turn"] is not None, r["turn"], r["role"] or "", r["text"] or ""))
    found = chat.formatted_summary(rows).collect()
    assert len(found) == len(turns)
    for row in found:
        own = sorted(turns[row["conv_id"]], key=lambda t: (t[0], t[1] or 0, t[2], t[3]))
        learned = "".join(text for *_, role, text in own if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_quality_counts(spark, data_dir, texts):
    found = quality.document_quality(spark, f"{data_dir}/odd").collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        words = re.findall(WORD, text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, repeated = Counter(runs), set()
        for k, run in enumerate(runs):
            if often[run] > 1:
                repeated.update(range(k, k + 5))
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == wanted
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])
