"""Verdicts on web addresses from a filter list kept as a sorted array of digests.

The list holds rules (a host with all its subdomains, and the start of a
path) and words that no host name should carry.  Each entry's 64-bit xxhash
stands in a sorted array on disk, which executors map into memory and probe
by binary search; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables

#: (host and start of path, verdict); a longer rule goes before a shorter one.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Words of host names that stand for advertising, fraud, gambling, drugs and adult content.
HOST_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "loans", "malware", "phishing", "pills",
              "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "word:"  # entries that are words start with this, which no host does


@dataclass(frozen=True)
class DigestList:
    """Names of the list's files, as Spark hands them to executors, and the lengths of rule paths."""

    digests: str
    strings: str
    path_lengths: tuple[int, ...]


def publish(spark: SparkSession, rules: Sequence[tuple[str, str]] = RULES,
            host_words: Sequence[str] = HOST_WORDS) -> DigestList:
    """Write the list's files and send them to every executor.

    The list is one that the caller holds in memory, so its size has that
    bound.  Repeated entries keep the first verdict.
    """
    entries: dict[str, str] = {}
    for entry, verdict in [*rules, *[(WORD + w, "block") for w in host_words]]:
        entries.setdefault(entry, verdict)
    lines = [f"{entry}\t{verdict}\n".encode() for entry, verdict in entries.items()]
    table = np.empty(len(lines), [("digest", "<u8"), ("start", "<i8"), ("end", "<i8")])
    table["digest"] = [xxhash.xxh64_intdigest(entry) for entry in entries]
    table["end"] = np.cumsum([len(line) for line in lines])
    table["start"] = table["end"] - [len(line) for line in lines]
    folder = tempfile.mkdtemp(prefix="filter-list-")
    names = []
    for name, content in (("digests", np.sort(table, order="digest").tobytes()), ("strings", b"".join(lines))):
        names.append(f"{name}-{os.path.basename(folder)}")
        with open(os.path.join(folder, names[-1]), "wb") as file:
            file.write(content)
        spark.sparkContext.addFile(os.path.join(folder, names[-1]))
    lengths = {len(rule) - rule.index("/") for rule, _ in rules}
    return DigestList(*names, tuple(sorted(lengths)))


@lru_cache(maxsize=4)
def mapped(files: DigestList) -> tuple[np.ndarray, np.ndarray]:
    """Digests and strings of the list, mapped into memory once per Python process."""
    table = np.memmap(SparkFiles.get(files.digests), [("digest", "<u8"), ("start", "<i8"), ("end", "<i8")], "r")
    return table, np.memmap(SparkFiles.get(files.strings), np.uint8, "r")


def lookup(keys: Sequence[str], files: DigestList) -> list[str | None]:
    """The verdict of each key that is an entry."""
    table, strings = mapped(files)
    digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
    found: list[str | None] = [None] * len(keys)
    at = np.searchsorted(table["digest"], digests)
    for i in np.flatnonzero(table["digest"][np.minimum(at, len(table) - 1)] == digests):
        place = at[i]
        while place < len(table) and table["digest"][place] == digests[i]:  # entries may share a digest
            entry, _, verdict = bytes(strings[table["start"][place] : table["end"][place] - 1]).decode().rpartition("\t")
            if entry == keys[i]:
                found[i] = verdict
            place += 1
    return found


def candidate_keys(host: str, path: str, lengths: Sequence[int]) -> list[str]:
    """Entries that would fit the address, longest rules first, then the host's words."""
    labels = host.split(".")
    hosts = [".".join(labels[k:]) for k in range(len(labels))]
    rules = [h + path[:n] for h in hosts for n in lengths if len(path) >= n]
    return sorted(set(rules), key=len, reverse=True) + [WORD + w for w in re.findall("[a-z]+", host)]


def judge_urls(pages: DataFrame, files: DigestList) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    The longest rule that fits decides; ``rule`` is NULL where none does.
    Then an address is blocked if its host carries a listed word.  NULL and
    addresses without ``://`` have an empty host and path and are allowed.
    Columns that already have one of the four names are replaced.
    """
    place = F.coalesce("url", F.lit(""))
    parts = pages.withColumns({
        "host": F.translate(F.regexp_extract(place, "://([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(place, "://[^/?#]*([^?#]*)", 1)})

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            keys = [candidate_keys(h, p, files.path_lengths) for h, p in zip(hosts, paths, strict=True)]
            verdicts = iter(lookup([k for own in keys for k in own], files))
            rows = []
            for own in keys:
                hits = [(k, v) for k, v in zip(own, [next(verdicts) for _ in own], strict=True) if v]
                entry, verdict = hits[0] if hits else (WORD, "allow")
                rows.append((None if entry.startswith(WORD) else entry, verdict))
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    judged = parts.withColumn("judged", decide("host", "path"))
    return judged.withColumns({"rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}).drop("judged")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(tables.read(spark, sf_dir, "pages", "page_id", "url"), publish(spark)).select(
        "page_id", "host", "path", "rule", "verdict")
