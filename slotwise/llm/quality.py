"""Quality rules: an isolation forest over statistics of each document's text.

Fixed rules reject documents that are too short or repeat themselves.  The
rest are judged by how few random splits isolate their statistics among those
of documents labelled good; the cut is set on labelled rows of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
#: Labelled rows that the forest and its cut are fitted on at most.
FIT_ROWS = 20_000
TREES, TREE_ROWS, DEPTH = 100, 256, 10
#: Share of good labelled documents that the cut may reject.
GOOD_LOSS = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = ("upper_share", "mark_share", "distinct_share", "longest_word", "top_word_share")
FEATURES = ("symbol_rate", "dup_line_rate", "repeat_rate", "word_length", *SHAPES)
STATISTICS_SCHEMA = ", ".join([*[f"{c} long" for c in COUNTS], *[f"{c} double" for c in SHAPES]])


def _repeats(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (owner, code): whether an equal one came earlier, and whether there is any equal one."""
    order = np.lexsort((codes, owner))  # stable: equal ones keep their order
    same = (owner[order][1:] == owner[order][:-1]) & (codes[order][1:] == codes[order][:-1])
    earlier, twin = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    earlier[order[1:]] = same
    twin[order[1:]] = same
    twin[order[:-1]] |= same
    return earlier, twin


def chunk_statistics(chunk: words.Chunk) -> pd.DataFrame:
    """``COUNTS`` and ``SHAPES`` of each text of a chunk."""
    data, n = chunk.data, chunk.n
    starts, ends, texts = chunk.words()
    codes = chunk.hashes(starts, ends)
    n_words = np.bincount(texts, minlength=n)
    space, character = words.IS_SPACE[data], (data & 0xC0) != 0x80
    at, runs = words.windows(codes, texts)
    _, twin = _repeats(texts[at], runs)
    covered = np.zeros(len(codes) + words.SHINGLE_WORDS, np.int64)
    repeated = at[twin]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + words.SHINGLE_WORDS, -1)
    in_repeat = np.cumsum(covered)[: len(codes)] > 0

    breaks = np.flatnonzero(data == 0x0A)
    line_starts, line_ends = breaks[:-1] + 1, breaks[1:]
    held = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[held], line_ends[held]
    owner = chunk.text_of(line_starts)
    again, _ = _repeats(owner, chunk.hashes(line_starts, line_ends))

    order = np.lexsort((codes, texts))
    first = np.ones(len(codes), bool)
    first[1:] = (texts[order][1:] != texts[order][:-1]) | (codes[order][1:] != codes[order][:-1])
    groups = np.flatnonzero(first)
    top, longest = np.zeros(n), np.zeros(n)
    np.maximum.at(top, texts[order][groups], np.diff(np.append(groups, len(codes))))
    np.maximum.at(longest, texts, ends - starts)
    letters = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    chars = chunk.per_text(character & ~space)
    marks = chunk.per_text(~letters & ~space & (data < 0x80))
    some = np.maximum(n_words, 1)
    return pd.DataFrame({
        "n_words": n_words, "word_chars": chars,
        "n_symbols": chunk.per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": np.bincount(owner[again], minlength=n),
        "n_repeat_words": np.bincount(texts[in_repeat], minlength=n),
        "upper_share": chunk.per_text(letters & (data < 0x60)) / np.maximum(chunk.per_text(letters), 1),
        "mark_share": marks / np.maximum(chars, 1),
        "distinct_share": np.bincount(texts[order][groups], minlength=n) / some,
        "longest_word": np.log1p(longest), "top_word_share": top / some,
    })


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each document's whole ``text``; NULL text has no words."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [chunk_statistics(c) for c in words.chunks(batch["text"], lower=False)]
            if parts:
                yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.concat(parts, ignore_index=True)], axis=1)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(measure, f"doc_id {kind}, {STATISTICS_SCHEMA}")


def features(statistics: pd.DataFrame) -> np.ndarray:
    """``FEATURES`` of each row of statistics, free of the text's length."""
    n = np.maximum(statistics["n_words"].to_numpy(float), 1)
    rates = [statistics[c].to_numpy(float) / n for c in ("n_symbols", "n_dup_lines", "n_repeat_words", "word_chars")]
    return np.column_stack([*rates, *[statistics[c].to_numpy(float) for c in SHAPES]])


@dataclass
class Forest:
    """Random trees stored by level: node k's children are 2k + 1 and 2k + 2."""

    column: np.ndarray  # tree x node; -1 at a leaf
    value: np.ndarray
    depth: np.ndarray  # path length that a leaf stands for

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 42) -> Forest:
        """Trees over ``rows``, split at random places of the box from ``low`` to ``high``.

        Splits fall anywhere in the box, also where ``rows`` all have one
        value, so what lies outside of them is soon alone.
        """
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        column, value, depth = np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
        for tree in range(TREES):
            open_nodes = [(0, 0, rows[rng.permutation(len(rows))[:TREE_ROWS]], low, high)]
            while open_nodes:
                node, level, own, least, most = open_nodes.pop()
                if level == DEPTH or len(own) < 2:
                    depth[tree, node] = level + expected_depth(len(own))
                    continue
                c = int(rng.integers(rows.shape[1]))
                cut = rng.uniform(least[c], most[c])
                column[tree, node], value[tree, node] = c, cut
                left, edge = own[:, c] <= cut, np.arange(rows.shape[1]) == c
                open_nodes += [(2 * node + 1, level + 1, own[left], least, np.where(edge, cut, most)),
                               (2 * node + 2, level + 1, own[~left], np.where(edge, cut, least), most)]
        return cls(column, value, depth)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1: high where few splits isolate it."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for column, value, depth in zip(self.column, self.value, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                c = column[node]
                node = np.where(c < 0, node, 2 * node + 1 + (rows[each, c] > value[node]))
            total += depth[node]
        return 2.0 ** (-total / len(self.column) / expected_depth(TREE_ROWS))


def expected_depth(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class Judge:
    """A forest with its cut; no forest if no row was labelled good."""

    forest: Forest | None
    cut: float

    def keeps(self, statistics: pd.DataFrame) -> np.ndarray:
        if self.forest is None or not len(statistics):
            return np.ones(len(statistics), bool)
        return self.forest.scores(features(statistics)) <= self.cut


def base_failed(statistics: pd.DataFrame) -> np.ndarray:
    n, repeated = statistics["n_words"].to_numpy(), statistics["n_repeat_words"].to_numpy()
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def fit_judge(labelled: pd.DataFrame) -> Judge:
    """Fit on statistics with a column ``quality`` (1 good, 0 bad).

    Half of the good rows grow the forest, the other half and the bad rows
    set the cut: the one that separates them best while losing at most
    ``GOOD_LOSS`` of the good.
    """
    labelled = labelled[~base_failed(labelled)]
    good = features(labelled[labelled["quality"] == 1])
    bad = features(labelled[labelled["quality"] == 0])
    if len(good) < 2:
        return Judge(None, 1.0)
    both = np.vstack([good, bad])
    forest = Forest.fit(good[::2], both.min(axis=0), both.max(axis=0))
    kept, lost = np.sort(forest.scores(good[1::2])), np.sort(forest.scores(bad))
    least = kept[min(len(kept) - 1, int(np.ceil((1 - GOOD_LOSS) * len(kept))))]
    higher = lost[lost > least]
    # The middle of the gap above the good rows leaves room for unseen ones.
    return Judge(forest, float(least if not len(higher) else (least + higher[0]) / 2))


def fit_on_labels(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Judge:
    """A judge fitted on at most ``rows`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fitted = with_statistics(sample).join(F.broadcast(chosen), "doc_id")
    return fit_judge(fitted.toPandas().sort_values(["doc_id", "quality"]).reset_index(drop=True))


def judged(documents: DataFrame, judge: Judge) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``."""
    shared = documents.sparkSession.sparkContext.broadcast(judge)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            failed = base_failed(batch)
            yield batch[["doc_id", *COUNTS]].assign(base_failed=failed, kept=~failed & shared.value.keeps(batch))

    statistics = with_statistics(documents)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema if f.name not in SHAPES)
    return statistics.mapInPandas(decide, f"{columns}, base_failed boolean, kept boolean")


def filtered(documents: DataFrame, judge: Judge) -> DataFrame:
    """The rows of ``documents`` whose ``text`` passes the fixed rules and the judge, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        kept = [np.zeros(0, bool)]
        for chunk in words.chunks(texts, lower=False):
            statistics = chunk_statistics(chunk)
            kept.append(~base_failed(statistics) & shared.value.keeps(statistics))
        return pd.Series(np.concatenate(kept))

    return documents.filter(passes("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of all documents, judged by a forest fitted on the labelled ones."""
    documents = tables.texts(spark, sf_dir)
    return judged(documents, fit_on_labels(documents, tables.read(spark, sf_dir, "labels", "doc_id", "quality")))
