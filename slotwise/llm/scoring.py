"""Log-probabilities of texts from a log-bilinear neural model.

The model predicts each token from the two before it: the score of a next
word is bilinear in the vectors of context and word.  It is trained with
noise-contrastive estimation in every partition of the training texts and
averaged.  Its words are the most frequent ones; all others share one class,
within which a word's chance follows its smoothed count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables, words

#: Words with vectors of their own, the end of a text included; class 0 stands for all others.
CLASSES = 1024
WIDTH = 16
NOISE = 64
BATCH = 1024
RATE = 0.1
#: Words whose counts every executor holds; counts of rarer ones are joined.
HELD_WORDS = 1 << 19
END = 0  # key of the token that ends each text
TRAINED = [f"v{k}" for k in range(3 * WIDTH + 1)]


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 7 == 2


def keys_of(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Key and text of every token, texts one after another, each with its end."""
    starts, ends, owner = chunk.words()
    keys = np.full(len(starts) + chunk.n, END, np.int64)
    texts = np.repeat(np.arange(chunk.n), np.bincount(owner, minlength=chunk.n) + 1)
    keys[np.arange(len(starts)) + owner] = chunk.hashes(starts, ends).view(np.int64)
    return keys, texts


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (a key) and ``count`` over all ``documents``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [keys_of(c)[0] for c in words.chunks(batch["text"], lower=True)]
            if keys:
                word, counts = np.unique(np.concatenate(keys), return_counts=True)
                yield pd.DataFrame({"word": word, "count": counts})

    return documents.select("text").mapInPandas(count, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


@dataclass
class Counts:
    """Frequent words by falling count, and totals over all words."""

    words: np.ndarray  # sorted keys
    counts: np.ndarray
    classes: np.ndarray  # 0 beyond the most frequent
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counted: DataFrame) -> Counts:
        level = F.floor(F.log2("count") * 16)
        sizes = counted.groupBy(level.alias("level")).agg(
            F.count("*").alias("n"), F.sum("count").alias("tokens")).orderBy(F.desc("level")).collect()
        held, least = 0, None
        for row in sizes:
            held += row["n"]
            if held > HELD_WORDS:
                break
            least = row["level"]
        table = counted.filter(F.lit(False) if least is None else level >= least).select("word", "count").toArrow()
        word, count = (table[c].to_numpy() for c in ("word", "count"))
        order = np.argsort(word)
        word, count = word[order], count[order]
        rank = np.empty(len(word), np.int64)
        # The end of a text always has a class of its own, the first.
        rank[np.lexsort((word, -count, word != END))] = np.arange(len(word)) + 1
        return cls(word, count, np.where(rank < CLASSES, rank, 0),
                   sum(r["tokens"] for r in sizes), sum(r["n"] for r in sizes))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each key; count -1 where it is not held."""
        if not len(self.words):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[at] == keys
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], 0)

    def shares(self) -> np.ndarray:
        """Smoothed share of each class among the training tokens."""
        own = np.bincount(self.classes, self.counts, CLASSES)
        own[0] = self.tokens - own[1:].sum()
        return ((own + 0.5) / (own + 0.5).sum()).astype(np.float32)

    def others(self) -> float:
        """What one more than a count in class 0 is divided by."""
        own = self.classes > 0
        return float(self.tokens - self.counts[own].sum() + self.distinct - own.sum() + 1)


def contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the token before each one and of the token before that; a text's end stands before its start."""
    padded = np.concatenate([[1], classes[:-1]])
    return padded, np.where(padded == 1, 1, np.concatenate([[1], padded[:-1]]))


class Model:
    """Vectors of words as the last and the last but one token, as the next token, and a bias."""

    def __init__(self, shares: np.ndarray, table: np.ndarray | None = None):
        self.drawn, self.expected = np.cumsum(shares), np.log(NOISE * shares)
        if table is None:
            table = np.random.default_rng(5).normal(0, 0.05, (CLASSES, 3 * WIDTH + 1)).astype(np.float32)
            table[:, -1] = np.log(shares)
        self.table, self.steps = table, np.full(table.shape, 1e-6, np.float32)
        self.rng = np.random.default_rng(7)

    def learn(self, classes: np.ndarray) -> None:
        """One pass of noise-contrastive training over a run of tokens."""
        last, second = contexts(classes)
        for first in range(0, len(classes), BATCH):
            part = slice(first, first + BATCH)
            self.step(last[part], second[part], classes[part])

    def step(self, last: np.ndarray, second: np.ndarray, word: np.ndarray) -> None:
        one, two, own = (slice(k * WIDTH, (k + 1) * WIDTH) for k in range(3))
        table, noise = self.table, np.searchsorted(self.drawn, self.rng.random(NOISE, np.float32) * self.drawn[-1])
        context = table[last, one] + table[second, two]
        vectors, noisy = table[word, own], table[noise, own]
        chance = lambda score, w: 1 / (1 + np.exp(self.expected[w] - score))
        right = 1 - chance((context * vectors).sum(1) + table[word, -1], word)
        wrong = -chance(context @ noisy.T + table[noise, -1], noise)
        pull = right[:, None] * vectors + wrong @ noisy
        change = np.zeros_like(table)
        for place, rows, values in ((one, last, pull), (two, second, pull), (own, word, right[:, None] * context),
                                    (own, noise, wrong.T @ context), (slice(-1, None), word, right[:, None]),
                                    (slice(-1, None), noise, wrong.sum(0)[:, None])):
            order = np.argsort(rows, kind="stable")
            firsts = np.flatnonzero(np.diff(rows[order], prepend=-1))
            change[rows[order[firsts]], place] += np.add.reduceat(values[order], firsts)
        change /= len(word)
        self.steps += change**2
        self.table += RATE * change / np.sqrt(self.steps)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 parts of any token's chance: by last token and word, by last but one and word, by both contexts.

        The third holds minus the logarithm of the sum over all words, which
        one product of matrices gives for every pair of context tokens.
        """
        table = self.table.astype(np.float64)
        one, two, own = (table[:, k * WIDTH : (k + 1) * WIDTH] for k in range(3))
        first, second = one @ own.T + table[:, -1], two @ own.T
        total = np.exp(first) @ np.exp(second).T
        return tuple((x / np.log(10)).astype(np.float32) for x in (first, second, -np.log(total)))


def train(documents: DataFrame, counts: Counts) -> Model:
    """Train on all ``documents``, each partition from the same start, and average by tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, tokens = Model(shared.value.shares()), 0
        frequent = np.flatnonzero(shared.value.classes)
        known, classes = shared.value.words[frequent], shared.value.classes[frequent]
        for batch in batches:
            for chunk in words.chunks(batch["text"], lower=True):
                keys, _ = keys_of(chunk)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                model.learn(np.where(known[at] == keys, classes[at], 0))
                tokens += len(keys)
        if tokens:
            yield pd.DataFrame(model.table, columns=TRAINED).assign(row=np.arange(CLASSES), tokens=float(tokens))

    schema = ", ".join([*[f"{c} float" for c in TRAINED], "row int", "tokens double"])
    mean = [(F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).alias(c) for c in TRAINED]
    rows = documents.select("text").mapInPandas(learn, schema).groupBy("row").agg(*mean).toPandas().sort_values("row")
    return Model(counts.shares(), rows[TRAINED].to_numpy(np.float32) if len(rows) else None)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``documents`` by a model of the texts of ``training``.

    ``documents`` needs ``doc_id`` and ``text``, ``training`` needs ``text``;
    other columns are ignored, and NULL counts as empty text, which has an end
    only.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by counts
    smoothed by one) and ``score`` (by the model).  Each row gives a row.
    """
    counted = word_counts(training).checkpoint()
    counts = Counts.of(counted)
    model = train(training, counts)
    context = documents.sparkSession.sparkContext
    shared, learned = context.broadcast(counts), context.broadcast(model.tables())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, (by_last, by_second, total) = shared.value, learned.value
        for batch in batches:
            for chunk in words.chunks(batch["text"], lower=True):
                keys, texts = keys_of(chunk)
                count, classes = held.find(keys)
                last, second = contexts(classes)
                known = count >= 0
                per_text = lambda weights, texts=texts, n=chunk.n: np.bincount(texts, weights, n)
                plain = np.where(known, np.log10(np.maximum(count, 0) + 1), 0)
                modelled = by_last[last, classes] + by_second[second, classes] + total[last, second]
                rare = np.flatnonzero(~known)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[chunk.first : chunk.first + chunk.n].to_numpy(),
                    "n_tokens": np.bincount(texts, minlength=chunk.n), "n_held": per_text(known).astype(np.int64),
                    "n_others": per_text(classes == 0).astype(np.int64), "logs": per_text(plain),
                    "modelled": per_text(modelled + np.where(classes == 0, plain, 0)),
                    "rare": np.fromiter(np.split(keys[rare], np.searchsorted(texts[rare], np.arange(1, chunk.n))),
                                        object, chunk.n)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, n_tokens long, n_held long, n_others long, logs double, modelled double, "
               "rare array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    looked_up = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(
        F.count("*").alias("times")).join(counted, "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + zero("n_rare")).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") - F.col("n_tokens") * float(np.log10(counts.tokens + counts.distinct + 1)))
        .alias("base_score"),
        (F.col("modelled") + zero("rare_logs") - F.col("n_others") * float(np.log10(counts.others()))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of those that are not held out."""
    documents = tables.texts(spark, sf_dir)
    scores = score_texts(documents, documents.filter(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
