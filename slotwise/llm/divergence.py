"""Where the sources of one language differ in the words that they use.

Each source gives every term of its language a smoothed share of its words.
Terms with the same counts in a source and in the language have the same
shares, so a source's most overused terms are found by ranking such cells, not
terms: cells of equal value are merged, and only those that reach the first
ranks are opened again.  Sources are compared by the sum of their shares'
differences over all terms.  Shares are whole billionths, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from slotwise.llm import tables
from slotwise.session import run_folder

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
#: Terms that a task counts before it hands them on, and shares that it compares at a time.
HELD_TERMS, HELD_SHARES = 2_000_000, 4_000_000
#: Letters stay, other ASCII characters become spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
GROUP = ["lang", "source"]


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs``, the documents with the term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (terms, docs) in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                     pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()),
                     pa.array([docs[t] for t in terms], pa.int64())], [*GROUP, "term", "count", "docs"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in GROUP), batch["text"].cast(pa.binary()),
                                          strict=True):
                terms, docs = held[lang, source]
                own = text.as_py().lower().translate(LETTERS).split()
                before = len(terms)
                terms.update(own)
                docs.update(set(own))
                size += len(terms) - before
                if size > HELD_TERMS:
                    yield from counted()
                    size = 0
        yield from counted()

    return documents.select(*GROUP, "text").mapInArrow(
        count, "lang string, source string, term string, count long, docs long").groupBy(*GROUP, "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(count: pd.Series | np.ndarray, whole: pd.Series | np.ndarray) -> pd.Series | np.ndarray:
    """One more than the whole billionths of ``count`` plus smoothing in ``whole``.

    Divided three digits at a time, as the count times a billion may not fit 64 bits.
    """
    left, digits = count + SMOOTHING, 0
    for _ in range(3):
        left = left * 1000
        digits, left = digits * 1000 + left // whole, left % whole
    return digits + 1


@F.pandas_udf(LongType())
def share(count: pd.Series, whole: pd.Series) -> pd.Series:
    return shares(count, whole)


def differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``, the summed difference of shares of two sources.

    ``groups`` numbers the sources of each language (``place``).  It goes to
    every task: the result has a row for each pair of its sources.
    """
    wholes = {lang: own.sort_values("place")["whole"].to_numpy() for lang, own in groups.toPandas().groupby("lang")}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        def compared(lang: str, rows: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
            counts = np.zeros((len(rows), len(wholes[lang])), np.int64)
            for row, (places, own) in zip(counts, rows, strict=True):
                row[places] = own
            held = shares(counts, wholes[lang])
            return pd.DataFrame({"lang": lang, "place": np.arange(held.shape[1]),
                                 "apart": [np.abs(held - held[:, [k]]).sum(0) for k in range(held.shape[1])]})

        now, rows = None, []
        for batch in batches:
            for lang, places, counts in zip(batch["lang"], batch["places"], batch["counts"], strict=True):
                if rows and (lang != now or len(rows) * len(wholes[now]) > HELD_SHARES):
                    yield compared(now, rows)
                    rows = []
                now = lang
                rows.append((places, counts))
        if rows:
            yield compared(now, rows)

    sources = kept.select("lang", F.col("sources.place").alias("places"), F.col("sources.count").alias("counts"))
    summed = sources.sortWithinPartitions("lang").mapInPandas(
        compare, "lang string, place int, apart array<long>").select(
        "lang", "place", F.posexplode("apart").alias("other", "apart")).groupBy("lang", "place", "other").agg(
        F.sum("apart").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    return groups.select(*GROUP, "place").join(other, "lang").filter("place <> other").join(
        summed, ["lang", "place", "other"], "left").select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value"))


def overused_terms(kept: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank`` of the terms with more weight in a source than in its language."""
    terms = kept.select("lang", "term", "lang_count", F.inline("sources")).join(
        groups.select("lang", "place", "source"), ["lang", "place"]).drop("place")
    cell = [*GROUP, "count", "lang_count"]
    cells = terms.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, GROUP).withColumn(
        "value", share("count", "whole") - share("lang_count", "lang_whole")).filter("value > 0")
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    # Each value stands for one term at least, so the first values hold all first ranks.
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms")).withColumn(
        "row", F.row_number().over(by_value)).filter(F.col("row") <= top).withColumn(
        "before", F.sum("terms").over(by_value) - F.col("terms")).filter(F.col("before") < top)
    reached = cells.select(*cell, "value").join(values.select(*GROUP, "value", "before"), [*GROUP, "value"])
    place = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))
    return terms.join(reached, cell).withColumn("place", place).filter(F.col("place") <= top).withColumn(
        "rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= top).select(
        *GROUP, F.col("term").alias("item"), "value", "rank")


def divergence(documents: DataFrame, folder: str, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``least`` of the language's documents.

    Needs ``text``, ``lang`` and ``source`` (NULL counts as empty) and ignores
    other columns.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``: in part ``pair`` every other source by falling distance, in
    part ``term`` the ``top`` terms that the source uses more than its
    language does; equal values go by the bytes of the item.  Sources without
    text take part.  Repeated rows count again, and an empty table gives no
    rows.  Counted terms are stored in the new ``folder``.
    """
    spark = documents.sparkSession
    filled = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    named = filled.select(*GROUP).distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    named.write.parquet(f"{folder}/sources")
    named = spark.read.parquet(f"{folder}/sources")
    term_counts(filled).join(named, GROUP).groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"),
        F.collect_list(F.struct("place", "count")).alias("sources")).filter(F.col("docs") >= least).drop(
        "docs").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")

    langs = kept.groupBy("lang").agg((F.count("*") * SMOOTHING).alias("smoothing"), F.sum("lang_count").alias("n"))
    counts = kept.select("lang", F.inline("sources")).groupBy("lang", "place").agg(F.sum("count").alias("own"))
    groups = named.join(langs, "lang", "left").join(counts, ["lang", "place"], "left").select(
        *GROUP, "place", (F.coalesce("own", F.lit(0)) + F.col("smoothing")).alias("whole"),
        (F.col("n") + F.col("smoothing")).alias("lang_whole")).checkpoint()
    falling = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = differences(kept, groups).withColumn("rank", F.row_number().over(falling))
    columns = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionByName(columns(overused_terms(kept, groups, top), "term"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of all documents differ within their languages."""
    return divergence(tables.read(spark, sf_dir, "documents", "lang", "source", "text"), run_folder(spark, "divergence"))
