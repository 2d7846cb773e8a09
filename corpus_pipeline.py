"""Preparation of a document corpus for training, from raw documents to packed sequences.

Every stage takes the documents that the one before kept, with all their
columns, and hands on its own result through a Parquet table in the session's
shared output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import decontamination, near_duplicates, packing, quality, secrets, tables
from slotwise.session import run_folder

SECRET_MASK = "[secret]"
#: Documents that share so much of their five-word shingles count as copies.
COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, judged by a forest fitted on labelled ones."""
    judge = quality.fit_on_labels(docs, tables.read(spark, sf_dir, "labels", "doc_id", "quality"))
    return quality.filtered(docs, judge)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document as ``document``, with ``row``, a number of its own; ids may repeat or be NULL."""
    folder = run_folder(spark, "numbered")  # stored, as row numbers may change when computed again
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(folder)
    return spark.read.parquet(folder)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows = numbered(spark, docs)
    groups = near_duplicates.find_near_duplicates(
        rows.select(F.col("row").alias("doc_id"), "document.text"), percent=COPY_PERCENT)
    firsts = groups.select(F.col("doc_id").alias("row"), "component_id").join(
        rows.select("row", "document.doc_id"), "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return rows.join(firsts.select("first.row"), "row", "left_semi").select("document.*")


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = numbered(spark, docs)
    leaks = decontamination.find_leaks(rows.select(F.col("row").alias("doc_id"), "document.text"),
                                       tables.read(spark, sf_dir, "benchmark", "item_id", "text"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    ledger = secrets.update_ledger(docs, run_folder(spark, "secret-ledger"))
    return secrets.masked(docs, ledger, SECRET_MASK)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scan", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
