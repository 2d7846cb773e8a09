"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of table ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").select(*columns)


def texts(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, NULL text as empty text."""
    return read(spark, base, "documents", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
