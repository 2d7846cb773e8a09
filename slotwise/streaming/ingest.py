"""Continuous ingestion of pick-line files into an append-only table.

A file source with a declared schema picks up new files as they land; the
parquet sink appends each micro-batch.  The checkpoint records which files
each batch read and the sink's commit log records which batches were
written, so a stopped job restarted on the same checkpoint resumes after
the last committed batch: no line is lost or written twice, and repeated
or late lines pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.tables import CARTON_PICKS


def pick_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream of landed lines; each batch takes all files that wait, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(CARTON_PICKS).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def ingest_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None, fmt: str = "parquet") -> None:
    """Process every file landed so far, then stop.

    Run it again after more files land (or after a crash) with the same
    ``checkpoint`` to continue where it stopped.
    """
    query = (pick_line_stream(spark, landing, files_per_batch, fmt)
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(target))
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The target table as committed by the sink (its log excludes partial batches)."""
    return spark.read.schema(CARTON_PICKS).parquet(target)
