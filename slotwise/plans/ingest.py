"""Batch ingestion of landed pick-line files into a partitioned table.

Files are read with a declared schema.  Text files are read as raw strings
and converted with ``try_cast``, so a value that does not fit its declared
type becomes a quarantine reason instead of a failed job.  Lines missing a
key (carton, item, year, period, pick time) are quarantined too.  Usable
lines are written unchanged, partitioned by fiscal year and period; the
counts read, written and quarantined must reconcile or the job fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from slotwise.sources.files import CSV_READ_OPTIONS
from slotwise.sources.tables import CARTON_PICKS

REQUIRED = ("carton_id", "sku", "fiscal_year", "fiscal_period", "picked_at")
PARTITION_COLUMNS = ("fiscal_year", "fiscal_period")
RAW_SCHEMA = StructType([StructField(f.name, StringType(), True) for f in CARTON_PICKS.fields])


@dataclass(frozen=True)
class IngestCounts:
    read: int
    written: int
    quarantined: int


def _read_landed(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS | {"multiLine": "false"}).csv(source)
    return spark.read.schema(CARTON_PICKS).format(fmt).load(source)


def classify_lines(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``_reason``: NULL for usable lines, else why the line is unusable."""
    typed = {}
    problems = []
    for f in CARTON_PICKS.fields:
        value = F.col(f.name).try_cast(f.dataType) if raw.schema[f.name].dataType != f.dataType else F.col(f.name)
        typed[f"_t_{f.name}"] = value
        if raw.schema[f.name].dataType != f.dataType:
            problems.append(F.when(F.col(f.name).isNotNull() & value.isNull(),
                                   F.lit(f"{f.name} is not {f.dataType.simpleString()}")))
    for name in REQUIRED:
        problems.append(F.when(F.col(name).isNull(), F.lit(f"{name} is missing")))
    reason = F.concat_ws("; ", *problems)
    return raw.withColumns(typed).withColumn("_reason", F.when(reason != "", reason))


def ingest_pick_lines(spark: SparkSession, source: str, target: str, quarantine: str,
                      fmt: str = "parquet") -> tuple[DataFrame, IngestCounts]:
    """Ingest landed files; returns the written table and the reconciled counts."""
    landed = _read_landed(spark, source, fmt)  # lists the files once, so later arrivals do not count
    classified = classify_lines(landed)
    good = classified.where(F.col("_reason").isNull()).select(
        *[F.col(f"_t_{f.name}").alias(f.name) for f in CARTON_PICKS.fields])
    bad = classified.where(F.col("_reason").isNotNull()).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in CARTON_PICKS.fields],
        F.col("_reason").alias("reason"))

    good.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(target)
    bad.write.mode("overwrite").parquet(quarantine)

    written = spark.read.schema(CARTON_PICKS).parquet(target).select(*CARTON_PICKS.fieldNames())
    counts = IngestCounts(read=landed.count(), written=written.count(),
                          quarantined=spark.read.parquet(quarantine).count())
    if counts.read != counts.written + counts.quarantined:
        raise RuntimeError(f"ingest does not reconcile: {counts}")
    return written, counts


INGEST_CARTON_PICKS_SQL = """
SELECT * FROM carton_picks
WHERE carton_id IS NOT NULL AND sku IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
  AND picked_at IS NOT NULL
"""
