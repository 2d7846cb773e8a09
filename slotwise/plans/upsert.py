"""Keyed demand table restated by merge as late lines arrive.

The table holds distinct cartons per (site, year, period, item).  Exact
distinct counts cannot be merged from counts alone, so a companion store
keeps each distinct (site, year, period, item, carton) with the batch, a day of
loading, that first brought it.  Both are logs: a batch adds rows and changes none.

1. It stores the pairs that no earlier batch holds.
2. It adds their number to the last count of each key they touch, and stores
   the new counts of those keys; an untouched key keeps its row.

A key's current count is that of its latest batch.  Only stored periods that
the batch touches are read.  Rerunning a batch writes its own two folders
again with the same rows, so it changes nothing and repairs a crash.

Since a pair counts from its first day on, the versions that all days of an
archive would leave behind follow from one pass over it.  ``compact`` merges
the folders of many batches into one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from slotwise.functions.dates import utc_day
from slotwise.functions.predicates import VALID_LINE_SQL, valid_in_scope
from slotwise.params import FULL_CASE, PickScope

KEY = ("site_code", "fiscal_year", "fiscal_period", "sku")
PARTITIONS = ("fiscal_year", "fiscal_period")
PAIR = (*KEY, "carton_id")
#: ``segment`` is the last batch that a folder holds.
_PLACE = [StructField("batch", IntegerType()), StructField("segment", IntegerType()),
          StructField("fiscal_year", StringType()), StructField("fiscal_period", StringType())]
PAIR_SCHEMA = StructType([StructField("site_code", StringType()), StructField("sku", LongType()),
                          StructField("carton_id", LongType()), *_PLACE])
DEMAND_SCHEMA = StructType([StructField("site_code", StringType()), StructField("sku", LongType()),
                            StructField("carton_count", LongType()), *_PLACE])
UPSERT_SCOPE = PickScope(site=None, years=None, business_unit="CONTRACT", periods=None, hub=None,
                         pick_type=FULL_CASE)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # the store does not exist before the first batch
            raise
        return spark.createDataFrame([], schema)


def _store(rows: DataFrame, path: str, segment: int) -> None:
    """Write rows of one or more batches, the last of them ``segment``, as a folder of their own."""
    rows.hint("rebalance", *PARTITIONS).write.mode("overwrite").partitionBy(*PARTITIONS).parquet(
        f"{path}/segment={segment}")


def first_seen(lines: DataFrame, scope: PickScope = UPSERT_SCOPE) -> DataFrame:
    """Distinct (site, year, period, item, carton) of the scoped valid lines, with the first day that loads them."""
    day = F.unix_date(utc_day("loaded_at"))
    return lines.where(valid_in_scope(scope)).groupBy(*PAIR).agg(F.min(day).alias("batch"))


def current_counts(stored: DataFrame) -> DataFrame:
    """Each key with the count that its latest batch gave it."""
    return stored.groupBy(*KEY).agg(F.max_by("carton_count", "batch").alias("carton_count"))


def daily_versions(pairs: DataFrame) -> DataFrame:
    """The row that each batch gives to every key it adds cartons to, for all batches at once."""
    days = Window.partitionBy(*KEY).orderBy("batch")
    return pairs.groupBy(*KEY, "batch").agg(F.count(F.lit(1)).alias("added")).select(
        *KEY, F.sum("added").over(days).alias("carton_count"), "batch")


def merge_demand_batch(incoming: DataFrame, batch: int, touched: list[tuple[str, str]], table: str,
                       pairs: str) -> None:
    """Merge the distinct pairs of one batch into the pair store and the keyed demand table.

    Batches are numbered in the order of loading.  ``touched`` lists the
    (year, period) partitions that this one holds.
    """
    spark = incoming.sparkSession
    in_touched = F.lit(False)
    for year, period in touched:
        in_touched = in_touched | ((F.col("fiscal_year") == year) & (F.col("fiscal_period") == period))
    earlier = (F.col("batch") < batch) & in_touched
    own = (F.col("segment") == batch) & (F.col("batch") == batch) & in_touched

    known = _stored(spark, pairs, PAIR_SCHEMA).where(earlier)
    new = incoming.select(*PAIR).join(known, list(PAIR), "left_anti")
    _store(new.withColumn("batch", F.lit(batch)), pairs, batch)
    added = _stored(spark, pairs, PAIR_SCHEMA).where(own).groupBy(*KEY).agg(F.count(F.lit(1)).alias("added"))
    before = current_counts(_stored(spark, table, DEMAND_SCHEMA).where(earlier))
    _store(added.join(before, list(KEY), "left").select(
        *KEY, (F.coalesce("carton_count", F.lit(0)) + F.col("added")).alias("carton_count"),
        F.lit(batch).alias("batch")), table, batch)


def merge_archive(lines: DataFrame, folder: str, scope: PickScope = UPSERT_SCOPE) -> DataFrame:
    """Merge an archive day by day of loading into a new table under ``folder``; the table.

    All days but the last are merged in one job; the last one is merged as a
    day's new lines are, against what the days before it stored.
    """
    spark, table, pairs = lines.sparkSession, f"{folder}/table", f"{folder}/pairs"
    day = F.unix_date(utc_day("loaded_at"))
    last = lines.where(valid_in_scope(scope)).agg(F.max(day)).first()[0]
    if last is not None:
        _store(first_seen(lines.where(day < last), scope), pairs, last - 1)
        _store(daily_versions(_stored(spark, pairs, PAIR_SCHEMA)), table, last - 1)
        newest = first_seen(lines.where(day == last), scope).checkpoint()
        touched = [tuple(r) for r in newest.select(*PARTITIONS).distinct().collect()]
        merge_demand_batch(newest, last, touched, table, pairs)
    return read_demand_table(spark, table)


def compact(spark: SparkSession, folder: str, target: str) -> None:
    """Copy a table and its pairs into the new folder ``target`` with one folder for all batches so far.

    Keys keep their latest row only.  Later batches merge into ``target`` as before.
    """
    table = _stored(spark, f"{folder}/table", DEMAND_SCHEMA)
    last = table.agg(F.max("batch")).first()[0]
    if last is not None:
        newest = table.groupBy(*KEY).agg(F.max_by("carton_count", "batch").alias("carton_count"), F.max("batch").alias("batch"))
        _store(newest, f"{target}/table", last)
        # A rerun may have stored a pair in two folders.
        seen = _stored(spark, f"{folder}/pairs", PAIR_SCHEMA).groupBy(*PAIR).agg(F.min("batch").alias("batch"))
        _store(seen, f"{target}/pairs", last)


def read_demand_table(spark: SparkSession, table: str) -> DataFrame:
    return current_counts(_stored(spark, table, DEMAND_SCHEMA))


SKU_DEMAND_BY_PERIOD_SQL = f"""
SELECT site_code, fiscal_year, fiscal_period, sku, CAST(COUNT(DISTINCT carton_id) AS BIGINT) AS carton_count
FROM carton_picks
WHERE {VALID_LINE_SQL} AND business_unit = 'CONTRACT' AND pick_type = 'FULL CASE'
GROUP BY site_code, fiscal_year, fiscal_period, sku
"""
