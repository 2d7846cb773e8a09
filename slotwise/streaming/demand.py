"""Full-case demand per item kept current while pick lines stream in.

Valid lines of the scope are reduced to distinct (item, carton) pairs by a
stateful ``dropDuplicates`` with no watermark, so a late line still counts
and a carton seen again in a later batch does not.  A streaming count per
item follows; each micro-batch appends the counts it changed to the result
through ``foreachBatch``.  Counts only grow, so an item's largest one is
current: readers find a complete table at any time, and a batch that runs
again changes nothing.  State and progress live in the checkpoint,
so the job may stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slotwise.functions.predicates import valid_in_scope
from slotwise.params import DEMAND_SCOPE, PickScope
from slotwise.streaming.ingest import pick_line_stream

RESULT_SCHEMA = StructType([StructField("sku", LongType()), StructField("carton_count", LongType())])


def demand_stream(lines: DataFrame, scope: PickScope = DEMAND_SCOPE) -> DataFrame:
    """Streaming distinct cartons per item for the scope (changed items per batch)."""
    return (lines.where(valid_in_scope(scope))
            .select("sku", "carton_id")
            .dropDuplicates(["sku", "carton_id"])
            .groupBy("sku").agg(F.count(F.lit(1)).alias("carton_count")))


def run_demand_stream(spark: SparkSession, landing: str, result: str, checkpoint: str,
                      scope: PickScope = DEMAND_SCOPE, files_per_batch: int | None = None) -> None:
    """Process every landed file, adding the counts that each batch changes to the result."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("sku", "carton_count").write.mode("append").parquet(result)

    query = (demand_stream(pick_line_stream(spark, landing, files_per_batch), scope)
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_demand(spark: SparkSession, result: str) -> DataFrame:
    """Current count of every item."""
    return (spark.read.schema(RESULT_SCHEMA).parquet(result)
            .groupBy("sku").agg(F.max("carton_count").alias("carton_count")))
