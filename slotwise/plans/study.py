"""The slotting study end to end, and the jobs that write its outputs.

``slotting_strategy_run`` builds the item master, cuts the 85% head,
segments it and profiles the segments, writing each step to a fixed folder
under the output root.  Every write replaces the previous run's output, and
each written table is read back so later steps start from stored data
instead of recomputing the pick-line aggregation.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import clustering, features, master, pareto, reports
from slotwise.params import DEFAULT_MASTER, MasterScope
from slotwise.plans.jobs import SEGMENT_COLUMNS, SEGMENT_INPUT, build_item_master, segment_all_frame
from slotwise.sources import files
from slotwise.sources.tables import Tables
from slotwise.session import output_root

log = logging.getLogger(__name__)


def _folder(spark: SparkSession, output: str | None, name: str) -> str:
    return (output or f"{output_root(spark)}/{name}").rstrip("/")


def slotting_strategy_run(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Run the whole study and return the segment profile of the head.

    Writes ``item_master`` and ``pareto_head`` (parquet), ``labelled_head``
    (headed text), ``cluster_profile`` (parquet) and ``run_report`` (JSON
    with the carton control total) under ``output``.
    """
    root = _folder(spark, output, "slotting_strategy")
    item_master = build_item_master(spark, base)
    item_master.write.mode("overwrite").parquet(f"{root}/item_master")
    stored_master = spark.read.parquet(f"{root}/item_master")

    control = reports.carton_control_total(stored_master).first().asDict()

    head = pareto.pareto_head(stored_master)
    head.write.mode("overwrite").parquet(f"{root}/pareto_head")
    stored_head = spark.read.parquet(f"{root}/pareto_head")

    labelled = clustering.segment(stored_head.select(*SEGMENT_INPUT)).select(*SEGMENT_COLUMNS)
    files.write_csv(labelled, f"{root}/labelled_head")
    stored_labels = files.read_csv(spark, f"{root}/labelled_head", labelled.schema)

    profile = clustering.cluster_profile(stored_labels)
    profile.write.mode("overwrite").parquet(f"{root}/cluster_profile")

    report = {"control_total_cartons": control["total_cartons"], "master_rows": control["master_rows"],
              "distinct_skus": control["distinct_skus"]}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{root}/run_report")
    log.info("slotting study control total: %s", report)
    return spark.read.parquet(f"{root}/cluster_profile")


def segment_all(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Segment every full-case item, write the labelled rows as headed text, return them."""
    target = _folder(spark, output, "labelled_items")
    labelled = segment_all_frame(spark, base)
    files.write_csv(labelled, target)
    return files.read_csv(spark, target, labelled.schema)


def export_labelled_items(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Export the segmented full-case items as headed text, replacing the target, and read it back."""
    target = _folder(spark, output, "labelled_items_export")
    return files.export_and_read_back(segment_all_frame(spark, base), target)


def _forecast_part(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(F.col("sku").alias("forecast_sku"), F.col("site_number").alias("forecast_site"),
                           "forecast_4wk", "vendor_name", "vendor_id", "lead_time_quoted",
                           "lead_time_forecast", "order_cycle_weeks")


def merge_snapshot(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Replace the forecast columns of every stored item present in ``snapshot``.

    Items absent from the snapshot keep their rows; present ones get one row
    per distinct snapshot row.  Applying the same snapshot twice changes
    nothing.
    """
    fc = _forecast_part(snapshot).distinct()
    present = fc.select(F.col("forecast_sku").alias("sku")).distinct()
    kept = stored.join(present, "sku", "left_anti")
    base_cols = ["sku", "carton_count", *master.ATTRIBUTE_COLUMNS]
    touched = (stored.join(present, "sku", "left_semi").select(*base_cols).distinct()
               .join(fc, F.col("sku") == F.col("forecast_sku"), "inner"))
    return kept.unionByName(touched.select(*master.MASTER_COLUMNS)).distinct()


def item_master_upsert(spark: SparkSession, base: str, output: str | None = None,
                       scope: MasterScope = DEFAULT_MASTER, last_run: dt.date = dt.date(2024, 11, 12)) -> DataFrame:
    """Keep a site's item master current by merging each later forecast snapshot into it.

    Each merge writes a new version of the stored master; the newest version
    is the current table.
    """
    root = _folder(spark, output, "item_master_versions")
    forecasts = Tables(spark, base).replenishment_forecasts
    current = f"{root}/v000"
    build_item_master(spark, base, scope).write.mode("overwrite").parquet(current)
    dates = [r["run_date"] for r in
             forecasts.where((F.col("site_number") == scope.forecast_site)
                             & (F.col("run_date") > F.lit(scope.run_date)) & (F.col("run_date") <= F.lit(last_run)))
             .select("run_date").distinct().orderBy("run_date").collect()]
    for i, run_date in enumerate(dates, start=1):
        snapshot = master.forecast_snapshot(forecasts, scope.forecast_site, run_date)
        merged = merge_snapshot(spark.read.parquet(current), snapshot)
        nxt = f"{root}/v{i:03d}"
        merged.write.mode("overwrite").parquet(nxt)
        current = nxt
    return spark.read.parquet(current).select(*master.MASTER_COLUMNS)


ITEM_MASTER_UPSERT_SQL = f"""
WITH b AS (SELECT DISTINCT sku, carton_count, {", ".join(master.ATTRIBUTE_COLUMNS)} FROM ({master.ITEM_MASTER_SQL}) x),
r AS (SELECT *, MAX(run_date) OVER (PARTITION BY sku) AS latest FROM replenishment_forecasts
      WHERE site_number = '864' AND run_date BETWEEN DATE '2023-05-02' AND DATE '2024-11-12'),
f AS (SELECT DISTINCT sku AS forecast_sku, site_number AS forecast_site, forecast_4wk, vendor_name, vendor_id,
             lead_time_quoted, lead_time_forecast, order_cycle_weeks
      FROM r WHERE run_date = latest)
SELECT b.*, f.* FROM b LEFT JOIN f ON f.forecast_sku = b.sku
"""

__all__ = ["slotting_strategy_run", "segment_all", "export_labelled_items", "item_master_upsert",
           "merge_snapshot", "features"]
