"""Runnable jobs: each reads the source tables under a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` holds the four parquet
tables, applies the study's default parameters and returns a
DataFrame.  Jobs that write a table return what they wrote; running totals and
cluster fits run some Spark jobs when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import assortment, clustering, demand, features, joins, master, pareto, quality, reports
from slotwise.params import DEFAULT_MASTER, DEMAND_SCOPE, SUMMARY_SCOPE
from slotwise.plans import ingest, upsert
from slotwise.sources.tables import Tables, table_path
from slotwise.session import run_folder

SEGMENT_INPUT = ("sku", "carton_count", "total_space", "forecast_2wk")
SEGMENT_COLUMNS = (*SEGMENT_INPUT, "total_space_z", "forecast_2wk_z", "cluster", "merge_status")


# ---- demand -----------------------------------------------------------------

def pick_type_summary(spark: SparkSession, base: str) -> DataFrame:
    return demand.pick_type_summary(Tables(spark, base).carton_picks, SUMMARY_SCOPE)


def sku_demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.sku_demand(Tables(spark, base).carton_picks, DEMAND_SCOPE)


def valid_pick_lines(spark: SparkSession, base: str) -> DataFrame:
    return demand.valid_pick_lines(Tables(spark, base).carton_picks, SUMMARY_SCOPE)


def cartons_by_type(spark: SparkSession, base: str) -> DataFrame:
    return demand.cartons_by_type(Tables(spark, base).carton_picks, SUMMARY_SCOPE)


def sku_demand_by_site_period(spark: SparkSession, base: str) -> DataFrame:
    return demand.sku_demand_by_site_period(Tables(spark, base).carton_picks)


def pick_type_mix_by_site(spark: SparkSession, base: str) -> DataFrame:
    return demand.pick_type_mix_by_site(Tables(spark, base).carton_picks)


def pick_type_trend(spark: SparkSession, base: str) -> DataFrame:
    return demand.pick_type_trend(Tables(spark, base).carton_picks)


def approx_sku_demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.approx_sku_demand(Tables(spark, base).carton_picks)


def approx_pick_type_summary(spark: SparkSession, base: str) -> DataFrame:
    return demand.approx_pick_type_summary(Tables(spark, base).carton_picks)


# ---- item master --------------------------------------------------------------

def build_item_master(spark: SparkSession, base: str, scope=DEFAULT_MASTER) -> DataFrame:
    t = Tables(spark, base)
    return master.item_master(t.carton_picks, t.item_attributes, t.replenishment_forecasts, scope)


def item_master(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Build the item master and write it as a parquet table; return the table."""
    target = output or run_folder(spark, "item_master")
    build_item_master(spark, base).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def item_master_all_sites(spark: SparkSession, base: str) -> DataFrame:
    return build_item_master(spark, base, DEFAULT_MASTER.with_(detail_site=None))


def distinct_item_details(spark: SparkSession, base: str) -> DataFrame:
    return master.distinct_item_details(Tables(spark, base).item_attributes, "864")


def load_forecast_snapshot(spark: SparkSession, base: str) -> DataFrame:
    scope = DEFAULT_MASTER
    return master.forecast_snapshot(Tables(spark, base).replenishment_forecasts, scope.forecast_site,
                                    scope.run_date)


def _master_demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.sku_demand(Tables(spark, base).carton_picks, DEFAULT_MASTER.demand)


def join_item_details(spark: SparkSession, base: str) -> DataFrame:
    details = master.distinct_item_details(Tables(spark, base).item_attributes, DEFAULT_MASTER.detail_site)
    return master.join_item_details(_master_demand(spark, base), details)


def join_forecast(spark: SparkSession, base: str) -> DataFrame:
    snapshot = load_forecast_snapshot(spark, base)
    return master.join_forecast(_master_demand(spark, base), snapshot)


def item_master_by_site_frame(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return master.item_master_by_site(t.carton_picks, t.item_attributes, t.replenishment_forecasts)


def item_master_by_site(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write every site's item master partitioned by site number; return the table."""
    target = output or run_folder(spark, "item_master_by_site")
    frame = item_master_by_site_frame(spark, base)
    frame.hint("rebalance", "site_number").write.mode("overwrite").partitionBy("site_number").parquet(target)
    written = spark.read.schema(frame.schema).parquet(target)
    return written.select("site_number", *master.MASTER_COLUMNS)


# ---- Pareto -------------------------------------------------------------------

def pareto_head(spark: SparkSession, base: str) -> DataFrame:
    return pareto.pareto_head(build_item_master(spark, base))


def usage_share(spark: SparkSession, base: str) -> DataFrame:
    return pareto.usage_share(build_item_master(spark, base))


def cumulative_demand_curve(spark: SparkSession, base: str) -> DataFrame:
    return pareto.cumulative_demand_curve(build_item_master(spark, base))


def average_rank(spark: SparkSession, base: str) -> DataFrame:
    return pareto.average_rank(build_item_master(spark, base))


def space_requirement(spark: SparkSession, base: str) -> DataFrame:
    return features.space_requirement(build_item_master(spark, base))


def pareto_threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return pareto.pareto_threshold_sweep(build_item_master(spark, base))


def pareto_head_by_site(spark: SparkSession, base: str) -> DataFrame:
    return pareto.pareto_head_by_site(item_master_by_site_frame(spark, base))


def head_churn_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Items entering, leaving and staying in the master site's head from period to period."""
    return pareto.head_churn_by_period(Tables(spark, base).carton_picks, DEFAULT_MASTER.demand)


def velocity_class_changes(spark: SparkSession, base: str) -> DataFrame:
    """Items of every site whose ABC class moved between consecutive periods of the master's year."""
    return pareto.velocity_class_changes(Tables(spark, base).carton_picks, DEFAULT_MASTER.demand)


def velocity_classes(spark: SparkSession, base: str) -> DataFrame:
    """ABC velocity class of every site's full-case items by cumulative carton share."""
    return pareto.velocity_classes(item_master_by_site_frame(spark, base))


def pareto_head_by_period(spark: SparkSession, base: str) -> DataFrame:
    return pareto.pareto_head_by_period(Tables(spark, base).carton_picks, DEFAULT_MASTER.demand)


# ---- features and clustering -----------------------------------------------------

def _head(spark: SparkSession, base: str) -> DataFrame:
    return pareto_head(spark, base)


def scaled_features(spark: SparkSession, base: str) -> DataFrame:
    return features.scaled_features(_head(spark, base))


def feature_stats(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_stats(_head(spark, base))


def assign_clusters(spark: SparkSession, base: str) -> DataFrame:
    return clustering.assign_clusters(scaled_features(spark, base))


def squared_silhouette(spark: SparkSession, base: str) -> DataFrame:
    """Separation of the head's labelling by the default centres, squared Euclidean silhouette."""
    return clustering.squared_silhouette(assign_clusters(spark, base))


def kmeans_fit(spark: SparkSession, base: str) -> DataFrame:
    return clustering.kmeans_fit(scaled_features(spark, base))


def kmeans_elbow(spark: SparkSession, base: str) -> DataFrame:
    return clustering.kmeans_elbow(scaled_features(spark, base))


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    return clustering.pca_projection(scaled_features(spark, base))


def segment_head(spark: SparkSession, base: str) -> DataFrame:
    return clustering.segment(_head(spark, base).select(*SEGMENT_INPUT)).select(*SEGMENT_COLUMNS)


def segment_head_with_key(spark: SparkSession, base: str) -> DataFrame:
    return (clustering.segment(_head(spark, base).select(*SEGMENT_INPUT), include_key=True)
            .select("sku", "total_space_z", "forecast_2wk_z", "cluster", "merge_status"))


def segment_all_frame(spark: SparkSession, base: str) -> DataFrame:
    items = features.with_space(build_item_master(spark, base))
    return clustering.segment(items.select(*SEGMENT_INPUT)).select(*SEGMENT_COLUMNS)


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_profile(segment_head(spark, base))


def cluster_profile_all(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_profile(segment_all_frame(spark, base))


# ---- assortment and data quality ------------------------------------------------

def site_assortment_counts(spark: SparkSession, base: str) -> DataFrame:
    return assortment.site_assortment_counts(Tables(spark, base).site_assortment)


def top_sites(spark: SparkSession, base: str) -> DataFrame:
    return assortment.top_sites(Tables(spark, base).site_assortment)


def site_chart_data(spark: SparkSession, base: str) -> DataFrame:
    return assortment.site_chart_data(Tables(spark, base).site_assortment)


def assortment_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return assortment.assortment_status_breakdown(Tables(spark, base).site_assortment)


def valid_line_rule_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return quality.valid_line_rule_breakdown(Tables(spark, base).carton_picks)


def repeated_pick_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_pick_lines(Tables(spark, base).carton_picks)


def late_pick_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_pick_lines(Tables(spark, base).carton_picks)


def site_code_alignment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.site_code_alignment(t.carton_picks, t.site_assortment, t.item_attributes,
                                       t.replenishment_forecasts)


def attribute_fanout_items(spark: SparkSession, base: str) -> DataFrame:
    return quality.attribute_fanout_items(Tables(spark, base).item_attributes)


def forecast_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    return quality.forecast_snapshot_changes(Tables(spark, base).replenishment_forecasts)


# ---- reports --------------------------------------------------------------------

def carton_control_total(spark: SparkSession, base: str) -> DataFrame:
    return reports.carton_control_total(build_item_master(spark, base))


def distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_profile(build_item_master(spark, base))


def item_master_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.item_master_gap_report(build_item_master(spark, base))


def top_demand_items(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_demand_items(build_item_master(spark, base))


def head_space_by_department(spark: SparkSession, base: str) -> DataFrame:
    return reports.head_space_by_department(_head(spark, base))


def head_vendor_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.head_vendor_summary(_head(spark, base))


def vendor_lead_time_gap(spark: SparkSession, base: str) -> DataFrame:
    return reports.vendor_lead_time_gap(_head(spark, base))


def days_of_cover(spark: SparkSession, base: str) -> DataFrame:
    """Days of stock for the master site's items with full-case demand, at the master's run date."""
    return reports.days_of_cover(load_forecast_snapshot(spark, base), _master_demand(spark, base))


def cluster_department_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.cluster_department_mix(_head(spark, base))


def pick_type_summary_formatted(spark: SparkSession, base: str) -> DataFrame:
    return reports.pick_type_summary_formatted(pick_type_summary(spark, base))


def cluster_profile_formatted(spark: SparkSession, base: str) -> DataFrame:
    return reports.cluster_profile_formatted(cluster_profile(spark, base))


def label_merge(spark: SparkSession, base: str) -> DataFrame:
    """Given-centre labels of the head joined back to its rows on the item key."""
    head = _head(spark, base).checkpoint(eager=True)
    left = head.select("sku", "total_space", "forecast_2wk")
    right = (clustering.assign_clusters(features.scaled_features(head))
             .select("sku", F.col("total_space_z").alias("total_space"),
                     F.col("forecast_2wk_z").alias("forecast_2wk"), "cluster"))
    return (joins.merge_with_indicator(left, right, "sku")
            .select("sku", "total_space_x", "forecast_2wk_x", "total_space_y", "forecast_2wk_y", "cluster",
                    "merge_status"))


def cluster_label_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Head rows labelled by both fits: the head-only fit against the all-items fit."""
    items = features.with_space(build_item_master(spark, base))
    labelled_all = (clustering.segment(items).withColumnRenamed("cluster", "all_cluster")
                    .drop("total_space_z", "forecast_2wk_z", "merge_status", "forecast_2wk", "total_space"))
    head = pareto.pareto_head(labelled_all)
    both = clustering.segment(head).withColumnRenamed("cluster", "head_cluster")
    return reports.cluster_label_crosstab(both)


# ---- ingestion and keyed upserts ---------------------------------------------------

def ingest_carton_picks(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Ingest the landed pick-line files into a table partitioned by year and period."""
    root = output or run_folder(spark, "ingest_carton_picks")
    written, _ = ingest.ingest_pick_lines(spark, table_path(base, "carton_picks"), f"{root}/table",
                                          f"{root}/quarantine")
    return written


def sku_demand_by_period_upsert(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Merge the pick archive, batch by batch as it was loaded, into the keyed demand table."""
    return upsert.merge_archive(Tables(spark, base).carton_picks, output or run_folder(spark, "sku_demand_by_period"))
