"""Every query with a SQL statement of its result matches DuckDB at sf0.01 and on the odd tables."""

import pytest

from helpers import assert_matches_sql
from slotwise.operators import affinity, assortment, demand, features, master, pareto, planning, quality, reports
from slotwise.plans import jobs, planning as planning_jobs, upsert

CASES = [
    ("pick_type_summary", jobs.pick_type_summary, demand.PICK_TYPE_SUMMARY_SQL),
    ("sku_demand", jobs.sku_demand, demand.SKU_DEMAND_SQL),
    ("valid_pick_lines", jobs.valid_pick_lines, demand.VALID_PICK_LINES_SQL),
    ("cartons_by_type", jobs.cartons_by_type, demand.CARTONS_BY_TYPE_SQL),
    ("sku_demand_by_site_period", jobs.sku_demand_by_site_period, demand.SKU_DEMAND_BY_SITE_PERIOD_SQL),
    ("pick_type_mix_by_site", jobs.pick_type_mix_by_site, demand.PICK_TYPE_MIX_BY_SITE_SQL),
    ("pick_type_trend", jobs.pick_type_trend, demand.PICK_TYPE_TREND_SQL),
    ("item_master", jobs.build_item_master, master.ITEM_MASTER_SQL),
    ("item_master_all_sites", jobs.item_master_all_sites, master.ITEM_MASTER_ALL_SITES_SQL),
    ("distinct_item_details", jobs.distinct_item_details, master.DISTINCT_ITEM_DETAILS_SQL),
    ("load_forecast_snapshot", jobs.load_forecast_snapshot, master.LOAD_FORECAST_SNAPSHOT_SQL),
    ("join_item_details", jobs.join_item_details, master.JOIN_ITEM_DETAILS_SQL),
    ("join_forecast", jobs.join_forecast, master.JOIN_FORECAST_SQL),
    ("item_master_by_site", jobs.item_master_by_site_frame, master.ITEM_MASTER_BY_SITE_SQL),
    ("pareto_head", jobs.pareto_head, pareto.PARETO_HEAD_SQL),
    ("cumulative_demand_curve", jobs.cumulative_demand_curve, pareto.CUMULATIVE_DEMAND_CURVE_SQL),
    ("average_rank", jobs.average_rank, pareto.AVERAGE_RANK_SQL),
    ("usage_share", jobs.usage_share, pareto.USAGE_SHARE_SQL),
    ("pareto_threshold_sweep", jobs.pareto_threshold_sweep, pareto.PARETO_THRESHOLD_SWEEP_SQL),
    ("pareto_head_by_site", jobs.pareto_head_by_site, pareto.PARETO_HEAD_BY_SITE_SQL),
    ("head_churn_by_period", jobs.head_churn_by_period, pareto.HEAD_CHURN_BY_PERIOD_SQL),
    ("velocity_class_changes", jobs.velocity_class_changes, pareto.VELOCITY_CLASS_CHANGES_SQL),
    ("velocity_classes", jobs.velocity_classes, pareto.VELOCITY_CLASSES_SQL),
    ("pareto_head_by_period", jobs.pareto_head_by_period, pareto.PARETO_HEAD_BY_PERIOD_SQL),
    ("space_requirement", jobs.space_requirement, features.SPACE_REQUIREMENT_SQL),
    ("feature_stats", jobs.feature_stats, features.FEATURE_STATS_SQL),
    ("scaled_features", jobs.scaled_features, features.SCALED_FEATURES_SQL),
    ("site_assortment_counts", jobs.site_assortment_counts, assortment.SITE_ASSORTMENT_COUNTS_SQL),
    ("top_sites", jobs.top_sites, assortment.TOP_SITES_SQL),
    ("assortment_status_breakdown", jobs.assortment_status_breakdown, assortment.ASSORTMENT_STATUS_BREAKDOWN_SQL),
    ("valid_line_rule_breakdown", jobs.valid_line_rule_breakdown, quality.VALID_LINE_RULE_BREAKDOWN_SQL),
    ("repeated_pick_lines", jobs.repeated_pick_lines, quality.REPEATED_PICK_LINES_SQL),
    ("late_pick_lines", jobs.late_pick_lines, quality.LATE_PICK_LINES_SQL),
    ("forecast_snapshot_changes", jobs.forecast_snapshot_changes, quality.FORECAST_SNAPSHOT_CHANGES_SQL),
    ("carton_control_total", jobs.carton_control_total, reports.CARTON_CONTROL_TOTAL_SQL),
    ("item_master_gap_report", jobs.item_master_gap_report, reports.ITEM_MASTER_GAP_REPORT_SQL),
    ("head_space_by_department", jobs.head_space_by_department, reports.HEAD_SPACE_BY_DEPARTMENT_SQL),
    ("head_vendor_summary", jobs.head_vendor_summary, reports.HEAD_VENDOR_SUMMARY_SQL),
    ("vendor_lead_time_gap", jobs.vendor_lead_time_gap, reports.VENDOR_LEAD_TIME_GAP_SQL),
    ("days_of_cover", jobs.days_of_cover, reports.DAYS_OF_COVER_SQL),
    ("assign_clusters", jobs.assign_clusters, reports.ASSIGN_CLUSTERS_SQL),
    ("squared_silhouette", jobs.squared_silhouette, reports.SQUARED_SILHOUETTE_SQL),
    ("cluster_department_mix", jobs.cluster_department_mix, reports.CLUSTER_DEPARTMENT_MIX_SQL),
    ("label_merge", jobs.label_merge, reports.LABEL_MERGE_SQL),
    ("top_demand_items", jobs.top_demand_items, reports.TOP_DEMAND_ITEMS_SQL),
    ("sku_demand_by_period_upsert", jobs.sku_demand_by_period_upsert, upsert.SKU_DEMAND_BY_PERIOD_SQL),
    ("reorder_plan", planning_jobs.reorder_plan, planning.REORDER_PLAN_SQL),
    ("forecast_accuracy", planning_jobs.forecast_accuracy, planning.FORECAST_ACCURACY_SQL),
    ("item_affinity", planning_jobs.item_affinity, affinity.ITEM_AFFINITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, name, job, sql):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)
