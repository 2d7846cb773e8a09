"""Small hand-built inputs with answers worked out from the semantics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.functions.formatting import percent_label, si_label, thousands
from slotwise.functions.numeric import percent_half_even
from slotwise.operators import assortment, clustering, demand, features, joins, master, pareto, quality, reports
from slotwise.params import PickScope
from slotwise.sources.tables import CARTON_PICKS, ITEM_ATTRIBUTES, REPLENISHMENT_FORECASTS, SITE_ASSORTMENT

T0 = dt.datetime(2023, 1, 10, 8, 0, tzinfo=dt.timezone.utc)


def pick(carton, sku, pick_type="FULL CASE", status="10", control="P", zero=None, valid="Y", year="2023",
         period="1_CTS", bu="CONTRACT", site="00864", hub="Holtor Hub", units=1, picked=T0, loaded=None):
    return (carton, sku, status, control, pick_type, zero, valid, year, period, bu, site, hub, units, picked,
            loaded or picked + dt.timedelta(hours=2))


def picks_df(spark, rows):
    return spark.createDataFrame(rows, CARTON_PICKS)


def master_rows(spark, cartons):
    """Item master rows for skus 1..n with the given carton counts (other columns NULL)."""
    from slotwise.operators.master import MASTER_COLUMNS
    rows = [(i + 1, c) + (None,) * (len(MASTER_COLUMNS) - 2) for i, c in enumerate(cartons)]
    schema = ("sku bigint, carton_count bigint, dept_id int, class_id int, dept_name string, class_name string, "
              "description string, unit_length double, unit_width double, unit_height double, "
              "unit_weight_lbs double, unit_volume double, forecast_sku bigint, forecast_site string, "
              "forecast_4wk double, vendor_name string, vendor_id bigint, lead_time_quoted double, "
              "lead_time_forecast double, order_cycle_weeks int")
    return spark.createDataFrame(rows, schema)


def test_sentinel_active_count(spark):
    rows = [("X", "x", 1, "A"), ("X", "x", 2, "A"), ("Y", "y", 1, "A"), ("Y", "y", 2, "D"), ("Y", "y", 3, None),
            ("Z", "z", 1, "D"), ("Y", "y", 2, "D")]
    got = {r["site_number"]: (r["sku_count"], r["active_sku_count"], r["active_sku_count_exact"])
           for r in assortment.site_assortment_counts(spark.createDataFrame(rows, SITE_ASSORTMENT)).collect()}
    assert got == {"X": (2, 2, 2), "Y": (3, 2, 1), "Z": (1, 1, 0)}


def test_lowercase_status_is_not_active(spark):
    rows = [("X", "x", 5, "a"), ("X", "x", 6, "A")]
    r = assortment.site_assortment_counts(spark.createDataFrame(rows, SITE_ASSORTMENT)).first()
    assert (r["sku_count"], r["active_sku_count"], r["active_sku_count_exact"]) == (2, 2, 1)


def test_null_fails_negated_filters(spark):
    rows = [pick(1, 1, control="P"), pick(2, 1, control="#"), pick(3, 1, control="T"), pick(4, 1, control=None),
            pick(5, 1, status=None), pick(6, 1, pick_type=None)]
    scope = PickScope(pick_type=None)
    kept = [r["carton_id"] for r in demand.valid_pick_lines(picks_df(spark, rows), scope).collect()]
    assert kept == [1]


def test_carton_shared_by_two_types_counts_in_each(spark):
    rows = [pick(1, 1, "FULL CASE"), pick(1, 1, "FULL CASE"), pick(1, 2, "CONVEY BREAKPACK"),
            pick(2, 3, "FULL CASE ")]
    got = {r["pick_type"]: (r["carton_count"], r["sku_count"])
           for r in demand.pick_type_summary(picks_df(spark, rows), PickScope(pick_type=None)).collect()}
    assert got == {"FULL CASE": (1, 1), "CONVEY BREAKPACK": (1, 1), "FULL CASE ": (1, 1)}


def test_cartons_by_type_zero_not_null(spark):
    rows = [pick(1, 7, "FULL CASE"), pick(2, 7, "full case"), pick(3, 7, "CONVEY BREAKPACK"), pick(4, 8, "RSI")]
    got = {r["sku"]: tuple(r)[1:] for r in demand.cartons_by_type(picks_df(spark, rows), PickScope(pick_type=None)).collect()}
    assert got == {7: (3, 1, 1)}


def test_fan_out_collapses_only_on_units_on_hand(spark):
    d = spark.createDataFrame([(1, 5)], "sku bigint, carton_count bigint")
    details = spark.createDataFrame([], ITEM_ATTRIBUTES).select("sku", *master.ATTRIBUTE_COLUMNS)
    day = dt.date(2023, 5, 2)
    same = [(1, "864", day, 10, 4.0, "V", 1, 1.0, 1.0, 1), (1, "864", day, 99, 4.0, "V", 1, 1.0, 1.0, 1)]
    other = [(1, "864", day, 10, 4.0, "V", 1, 1.0, 1.0, 1), (1, "864", day, 10, 4.0, "W", 2, 1.0, 1.0, 1)]
    for rows, expected in ((same, 1), (other, 2)):
        snap = master.forecast_snapshot(spark.createDataFrame(rows, REPLENISHMENT_FORECASTS), "864", day)
        assert master.item_master_from(d, details, snap).count() == expected


@pytest.mark.parametrize("cartons,head,ranks", [
    ([40, 20, 20, 10, 5, 5], [1, 2, 3], [1.0, 2.5, 2.5]),
    ([70, 15, 15], [1, 2], [1.0, 2.0]),
    ([90, 10], [], []),
])
def test_pareto_cut_and_average_rank(spark, cartons, head, ranks):
    rows = pareto.pareto_head(master_rows(spark, cartons)).orderBy("cum_cartons").collect()
    assert [r["sku"] for r in rows] == head
    assert [r["avg_rank"] for r in rows] == ranks


def test_running_total_advances_inside_ties(spark):
    rows = pareto.cumulative_demand_curve(master_rows(spark, [40, 20, 20, 10, 5, 5])).orderBy("position").collect()
    assert [r["cum_cartons"] for r in rows] == [40, 60, 80, 90, 95, 100]
    assert [r["cum_pct"] for r in rows] == [40.0, 60.0, 80.0, 90.0, 95.0, 100.0]


def test_running_total_is_null_on_a_null_row(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (3, None)], "sku bigint, carton_count bigint")
    from slotwise.operators.ordered import running_sums
    out = running_sums(df, [F.col("carton_count").desc_nulls_last(), F.col("sku")],
                       {"cum": F.col("carton_count")})
    assert {r["sku"]: r["cum"] for r in out.collect()} == {1: 3, 2: 4, 3: None}


def test_running_totals_split_over_many_buckets(spark):
    n = 2000
    df = spark.range(n).select((F.col("id") + 1).alias("sku"), (F.col("id") % 7 + 1).alias("carton_count"))
    from slotwise.operators.ordered import running_sums
    out = running_sums(df.repartition(13), [F.col("carton_count").desc(), F.col("sku")],
                       {"cum": F.col("carton_count"), "pos": F.lit(1)})
    rows = out.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, n + 1))
    running = 0
    for r in rows:
        running += r["carton_count"]
        assert r["cum"] == running


def test_average_ranks_sum(spark):
    cartons = [5, 5, 5, 3, 3, 1, 9, 9, 2, 2, 2, 2]
    rows = pareto.average_rank(master_rows(spark, cartons)).collect()
    n = len(cartons)
    assert sum(r["avg_rank"] for r in rows) == n * (n + 1) / 2


def test_half_even_on_the_decimal_quotient(spark):
    df = spark.createDataFrame([(1, 8), (1, 80000), (3, 80000), (2, 3), (0, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent_half_even(F.col("a"), F.col("b"))).collect()]
    # 12.5 exactly; 0.00125 -> 0.0 (tie to even); 0.00375 -> 0.0; 66.666.. -> 66.67; 0.
    assert got == [12.5, 0.0, 0.0, 66.67, 0.0]


def test_percent_labels_round_the_stored_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (12.5,), (None,)], "x double")
    got = [r[0] for r in df.select(percent_label(F.col("x"))).collect()]
    assert got == ["0.12%", "1.01%", "2.67%", "12.50%", None]


def test_thousands_separators(spark):
    df = spark.createDataFrame([(0,), (950,), (12345,), (1234567,)], "x bigint")
    assert [r[0] for r in df.select(thousands(F.col("x"))).collect()] == ["0", "950", "12,345", "1,234,567"]


def test_si_labels(spark):
    values = [0, 7, 95, 950, 999, 1000, 2345, 14000, 999500, 999600, 1234567]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r[0] for r in df.select(si_label(F.col("x"))).collect()]
    assert got == ["0.00", "7.00", "95.0", "950", "999", "1.00k", "2.35k", "14.0k", "1.00M", "1.00M", "1.23M"]


def test_scale_then_impute(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0), (4, None, 7.0)],
                               "sku bigint, total_space double, forecast_2wk double")
    rows = {r["sku"]: r for r in features.standardize(df).collect()}
    assert [round(rows[i]["total_space_z"], 6) for i in (1, 2, 3, 4)] == [-1.224745, 0.0, 1.224745, 0.0]
    assert [rows[i]["forecast_2wk_z"] for i in (1, 2, 3, 4)] == [0.0, 0.0, 0.0, 0.0]


def test_feature_stats_population_deviation(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "total_space double, forecast_2wk double")
    got = {r["feature"]: (r["non_null"], r["mean"], r["sd"]) for r in features.feature_stats(df).collect()}
    assert got == {"total_space": (2, 2.0, 1.0), "forecast_2wk": (0, None, None)}


def test_cluster_profile_shares(spark):
    df = spark.createDataFrame([(1, 0, 30.0, 1.0), (2, 0, 10.0, 2.0), (3, 1, None, 1.0), (4, None, 5.0, 5.0)],
                               "sku bigint, cluster int, total_space double, forecast_2wk double")
    got = {r["cluster"]: tuple(r)[1:] for r in clustering.cluster_profile(df).collect()}
    assert got == {0: (2, 40.0, 3.0, 75.0, 100.0), 1: (1, 0.0, 1.0, 25.0, 0.0)}


def test_distinct_profile(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None)], "a bigint, b string")
    assert {r[0]: r[1] for r in reports.distinct_profile(df).collect()} == {"a": 1, "b": 0}


def test_label_merge_pairs_every_match_and_nulls(spark):
    left = spark.createDataFrame([(1, 1.0), (1, 2.0), (None, 3.0), (2, 4.0)], "sku bigint, total_space double")
    right = spark.createDataFrame([(1, 9.0, 0), (1, 8.0, 1), (None, 7.0, 2)], "sku bigint, total_space double, cluster int")
    rows = joins.merge_with_indicator(left, right, "sku").collect()
    assert len(rows) == 2 * 2 + 1 + 1
    assert {(r["sku"], r["merge_status"]) for r in rows} == {(1, "both"), (None, "both"), (2, "left_only")}
    assert set(rows[0].asDict()) == {"sku", "total_space_x", "total_space_y", "cluster", "merge_status"}


def test_assign_to_given_centres_lowest_index_on_ties(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0), (3, 0.5, 0.0)], "sku bigint, total_space_z double, forecast_2wk_z double")
    got = {r["sku"]: r["cluster"] for r in clustering.assign_clusters(df, [(0.0, 0.0), (1.0, 0.0), (5.0, 5.0)]).collect()}
    assert got == {1: 0, 2: 2, 3: 0}


def test_rule_breakdown_counts_every_failure(spark):
    rows = [pick(1, 1), pick(2, 1, status="99", control="#"), pick(3, 1, zero="Y", valid="N"), pick(4, 1, pick_type=None)]
    got = {r["rule"]: r["line_count"] for r in quality.valid_line_rule_breakdown(picks_df(spark, rows)).collect()}
    assert got == {"status_99": 1, "control_char": 1, "excluded_pick_type": 1, "zero_units": 1,
                   "invalid_period": 1, "valid": 1}


def test_repeated_lines(spark):
    rows = [pick(1, 1), pick(1, 1), pick(1, 1), pick(1, 1, units=2), pick(2, 2)]
    got = [(r["carton_id"], r["units"], r["copies"]) for r in quality.repeated_pick_lines(picks_df(spark, rows)).collect()]
    assert got == [(1, 1, 3)]


def test_repeated_lines_are_counted_only_after_they_are_dealt_out(spark):
    plan = quality.repeated_pick_lines(picks_df(spark, [pick(1, 1)]))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in above and "HashAggregate" not in below


def test_attribute_fanout_names_differing_columns(spark):
    base = (1, "864", 1, 10, "D", "C", "desc", 1.0, 2.0, 3.0, 4.0, 5.0)
    rows = [base, base, base[:6] + ("desc ",) + base[7:], base[:7] + (None,) + base[8:], (2,) + base[1:]]
    got = {(r["sku"], r["site_number"]): (r["distinct_rows"], r["differing_columns"])
           for r in quality.attribute_fanout_items(spark.createDataFrame(rows, ITEM_ATTRIBUTES)).collect()}
    assert got == {(1, "864"): (3, "description,unit_length")}


def test_late_lines(spark):
    rows = [pick(1, 1), pick(2, 1, loaded=T0 + dt.timedelta(days=3)), pick(2, 2, loaded=T0 + dt.timedelta(days=2))]
    r = quality.late_pick_lines(picks_df(spark, rows)).first()
    assert (r["lines"], r["late_lines"], r["late_cartons"], r["max_delay_hours"]) == (3, 2, 1, 72.0)


def test_column_profile_exact_for_small_columns_and_close_for_large(spark):
    micro = dt.timedelta(microseconds=1)
    rows = [pick(i % 3000, i % 7, pick_type=["FULL CASE", "full case", "FULL CASE ", None][i % 4],
                 zero=None, picked=T0 + micro * (i % 2)) for i in range(6000)]
    rows += rows[:50]  # repeated lines
    df = picks_df(spark, rows).repartition(5)
    got = {r["column_name"]: r["distinct_count"] for r in quality.approx_distinct_profile(df).collect()}
    exact = {c: df.select(c).where(F.col(c).isNotNull()).distinct().count() for c in df.columns}
    assert list(got) == df.columns
    assert got["zero_unit_flag"] == 0
    assert got["pick_type"] == 3 and got["picked_at"] == 2 and got["sku"] == 7
    assert got["carton_id"] == pytest.approx(exact["carton_id"], rel=0.05)
    assert {c: n for c, n in got.items() if c != "carton_id"} == {c: n for c, n in exact.items() if c != "carton_id"}


def test_column_profile_of_no_rows(spark):
    got = quality.approx_distinct_profile(picks_df(spark, [])).collect()
    assert {r["distinct_count"] for r in got} == {0} and len(got) == len(CARTON_PICKS.fields)


def test_velocity_classes_cut_inclusively_per_site(spark):
    one = master_rows(spark, [50, 30, 10, 5, 5]).withColumn("site_number", F.lit("864"))
    two = master_rows(spark, [100]).withColumn("site_number", F.lit("12"))
    got = {(r["site_number"], r["sku"]): (r["cum_cartons"], r["velocity_class"])
           for r in pareto.velocity_classes(one.unionByName(two)).collect()}
    assert got == {("864", 1): (50, "A"), ("864", 2): (80, "A"), ("864", 3): (90, "B"),
                   ("864", 4): (95, "B"), ("864", 5): (100, "C"), ("12", 1): (100, "C")}


def test_pick_type_trend_weeks_start_on_monday(spark):
    sunday = dt.datetime(2023, 1, 15, 23, 59, tzinfo=dt.timezone.utc)
    monday = dt.datetime(2023, 1, 16, 0, 0, tzinfo=dt.timezone.utc)
    rows = [pick(1, 10, picked=sunday), pick(1, 11, picked=sunday), pick(2, 10, picked=monday),
            pick(3, 10, picked=monday, status="99"), pick(4, 10, pick_type="BREAKPACK", picked=monday)]
    got = {(r["pick_type"], r["week_start"]): (r["carton_count"], r["line_count"])
           for r in demand.pick_type_trend(picks_df(spark, rows)).collect()}
    assert got == {("FULL CASE", dt.date(2023, 1, 9)): (1, 2), ("FULL CASE", dt.date(2023, 1, 16)): (1, 1),
                   ("BREAKPACK", dt.date(2023, 1, 16)): (1, 1)}


def test_days_of_cover_edges(spark):
    snap = spark.createDataFrame(
        [(1, 10, 28.0), (1, 10, 28.0), (2, None, 28.0), (3, 5, 0.0), (4, 5, -2.0), (5, 14, 28.0), (6, 100, 28.0),
         (7, 1, 28.0)],
        "sku bigint, units_on_hand bigint, forecast_4wk double")
    demand_skus = spark.createDataFrame([(s,) for s in (1, 2, 3, 4, 5, 6)], "sku bigint")
    got = sorted((r["sku"], r["days_of_cover"], r["cover_flag"])
                 for r in reports.days_of_cover(snap, demand_skus).collect())
    assert got == [(1, 10.0, "under"), (1, 10.0, "under"), (2, None, None), (3, None, None), (4, None, None),
                   (5, 14.0, "even"), (6, 100.0, "over")]


def test_head_churn_between_periods(spark):
    from slotwise.params import DEFAULT_MASTER
    cartons = {"1_CTS": {1: 6, 2: 2, 3: 1, 4: 1}, "2_CTS": {2: 6, 3: 2, 1: 1, 5: 1},
               "4_CTS": {3: 6, 2: 2, 6: 1, 7: 1}}
    rows, carton = [], 0
    for period, per_sku in cartons.items():
        for sku, n in per_sku.items():
            for _ in range(n):
                carton += 1
                rows.append(pick(carton, sku, period=period))
    rows.append(rows[0])  # a repeated line changes nothing
    got = {r["fiscal_period"]: tuple(r)[1:]
           for r in pareto.head_churn_by_period(picks_df(spark, rows), DEFAULT_MASTER.demand).collect()}
    assert got == {"1_CTS": (2, None, None, None), "2_CTS": (2, 1, 1, 1), "4_CTS": (2, 2, 0, 0)}


def test_vendor_lead_time_gap_averages_rows_with_both_times(spark):
    schema = ("sku bigint, vendor_id bigint, vendor_name string, total_space double, "
              "lead_time_quoted double, lead_time_forecast double")
    head = spark.createDataFrame(
        [(1, 7, "Acme", 2.0, 10.0, 14.0), (2, 7, "Acme", None, 20.0, None), (2, 7, "Acme", 1.0, None, 30.0),
         (3, 7, "Acme ", 4.0, 5.0, 5.0)], schema)
    got = {r["vendor_name"]: tuple(r)[2:] for r in reports.vendor_lead_time_gap(head).collect()}
    assert got == {"Acme": (2, 3.0, 15.0, 22.0, 4.0), "Acme ": (1, 4.0, 5.0, 5.0, 0.0)}


def test_velocity_class_changes_between_periods(spark):
    from slotwise.params import DEFAULT_MASTER
    cartons = {"1_CTS": {1: 8, 2: 1, 3: 1}, "2_CTS": {2: 8, 1: 1, 4: 1}}
    rows, carton = [], 0
    for period, per_sku in cartons.items():
        for sku, n in per_sku.items():
            for _ in range(n):
                carton += 1
                rows.append(pick(carton, sku, period=period))
    got = {tuple(r) for r in pareto.velocity_class_changes(picks_df(spark, rows), DEFAULT_MASTER.demand).collect()}
    assert got == {("864", "2_CTS", 1, "A", "B"), ("864", "2_CTS", 2, "B", "A"),
                   ("864", "2_CTS", 3, "C", None), ("864", "2_CTS", 4, None, "C")}
