"""Text exchange, distinct-count estimates, file counts of partitioned tables and k-means validity."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from slotwise.functions.dates import utc_week
from slotwise.operators import clustering, demand
from slotwise.plans import ingest, jobs, study, upsert
from slotwise.sources import files


def test_empty_text_and_null_survive_a_round_trip(spark, scratch):
    rows = [("", 1.5), (None, None), ('""', 2.0), ('a "b", c\nd ', 0.1)]
    df = spark.createDataFrame(rows, "name string, size double")
    assert sorted(map(tuple, files.export_and_read_back(df, f"{scratch}/out").collect()), key=str) == sorted(rows, key=str)


def test_estimates_stay_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    picks = spark.read.parquet(f"{base}/carton_picks.parquet")
    exact = demand.valid_pick_lines(picks, demand.PickScope(
        site=None, years=None, business_unit="CONTRACT", periods=None, hub=None, pick_type=demand.FULL_CASE)).groupBy(
        "sku").agg(F.count_distinct("carton_id").alias("exact"))
    off = jobs.approx_sku_demand(spark, base).join(exact, "sku", "full").select(
        F.max(F.abs(F.col("carton_count") - F.col("exact")) / F.col("exact")), F.count_if(F.col("exact").isNull())).first()
    assert off[0] <= 0.05 and off[1] == 0


def test_many_tasks_write_few_files(spark, data_dir, scratch):
    picks = spark.read.parquet(f"{data_dir}/sf0.001/carton_picks.parquet").repartition(12)
    picks.write.parquet(f"{scratch}/landed")
    ingest.ingest_pick_lines(spark, f"{scratch}/landed", f"{scratch}/table", f"{scratch}/bad")
    folders = glob.glob(f"{scratch}/table/*/*/")
    assert len(glob.glob(f"{scratch}/table/*/*/*.parquet")) <= 2 * len(folders)


def test_merge_leaves_other_overwrites_alone(spark, scratch):
    pairs = spark.createDataFrame([("00864", 1, 5, 1, 1, "2023", "1_CTS")], upsert.PAIR_SCHEMA)
    upsert.merge_demand_batch(pairs, 1, [("2023", "1_CTS")], f"{scratch}/table", f"{scratch}/pairs")
    for rows in (4, 2):
        spark.range(rows).withColumn("part", F.col("id")).write.mode("overwrite").partitionBy("part").parquet(f"{scratch}/other")
    assert spark.read.parquet(f"{scratch}/other").count() == 2


def test_weeks_do_not_follow_the_session_time_zone(spark):
    at = spark.createDataFrame([(1704067200,)], "s long").select(F.timestamp_seconds("s").alias("t"))  # a Monday, 00:00 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert at.select(utc_week("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_unsettled_fit_is_an_error(spark):
    points = spark.createDataFrame([(float(k), float(k % 7)) for k in range(60)], "x double, y double")
    with pytest.raises(RuntimeError):
        clustering.refine(points, ("x", "y"), [[0.0, 0.0], [1.0, 0.0]], 2, max_steps=1)


def test_all_items_segments_are_settled(spark, data_dir):
    labelled = study.segment_all(spark, f"{data_dir}/sf0.01")
    points = clustering.standardize(labelled.drop("total_space_z", "forecast_2wk_z")).select("cluster", *clustering.Z_FEATURES)
    centres = [[r["x"], r["y"]] for r in points.groupBy("cluster").agg(
        *[F.avg(c).alias(n) for c, n in zip(clustering.Z_FEATURES, "xy")]).orderBy("cluster").collect()]
    again = clustering.assign_nearest(points.withColumnRenamed("cluster", "given"), clustering.Z_FEATURES, centres)
    own = F.lit(0.0)
    for k, centre in enumerate(centres):
        own = F.when(F.col("given") == k, F.sqrt(sum((F.col(c) - v) ** 2 for c, v in zip(clustering.Z_FEATURES, centre)))).otherwise(own)
    assert again.filter(own > F.col("distance") + 1e-6).count() == 0
