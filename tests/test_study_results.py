"""Results of the study's longer jobs: against SQL where it can state them, else by laws they must keep."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, normalise
from slotwise.operators import demand, master, quality
from slotwise.plans import jobs, network, study
from slotwise.sources.tables import Tables

CASES = [(study.item_master_upsert, study.ITEM_MASTER_UPSERT_SQL),
         (network.space_by_site, network.SPACE_BY_SITE_SQL),
         (jobs.site_code_alignment, quality.SITE_CODE_ALIGNMENT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)


def test_reapplying_a_snapshot_changes_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    snapshot = master.forecast_snapshot(Tables(spark, base).replenishment_forecasts)
    once = study.merge_snapshot(jobs.build_item_master(spark, base), snapshot).checkpoint()
    assert normalise(study.merge_snapshot(once, snapshot).collect()) == normalise(once.collect())


def test_estimated_summary_stays_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    exact = Tables(spark, base).carton_picks.where(demand.valid_line()).groupBy("site_code", "pick_type").agg(
        F.count_distinct("carton_id").alias("cartons"), F.count_distinct("sku").alias("skus"))
    both = jobs.approx_pick_type_summary(spark, base).join(exact, ["site_code", "pick_type"], "full")
    off = lambda found, true: F.max(F.coalesce(F.abs(F.col(found) / F.col(true) - 1), F.lit(1.0)))
    assert max(both.select(off("carton_count", "cartons"), off("sku_count", "skus")).first()) <= 0.05


def test_study_can_run_again_and_its_parts_agree(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    first = normalise(study.slotting_strategy_run(spark, base, f"{scratch}/study").collect())
    assert normalise(study.slotting_strategy_run(spark, base, f"{scratch}/study").collect()) == first
    assert first == normalise(jobs.cluster_profile(spark, base).collect())
    head = spark.read.parquet(f"{scratch}/study/pareto_head").count()
    assert jobs.cluster_label_crosstab(spark, base).agg(F.sum("items")).first()[0] == head


def test_export_and_profile_hold_every_item(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    exported = study.export_labelled_items(spark, base, f"{scratch}/out").checkpoint()
    assert normalise(exported.collect()) == normalise(study.segment_all(spark, base, f"{scratch}/all").collect())
    assert exported.count() == jobs.build_item_master(spark, base).count()
    profile = {r["cluster"]: r["sku_count"] for r in jobs.cluster_profile_all(spark, base).collect()}
    assert profile == {r["cluster"]: r["count"] for r in exported.groupBy("cluster").count().collect()}
