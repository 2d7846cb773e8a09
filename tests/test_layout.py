"""Item masters from tables in buckets by item: same rows, and no shuffle of the stored tables."""

import re

import pytest

from helpers import assert_matches_sql
from slotwise.operators.master import ITEM_MASTER_BY_RUN_SQL, ITEM_MASTER_SQL
from slotwise.plans import layout
from slotwise.sources.tables import Tables


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_same_rows(spark, base, scratch):
    t = Tables(spark, base)
    stored = layout.ItemTables.write(t.item_attributes, t.replenishment_forecasts, scratch)
    assert_matches_sql(stored.item_master(t.carton_picks), base, ITEM_MASTER_SQL)
    assert_matches_sql(stored.item_master_by_run(t.carton_picks), base, ITEM_MASTER_BY_RUN_SQL)


def test_only_demand_is_shuffled(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout.ItemTables.write(t.item_attributes, t.replenishment_forecasts, scratch)
    again = layout.ItemTables(*[layout.open_by_item(spark, f"{scratch}/{name}", buckets) for name in ("details", "forecasts")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that the joins are those of large tables
    try:
        own = exchanges(layout.sku_demand(t.carton_picks, layout.DEFAULT_MASTER.demand))
        assert own == exchanges(again.item_master(t.carton_picks)) == exchanges(again.item_master_by_run(t.carton_picks))
        assert own < exchanges(layout.ItemTables(t.item_attributes, t.replenishment_forecasts).item_master(t.carton_picks))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
