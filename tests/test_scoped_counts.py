"""Stored counts answer for any sites, hubs and periods as the pick lines do."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, normalise
from slotwise.operators import demand, scoped_counts
from slotwise.params import PickScope
from slotwise.plans import network

SCOPES = [scoped_counts.ANYWHERE, PickScope(), PickScope(site="9", periods=None, hub=None),
          PickScope(site=None, years=("2022", "2023"), periods=("1_CTS", "3_CTS"), hub=None),
          PickScope(site=None, years=None, business_unit=None, periods=None, hub="Quinar Hub"), PickScope(site="1")]


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up lines in which cartons spread over sites, hubs, periods and pick types, with some invalid ones."""
    draw = random.Random(4)
    rows = [(draw.randrange(120), draw.choice([7, 8, *range(100_000, 100_040)]), draw.choice(["10", "10", "99", None]), "P",
             draw.choice(["FULL CASE", "CONVEY BREAKPACK", "DNR"]), None, "Y", draw.choice(["2022", "2023"]),
             draw.choice(["1_CTS", "2_CTS", "3_CTS"]), draw.choice(["CONTRACT", "RETAIL"]), draw.choice(["00864", "00009"]),
             draw.choice(["Holtor Hub", "Quinar Hub", None])) for _ in range(3000)]
    return spark.createDataFrame(rows, "carton_id long, sku long, status_code string, control_char string, pick_type string, "
                                       "zero_unit_flag string, valid_period string, fiscal_year string, fiscal_period string, "
                                       "business_unit string, site_code string, hub string")


def test_any_scope(spark, lines, scratch):
    scoped_counts.store_counts(lines, scratch)
    for scope in SCOPES:
        types = scope.with_(pick_type=None)
        assert normalise(scoped_counts.pick_type_summary(spark, scratch, types).collect()) == normalise(
            demand.pick_type_summary(lines, types).collect())
        assert normalise(scoped_counts.sku_demand(spark, scratch, scope).collect()) == normalise(
            demand.sku_demand(lines, scope).collect())
    by_hub = demand.valid_pick_lines(lines, scoped_counts.ANYWHERE).groupBy("hub", "pick_type").agg(
        F.count_distinct("carton_id"), F.count_distinct("sku"))
    assert normalise(scoped_counts.pick_type_summary(spark, scratch, by=["hub"]).collect()) == normalise(by_hub.collect())


def test_cartons_of_one_cell_take_one_row(lines):
    cells = scoped_counts.carton_cells(lines, "sku")
    own = cells.where("carton_id is null")
    assert own.count() == own.select(*scoped_counts.CELL, "sku").distinct().count()
    assert cells.where("carton_id is not null").groupBy("carton_id", "sku").count().where("count < 2").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_jobs_match_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(network.pick_type_mix_by_year(spark, base), base, scoped_counts.PICK_TYPE_MIX_BY_YEAR_SQL)
    assert_matches_sql(network.sku_demand_by_year(spark, base), base, scoped_counts.SKU_DEMAND_BY_YEAR_SQL)
