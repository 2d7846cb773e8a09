"""Demand leaders are exact however demand is spread, and few items are counted when it is skewed."""

import random

import pytest

from helpers import assert_matches_sql
from slotwise.operators import leaders
from slotwise.plans import network


def made_up(spark, weights, lines=4000, cartons=700):
    draw = random.Random(1)
    skus = draw.choices(range(len(weights)), weights, k=lines)
    return spark.createDataFrame([(s, draw.randrange(cartons)) for s in skus], "sku long, carton_id long")


@pytest.mark.parametrize("weights", [[1] * 300, [300 / (k + 1) ** 2 for k in range(300)], [1, 1, 1]])
def test_exact_on_flat_and_skewed_demand(spark, weights):
    lines = made_up(spark, weights).unionAll(made_up(spark, [0] * 9 + [1], 900, 3))  # many lines in three cartons
    counts = {}
    for sku, carton in lines.collect():
        counts.setdefault(sku, set()).add(carton)
    wanted = sorted((-len(c), sku) for sku, c in counts.items())[:10]
    near = leaders.candidates(lines, 10)
    found = leaders.distinct_cartons(lines, near).collect()
    assert sorted((-r["carton_count"], r["sku"]) for r in found)[:10] == wanted


def test_few_candidates_when_few_items_lead(spark):
    assert leaders.candidates(made_up(spark, [300 / (k + 1) ** 2 for k in range(300)]), 3).count() <= 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_network_leaders_match_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_matches_sql(network.network_demand_leaders(spark, base), base, leaders.NETWORK_DEMAND_LEADERS_SQL)
