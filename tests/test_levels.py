"""Heads found from demand levels hold the rows that a full ordering gives."""

import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import levels, pareto


@pytest.mark.parametrize("threshold", [0.0, 0.2, 0.5, 0.85, 1.0])
def test_head_equals_a_full_ordering(spark, threshold):
    draw = random.Random(5)
    rows = [(site, sku, draw.choice([1, 1, 1, 2, 2, 3, 40, 900])) for site in ("a", "b", None) for sku in range(60)]
    rows += [("tail", sku, 1) for sku in range(400)] + [("one", 1, 7), ("none", 1, None)]
    wanted = set()
    for site in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == site and r[2]), key=lambda r: (-r[2], r[1]))
        running, total = 0, sum(r[2] for r in own)
        for position, row in enumerate(own, 1):
            running += row[2]
            if running <= threshold * total:
                wanted.add((*row, total, position, running))
    demand = spark.createDataFrame(rows, "site string, sku long, carton_count long")
    head = levels.head_curve(demand, pareto.demand_order(["sku", "carton_count"]), threshold, ["site"])
    assert {tuple(r) for r in head.collect()} == wanted


def test_ranks_and_sizes_from_levels(spark):
    counts = [9, 4, 4, 4, 1, 1, None]
    rows = spark.createDataFrame(list(enumerate(counts)), "sku long, carton_count long")
    assert {r["sku"]: r["avg_rank"] for r in levels.level_ranks(rows).collect()} == {
        0: 1, 1: 3, 2: 3, 3: 3, 4: 5.5, 5: 5.5, 6: None}
    sizes = levels.demand_levels(rows).agg(*[F.sum(levels.rows_within(t)) for t in (0.3, 0.5, 0.8, 0.95, 1.0)]).first()
    assert tuple(sizes) == (0, 1, 3, 4, 6)


def test_tail_is_not_put_in_order(spark):
    demand = spark.range(5000).select(F.col("id").alias("sku"), F.when(F.col("id") < 3, 5000).otherwise(1).alias("carton_count"))
    seen = []

    def watched(df, *args, **kwargs):
        seen.append(df.count())
        return running_sums(df, *args, **kwargs)

    running_sums = levels.running_sums
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(levels, "running_sums", watched)
        levels.head_curve(demand, pareto.demand_order(["sku", "carton_count"]), 0.6).collect()
    assert seen == [3]
