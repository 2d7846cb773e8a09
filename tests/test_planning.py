"""Slot placement, demand prediction and item affinity on small rows and on the tables."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import normalise
from slotwise.operators import planning, slots
from slotwise.plans import planning as jobs
from slotwise.sources.tables import Tables


ITEMS = "site_number string, sku long, velocity_class string, segment int, total_space double, unit_width double, unit_height double"
ROOMS = "slot_id long, site_number string, zone string, slot_type string, usable_cube double, face_width double, face_height double"


def test_items_take_the_smallest_free_slot_largest_first(spark):
    items = [("1", sku, "A", 0, space, 1.0, 1.0) for sku, space in enumerate((5.0, 9.0, 5.0, None, 20.0), 1)]
    rooms = [(10 + k, "1", "A", "SHELF", cube, 2.0, 2.0) for k, cube in enumerate((9.0, 6.0, None))]
    out = slots.slot_assignment(spark.createDataFrame(items, ITEMS), spark.createDataFrame(rooms, ROOMS))
    assert {r.sku: (r.slot_id, r.status) for r in out.collect()} == {
        1: (11, "placed"), 2: (10, "placed"), 3: (None, "taken"), 4: (None, "no_fit"), 5: (None, "no_fit")}


def one_after_another(items, rooms):
    """Each item's slot and status when all items choose in turn."""
    found, used = {}, set()
    for site, sku, zone, segment, *size in sorted(items, key=lambda item: (-(item[4] or 0), item[1])):
        fitting = sorted((room[4], room[0]) for room in rooms
                         if room[1:4] == (site, zone, slots.SLOT_TYPES[segment]) and None not in (*size, *room[4:])
                         and all(own <= least for own, least in zip(size, room[4:])))
        free = [slot for _, slot in fitting if slot not in used]
        used.update(free[:1])
        found[site, sku] = (free[0], "placed") if free else (None, "taken" if fitting else "no_fit")
    return found


@pytest.mark.parametrize("block_rows", [5, 40, 10_000])
def test_blocks_of_any_length_give_the_same_slots(spark, block_rows):
    draw = random.Random(block_rows)
    sizes = lambda: [draw.choice([None, *range(1, 12), *range(1, 12)]), draw.randint(1, 4), draw.randint(1, 4)]
    number = lambda values: [None if v is None else float(v) for v in values]
    items = [(draw.choice("112"), sku, draw.choice("AB"), draw.choice([0, 0, 1]), *number(sizes())) for sku in range(150)]
    rooms = [(slot, draw.choice("112"), draw.choice(["A", "B", None]), draw.choice(["SHELF", "SHELF", "CARTON FLOW", "shelf"]),
              *number(sizes())) for slot in range(130)]
    out = slots.slot_assignment(spark.createDataFrame(items, ITEMS), spark.createDataFrame(rooms, ROOMS), block_rows)
    rows = out.collect()
    assert len(rows) == len(items)
    assert {(r.site_number, r.sku): (r.slot_id, r.status) for r in rows} == one_after_another(items, rooms)


def test_every_head_item_is_placed_once_or_explained(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = f"{data_dir}/{folder}"
        out = jobs.slot_assignment(spark, base).toPandas()
        head = jobs.slots.pareto.pareto_head_by_site(jobs.item_master_by_site_frame(spark, base))
        assert sorted(zip(out.site_number, out.sku)) == sorted(map(tuple, head.select("site_number", "sku").distinct().collect()))
        used = out.slot_id.dropna()
        assert used.is_unique and set(out.status) <= {"placed", "taken", "no_fit"}
        assert ((out.status == "placed") == out.slot_id.notna()).all()


def test_prediction_beats_the_last_period_and_ignores_later_lines(spark, data_dir):
    picks = Tables(spark, f"{data_dir}/sf0.01").carton_picks
    found = planning.demand_forecast(picks).checkpoint()
    off = lambda name: F.sum(F.pow(F.col(name) - F.col("actual_cartons"), 2))
    model, last = found.select(off("predicted_cartons"), off("previous_cartons")).first()
    assert model < last
    known = picks.where((F.col("fiscal_year") == "2022") | F.col("fiscal_period").isin("1_CTS", "2_CTS", "3_CTS")
                        & (F.col("fiscal_year") == "2023"))
    again = planning.demand_forecast(known.unionAll(known))
    columns = ("site_code", "sku", "previous_cartons", "predicted_cartons")
    assert normalise(again.select(*columns).collect()) == normalise(found.select(*columns).collect())


def test_prediction_of_nothing_is_empty(spark, data_dir):
    assert planning.demand_forecast(Tables(spark, f"{data_dir}/sf0.001").carton_picks.limit(0)).count() == 0
