"""Landed files, quarantine, streaming restarts and keyed merges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from slotwise.plans import ingest, upsert
from slotwise.sources import files
from slotwise.sources.tables import CARTON_PICKS, read_table
from slotwise.streaming import demand as stream_demand
from slotwise.streaming import ingest as stream_ingest

from helpers import normalise


def test_text_landing_quarantines_bad_lines(spark, scratch):
    # Made-up raw lines for the test: one good, one with a non-numeric sku,
    # one without a pick time, one with a comma and quote inside a text field.
    raw = spark.createDataFrame([
        ("1", "10", "10", "P", "FULL CASE", None, "Y", "2023", "1_CTS", "CONTRACT", "00864", "Holtor Hub", "3",
         "2023-01-02T10:00:00.000000Z", "2023-01-02T12:00:00.000000Z"),
        ("2", "1x", "10", "P", "FULL CASE", None, "Y", "2023", "1_CTS", "CONTRACT", "00864", "Holtor Hub", "3",
         "2023-01-02T10:00:00.000000Z", "2023-01-02T12:00:00.000000Z"),
        ("3", "11", "10", "P", "FULL CASE", None, "Y", "2023", "1_CTS", "CONTRACT", "00864", "Holtor Hub", "3",
         None, "2023-01-02T12:00:00.000000Z"),
        ("4", "12", None, "P", 'BOX, "SMALL" ', None, "Y", "2023", "2_CTS", "CONTRACT", "00864", None, "0",
         "2023-02-02T10:00:00.000000Z", "2023-03-02T12:00:00.000000Z"),
    ], ingest.RAW_SCHEMA)
    landing = f"{scratch}/landing"
    raw.write.options(**files.CSV_OPTIONS).csv(landing)
    written, counts = ingest.ingest_pick_lines(spark, landing, f"{scratch}/t", f"{scratch}/q", fmt="csv")
    assert (counts.read, counts.written, counts.quarantined) == (4, 2, 2)
    assert sorted(r["carton_id"] for r in written.collect()) == [1, 4]
    assert [r["pick_type"] for r in written.where("carton_id = 4").collect()] == ['BOX, "SMALL" ']
    reasons = {r["carton_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect()}
    assert reasons == {"2": "sku is not bigint", "3": "picked_at is missing"}


def test_parquet_ingest_keeps_every_line(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    written, counts = ingest.ingest_pick_lines(spark, f"{base}/carton_picks.parquet", f"{scratch}/t", f"{scratch}/q")
    source = read_table(spark, base, "carton_picks")
    assert counts.read == source.count() == counts.written + counts.quarantined
    assert normalise(written.collect()) == normalise(source.where(
        " AND ".join(f"{c} IS NOT NULL" for c in ingest.REQUIRED)).collect())


def _land(picks, months, landing):
    for m in months:
        picks.where(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_survives_a_restart(spark, data_dir, scratch):
    picks = read_table(spark, f"{data_dir}/sf0.001", "carton_picks")
    months = [r[0] for r in picks.select(F.date_format("loaded_at", "yyyy-MM")).distinct().orderBy(1).collect()]
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(picks, months[:5], landing)
    stream_ingest.ingest_stream(spark, landing, target, ckpt, files_per_batch=2)
    stream_ingest.ingest_stream(spark, landing, target, ckpt, files_per_batch=2)  # nothing new: no doubling
    _land(picks, months[5:], landing)
    stream_ingest.ingest_stream(spark, landing, target, ckpt, files_per_batch=7)
    assert normalise(stream_ingest.read_ingested(spark, target).collect()) == normalise(picks.collect())


def test_stream_demand_counts_late_cartons_once(spark, scratch):
    t = dt.datetime(2023, 4, 10, tzinfo=dt.timezone.utc)

    def line(carton, sku, loaded_days):
        return (carton, sku, "10", "P", "FULL CASE", None, "Y", "2023", "4_CTS", "CONTRACT", "00864", "Holtor Hub",
                1, t, t + dt.timedelta(days=loaded_days))
    first = spark.createDataFrame([line(1, 5, 0), line(2, 5, 0), line(1, 6, 0)], CARTON_PICKS)
    late = spark.createDataFrame([line(1, 5, 40), line(3, 5, 40)], CARTON_PICKS)
    landing, result, ckpt = f"{scratch}/in", f"{scratch}/res", f"{scratch}/ckpt"
    first.write.parquet(landing + "/a")
    stream_demand.run_demand_stream(spark, landing + "/*", result, ckpt)
    late.write.parquet(landing + "/b")
    stream_demand.run_demand_stream(spark, landing + "/*", result, ckpt)
    got = {r["sku"]: r["carton_count"] for r in stream_demand.read_demand(spark, result).collect()}
    assert got == {5: 3, 6: 1}


def test_merge_batches_are_idempotent_and_touch_only_their_keys(spark, scratch):
    def pairs(*rows):
        return spark.createDataFrame([("00864", "2023", p, sku, carton) for p, sku, carton in rows],
                                     "site_code string, fiscal_year string, fiscal_period string, sku long, carton_id long")

    def merge(rows, batch):
        upsert.merge_demand_batch(pairs(*rows), batch, sorted({("2023", r[0]) for r in rows}), f"{scratch}/t", f"{scratch}/p")
        return {(r["fiscal_period"], r["sku"]): r["carton_count"]
                for r in upsert.read_demand_table(spark, f"{scratch}/t").collect()}

    first, late = [("1_CTS", 5, 1), ("1_CTS", 6, 1), ("2_CTS", 5, 2)], [("1_CTS", 5, 1), ("1_CTS", 5, 3), ("3_CTS", 5, 4)]
    merge(first, 1)
    want = {("1_CTS", 5): 2, ("1_CTS", 6): 1, ("2_CTS", 5): 1, ("3_CTS", 5): 1}
    assert merge(late, 2) == want
    touched = spark.read.parquet(f"{scratch}/t/segment=2").select("fiscal_period", "sku").collect()
    assert sorted(map(tuple, touched)) == [("1_CTS", 5), ("3_CTS", 5)]
    assert merge(late, 2) == want and merge(first, 1) == want
    assert merge([("1_CTS", 5, 3)], 3) == want  # nothing new


def test_archive_leaves_the_versions_of_daily_merges(spark, scratch):
    draw = random.Random(3)
    days = [dt.datetime(2023, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=k) for k in range(6)]
    rows = [(draw.randrange(25), draw.choice([5, 6]), "10", "P", "FULL CASE", None, "Y", "2023", draw.choice(["4_CTS", "5_CTS"]),
             "CONTRACT", "00864", None, 1, days[0], draw.choice(days)) for _ in range(150)]
    lines = spark.createDataFrame(rows, CARTON_PICKS)
    wanted = normalise(lines.groupBy(*upsert.KEY).agg(F.count_distinct("carton_id")).collect())
    assert normalise(upsert.merge_archive(lines, f"{scratch}/once").collect()) == wanted
    for day in days:
        own = upsert.first_seen(lines.where(F.col("loaded_at") == day)).checkpoint()
        batch = (day.date() - dt.date(1970, 1, 1)).days
        touched = [tuple(r) for r in own.select(*upsert.PARTITIONS).distinct().collect()]
        upsert.merge_demand_batch(own, batch, touched, f"{scratch}/daily/table", f"{scratch}/daily/pairs")
    versions = [normalise(spark.read.parquet(f"{scratch}/{name}/table").select(*upsert.KEY, "batch", "carton_count").collect())
                for name in ("once", "daily")]
    assert versions[0] == versions[1]
    upsert.compact(spark, f"{scratch}/daily", f"{scratch}/new")
    assert normalise(upsert.read_demand_table(spark, f"{scratch}/new/table").collect()) == wanted
    upsert.merge_demand_batch(own, batch + 1, touched, f"{scratch}/new/table", f"{scratch}/new/pairs")
    assert normalise(upsert.read_demand_table(spark, f"{scratch}/new/table").collect()) == wanted
