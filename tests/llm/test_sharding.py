"""Shards are even, hold every row once and barely change when one more is added."""

import zlib

from slotwise.llm import sharding


def test_rows_are_dealt_evenly_and_numbered(spark):
    # Made-up rows: one id on a third of them, missing ids, repeated rows, and columns named like the result's.
    rows = [(7 if k % 3 == 0 else None if k % 50 == 1 else k, f"text {k % 900}", "old", "x") for k in range(5003)]
    given = spark.createDataFrame(rows, "doc_id long, text string, shard string, Position string").repartition(7)
    placed = sharding.sharded(given)
    assert placed.columns == ["doc_id", "text", "Position", "shard", "slot"]
    found = placed.collect()
    assert sorted((str(r[0]), r[1]) for r in found) == sorted((str(r[0]), r[1]) for r in rows)
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {312, 313}


def test_tables_smaller_than_the_ring(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert sharding.sharded(none).collect() == []
    three = sharding.sharded(none.union(spark.range(3))).collect()
    assert len({r["shard"] for r in three}) == 3 and {r["slot"] for r in three} == {0}


def test_few_rows_move_to_other_old_shards(spark):
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    before = {r["doc_id"]: r["shard"] for r in sharding.sharded(ids, shards=16, slack=0.05).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.sharded(ids, shards=17, slack=0.05).collect()}
    grown = sum(s == 16 for s in after.values())
    moved = sum(after[k] != s for k, s in before.items()) - grown
    assert 0.04 < grown / 40_000 < 0.07
    assert moved / 40_000 < 0.03


def test_overflow_goes_clockwise_to_the_next_shard_with_room():
    runs = list(sharding.stretches([5, 1, 0, 4], [0, 1, 2, 0], [4, 3, 3]))
    assert runs == [(0, 4, 0), (5, 1, 1), (4, 1, 1), (6, 1, 1), (7, 3, 2)]


def test_query_describes_whole_texts(spark, data_dir):
    base = f"{data_dir}/odd"
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = sharding.document_shards(spark, base).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
