"""Work on long texts grows with their length, and places in them stay exact."""

import os
import random
import re
import time

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from slotwise.llm import packing, personal_data, secrets, spans


def test_matches_and_parts_of_texts(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab1 é\U0001f600", k=n)) for n in (0, 1, 5, 300, 4096, 20_000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", spans.matches(F.col("text"), "[0-9]+b?").alias("found")).withColumn(
        "parts", spans.cut(F.col("text"), F.col("found")))
    for row in rows.collect():
        wanted = [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+b?", row["text"])]
        assert [(m["start"], m["end"], m["value"]) for m in row["found"]] == wanted
        assert row["parts"] == [w[2] for w in wanted]
        assert all(m["before"] == row["text"][max(0, m["start"] - 48) : m["start"]][-len(m["before"]) or 99999 :]
                   for m in row["found"])


def test_parts_at_any_places(spark):
    text = "\ufeff\ufeffab\U0001f600" + "".join(random.Random(2).choices("xyzé", k=9000))
    places = [(0, 0), (0, 2), (1, 4), (3, 6), (4, 9000), (9005, 9005)]
    row = spark.createDataFrame([(text, places)], "text string, places array<struct<start:int,end:int>>").select(
        spans.cut(F.col("text"), F.col("places"))).first()
    assert row[0] == [text[a:b] for a, b in places]


def test_many_secrets_in_one_text(spark, scratch):
    # Made-up keys, some overlapping others.
    keys = [f"{k:016x}" for k in range(200_000)]
    documents = spark.createDataFrame([(1, " ".join(keys), "own", 2, "kept"), (2, f"token={keys[5]} é", None, None, None)],
                                      "doc_id long, text string, findings string, blob int, places string")
    began = time.time()
    ledger = secrets.update_ledger(documents, f"{scratch}/ledger")
    found = {r["doc_id"]: r for r in secrets.masked(documents, ledger, "#").collect()}
    assert found[1]["text"] == " ".join("#" * len(keys)) and found[2]["text"] == "# é"
    assert tuple(found[1])[2:] == ("own", 2, "kept") and found[1].asDict().keys() == set(documents.columns)
    assert time.time() - began < 60


def test_long_runs_of_digits(spark):
    began = time.time()
    text = "7" * 1_000_000 + " 1.2.3.4.5.6.7.8"
    found = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["found"]
    assert [(s["start"] - 1_000_001, s["kind"]) for s in found if s["kind"] == "ip"] == [(0, "ip"), (8, "ip")]
    assert time.time() - began < 60


def test_corpus_stages_keep_rows_apart_and_end_in_tokens(spark, scratch):
    # Made-up documents: repeated and missing ids, and columns named like those that the stages use.
    leaked = " ".join(f"question{k}" for k in range(40))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "clean words", 5, "a", "b", "c"), (1, leaked, 5, "a", "b", "c"), (None, leaked, 5, "a", "b", "c"),
            (None, "password=abcdefghijkl", 5, "a", "b", "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, blob string, findings string, places string")
    kept = corpus_pipeline.unleaked_documents(spark, documents, scratch)
    assert sorted(tuple(r) for r in kept.fillna(-1, ["doc_id"]).collect()) == [(-1, *rows[3][1:]), rows[0]]
    masked = corpus_pipeline.masked_documents(spark, kept, scratch)
    assert masked.columns == documents.columns
    pieces = corpus_pipeline.packed_sequences(spark, masked, scratch).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    read = {plain.decode([int.from_bytes(p["ids"][k : k + 4], "little") for k in range(0, len(p["ids"]) - 4, 4)])
            for p in pieces}
    assert read == {plain.decode(plain.encode(t, add_special_tokens=False).ids) for t in ("clean words", "[secret]")}
