"""Near-duplicate documents by min-max hashing of their word shingles.

Each random permutation of a document's shingles gives two signature values,
its smallest and its largest, so half as many permutations make a signature.
Bands of signature values bring similar documents into one bucket.  Buckets
are chained into candidate clusters, and links are confirmed on full shingle
sets inside each cluster, in blocks of bounded size.

A pair at the similarity threshold shares no band with a chance below 1e-9.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables, words
from slotwise.llm.graph import components

SIMILAR_PERCENT = 85
BANDS, ROWS = 36, 5
PERMUTATIONS = BANDS * ROWS // 2
#: Documents, and shingles in all, that one block of a cluster holds on average at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 500, 1_000_000
SLICE = 4096  # shingles compared at a time

_draw = np.random.default_rng(6)
FACTORS = _draw.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)


def band_keys(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Bucket keys, set by band, of sets lying one after another from ``firsts`` on."""
    values = np.empty((2, PERMUTATIONS, len(firsts)), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = (shingles ^ SHIFTS[k]) * FACTORS[k]
        values[0, k] = np.minimum.reduceat(permuted, firsts)
        values[1, k] = np.maximum.reduceat(permuted, firsts)
    values = values.reshape(BANDS, ROWS, len(firsts))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] * np.ones(len(firsts), np.uint64)
    for row in range(ROWS):
        keys = words.mixed(keys * words.STEP + values[:, row])
    return keys.T.astype(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the shingle set) and ``bands`` of each document.

    Texts without words have no shingles, and NULL in the last two.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in words.chunks(batch["text"], lower=True):
                owner, shingles = words.shingle_sets(chunk)
                sizes = np.bincount(owner, minlength=chunk.n)
                filled = np.flatnonzero(sizes)
                firsts = np.searchsorted(owner, filled)
                content, bands = np.full(chunk.n, None, object), np.full(chunk.n, None, object)
                if len(filled):
                    for at, own, keys in zip(filled, np.split(shingles, firsts[1:]), band_keys(shingles, firsts),
                                             strict=True):
                        content[at], bands[at] = hashlib.blake2b(own.tobytes(), digest_size=16).digest(), keys
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[chunk.first : chunk.first + chunk.n].to_numpy(),
                                    "n_shingles": sizes, "content": content, "bands": bands})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        sign, f"doc_id {kind}, n_shingles long, content binary, bands array<long>")


def shingle_arrays(documents: DataFrame) -> DataFrame:
    """``documents`` with their distinct ``shingles`` instead of ``text``."""
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in words.chunks(batch["text"], lower=True):
                owner, shingles = words.shingle_sets(chunk)
                rows = batch.drop(columns="text").iloc[chunk.first : chunk.first + chunk.n]
                yield rows.assign(shingles=np.fromiter(
                    np.split(shingles.view(np.int64), np.searchsorted(owner, np.arange(1, chunk.n))), object, chunk.n))

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    return documents.mapInPandas(shingle, ", ".join([*kinds, "shingles array<long>"]))


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set on the left and each on the right are similar enough, left by right."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    places = []
    for side, lengths in zip((left, right), sizes, strict=True):
        held = np.concatenate(side)
        at = np.minimum(np.searchsorted(common, held), max(len(common) - 1, 0))
        known = common[at] == held if len(common) else np.zeros(len(held), bool)
        at, owner = at[known], np.repeat(np.arange(len(side)), lengths)[known]
        order = np.argsort(at, kind="stable")
        places.append((at[order], owner[order]))
    shared = np.zeros((len(left), len(right)))
    for first in range(0, len(common), SLICE):
        parts = []
        for (at, owner), side in zip(places, (left, right), strict=True):
            low, high = np.searchsorted(at, [first, first + SLICE])
            part = np.zeros((len(side), min(SLICE, len(common) - first)), np.float32)
            part[owner[low:high], at[low:high] - first] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    return (100 * shared >= percent * union) & (shared > 0)


def joined(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """``id`` and ``root`` of documents that links between ``rows`` connect.

    Rows flagged ``asks`` are compared with all the others.  The root is the
    smallest id of a connected part, in a cluster of several blocks the hub if
    the part holds it.  Roots have no row.
    """
    leads = (rows["blocks"] > 1) & (rows["doc_id"] == rows["hub"])
    rows = rows.assign(follows=~leads).sort_values(["follows", "doc_id"], ignore_index=True)
    sets, asks = list(rows["shingles"]), np.flatnonzero(rows["asks"])
    links = similar([sets[i] for i in asks], sets, percent) if len(asks) and len(sets) > 1 else np.zeros((0, len(sets)))
    part, before = np.arange(len(rows)), None
    while before is None or (part != before).any():
        before = part.copy()
        for i, linked in zip(asks, links, strict=False):
            own = np.append(np.flatnonzero(linked), i)
            part[own] = part[own].min()
    roots = rows[["doc_id", "blocks"]].assign(root=rows["doc_id"].to_numpy()[part])
    return roots[roots["doc_id"] != roots["root"]].drop_duplicates("doc_id").rename(columns={"doc_id": "id"})


def candidates(signed: DataFrame) -> DataFrame:
    """``doc_id``, ``cluster`` and ``weight`` of documents that share a bucket, one for each distinct shingle set.

    ``weight`` adds up the documents in all the buckets a document is in: the
    original of many edited copies has the largest of them.
    """
    buckets = signed.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    buckets = buckets.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("held")).filter("held > 1")
    placed = buckets.join(shared, "bucket").groupBy("doc_id", "n_shingles", "first").agg(
        F.sum("held").alias("weight")).checkpoint()
    roots = components(placed.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    return placed.groupBy("doc_id", "n_shingles").agg(F.sum("weight").alias("weight")).join(
        roots, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", "weight", F.coalesce("root", "doc_id").alias("cluster"))


def confirmed(documents: DataFrame, clustered: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``root`` of all documents that links within their cluster connect, except roots.

    Every block of a cluster is first compared with itself and with the
    cluster's hub, the document of largest weight.  In a cluster of several
    blocks, documents that this leaves apart from the hub then meet all
    others; so the work stays near the cluster's size where it has a centre,
    and no link is lost where it has none.
    """
    hubs = clustered.groupBy("cluster").agg(
        F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"),
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = clustered.join(hubs, "cluster").select("doc_id", "cluster", "hub", "blocks")
    sets = shingle_arrays(documents.select("doc_id", "text").join(members, "doc_id")).checkpoint()

    def compared(rows: DataFrame) -> DataFrame:
        kind = documents.schema["doc_id"].dataType.simpleString()
        return rows.groupBy("cluster", "part", "block").applyInPandas(
            lambda own: joined(own, percent), f"id {kind}, blocks long, root {kind}")

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    all_blocks = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1))
    is_hub = F.col("doc_id") == F.col("hub")
    # The hub goes to every block of its cluster, the others to one.
    own = sets.filter(~is_hub).withColumn("block", block).unionByName(
        sets.filter(is_hub).withColumn("block", all_blocks("blocks")))
    first = compared(own.withColumns({"part": F.lit(0), "asks": F.lit(True)})).checkpoint()

    large = sets.filter("blocks > 1")
    done = first.filter("blocks = 1").select("id", "root")
    if large.isEmpty():
        return done
    tied = first.filter("blocks > 1")
    placed = large.join(tied.select(F.col("id").alias("doc_id"), "root"), "doc_id", "left").withColumn(
        "apart", ~is_hub & ~F.col("root").eqNullSafe(F.col("hub"))).drop("root")
    parts = placed.filter("apart").groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts"))
    flagged = placed.join(parts, "cluster").withColumn(
        "own", F.when(F.col("apart"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))))
    asking = flagged.filter("apart").withColumns({"part": F.col("own"), "asks": F.lit(True)}).withColumn(
        "block", all_blocks("blocks"))
    asked = flagged.withColumns({"block": block, "asks": F.lit(False)}).withColumn("part", all_blocks("parts")).filter(
        ~F.col("own").eqNullSafe(F.col("part")))
    edges = tied.unionByName(compared(asking.unionByName(asked)))
    return done.unionByName(components(edges.select(F.col("id").alias("a"), F.col("root").alias("b"))))


def find_near_duplicates(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose five-word shingle sets are similar, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``kept``, true for one document per group.  Texts without words, NULL
    included, stand alone.  Rows that repeat an id should repeat its text;
    each gives a row.  ``percent`` should not be below 80, as the bands are
    made for such similarities.
    """
    signed = signatures(documents).checkpoint()
    filled = signed.filter("n_shingles > 0")
    roots = confirmed(documents, candidates(filled), percent).withColumnRenamed("id", "first")
    groups = filled.groupBy("content").agg(F.min("doc_id").alias("first")).join(roots, "first", "left").select(
        "content", F.coalesce("root", "first").alias("component_id"))
    return signed.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return find_near_duplicates(tables.texts(spark, sf_dir))
