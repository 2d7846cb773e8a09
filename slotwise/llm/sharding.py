"""Even shards of a table from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring, its virtual nodes, and a row belongs
to the first one at or after the hash of its key.  No shard takes more rows
than its bound; what is left over continues clockwise to the next shard with
room.  Only the overflow and the rows that a new shard takes over move when
the number of shards grows.

The rows lie in ring order in storage, so their places follow from how many
rows each stretch of the ring holds, and no key gathers its rows in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables
from slotwise.session import ensure_checkpoint_dir

SHARDS = 16
#: Virtual nodes of a shard; more of them make its natural share more even, so that fewer rows overflow.
NODES = 1024


def ring(shards: int, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard of each; behind the last one the first follows."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "little", signed=True), shard)
        for shard in range(shards) for node in range(nodes))
    return np.array([p for p, _ in points], np.int64), np.array([s for _, s in [*points, points[0]]])


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: an equal part of them, and ``slack`` times as many on top."""
    return [int((rows // shards + (shard < rows % shards)) * (1 + slack)) for shard in range(shards)]


def stretches(held: list[int], owners: list[int], room: list[int]) -> Iterator[tuple[int, int, int]]:
    """First row, number of rows and shard of consecutive runs of rows in ring order.

    ``held`` counts the rows up to each virtual node, ``owners`` has its
    shard and ``room`` the bound of each shard, which together hold all rows.
    """
    room, overflow, first = list(room), [], 0
    for node, (count, shard) in enumerate(zip(held, owners, strict=True)):
        own = min(count, room[shard])
        room[shard] -= own
        if own:
            yield first, own, shard
        if count > own:
            overflow.append((node, first + own, count - own))
        first += count
    for node, first, count in overflow:
        while count:
            node = (node + 1) % len(owners)
            taken = min(count, room[owners[node]])
            room[owners[node]] -= taken
            if taken:
                yield first, taken, owners[node]
            first, count = first + taken, count - taken


def sharded(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the place of a row in its shard, gapless from 0.

    Without ``slack`` the shards' row counts differ by one at most; with it
    they may be larger by that part, and fewer rows move when ``shards``
    changes.  Rows of one key stand side by side on the ring and overflow like
    others, so a key of any size, NULL included, keeps the bound.  Repeated
    rows each get a slot.  Columns named ``shard`` or ``slot`` are replaced,
    others kept, and an empty table stays empty.  The rows are stored once in
    ring order; write the result with ``partitionBy("shard")`` for one folder a shard.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    positions, owners = ring(shards)

    @F.pandas_udf("int")
    def node(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position)).astype("int32")

    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("position"),
                        F.monotonically_increasing_id().alias("copy"))
    ordered = keyed.orderBy("position", "copy").select("row", "position").checkpoint()
    # A row's id is its partition's number and, in the lower 33 bits, its place there.
    ordered = ordered.withColumn("id", F.monotonically_increasing_id())
    counted = ordered.groupBy(F.shiftright("id", 33).cast("int").alias("part"), node("position").alias("node")).count().toPandas()
    held = np.zeros(len(owners), np.int64)
    np.add.at(held, counted["node"], counted["count"])
    before = np.zeros(counted["part"].max() + 2 if len(counted) else 1, np.int64)
    np.add.at(before, counted["part"] + 1, counted["count"])
    before = before.cumsum()

    runs = sorted(stretches(held.tolist(), owners.tolist(), bounds(int(held.sum()), shards, slack)))
    firsts, counts, shard_of = (np.array(column, np.int64) for column in zip(*runs, strict=True)) if runs else [np.zeros(0)] * 3
    slots = np.zeros(len(runs), np.int64)
    for shard in range(shards):
        own = shard_of == shard
        slots[own] = counts[own].cumsum() - counts[own]

    @F.pandas_udf("shard int, slot long")
    def place(row_id: pd.Series) -> pd.DataFrame:
        part, row = np.divmod(row_id.to_numpy(), 1 << 33)
        number = before[part] + row
        run = np.searchsorted(firsts, number, "right") - 1
        return pd.DataFrame({"shard": shard_of[run].astype("int32"), "slot": slots[run] + number - firsts[run]})

    kept = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() not in ("shard", "slot")]
    return ordered.select("row", place("id").alias("place")).select(*kept, "place.shard", "place.slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, with the size and checksum of its text; the shards' row counts are even."""
    text = F.coalesce("text", F.lit(""))
    documents = tables.read(spark, sf_dir, "documents", "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return sharded(documents).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))
