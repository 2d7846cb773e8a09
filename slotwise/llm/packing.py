"""Token sequences of one length, filled by a grouping genetic algorithm.

Texts become tokens and are cut only where they are longer than a sequence.
The remaining pieces are dealt into blocks.  On each block packings evolve
until they get no better: a child takes over whole full sequences of one
parent, keeps those sequences of the other that share no piece with them, and
places displaced pieces where they fit best.  Where fewer sequences may do,
several islands go on, and between epochs every island sends its best packing
to the next one.  The emptiest sequences of all blocks are packed once more
together.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm import tables, words
from slotwise.session import run_folder

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
END_ID = 0
#: Pieces that one packing deals with on average at most.
BLOCK_PIECES = 4000
ISLANDS = 4
POPULATION = 6
#: So many children in a row that are no better than the best packing end an island's epoch.
PATIENCE = 40
#: Full bins that a child takes over at most, and bins with free room that are emptied for it.
GIVEN, EMPTIED = 4, 50
#: What is kept of a packed piece.
PLACED = ("number", "length", "block", "own", "last")
CACHED_WORDS = 500_000
ROWS_AT_ONCE = 500
WORD_END = "</w>"


class WordTokens:
    """Token ids of texts, with a memory of words seen before.

    Tokens never reach across white space, so the ids of a text are those of
    its words one after another.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.closes = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that end a run of letters
        self.closes[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[int, bytes] = {}

    def encode(self, new: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit numbers."""
        # Letters are one run, letters before a full stop or comma two; such words are encoded all at once.
        runs = [1 if w.isalpha() else 2 if w[-1] in ".," and w[:-1].isalpha() else 0 for w in new]
        plain = " ".join([w for w, n in zip(new, runs, strict=True) if n])
        ids = np.array(self.tokenizer.encode_batch_fast([plain], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        last = np.cumsum([n for n in runs if n], dtype=np.int64)
        together: Iterator[bytes] = iter(())
        if len(last) and len(ends) == last[-1]:
            raw, places = ids.tobytes(), [0, *(4 * ends[last - 1]).tolist()]
            together = (raw[x:y] for x, y in pairwise(places))
        else:
            runs = [0] * len(new)
        codes = self.tokenizer.encode_batch_fast([w for w, n in zip(new, runs, strict=True) if not n],
                                                 add_special_tokens=False)
        alone = (np.array(c.ids, "<u4").tobytes() for c in codes)
        return [next(together) if n else next(alone) for n in runs]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for chunk in words.chunks(map(uncased, texts), lower=False):
            starts, ends, owner = chunk.words()
            keys, first, word = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            keys = keys.tolist()
            own = list(map(self.known.get, keys))
            new = [k for k, ids in enumerate(own) if ids is None]
            data, at = chunk.data.tobytes(), first[new]
            fresh = [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            for k, ids in zip(new, self.encode(fresh), strict=True):
                own[k] = self.known[keys[k]] = ids
            flat = np.frombuffer(b"".join(own), "<u4")
            counts = np.fromiter(map(len, own), np.int64, len(own)) // 4
            offsets = np.cumsum(counts) - counts
            each = counts[word]
            before = np.cumsum(each) - each
            ids = flat[np.repeat(offsets[word] - before, each) + np.arange(each.sum())]
            sizes = np.bincount(owner, weights=each, minlength=chunk.n).astype(np.int64)
            yield from np.split(ids, np.cumsum(sizes)[:-1])


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """One memory of words for all tasks of a Python process."""
    return WordTokens(Tokenizer.from_str(vocabulary))


def uncased(text: str | None) -> bytes:
    """``text`` with ASCII letters in lower case, as the tokenizer has them, unless it may hold control tokens."""
    raw = words.encoded(text)
    return raw if b"<|" in raw else raw.lower()


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of each document, with an end token, in pieces of at most ``capacity``.

    Needs ``doc_id`` and ``text`` (NULL counts as empty).  Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids``, little-endian unsigned 32-bit
    numbers.  ``vocabulary`` is a tokenizer file that executors receive.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(shared.value)
        for batch in batches:
            coded = zip(batch["doc_id"], tokens(batch["text"]), strict=True)
            while some := list(islice(coded, ROWS_AT_ONCE)):
                rows = []
                for doc_id, own in some:
                    ids = np.append(own, np.uint32(END_ID)).astype("<u4")
                    rows += [(doc_id, k, at, min(capacity, len(ids) - at), ids[at : at + capacity].tobytes())
                             for k, at in enumerate(range(0, len(ids), capacity))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(order: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each piece's bin when the pieces go, in this order, to the fullest bin that has room."""
    packing = np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    bins = 0
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k, bins = capacity, bins, bins + 1
        packing[piece] = k
        if left > length:
            insort(room, (left - length, k))
    return packing


def filled(loose: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``loose`` pieces in another order, and a new bin for each.

    Every bin starts with the longest piece left and takes the one or two
    others that fill it best, until none fits.
    """
    loose = loose[np.argsort(lengths[loose], kind="stable")]
    own, left = lengths[loose], np.arange(len(loose))
    bins = np.zeros(len(loose), np.int64)
    k = 0
    while len(own):
        room = capacity - int(own[-1])
        bins[left[-1]] = k
        own, left = own[:-1], left[:-1]
        while len(own) and own[0] <= room:
            few = own[: np.searchsorted(own, room, "right")]
            mate = np.minimum(np.searchsorted(few, room - few, "right"), np.arange(len(few))) - 1  # -1: none
            sums = few + np.where(mate >= 0, few[mate], 0)
            first = int(np.argmax(sums))
            chosen = [first, int(mate[first])] if mate[first] >= 0 else [first]
            room -= int(sums[first])
            bins[left[chosen]] = k
            own, left = np.delete(own, chosen), np.delete(left, chosen)
        k += 1
    return loose, bins


def merit(packing: np.ndarray, lengths: np.ndarray) -> tuple[int, int]:
    """Low for few bins and, among as many, for free room that lies together in few of them."""
    fills = np.bincount(packing, lengths).astype(np.int64)
    return len(fills), -int((fills ** 2).sum())


def crossed(giver: np.ndarray, taker: np.ndarray, lengths: np.ndarray, capacity: int,
            rng: np.random.Generator) -> np.ndarray:
    """``taker`` with some of the fullest bins of ``giver``.

    Bins that share a piece with those are emptied, and so are the emptiest
    one and some others with free room; their pieces are placed anew.
    """
    fills = np.bincount(giver, lengths)
    fullest = np.flatnonzero(fills == fills.max())
    given = np.zeros(len(fills), bool)
    given[rng.choice(fullest, min(len(fullest), int(rng.integers(GIVEN + 1))), replace=False)] = True
    taken = given[giver]
    fills = np.bincount(taker, lengths)
    free = np.flatnonzero(fills < capacity)
    emptied = np.zeros(len(fills), bool)
    emptied[taker[taken]] = True
    emptied[rng.choice(free, min(len(free), EMPTIED), replace=False)] = True
    emptied[np.argmin(fills)] = True
    loose, bins = filled(np.flatnonzero(emptied[taker] & ~taken), lengths, capacity)
    child = taker.copy()
    child[taken] = len(fills) + giver[taken]
    child[loose] = len(fills) + len(given) + bins
    return np.unique(child, return_inverse=True)[1]


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing, as each piece's bin, of a population that starts with ``packings``.

    Ends when all bins but one are full, as no packing is better, or when
    PATIENCE children one after another were no better than the best.
    """
    rng = np.random.default_rng(seed)
    population = list(packings)
    for k in range(max(2, POPULATION - len(packings))):
        # Best fit in falling order, disturbed a little in all but the first.
        noise = lengths * (1 + 0.1 * rng.random(len(lengths)) * bool(k))
        population.append(best_fit(np.argsort(-noise, kind="stable"), lengths, capacity))
    ranked = sorted(((merit(p, lengths), p) for p in population), key=lambda r: r[0])
    full, rest = divmod(int(lengths.sum()), capacity)
    ideal = (full + (rest > 0), -(full * capacity ** 2 + rest ** 2))
    idle = 0
    while idle < PATIENCE and ranked[0][0] > ideal:
        giver, taker = rng.permutation(len(ranked))[:2]
        child = crossed(ranked[giver][1], ranked[taker][1], lengths, capacity, rng)
        worth = merit(child, lengths)
        idle = 0 if worth < ranked[0][0] else idle + 1
        if worth < ranked[-1][0] and all(worth != r[0] for r in ranked):
            ranked = sorted([*ranked[:-1], (worth, child)], key=lambda r: r[0])
    return ranked[0][1]


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


def block_packings(loose: DataFrame, capacity: int) -> DataFrame:
    """The best packing found for each ``block`` of pieces: ``own`` is a piece's bin, ``last`` marks the emptiest bin.

    Needs ``number``, ``length``, ``block`` and ``own``, a packing to start
    from or NULL.  One island works on each block.  Blocks that may do with
    fewer bins go on with several islands, for as long as that saves any.
    """
    schema = ("number long, length long, block long, island int, own long, last boolean, "
              "used long, spread long, least long, before long")

    def epoch(turn: int):
        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            """One island's epoch; rows come with its own packing and, later, a neighbour's."""
            rows = rows.sort_values(["came", "number"], ignore_index=True)
            came = [part for _, part in rows.groupby("came", sort=True)]
            base = came[0].reset_index(drop=True)
            lengths = base["length"].to_numpy()
            start = [np.unique(p["own"], return_inverse=True)[1] for p in came if p["own"].notna().all()]
            seed = [int(base["block"].iloc[0]), int(base["island"].iloc[0]), turn]
            best = evolve(lengths, start, capacity, seed)
            used, spread = merit(best, lengths)
            before = min(int(p.max()) + 1 for p in start) if turn else used + 1
            return base[["number", "length", "block", "island"]].assign(
                own=best, last=best == np.argmin(np.bincount(best, lengths)), used=used, spread=spread,
                least=least_bins(lengths, capacity), before=before)
        return pack

    every = F.explode(F.array(*[F.lit(k) for k in range(ISLANDS)]))
    rows = loose.withColumns({"island": F.lit(0), "came": F.lit(0)})
    done = []
    for turn in count():
        islands = rows.groupBy("block", "island").applyInPandas(epoch(turn), schema).checkpoint()
        best = islands.groupBy("block").agg(
            F.min(F.struct("used", "spread", "island")).alias("best"), F.min("before").alias("before"))
        islands = islands.drop("before").join(best, "block")
        better = (F.col("best.used") > F.col("least")) & (F.col("best.used") < F.col("before"))
        going = islands.filter(better).select("number", "length", "block", "island", "own")
        chosen = islands.filter(F.col("island") == F.col("best.island"))
        if going.isEmpty():
            return reduce(DataFrame.unionByName, [*done, chosen.select(*PLACED)])
        done.append(chosen.filter(~better).select(*PLACED))
        rows = going.withColumn("came", F.lit(0))
        if turn:
            rows = rows.unionByName(going.withColumns({"came": F.lit(1), "island": (F.col("island") + 1) % ISLANDS}))
        else:
            rows = rows.withColumn("island", every)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and keeps
    the others; (``doc_id``, ``piece``, ``start``) should be unique, and rows
    that repeat it are told apart by a number.  Full pieces get a sequence of
    their own.  An empty table gives none.
    """
    folder = run_folder(pieces.sparkSession, "pieces")  # stored once, as numbers may change when computed again
    pieces.select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("number")).write.option(
        "compression", "zstd").parquet(folder)
    numbered = pieces.sparkSession.read.parquet(folder).select("piece.*", "number")
    loose = numbered.filter(F.col("length") < capacity).select(
        "number", F.col("length").cast("long"), F.lit(None).cast("long").alias("own"))
    blocks = max(1, -(-loose.count() // BLOCK_PIECES))
    dealt = F.xxhash64("number")
    placed = []
    for level in count():
        packing = block_packings(loose.withColumn("block", F.pmod(dealt, F.lit(blocks))), capacity).withColumn(
            "own", (F.lit(level << 24) + F.col("block")) * (1 << 32) + F.col("own"))
        if blocks == 1:
            placed.append(packing)
            break
        # The emptiest sequences of all blocks are packed once more together, each whole to start with.
        placed.append(packing.filter(~F.col("last")))
        loose = packing.filter("last").select("number", "length", "own")
        blocks = max(1, min(-(-loose.count() // BLOCK_PIECES), blocks // 2))
        dealt = F.xxhash64("own")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "number")
    places = reduce(DataFrame.unionByName, placed).withColumnRenamed("own", "sequence_id").select(
        "number", "sequence_id", (F.sum("length").over(order) - F.col("length")).alias("offset"))
    full = (F.lit(-1) - F.col("number")).alias("sequence_id")
    columns = pieces.columns
    return numbered.join(places, "number").select(*columns, "sequence_id", "offset").unionByName(
        numbered.filter(F.col("length") >= capacity).select(*columns, full, F.lit(0).cast("long").alias("offset")))


def document_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``token_pieces`` by a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return token_pieces(documents, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), capacity)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of ``documents`` in packed sequences: one row a piece, with its ``ids`` and its place."""
    return packed(document_pieces(documents, vocabulary, capacity), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in packed sequences, with the checksum of each piece's ids."""
    pieces = document_pieces(tables.texts(spark, sf_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
