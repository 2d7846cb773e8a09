"""Benchmark passages inside documents, by q-gram filtering and banded alignment.

Benchmark items are cut into short segments that begin every few characters,
so that any passage a little longer than a segment holds a whole one.  A copy
of a segment with few edits keeps many of its character q-grams, all near one
diagonal (place in the document minus place in the segment).  Counting shared
q-grams in overlapping bands of diagonals leaves few regions, and an alignment
within the band decides on each.  Items too short to tell edits from other
texts are looked for as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables, words

#: A segment of n bytes with e edits keeps at least n - Q + 1 - Q * e of its q-grams: 11 of 51 for a full one.
Q = 10
SEGMENT_CHARS, STRIDE = 60, 12  # length of a segment and its distance to the next
LEAST_CHARS = 32  # items shorter than this match only as a whole and without edits
EDIT_PERCENT = 8
#: Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000
FILTER_BITS = 22
SLOT_BITS = 27  # for the number of a band of diagonals
ALIGNED_AT_ONCE = 1000


def normal(text: str | None) -> bytes:
    """``text`` with ASCII letters in lower case and single spaces, as UTF-8."""
    return b" ".join(words.encoded(text).lower().split())


def is_passage(item: bytes) -> bool:
    """Whether an item says more than a short word, which any text may hold."""
    return len(item) >= Q or b" " in item


@dataclass
class Segments:
    """Segments of benchmark items with an index of the items' q-grams; short items are segments outside it."""

    items: np.ndarray  # the item of each segment
    texts: list[bytes]
    begins: np.ndarray  # place of each segment in the indexed items
    grams: np.ndarray  # sorted q-gram hashes, with the place of each, its first segment and their number
    places: np.ndarray
    firsts: np.ndarray
    many: np.ndarray
    known: np.ndarray  # flags by the top bits of a hash
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes of short items, and their segments

    @classmethod
    def of(cls, items: Sequence[tuple[int, str | None]]) -> Segments:
        normed = [(item, normal(text)) for item, text in items]
        long = [(item, whole) for item, whole in normed if len(whole) >= LEAST_CHARS]
        chunk = words.Chunk(0, [whole for _, whole in long])
        owners, texts, begins, own = [], [], [], [0]
        for (item, whole), begin in zip(long, chunk.begins.tolist()[:-1], strict=True):
            last = max(len(whole) - SEGMENT_CHARS, 0)
            for start in [*range(0, last, STRIDE), last]:
                owners.append(item)
                texts.append(whole[start : start + SEGMENT_CHARS])
                begins.append(begin + start)
            own.append(len(texts))
        at, hashes = grams(chunk)
        order = np.argsort(hashes)
        at, hashes = at[order], hashes[order]
        begins = np.array(begins, np.int64)
        firsts = np.maximum(np.searchsorted(begins, at + Q - SEGMENT_CHARS), np.array(own)[chunk.text_of(at)])
        known = np.zeros(1 << FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        lengths = defaultdict(list)
        for item, whole in normed:
            if len(whole) < LEAST_CHARS and is_passage(whole):
                lengths[len(whole)].append(len(texts))
                owners.append(item)
                texts.append(whole)
        short = {}
        for length, found in lengths.items():
            row = words.Chunk(0, [texts[k] for k in found])
            own_hashes = row.hashes(row.begins[:-1], row.begins[:-1] + length)
            order = np.argsort(own_hashes)
            short[length] = own_hashes[order], np.array(found)[order]
        return cls(np.array(owners), texts, begins, hashes, at, firsts,
                   np.searchsorted(begins, at, "right") - firsts, known, short)


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``counts`` whole numbers from ``firsts`` on, one after another."""
    return np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def grams(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``Q`` bytes within one text."""
    at = np.arange(len(chunk.data) - Q)
    hashes = chunk.hashes(at, at + Q)
    inside = np.ones(len(at), bool)
    for k in range(Q):  # no run holds the break before a text
        breaks = chunk.begins - 1 - k
        inside[breaks[(breaks >= 0) & (breaks < len(at))]] = False
    return at[inside], hashes[inside]


def budget(length: int) -> int:
    return length * EDIT_PERCENT // 100


def regions(chunk: words.Chunk, segments: Segments) -> Iterator[tuple[int, int, int]]:
    """(text, segment, diagonal) of each band with enough shared q-grams for the edit budget."""
    at, hashes = grams(chunk)
    maybe = segments.known[hashes >> np.uint64(64 - FILTER_BITS)]
    at, hashes = at[maybe], hashes[maybe]
    low, high = (np.searchsorted(segments.grams, hashes, side) for side in ("left", "right"))
    hit, at = spread(low, high - low), np.repeat(at, high - low)
    many = segments.many[hit]
    segment, hit, at = spread(segments.firsts[hit], many), np.repeat(hit, many), np.repeat(at, many)
    text = chunk.text_of(at)
    diagonal = at - chunk.begins[text] - segments.places[hit] + segments.begins[segment] + SEGMENT_CHARS
    lengths = np.array([len(t) for t in segments.texts], np.int64)
    width = 2 * budget(SEGMENT_CHARS) + 1
    needed = np.maximum(lengths - Q + 1 - Q * (lengths * EDIT_PERCENT // 100), 1)
    key = (text * len(lengths) + segment) * (1 << SLOT_BITS)
    # Every run of diagonals as wide as the edits allow lies whole in one of two overlapping bands.
    for shift in (0, width):
        band, count = np.unique(key + (diagonal + shift) // (2 * width), return_counts=True)
        owner = band >> SLOT_BITS
        enough = count >= needed[owner % len(lengths)]
        for own, slot in zip(owner[enough].tolist(), (band[enough] & ((1 << SLOT_BITS) - 1)).tolist(), strict=True):
            yield own // len(lengths), own % len(lengths), slot * 2 * width - shift - SEGMENT_CHARS


def apart(left: bytes, right: bytes) -> bool:
    """Whether no word goes on from ``left`` to ``right``; scripts from Thai on write words without spaces."""
    a, b = left.decode("utf-8", "ignore")[-1:], right.decode("utf-8", "ignore")[:1]
    return not (a.isalnum() and b.isalnum() and max(a, b) < "\u0e00")


def short_items(chunk: words.Chunk, segments: Segments) -> Iterator[tuple[int, int]]:
    """(text, segment) of each short item that stands in a text as whole words."""
    found = set()
    for length, (known, owners) in segments.short.items():
        at = np.arange(max(len(chunk.data) - length, 0))
        hashes = chunk.hashes(at, at + length)
        low = np.searchsorted(known, hashes)
        same = known[np.minimum(low, len(known) - 1)] == hashes
        for start, first in zip(at[same].tolist(), low[same].tolist(), strict=True):
            text, end = int(chunk.text_of(start)), start + length
            own = segments.texts[owners[first]]
            if (text, owners[first]) in found or not (
                    apart(chunk.data[max(start - 4, 0) : start].tobytes(), own)
                    and apart(own, chunk.data[end : end + 4].tobytes())):
                continue
            for k in range(first, int(np.searchsorted(known, known[first], "right"))):
                found.add((text, owners[k]))
    yield from found


def aligned(segments: Sequence[bytes], texts: Sequence[bytes]) -> np.ndarray:
    """Fewest edits that turn each segment into a part of its text; segments are of one length."""
    width = max(map(len, texts))
    symbols = np.frombuffer(b"".join(t.ljust(width, b"\n") for t in texts), np.uint8).reshape(len(texts), width)
    own = np.frombuffer(b"".join(segments), np.uint8).reshape(len(texts), -1)
    steps = np.arange(width + 1, dtype=np.int16)
    row = np.zeros((len(texts), width + 1), np.int16)
    for k in range(own.shape[1]):
        below = row + np.int16(1)
        below[:, 1:] = np.minimum(below[:, 1:], row[:, :-1] + (symbols != own[:, k, None]))
        row = np.minimum.accumulate(below - steps, axis=1) + steps
    return row.min(axis=1)


def leaks(texts: Sequence[str | None], segments: Segments) -> Iterator[tuple[int, int, int]]:
    """(text, segment, edits) of each segment found, with the fewest edits."""
    width = 2 * budget(SEGMENT_CHARS) + 1
    for chunk in words.chunks(map(normal, texts), lower=False):
        best: dict[tuple[int, int], int] = dict.fromkeys(short_items(chunk, segments), 0)
        close = defaultdict(list)
        for text, segment, diagonal in regions(chunk, segments):
            own, begin, end = segments.texts[segment], chunk.begins[text], chunk.begins[text + 1] - 1
            first = begin + max(diagonal - width, 0)
            part = chunk.data[first : min(begin + diagonal + 3 * width + len(own), end)].tobytes()
            if own in part:
                best[text, segment] = 0
            else:
                close[len(own)].append((text, segment, own, part))
        for length, found in close.items():
            for at in range(0, len(found), ALIGNED_AT_ONCE):
                some = found[at : at + ALIGNED_AT_ONCE]
                for (text, segment, _, _), edits in zip(some, aligned([x[2] for x in some], [x[3] for x in some]),
                                                        strict=True):
                    if edits <= budget(length):
                        best[text, segment] = min(best.get((text, segment), length), int(edits))
        for (text, segment), edits in best.items():
            yield chunk.first + text, segment, edits


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``item_id``, ``n_segments`` (overlapping segments found) and ``edits``
    (the fewest in one of them).  NULL, empty texts and items of one short
    word match nothing.  A benchmark larger than ``BLOCK_CHARS`` is looked for in several passes.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, edits int"

    def searched(block: list[tuple[int, str | None]]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(Segments.of(block))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                found = [(ids[text], shared.value.items[segment], edits)
                         for text, segment, edits in leaks(batch["text"], shared.value)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits"])

        return documents.select("doc_id", "text").mapInPandas(search, schema)

    found, block, held = None, [], 0
    usable = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    for item, text in usable.toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= BLOCK_CHARS:
            more = searched(block)
            found, block, held = more if found is None else found.unionByName(more), [], 0
    if block:
        more = searched(block)
        found = more if found is None else found.unionByName(more)
    if found is None:
        found = documents.sparkSession.createDataFrame([], schema)
    return found.groupBy("doc_id", "item_id").agg(F.count("*").alias("n_segments"), F.min("edits").alias("edits"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(tables.texts(spark, sf_dir), tables.read(spark, sf_dir, "benchmark", "item_id", "text"))
