"""Regular-expression matches with their places, in built-in Spark functions.

A span is ``struct<start, end, kind>`` in code points from 0, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,kind:string>>"
MATCH_TYPE = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
#: Characters of the neighbouring text that a match carries on each side.
CONTEXT_CHARS = 48


def computed(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Whole numbers, each combined with all before it (a running sum, or the largest so far).

    Every turn reaches twice as far back, so long arrays take few turns.
    """
    def reach(held: Column, step: Column) -> Column:
        return F.transform(held, lambda x, at: F.when(at >= step, combine(x, F.get(held, at - step))).otherwise(x))

    steps = lambda held: F.slice(F.lit([1 << k for k in range(31)]), 1, F.ceil(F.log2(F.size(held) + 1)).cast("int"))
    return computed(values.cast("array<int>"), lambda held: F.aggregate(steps(held), held, reach))


def matches(text: Column, pattern: str, guard: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as ``MATCH_TYPE``.

    The text between matches gives their places: splitting by the pattern
    yields one piece more than there are matches.  ``guard`` is a cheap test
    that must hold for any text with a match.  NULL text has no matches.
    """
    def placed(parts: Column) -> Column:
        gap = lambda at: F.get(parts["gaps"], at)
        sizes = F.transform(parts["hits"], lambda hit, at: F.length(gap(at)) + F.length(hit))
        return computed(running(sizes, lambda x, y: x + y), lambda ends: F.transform(parts["hits"], lambda hit, at: F.struct(
            (F.get(ends, at) - F.length(hit)).alias("start"), F.get(ends, at).alias("end"), hit.alias("value"),
            F.right(gap(at), F.lit(CONTEXT_CHARS)).alias("before"), F.left(gap(at + 1), F.lit(CONTEXT_CHARS)).alias("after"))))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    seen = text.rlike(pattern) if guard is None else guard & text.rlike(pattern)
    return F.when(seen, computed(parts, placed).cast(MATCH_TYPE)).otherwise(F.array().cast(MATCH_TYPE))


def cut(text: Column, places: Column) -> Column:
    """The parts of ``text`` at ``places``, an array of structs with ``start`` and ``end``.

    Characters of one width are found at once, wherever they stand; the mark
    in front says how they are written, so that one in the text is kept.
    """
    def part(wide: Column, place: Column) -> Column:
        own = F.substring(wide, place["start"] * 4 + 1, (place["end"] - place["start"]) * 4)
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), own), "UTF-32")

    return computed(F.encode(text, "UTF-32"), lambda wide: F.transform(places, lambda place: part(wide, place)))


def as_spans(found: Column, kind: str) -> Column:
    """The places of ``found`` labelled with ``kind``."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                 F.lit(kind).alias("kind"))).cast(SPAN_TYPE)


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))


def written(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then by the kind's place in ``kinds``."""
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(kinds)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
