"""Personal data in texts: fixed forms, and identifiers found by the words around them.

Mail addresses, network addresses, card and phone numbers have forms of their
own.  They also seed a search for identifiers of unknown form: the words
before a seed are a lexical pattern.  Patterns and the identifier-like
instances they stand before make a graph, on which trust spreads in turns: a
pattern is worth the share of trusted instances it has, and an instance is
trusted as far as its best patterns are worth.  Trusted instances lead to
further patterns, wherever else they stand.  Instances of the patterns that
end up with high worth are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import spans, tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "identifier")
LOCAL = "A-Za-z0-9._%+-"
#: Possessive loops match the same text without deep recursion; a look behind spares starts inside a run.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: At least six characters of which four or more are digits, in one run.
INSTANCE = (r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z_-]*+[0-9]){4})[A-Za-z0-9_-]{6,}+")

PATTERN_WORDS = 2
#: A pattern needs so many different trusted instances, and this worth in the end.
LEAST_SEEDS, LEAST_WORTH = 5, 0.8
TURNS = 3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda c: c.cast("int"))
    doubled = F.transform(figures, lambda d, at: F.when(at % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def base_matches(text: Column) -> dict[str, Column]:
    """Matches of the four fixed forms, as ``spans.MATCH_TYPE``."""
    length = lambda m: F.length(digits(m["value"]))
    return {
        "email": spans.matches(text, EMAIL, text.contains("@")),
        "ip": F.filter(spans.matches(text, IP), lambda m: F.forall(
            F.split(m["value"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
            & (F.right(part, F.lit(9)).cast("int") <= 255))),
        "card": F.filter(spans.matches(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}")),
                         lambda m: length(m).between(14, 19) & passes_luhn(digits(m["value"]))),
        "phone": F.filter(spans.matches(text, PHONE, text.contains("+")), lambda m: length(m).between(10, 15)),
    }


def pattern_before(match: Column) -> Column:
    """The last words before a match, in lower case; NULL if there are fewer."""
    return F.nullif(F.regexp_extract(
        F.lower(match["before"]), rf"((?:[^\s]+\s+){{{PATTERN_WORDS - 1}}}[^\s]+)[\s\"']*$", 1), F.lit(""))


def scored_patterns(sightings: DataFrame, turns: int = TURNS) -> DataFrame:
    """``pattern`` and ``worth`` of patterns worth reporting.

    ``sightings`` has distinct rows of ``pattern``, ``instance`` (a key) and
    ``seed``, whether the instance has a fixed form.  Instances of a pattern
    of high worth are trusted too and can make further patterns candidates;
    the search ends ``turns`` turns after the last new candidate.
    """
    # Patterns with too few instances of any sort can never become candidates.
    common = sightings.groupBy("pattern").agg(F.count("*").alias("n")).filter(
        F.col("n") >= LEAST_SEEDS).select("pattern")
    edges = sightings.join(common, "pattern").withColumns(
        {"trusted": F.col("seed"), "trust": F.col("seed").cast("double")}).checkpoint()

    def candidates() -> DataFrame:
        return edges.groupBy("pattern").agg(F.avg("trust").alias("worth"), F.count_if("trusted").alias("n")).filter(
            F.col("n") >= LEAST_SEEDS).select("pattern", "worth")

    known, left = candidates().count(), turns
    while left:
        judged = edges.select("pattern", "instance", "seed").join(candidates(), "pattern", "left")
        best = judged.groupBy("instance").agg(F.coalesce(F.max("worth"), F.lit(0.0)).alias("best"))
        # An instance that no fixed form vouches for is trusted a little less than its best pattern.
        edges = judged.drop("worth").join(best, "instance").select(
            "pattern", "instance", "seed", (F.col("seed") | (F.col("best") >= LEAST_WORTH)).alias("trusted"),
            F.when(F.col("seed"), 1.0).otherwise(0.9 * F.col("best")).alias("trust")).checkpoint()
        found = candidates().count()
        known, left = found, turns if found > known else left - 1
    return candidates().filter(F.col("worth") >= LEAST_WORTH)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text`` but with ``found``, an array of spans.

    Needs a string column ``text``; NULL, empty and clean texts give an empty
    array.  Kinds are those of ``KINDS``.  An identifier that overlaps a fixed
    form is not reported again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = base_matches(text)
    scanned = documents.withColumns({k: v for k, v in own.items()}).withColumn(
        "instances", spans.matches(text, INSTANCE)).drop("text").withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    fixed = F.concat(*[spans.as_spans(F.col(k), k) for k in BASE_KINDS])
    free = F.filter("instances", lambda m: ~F.exists(
        fixed, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    sighted = lambda found, seed: F.transform(found, lambda m: F.struct(
        pattern_before(m).alias("pattern"), F.xxhash64(m["value"]).alias("instance"), F.lit(seed).alias("seed"),
        m["start"].alias("start"), m["end"].alias("end")))
    seen = scanned.filter(F.size(F.concat("instances", *BASE_KINDS)) > 0).select("row", F.inline(
        F.concat(sighted(F.concat(*BASE_KINDS), True), sighted(free, False)))).filter("pattern is not null")
    patterns = scored_patterns(seen.select("pattern", "instance", "seed").distinct())
    discovered = seen.filter(~F.col("seed")).join(patterns, "pattern").groupBy("row").agg(
        F.collect_set(F.struct("start", "end", F.lit("identifier").alias("kind"))).alias("more"))
    kept = [c for c in documents.columns if c != "text"]
    return scanned.join(discovered, "row", "left").select(
        *kept, F.concat(fixed, F.coalesce("more", F.array().cast(spans.SPAN_TYPE))).alias("found"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all documents: counts and digest of the fixed forms, and all spans."""
    found = find_personal_data(tables.texts(spark, sf_dir))
    base = spans.of_kinds(F.col("found"), BASE_KINDS)
    return found.select(
        "doc_id", *[F.size(spans.of_kinds(F.col("found"), [k])).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans.written(base, BASE_KINDS), 256).alias("base_sha256"),
        spans.written(F.col("found"), KINDS).alias("spans"))
