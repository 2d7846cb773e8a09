"""Credentials in versioned text, scanned once per content and rule version.

Every version of a file is addressed by the SHA-256 of its content.  A
ledger keeps, per content, the rule versions already run on it and what they
found.  A scan reads only contents with rule versions that the ledger lacks,
and findings go back to every path that ever held the content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import spans, tables
from slotwise.session import run_folder

ASSIGNMENT = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")

BREAK = r"(?:\s|\\[rn])"  # white space, or a line break written as an escape
#: A key from its first line to its last.  Without a last line it ends with its lines of base64.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{BREAK}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    r"(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]{1,15}+={0,2}+(?![^\s\\\"']))?+)?+")


def _long_value(found: Column) -> Column:
    """Assignments whose value has 12 characters or more."""
    return F.filter(found, lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 1)) >= 12)


@dataclass(frozen=True)
class Rule:
    """One detector: raising ``version`` makes the next scan run it again on every content."""

    kind: str
    pattern: str
    version: int = 1
    keep: Callable[[Column], Column] = lambda found: found
    needs: str = ""  # text that every match contains; spares the regular expression elsewhere

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", ASSIGNMENT, keep=_long_value),
    Rule("access", r"AKIA[A-Z0-9]{14,}", needs="AKIA"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+"),
    Rule("private_key", PRIVATE_KEY, version=2, needs="PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", needs="eyJ"),
    Rule("url_password", r"://[^\s/:@]{1,256}:[^\s/:@]{1,256}@", needs="://"),
)


def addressed(versions: DataFrame) -> DataFrame:
    """``versions`` with ``blob``, the SHA-256 of ``text`` (NULL counts as empty text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return versions.withColumn("text", text).withColumn("blob", F.unhex(F.sha2(text, 256)))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: ``blob``, ``rules`` run on it now, ``findings`` they gave.

    ``versions`` needs a string column ``text``; other columns are ignored.
    A content held by many versions is scanned once.  Contents on which all
    rule versions ran before give no row, nor do empty tables.
    """
    blobs = addressed(versions.select("text")).dropDuplicates(["blob"])
    wanted = F.lit([r.key for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    text = F.col("text")
    found = []
    for rule in rules:
        guard = F.array_contains("todo", rule.key)
        if rule.needs:
            guard = guard & text.contains(rule.needs)
        found.append(spans.as_spans(rule.keep(spans.matches(text, rule.pattern, guard)), rule.kind))
    return blobs.filter(F.size("todo") > 0).select(
        "blob", F.col("todo").alias("rules"), F.concat(*found).alias("findings"))


def found_in(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``version`` (a whole row), its ``text`` and ``findings``, an array of spans, of every version."""
    found = ledger.filter(F.size("findings") > 0).select(
        "blob", F.filter("findings", lambda s: F.exists(
            "rules", lambda key: key.isin([r.key for r in rules]) & key.startswith(F.concat(s["kind"], F.lit("@")))
        )).alias("findings"))
    # The second key makes the join deal both sides anew, so that adaptive execution can split a content of many versions.
    per_blob = found.groupBy("blob", F.crc32("blob").alias("checksum")).agg(
        F.flatten(F.collect_list("findings")).alias("findings")).drop("checksum")
    return addressed(versions.select(F.struct("*").alias("version"), "text")).join(per_blob, "blob", "left").select(
        "version", "text", F.coalesce("findings", F.array().cast(spans.SPAN_TYPE)).alias("findings"))


def with_findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` with ``findings``, an array of spans; NULL text becomes empty text.

    Findings of rule versions that are not in ``rules`` are left out.  Clean
    versions get an empty array.  A column named ``findings`` is replaced;
    columns of any other name stay as they are.
    """
    kept = [F.col("version")[c].alias(c) for c in versions.columns if c.lower() not in ("text", "findings")]
    return found_in(versions, ledger, rules).select(*kept, "text", "findings")


def masked(versions: DataFrame, ledger: DataFrame, mask: str) -> DataFrame:
    """``versions`` with ``mask`` in place of every secret in ``text``; overlapping ones share a mask.

    NULL text becomes empty text.  All other columns stay, whatever their names.
    """
    def clean(found: Column) -> Column:
        """Places of the text between secrets."""
        reached = spans.running(F.transform(found, lambda s: s["end"]), F.greatest)
        place = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
        return spans.computed(reached, lambda ends: F.filter(F.concat(
            F.transform(found, lambda s, at: place(F.when(at == 0, 0).otherwise(F.get(ends, at - 1)), s["start"])),
            F.array(place(F.element_at(ends, -1), F.length("text")))), lambda p: p["start"] <= p["end"]))

    ordered = F.array_sort(F.transform("findings", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    text = F.when(F.size("findings") > 0, F.array_join(spans.cut(F.col("text"), spans.computed(ordered, clean)), mask)
                  ).otherwise(F.col("text"))
    return found_in(versions, ledger).select(*[
        text.alias(c) if c.lower() == "text" else F.col("version")[c].alias(c) for c in versions.columns])


def update_ledger(versions: DataFrame, folder: str, ledger: DataFrame | None = None,
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Append what ``versions`` adds to the ledger stored in ``folder``; the whole ledger.

    Without ``ledger`` the folder starts a new one.
    """
    scan_unseen(versions, ledger, rules).write.mode("append").parquet(folder)
    return versions.sparkSession.read.parquet(folder)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the three base kinds, and all spans."""
    documents = tables.texts(spark, sf_dir)
    ledger = update_ledger(documents, run_folder(spark, "secret-ledger"))
    kinds = [r.kind for r in RULES]
    count = lambda kind: F.size(spans.of_kinds(F.col("findings"), [kind])).cast("long").alias(f"n_{kind}")
    return with_findings(documents, ledger).select(
        "doc_id", *[count(k) for k in BASE_KINDS],
        F.sha2(spans.written(spans.of_kinds(F.col("findings"), BASE_KINDS), BASE_KINDS), 256).alias("base_sha256"),
        spans.written(F.col("findings"), kinds).alias("spans"))
