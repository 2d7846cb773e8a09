"""Chat records of many layouts as one marked-up training text with a loss mask.

A record is JSON.  The hash of its nested field paths (its fingerprint)
selects a declared layout, which says where roles and texts stand; the record
becomes canonical turns, and a template writes them out.  Fields that a layout
does not name, such as ids and sources, do not count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import tables

TURNS_TYPE = "array<struct<role:string,text:string>>"
SPANS_TYPE = "array<struct<start:int,end:int>>"
START, END = "<|im_start|>", "<|im_end|>"
#: Speaker names of other layouts and the roles they stand for.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``messages`` names an array of objects with the fields ``role`` and
    ``text``; otherwise ``fields`` lists (role, field) pairs in turn order.
    """

    messages: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> list[str]:
        """The fields that such a record has, in the notation of ``field_paths``."""
        if self.messages:
            return sorted([f"{self.messages}.{self.role}", f"{self.messages}.{self.text}"])
        return sorted(field for _, field in self.fields)

    def turns(self, record: Column) -> Column:
        """The record's turns; missing texts are empty, speaker names become roles."""
        blank = lambda c: F.coalesce(c, F.lit(""))
        if not self.messages:
            parsed = F.from_json(record, ", ".join(f"`{field}` string" for _, field in self.fields), ANY_LENGTH)
            return F.array(*[F.struct(F.lit(role).alias("role"), blank(parsed[field]).alias("text"))
                             for role, field in self.fields])
        parsed = F.from_json(
            record, f"`{self.messages}` array<struct<`{self.role}`:string,`{self.text}`:string>>", ANY_LENGTH)
        named = lambda role: F.coalesce(*[F.when(role == k, F.lit(v)) for k, v in ROLE_NAMES.items()], role, F.lit(""))
        return F.transform(parsed[self.messages], lambda m: F.struct(
            named(m[self.role]).alias("role"), blank(m[self.text]).alias("text")))


#: A record has the first of these layouts whose fields it has.
LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def field_paths(record: Column, lists: list[str]) -> Column:
    """Field names of a JSON record, and of the objects in its ``lists`` as ``list.name``; none if it is broken."""
    none = F.array().cast("array<string>")
    names = lambda json: F.coalesce(F.json_object_keys(json), none)

    def listed(parsed: Column, name: str) -> Column:
        fields = F.flatten(F.transform(parsed[name], names))
        return F.coalesce(F.transform(fields, lambda field: F.concat(F.lit(f"{name}."), field)), none)

    def paths(emptied: Column) -> Column:
        parsed = F.from_json(emptied, ", ".join(f"`{name}` array<string>" for name in lists))
        return bound(parsed, lambda p: F.array_distinct(F.concat(names(emptied), *[listed(p, name) for name in lists])))

    # Names are read from the record with all texts emptied, so texts may have any length.
    string = r'(?:[^"\\]++|\\.)*+'
    return bound(F.regexp_replace(record, rf'("{string}"\s*+:)|("){string}(")', "$1$2$3"), paths)


def layout_number(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Place in ``layouts`` of the first one whose fingerprint a JSON record's fields have; NULL if there is none."""
    def chosen(paths: Column) -> Column:
        known = lambda x: F.array_sort(F.array_intersect(paths, F.lit(x.paths)))
        return F.coalesce(*[F.when(F.xxhash64(known(x)) == F.xxhash64(F.lit(x.paths)), k) for k, x in enumerate(layouts)])

    return bound(field_paths(record, sorted({x.messages for x in layouts} - {""})), chosen)


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Turns of a JSON record, in the first layout whose fingerprint its fields have; NULL if there is none."""
    number, turns = layout_number(record, layouts), F
    for k, x in enumerate(layouts):  # one chain of conditions, for which Spark computes their common part once
        turns = turns.when(number == k, x.turns(record))
    return turns.otherwise(F.lit(None).cast(TURNS_TYPE))


def escaped(text: Column) -> Column:
    """``text`` without control strings: each ``<``, any backslashes and ``|`` in a row get one backslash more."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_records(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted`` text and ``loss_spans``, the places of assistant texts in it.

    Needs a string column ``record`` holding JSON, and keeps the others.
    Records of no known layout, broken ones and NULL get NULL in both.
    """
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    tail = END + "\n"
    marked = records.withColumn("turns", canonical_turns(F.col("record"))).withColumn(
        "parts", F.transform("turns", lambda t: F.struct(
            head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn"))))
    start = F.struct(F.array().cast(SPANS_TYPE).alias("spans"), F.lit(0).alias("at"))

    def place(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"))).cast(SPANS_TYPE)
        return F.struct(F.when(part["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
                        (end + len(tail)).alias("at"))

    return marked.withColumns({
        "formatted": F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), ""),
        "loss_spans": F.aggregate("parts", start, place, lambda done: done["spans"]),
    }).drop("turns", "parts")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of."""
    def turn(piece: Column) -> Column:
        line = F.locate("\n", piece)
        size = F.length(piece) - line - len(END) - 1
        return F.struct(F.url_decode(F.left(piece, line - 1)).alias("role"),
                        unescaped(F.substring(piece, line + 1, size)).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record of messages per ``conv_id`` from rows by turn.

    Turns stand by ``turn``, NULL first, ties by role and text; NULL roles and
    texts count as empty, and repeated rows stay repeated turns.
    """
    blank = lambda name: F.coalesce(name, F.lit(""))
    turn = F.struct("turn", blank("role").alias("role"), blank("text").alias("content"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(F.transform(ordered, lambda t: F.struct(
        t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))).alias("record"))


def formatted_summary(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn; digests of what reads back from the formatted text."""
    def read(turns: Column) -> Column:
        lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
        return F.struct(F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("sha256"))

    def digest(text: Column) -> Column:
        return F.struct(F.length(text).cast("long").alias("chars"), F.sha2(text, 256).alias("sha256"))

    learned = F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    # Only digests pass from step to step, as long texts would each be held several times.
    return format_records(conversation_records(rows)).select(
        "conv_id", bound(read_turns(F.col("formatted")), read).alias("read"),
        bound(F.array_join(learned, ""), digest).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "read.n_turns", F.col("read.sha256").alias("turns_sha256"), F.col("learned.chars").alias("loss_chars"),
        F.col("learned.sha256").alias("loss_sha256"), "formatted_chars")
