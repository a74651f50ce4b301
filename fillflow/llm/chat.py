"""Turn chat records of many layouts into one training format.

A record is JSON. The paths of its nested fields are hashed, and the hash picks a mapping that
lists the record's turns. Turns are written with a template whose control strings can't occur
inside a text, because texts are escaped reversibly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where other templates' control strings begin; a backslash goes after the first character.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<?/?SYS>>)"

#: Field names are told apart by so many characters; of longer strings only these count for the layout.
NAME_CHARS = 200
LONG_STRING = rf'(?s)"((?:\\u.{{4}}|\\.|[^"\\]){{{NAME_CHARS}}}+)[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: The JSON reader's own limit on a string is 20 million characters.
READ = "map('maxStringLen', '2147483647')"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths, its type, and the SQL that lists its turns from ``r``."""

    name: str
    paths: str
    type: str
    turns: str


LAYOUTS = [
    Layout(
        "messages",
        "OBJECT<messages: ARRAY<OBJECT<content: _, role: _>>>",
        "messages array<struct<role:string,content:string>>",
        "transform(r.messages, m -> struct(m.role, m.content))",
    ),
    Layout(
        "speakers",
        "OBJECT<conversations: ARRAY<OBJECT<from: _, value: _>>>",
        "conversations array<struct<`from`:string,value:string>>",
        "transform(r.conversations, m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, m.value))",
    ),
    Layout(
        "prompt",
        "OBJECT<completion: _, prompt: _>",
        "prompt string, completion string",
        "array(struct('user' AS role, r.prompt AS text), struct('assistant' AS role, r.completion AS text))",
    ),
    Layout(
        "instruction",
        "OBJECT<input: _, instruction: _, output: _>",
        "instruction string, input string, output string",
        "array(struct('system' AS role, r.instruction AS text), struct('user' AS role, r.input AS text), struct('assistant' AS role, r.output AS text))",
    ),
]


def field_paths(record: Column) -> Column:
    """The record's nested field names in alphabetical order, without scalar types.

    Long records are parsed with shortened strings, as a variant holds only some megabytes.
    """
    short = F.when(F.octet_length(record) > 4_000_000, F.regexp_replace(record, LONG_STRING, '"$1"')).otherwise(record)
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(short)), r"(?<=[:<] ?)(?!OBJECT<|ARRAY<)[A-Z]+(\(\d+, ?\d+\))?(?=[,>])", "_")


def canonical_turns(df: DataFrame, record: str = "record") -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role, text) for the JSON in ``record``.

    Null roles and texts become empty. A null, broken or unknown record has a null layout and
    null turns. Existing columns of these names are replaced; repeated rows stay.
    """
    df = df.withColumn("fingerprint", F.xxhash64(field_paths(F.col(record))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in LAYOUTS:
        same = F.col("fingerprint") == F.xxhash64(F.lit(known.paths))
        layout = F.when(same, known.name).otherwise(layout)
        listed = F.expr(f"transform(array(from_json(`{record}`, '{known.type}', {READ})), r -> {known.turns})[0]")
        turns = F.when(same, listed.cast(TURNS)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return df.withColumns({"layout": layout, "turns": filled})


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(df: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss``, the spans (start, length in code points) of assistant texts.

    Null or no turns give an empty text without spans. Existing columns of these names are replaced.
    """
    written = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    df = df.withColumn("__written", F.coalesce(written, F.array().cast(TURNS)))
    pieces = F.transform("__written", lambda t: F.concat(F.lit(START), t["role"], F.lit(SEPARATOR), t["text"], F.lit(END)))
    marks = len(START) + len(SEPARATOR)
    spans = F.aggregate(
        "__written",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + marks + len(END) + F.length(t["role"]) + F.length(t["text"])).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.array_append(a["spans"], F.struct((a["at"] + marks + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length"))),
            ).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return df.withColumns({"formatted": F.array_join(pieces, ""), "loss": spans}).drop("__written")


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, SEPARATOR, -1), END, 1)).alias("text"),
        ),
    )


def formatted_chats(records: DataFrame) -> DataFrame:
    """Format every record (``conv_id``, ``record``) and report what the output says when read back."""
    done = format_turns(canonical_turns(records))
    done = done.withColumn("__read", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("__read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return done.withColumn("__masked", masked).select(
        "conv_id",
        F.size("__read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("__masked").cast("long").alias("loss_chars"),
        F.sha2("__masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
        "formatted",
        "loss",
    )
