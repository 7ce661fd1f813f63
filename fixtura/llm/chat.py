"""One chat format for training records that come in many layouts.

A record's layout is told by its schema fingerprint, a hash of the paths of
its nested fields.  Each known layout has a declarative mapping to turns of a
role and a text.  The turns are written with control strings around them;
control strings inside the texts are escaped so that reading gives the texts
back, and a loss mask marks what the assistant says.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Fields:
    """A layout with one field per turn: the field's name and the role that it stands for, in order."""

    roles: dict[str, str]

    def paths(self) -> str:
        return _paths_text(f"OBJECT<{', '.join(f'{k}: STRING' for k in sorted(self.roles))}>")

    def turns(self, record: Column) -> Column:
        return F.array(*[_turn(F.lit(role), F.variant_get(record, f"$.{name}", "string")) for name, role in self.roles.items()])


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages, their role and text fields, and other names for some roles."""

    name: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> str:
        inner = ", ".join(f"{k}: STRING" for k in sorted((self.role, self.text)))
        return _paths_text(f"OBJECT<{self.name}: ARRAY<OBJECT<{inner}>>>")

    def turns(self, record: Column) -> Column:
        messages = F.variant_get(record, f"$.{self.name}", f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def turn(m: Column) -> Column:
            role = m[self.role]
            for theirs, ours in self.roles.items():
                role = F.when(m[self.role] == theirs, ours).otherwise(role)
            return _turn(role, m[self.text])

        return F.transform(messages, turn)


LAYOUTS = (
    Fields({"prompt": "user", "response": "assistant"}),
    Fields({"instruction": "system", "input": "user", "output": "assistant"}),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _paths_text(schema: str) -> str:
    return schema.replace(": STRING", "")


def schema_fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; the types of its values don't count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]+\))?", ""))


def canonical_turns(record: Column, layouts=LAYOUTS) -> Column:
    """The record's turns by the mapping of its layout; null for records of an unknown layout.

    Null roles and texts become empty.
    """
    known = schema_fingerprint(record)
    turns = F.lit(None)
    for layout in reversed(layouts):
        turns = F.when(known == F.xxhash64(F.lit(layout.paths())), layout.turns(record)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """No control string is left: each ``<|`` gets a backslash inside, and so does each that has some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_records(records: DataFrame, record_col: str = "record", layouts=LAYOUTS) -> DataFrame:
    """``records`` with ``formatted``, the chat as one text, and ``loss``, its spans to learn from.

    ``record_col`` is a variant.  A span is the place of an assistant's text,
    from 0, and its length, in characters.  Records of unknown layout, or null,
    have null in both; a record without turns is an empty text.
    """
    def written(t: Column) -> Column:
        # Roles stand on a line of their own, so they are written as in a URL, which leaves plain names as they are.
        role = F.url_encode(t["role"])
        return F.struct((t["role"] == "assistant").alias("learn"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(t["text"]).alias("text"))

    rows = records.withColumn("_turns", canonical_turns(F.col(record_col), layouts))
    rows = rows.withColumn("_parts", F.transform("_turns", written))
    tail = END + "\n"
    whole = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    # Spans in one pass over the turns: the place reached so far, and the spans found.
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        start, length = done["at"] + F.length(p["head"]), F.length(p["text"]).cast("long")
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(tail)).alias("at"), F.when(p["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return rows.withColumns({"formatted": whole, "loss": F.aggregate("_parts", empty, add, lambda x: x["spans"])}).drop("_turns", "_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, texts unescaped."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(F.url_decode(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digest(formatted: DataFrame, id_col: str) -> DataFrame:
    """What a reader of the formatted chats finds: turns, loss text and lengths, as counts and digests."""
    rows = formatted.withColumns({"turns": read_turns(F.col("formatted")), "learned": read_loss(F.col("formatted"), F.col("loss"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
