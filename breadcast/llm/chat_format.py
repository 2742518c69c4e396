"""Chat records of any known layout as canonical turns, and turns as one training text with a loss mask.

A record's layout is recognised by a fingerprint: the hash of the nested field paths that hold a
value in it.  Each known fingerprint selects a declarative mapping to turns, so one table may mix
layouts.  Everything here is built-in column functions.

The template writes a turn as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break.  A control string inside a text gets a backslash after its first character, and one that
already has backslashes there gets one more, so that reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"

_AFTER_ANGLE = r"\\*(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>)"
_AFTER_BRACKET = r"\\*(?:/?INST\])"
_CONTROL = rf"(<)(?={_AFTER_ANGLE})|(\[)(?={_AFTER_BRACKET})"
_ESCAPED = rf"(<)\\(?={_AFTER_ANGLE})|(\[)\\(?={_AFTER_BRACKET})"

#: Speaker names of other layouts and their roles here.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_TURNS = "array<struct<role:string,text:string>>"


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.cast("string").alias("text"))


def _listed(column: str, role: str, text: str) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(
        F.col(column), lambda t: F.struct(F.coalesce(names[t[role]], t[role]).alias("role"), t[text].alias("text"))
    )


def _asked(question: Column, answer: str) -> Column:
    return F.array(_turn("user", question), _turn("assistant", F.col(answer)))


#: Field paths that hold a value -> the record's turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"): lambda: _listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _listed("conversations", "from", "value"),
    ("prompt", "response"): lambda: _asked(F.col("prompt"), "response"),
    ("completion", "prompt"): lambda: _asked(F.col("prompt"), "completion"),
    ("instruction", "output"): lambda: _asked(F.col("instruction"), "output"),
    ("input", "instruction", "output"): lambda: _asked(F.concat_ws("\n", "instruction", "input"), "output"),
}


def field_paths(schema: T.StructType) -> list[tuple[str, str]]:
    """Every leaf path of a record, as ``messages[].role``, with the top-level column it belongs to."""

    def leaves(kind: T.DataType, path: str) -> list[str]:
        if isinstance(kind, T.ArrayType):
            return leaves(kind.elementType, f"{path}[]")
        if isinstance(kind, T.StructType):
            return [x for f in kind.fields for x in leaves(f.dataType, f"{path}.{f.name}")]
        return [path]

    return [(path, f.name) for f in schema.fields for path in leaves(f.dataType, f.name)]


def canonical_turns(records: DataFrame) -> DataFrame:
    """Adds ``turns``: (role, text) in order, chosen by each record's fingerprint.

    Columns that no layout mentions are ignored.  A record whose fields fit no layout gets null.
    """
    known = {path for paths in LAYOUTS for path in paths}
    present = sorted((path, column) for path, column in field_paths(records.schema) if path in known)
    paths = [F.when(F.col(f"`{column}`").isNotNull(), F.lit(path)) for path, column in present]
    fingerprint = F.xxhash64(F.concat_ws("|", *paths)) if paths else F.lit(None)
    turns = F.lit(None).cast(_TURNS)
    for layout, mapping in LAYOUTS.items():
        if set(layout) <= {path for path, _ in present}:
            chosen = F.col("_layout") == F.xxhash64(F.lit("|".join(sorted(layout))))
            turns = F.when(chosen, mapping().cast(_TURNS)).otherwise(turns)
    return records.withColumn("_layout", fingerprint).withColumn("turns", turns).drop("_layout")


def gather_messages(rows: DataFrame) -> DataFrame:
    """One ``messages`` record per ``conv_id`` from a table with a row per turn (``turn, role, text``).

    Turns stand in the order of ``turn`` (null first), ties by role and text; repeated rows stay.
    """
    turn = F.struct("turn", "role", "text")
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    message = lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))
    return gathered.select("conv_id", F.transform("rows", message).alias("messages"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def format_chat(records: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans``, the code-point places of the assistant texts in it.

    A null role or text counts as empty.  ``turns`` that are null or empty give an empty text.
    """
    head = lambda t: F.concat(F.lit(START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n"))
    written = F.transform(
        F.coalesce("turns", F.array().cast(_TURNS)),
        lambda t: F.struct(
            head(t).alias("head"),
            escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
            F.coalesce(t["role"] == "assistant", F.lit(False)).alias("loss"),
        ),
    )
    spans = "array<struct<start:int,length:int>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start, length = done["at"] + F.char_length(t["head"]), F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(t["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return (
        records.withColumn("_written", written)
        .withColumn("formatted", F.array_join(F.transform("_written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""))
        .withColumn("loss_spans", F.aggregate("_written", nothing, add)["spans"])
        .drop("_written")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")
    header = lambda x: F.substring_index(x, "\n", 1)
    return F.transform(
        pieces,
        lambda x: F.struct(
            F.url_decode(F.substr(header(x), F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(x, F.char_length(header(x)) + 2)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
