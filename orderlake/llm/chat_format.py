"""Bring chat records of different layouts into one training format.

Records are JSON objects of any layout: lists of messages, instructions with
answers, prompts with completions, or single turns.  The names of all nested
fields of a record, without their types, are hashed to a fingerprint.  It selects the
declared layout whose mapping turns the record into canonical turns (role,
text).  Turns are then joined by a template that marks where each begins and
ends.  Control strings inside texts are escaped, so formatted text can be read back
exactly and no text can pose as a turn.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: An opening bracket, escapes, and the rest of a control string of common chat templates.
_CONTROL = r"([<\[]){}(\\*)(\||/?s>|/?INST\]|<?/?SYS>>?)"


class Layout(NamedTuple):
    """fields: an example of the nesting, as dicts and lists.  turns: (role, path of its text) for
    each turn, or (path of the list, field of the role, field of the text)."""

    name: str
    fields: dict
    turns: list[tuple[str, str]] | tuple[str, str, str]


LAYOUTS = [
    Layout("turn", {"role": 0, "text": 0}, ("$", "role", "text")),
    Layout("messages", {"messages": [{"role": 0, "content": 0}]}, ("$.messages", "role", "content")),
    Layout("conversations", {"conversations": [{"from": 0, "value": 0}]}, ("$.conversations", "from", "value")),
    Layout("instruction", {"instruction": 0, "output": 0}, [("user", "$.instruction"), ("assistant", "$.output")]),
    Layout("instruction with input", {"instruction": 0, "input": 0, "output": 0},
           [("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")]),
    Layout("prompt", {"prompt": 0, "completion": 0}, [("user", "$.prompt"), ("assistant", "$.completion")]),
    Layout("response", {"prompt": 0, "response": 0}, [("user", "$.prompt"), ("assistant", "$.response")]),
]
#: Most bytes of a record in JSON text; Spark cannot parse longer ones.
LONGEST_JSON = 16_000_000
#: Names that some layouts use for the two sides.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def _shape(fields: object) -> str:
    if isinstance(fields, dict):
        return "OBJECT<" + ", ".join(f"{k}{_shape(v)}" for k, v in sorted(fields.items())) + ">"
    return f"ARRAY<{_shape(fields[0])}>" if isinstance(fields, list) else ""


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of a variant."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(?:\([0-9,]+\))?|: (?=OBJECT|ARRAY)", "")
    return F.xxhash64(shape)


def _fields(kind: DataType) -> object:
    """The nesting of a column type, as in Layout.fields."""
    if isinstance(kind, StructType):
        return {f.name: _fields(f.dataType) for f in kind}
    return [_fields(kind.elementType)] if isinstance(kind, ArrayType) else 0


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """records with `layout` (the name of the one that fits) and `turns` (an array of role and text).

    Records are JSON text, or a struct column, whose texts are taken as they
    are.  JSON text of more than about 16 million characters is an error.  A
    record that is null, no JSON or of no declared layout keeps its row with both null.
    Null roles and texts become empty.  Input columns named layout, turns or shape are replaced.
    """
    kept = records.drop("layout", "turns", "shape")
    kind = records.schema[record_col].dataType
    typed = isinstance(kind, StructType)
    if typed:
        own = _shape(_fields(kind))
        layouts = [layout for layout in layouts if _shape(layout.fields) == own]
        shape = F.when(F.col(record_col).isNotNull(), F.xxhash64(F.lit(own)))
    else:
        too_long = F.raise_error(F.lit("a record is too long for JSON text; pass its fields as a struct")).cast("long")
        shape = F.when(F.octet_length(record_col) > LONGEST_JSON, too_long).otherwise(fingerprint(F.try_parse_json(F.col(record_col))))
    parsed = kept.withColumn("shape", shape)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    value = None if typed else F.try_parse_json(F.col(record_col))
    get = lambda path, of: F.col(record_col + path[1:]).cast(of) if typed else F.try_variant_get(value, path, of)
    text = lambda path: F.coalesce(get(path, "string"), F.lit(""))
    turn = lambda role, said: F.struct(role.alias("role"), said.alias("text"))
    plain = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    canonical = lambda role: F.coalesce(plain[role], role, F.lit(""))

    def message(role: str, said: str):
        return lambda x: turn(canonical(x[role]), F.coalesce(x[said], F.lit("")))

    for layout in layouts:
        if isinstance(layout.turns, list):
            found = F.array(*(turn(F.lit(role), text(path)) for role, path in layout.turns))
        elif layout.turns[0] == "$":
            found = F.array(turn(canonical(text(f"$.{layout.turns[1]}")), text(f"$.{layout.turns[2]}")))
        else:
            items = get(layout.turns[0], "array<struct<`{1}`:string,`{2}`:string>>".format(*layout.turns))
            found = F.transform(items, message(*layout.turns[1:]))
        fits = F.col("shape") == F.xxhash64(F.lit(_shape(layout.fields)))
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, found).otherwise(turns)
    return parsed.withColumns({"layout": name, "turns": turns}).drop("shape")


def escape(text: Column) -> Column:
    """Put one more backslash after the bracket of every control string, escaped or not."""
    return F.regexp_replace(text, _CONTROL.format(""), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo escape()."""
    return F.regexp_replace(text, _CONTROL.format(r"\\"), "$1$2$3")


def format_turns(turns: DataFrame, id_col: str, order_cols: list[str]) -> DataFrame:
    """(id, formatted, loss) from rows of role and text, one row per conversation.

    loss lists start and end (code points, end exclusive) of every assistant text in `formatted`.
    Turns that are equal in the order columns follow each other by role and text.
    """
    head = F.concat(F.lit(OPEN), escape("role"), F.lit(MIDDLE))
    pieces = turns.select(id_col, F.struct(*order_cols, "role", "text").alias("place"), "role", head.alias("head"), escape("text").alias("body"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    end = F.sum(size).over(Window.partitionBy(id_col).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)
    placed = pieces.select(id_col, F.struct(
        end.alias("end"), (end - F.length("body")).alias("start"), (F.col("role") == "assistant").alias("learn"),
        F.concat("head", "body", F.lit(CLOSE)).alias("piece")).alias("turn"))
    whole = placed.groupBy(id_col).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(
        id_col, F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of formatted text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), MIDDLE, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, MIDDLE) + len(MIDDLE))).alias("text")))
