"""Chat formatting: conversations of any known layout to one training text each.

The layouts of a table are recognised by hashes of its nested field paths, which
select declarative mappings to canonical turns. Turns are then written in one
template. Control strings inside a text are escaped with one more backslash
after their first character, which reading back removes again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST]
_CONTROL = r"(?=\||/?s>|/?INST\])"
_ROLES = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant', 'model', 'assistant')"


def field_paths(schema: T.StructType) -> list[str]:
    """Dotted paths of all leaf fields, through structs and arrays."""

    def walk(kind: T.DataType, path: str) -> list[str]:
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if isinstance(kind, T.StructType):
            return [p for f in kind for p in walk(f.dataType, f"{path}{f.name}.")]
        return [path.rstrip(".")]

    return sorted(walk(schema, ""))


def layout_hash(paths: list[str]) -> str:
    """The fingerprint of a layout: a hash of its sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _one(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', cast({text} as string))"


def _pair(question: str, answer: str, given: str | None = None) -> str:
    """A question and its answer; no turns if both are null."""
    turns = f"array({_one('user', question)}, {_one('assistant', answer)})"
    return f"if({given or question} is null and {answer} is null, null, {turns})"


# Field paths of each known layout, and the expression that gives its turns
_LAYOUTS = {
    ("messages.role", "messages.content"): (
        "transform(messages, m -> named_struct('role', m.role, 'text', cast(m.content as string)))"
    ),
    ("conversations.from", "conversations.value"): (
        "transform(conversations, m -> named_struct("
        f"'role', coalesce({_ROLES}[m.from], m.from), 'text', cast(m.value as string)))"
    ),
    ("prompt", "response"): _pair("prompt", "response"),
    ("instruction", "input", "output"): _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output", "instruction"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("conv_id", "turn", "role", "text"): None,  # a row per turn: gathered first
}
MAPPINGS = {layout_hash(list(paths)): (paths, turns) for paths, turns in _LAYOUTS.items()}


def canonical_turns(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of ``role`` and ``text``.

    A layout is present if the table's fields of the same paths have its hash; all other fields are ignored.
    Where a table has several layouts, each row takes the first one in which it has turns. Null roles and
    texts become empty, null conversations have no turns. Turns that come as rows are put in order of
    ``turn``; rows with equal or null numbers follow the order of role and text.
    """
    present = set(field_paths(table.schema))
    mappings = [turns for wanted, (paths, turns) in MAPPINGS.items() if layout_hash(list(present & set(paths))) == wanted]
    if not mappings:
        raise ValueError(f"no mapping for the fields {sorted(present)}")
    nested = [F.when(F.size(F.expr(turns)) > 0, F.expr(turns)) for turns in mappings if turns]
    if not nested:
        row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        found = table.groupBy(id_column).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    else:
        found = table.select(id_column, F.coalesce(*nested, F.array()).alias("turns"))
    clean = "transform(turns, t -> named_struct('role', coalesce(t.role, ''), 'text', coalesce(t.text, '')))"
    return found.select(id_column, F.expr(clean).alias("turns"))


def escaped(text: Column) -> Column:
    """The text with control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def formatted_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Write each conversation's turns in the template.

    Returns the id, ``formatted`` and ``loss_mask``: the start and length, in
    code points of ``formatted``, of each text that a model should learn to write.
    """
    written = turns.select(
        id_column,
        F.transform(
            "turns",
            lambda t: F.struct(
                (t.role == LEARNED_ROLE).alias("learned"),
                F.concat(F.lit(START), escaped(t.role), F.lit(SEPARATOR)).alias("head"),
                escaped(t.text).alias("text"),
            ),
        ).alias("parts"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def advance(state: Column, part: Column) -> Column:
        start, length = state.at + F.length(part.head), F.length(part.text)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(END)).alias("at"),
            F.when(part.learned, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    return written.select(
        id_column,
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", empty, advance, lambda state: state.spans).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted conversation holds."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring_index(p, SEPARATOR, 1), START, -1)).alias("role"),
            unescaped(F.substring_index(p, SEPARATOR, -1)).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what reading it back gives."""
    formatted = formatted_conversations(canonical_turns(conversations))
    learned = F.expr("transform(loss_mask, s -> substring(formatted, s.start + 1, s.length))")
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(learned, unescaped), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
