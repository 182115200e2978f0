"""Scalar column functions: time and age parsing, keys, calendar parts, counts.

All of them compose built-in expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 time text accepted by the builders: a date, optionally followed by
# a time joined with 'T' or a space (seconds required, any fraction), and an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?))?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

# White space at either end, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# An optional minus sign and digits only.
_INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_iso_time(c: Column | str) -> Column:
    """Parse ISO time text to a timestamp; anything else gives null.

    Text without an offset is read as UTC and a date alone is midnight UTC, so
    the result does not depend on the session time zone. Impossible dates such
    as month 13 give null. One regular-expression test validates the shape;
    the rest is plain string arithmetic and Spark's own timestamp cast.
    """
    text = _col(c)
    length = F.length(text)
    date_only = length == 10
    has_zone = text.endswith("Z") | (
        (length > 10) & F.substring(text, -6, 1).isin("+", "-")
    )
    normalized = F.concat(
        F.when(date_only, F.concat(text, F.lit("T00:00:00"))).otherwise(text),
        F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(text.rlike(ISO_TIME_PATTERN), normalized.try_cast("timestamp"))


def parse_age(c: Column | str) -> Column:
    """Trimmed text as an int when it is an optional minus and digits in range."""
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """Trimmed text as a bigint when it is an optional minus and digits in range."""
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def utc_time_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss[.fraction]' in the session zone.

    The fraction is printed without trailing zeros and only when nonzero. Jobs
    pin the session zone to UTC, which makes this UTC text.
    """
    return _col(ts).cast("string")


def comment_key(user_id: Column | str, post_id: Column | str, ts: Column | str) -> Column:
    """Comment surrogate key: SHA-256 hex of commenter, post and time text.

    The non-null values among user id, post id and the UTC time text (or the
    word 'null' when the time is null) are joined with '||'. The comment text
    is not part of the key.
    """
    return surrogate_key(user_id, post_id, times=(ts,))


def calendar_parts(ts: Column | str) -> list[Column]:
    """Calendar columns of a timestamp, in the calendar dimension's order."""
    t = _col(ts)
    return [
        t.alias("datetime"),
        F.to_date(t).alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.dayofweek(t).alias("weekday"),
        F.date_format(t, "MMMM").alias("month_name"),
        F.quarter(t).alias("quarter"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
    ]


def split_list_text(c: Column | str) -> Column:
    """The items of a list stored as text, such as '[sun, sea]'.

    Square brackets are removed; blank text gives an empty list; otherwise the
    items are the pieces between commas (with any surrounding white space),
    empty pieces included. Null stays null.
    """
    body = F.regexp_replace(_col(c), r"[\[\]]", "")
    none = F.array().cast("array<string>")
    return F.when(trim_space(body) == "", none).otherwise(F.split(body, r"\s*,\s*", -1))


def count_list_items(c: Column | str) -> Column:
    """Count the items of a list stored as text (see ``split_list_text``); null counts 0."""
    return F.coalesce(F.array_size(split_list_text(c)), F.lit(0)).cast("int")


def normalize_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text; null when empty after trimming."""
    t = F.lower(trim_space(c))
    return F.when(t != "", t)


def split_fields(c: Column | str, n: int = 3, sep: str = ",") -> list[Column]:
    """The first ``n`` items of text split on ``sep``, as columns (null when absent).

    ``get`` is used instead of ``[]`` so a short list gives nulls rather than
    an index error.
    """
    parts = F.split(_col(c), sep, -1)
    return [F.get(parts, i).alias(f"field_{i}") for i in range(n)]


def json_list_text(c: Column | str) -> Column:
    """A string list as JSON array text in the warehouse's form: ``["a", "b"]``.

    Items are JSON-escaped (non-ASCII kept as is), null items become ``null``,
    items are separated by a comma and a space, and a null list stays null.
    """
    items = F.transform(_col(c), _json_item)
    return F.when(_col(c).isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


def _json_item(t: Column) -> Column:
    """One item as JSON: the text of a one-item JSON array without its brackets."""
    whole = F.to_json(F.array(t))
    return whole.substr(F.lit(2), F.length(whole) - 2)


def surrogate_key(*parts: Column | str, times: tuple[Column | str, ...] = ()) -> Column:
    """SHA-256 hex of text parts joined by '||'.

    Null text parts are skipped. Each of ``times`` is appended as its UTC
    text (see ``utc_time_text``), or the word 'null' when it is null. The
    comment key is ``surrogate_key(user_id, post_id, times=(comment_timestamp,))``.
    """
    pieces = [_col(p) for p in parts]
    pieces += [F.coalesce(utc_time_text(t), F.lit("null")) for t in times]
    return F.sha2(F.concat_ws("||", *pieces), 256)
