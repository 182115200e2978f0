"""Recover nested values from legacy columns that hold them as text.

An older load stored comments as ``[{comment=C, user_id=U, timestamp=T}, ...]``
and reactions as ``{like=3, wow=1}``. These functions parse such text with
built-in array and regex expressions, so the work runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.scalars import parse_age, trim_space


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_comment_lists(c: Column | str) -> Column:
    """Comment list text to ``array<struct<position, comment_text, user_id, time_text>>``.

    Null, the text 'NULL', '[]' and text not starting '[{comment=' give an
    empty array. One leading '[' and one trailing ']' are dropped, the rest is
    split at every '}, {' that is followed by 'comment=', and the first piece's
    leading '{' and the last piece's trailing '}' are dropped. In each piece,
    the comment runs to the last ', user_id=', the user id to the next
    ', timestamp=', and the time text is the rest. A missing label leaves the
    fields after it null. Nothing is trimmed.
    """
    text = _col(c)
    # Dropping the first piece's '{' and the last piece's '}' is the same as
    # dropping them from the whole body, so each piece is cleaned on its own
    # and the split array is evaluated once.
    body = F.regexp_replace(F.regexp_replace(text, r"^\[", ""), r"\]$", "")
    body = F.regexp_replace(F.regexp_replace(body, r"^\{", ""), r"\}$", "")
    pieces = F.split(body, r"\}, \{(?=comment=)", -1)

    user_label, time_label = ", user_id=", ", timestamp="

    def clean(piece: Column, i: Column) -> Column:
        after = F.regexp_replace(piece, r"^comment=", "")
        has_user = F.locate(user_label, after) > 0
        # substring_index with -1 keeps what follows the last label
        rest = F.when(has_user, F.substring_index(after, user_label, -1))
        comment_text = F.when(
            has_user,
            after.substr(F.lit(1), F.length(after) - F.length(rest) - F.lit(len(user_label))),
        ).otherwise(after)
        has_time = F.locate(time_label, rest) > 0
        first_part = F.substring_index(rest, time_label, 1)
        user_id = F.when(has_time, first_part).otherwise(rest)
        time_text = F.when(
            has_time, rest.substr(F.length(first_part) + F.lit(len(time_label) + 1), F.lit(2**31 - 1))
        )
        return F.struct(
            (i + 1).cast("int").alias("position"),
            comment_text.alias("comment_text"),
            user_id.alias("user_id"),
            time_text.alias("time_text"),
        )

    parsed = F.transform(pieces, clean)
    empty = F.array().cast(
        "array<struct<position:int,comment_text:string,user_id:string,time_text:string>>"
    )
    return F.when(text.startswith("[{comment="), parsed).otherwise(empty)


def count_comment_records(c: Column | str) -> Column:
    """How many records ``repair_comment_lists`` recovers, without extracting them."""
    text = _col(c)
    return F.when(
        text.startswith("[{comment="), F.size(F.split(text, r"\}, \{(?=comment=)", -1))
    ).otherwise(F.lit(0))


def repair_reaction_maps(c: Column | str) -> Column:
    """Reaction map text to ``array<struct<reaction, reaction_count>>``, names unique.

    Null and 'NULL' give an empty array. The text is trimmed, one leading '{'
    and one trailing '}' are dropped and the rest is split on ','. Each item is
    trimmed; items with neither '=' nor ':' are skipped; the rest split at the
    first '=' or ':' into a trimmed name and value. A value that is not an
    optional minus and digits in int range gives a null count for that entry
    only. When a name repeats, the last item wins. Names keep their case.
    """
    text = _col(c)
    body = F.regexp_replace(F.regexp_replace(trim_space(text), r"^\{", ""), r"\}$", "")
    items = F.transform(F.split(body, ",", -1), trim_space)
    items = F.filter(items, lambda x: x.rlike("[=:]"))
    pairs = F.transform(
        items,
        lambda x: F.struct(
            trim_space(F.regexp_extract(x, r"(?s)^([^=:]*)[=:]", 1)).alias("reaction"),
            parse_age(F.regexp_extract(x, r"(?s)^[^=:]*[=:](.*)$", 1)).alias("reaction_count"),
        ),
    )
    # Walk the entries from the end and keep the first of each name: the last wins.
    empty = F.array().cast("array<struct<reaction:string,reaction_count:int>>")
    last_wins = F.reverse(
        F.aggregate(
            F.reverse(pairs),
            empty,
            lambda acc, p: F.when(
                F.exists(acc, lambda q: q["reaction"] == p["reaction"]), acc
            ).otherwise(F.concat(acc, F.array(p))),
        )
    )
    return F.when(text.isNull() | (text == "NULL"), empty).otherwise(last_wins)
