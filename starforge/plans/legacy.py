"""Queries over the legacy flat post table, whose nested values are stored as text.

The table has one row per (author, post) with every column a string:
reactions like ``{like=3, wow=1}``, comments like
``[{comment=C, user_id=U, timestamp=T}, ...]``, tags like ``[sun, sea]`` and
shares like ``2``. The repair functions turn that text back into structure
with built-in expressions, so these jobs need no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    count_list_items,
    parse_age,
    parse_iso_time,
    repair_comment_lists,
    repair_reaction_maps,
)
from starforge.functions.repair import count_comment_records
from starforge.functions.scalars import parse_long, split_list_text
from starforge.plans.star import comments_with_key
from starforge.schema import REACTIONS


def repaired_comments(staged: DataFrame) -> DataFrame:
    """One row per comment record recovered from the comment text."""
    return staged.select("post_id", F.inline(repair_comment_lists("post_comments")))


def repaired_reactions(staged: DataFrame) -> DataFrame:
    """One row per (staged row, distinct reaction name) recovered from the text."""
    return staged.select("post_id", F.inline(repair_reaction_maps("post_reaction")))


def tag_counts(staged: DataFrame) -> DataFrame:
    """Each staged row's tag text and its item count."""
    return staged.select("post_id", "post_tags", count_list_items("post_tags").alias("tags_count"))


def engagement_fact_from_text(staged: DataFrame) -> DataFrame:
    """The engagement fact rebuilt from the text columns; identical rows collapse."""
    rows = staged.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
    reactions = F.map_from_entries(repair_reaction_maps("post_reaction"))
    fact = rows.select(
        "post_id",
        "user_id",
        parse_iso_time("post_timestamp").alias("post_timestamp"),
        parse_iso_time("date_created").alias("user_created_date"),
        F.coalesce(parse_long("no_post_shares"), F.lit(0).cast("bigint")).alias("no_post_shares"),
        *[
            F.coalesce(F.try_element_at(reactions, F.lit(r)), F.lit(0))
            .cast("bigint")
            .alias(f"{r}_reaction_count")
            for r in REACTIONS
        ],
        count_comment_records("post_comments").cast("bigint").alias("comments_count"),
        count_list_items("post_tags").alias("tags_count"),
    )
    return fact.distinct()


def comment_dim_from_text(staged: DataFrame) -> DataFrame:
    """The comment dimension rebuilt from the comment text, repeats kept."""
    recovered = repaired_comments(staged).select("post_id", "comment_text", "user_id", "time_text")
    return comments_with_key(recovered)


def user_dim_from_text(staged: DataFrame) -> DataFrame:
    """Distinct author rows of the flat table, age parsed."""
    return staged.select(
        "user_id", "username", "name", "gender", "email", parse_age("age").alias("age")
    ).distinct()


def post_dim_from_text(staged: DataFrame) -> DataFrame:
    """Post attributes of every staged row that has any, repeats kept, with the tags as a list."""
    columns = ["post_id", "post_text", "post_location", "post_tags"]
    return staged.select(*columns).dropna(how="all").withColumn("post_tags", split_list_text("post_tags"))
