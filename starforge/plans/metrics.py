"""Shared per-post and per-comment views that the analytical queries build on.

* ``post_summary`` gives one row per post id with the engagement measures
  (the maximum over the post's fact rows), the author (smallest author id),
  the post time (earliest) and a normalized location, in a single aggregation
  over the nested post elements. That is one shuffle on post id, with partial
  aggregation before it, instead of building the deduplicated fact first.
* ``unique_comments`` is the comment dimension with identical rows counted once.
* ``post_tag_pairs`` gives each post's normalized tags once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_text, parse_iso_time
from starforge.plans.star import comment_dim, post_elements
from starforge.schema import REACTIONS

def _count(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def post_measures(p: Column) -> dict[str, Column]:
    """The engagement measures of a post struct, as the engagement fact counts them."""
    zero = F.lit(0).cast("bigint")
    return {
        "no_post_shares": F.coalesce(p["shares"], zero),
        **{
            f"{r}_reaction_count": F.coalesce(F.try_element_at(p["reactions"], F.lit(r)), zero)
            for r in REACTIONS
        },
        "comments_count": _count(p["comments"]).cast("bigint"),
    }


def post_summary(records: DataFrame) -> DataFrame:
    """One row per non-null post id over every post element.

    Columns: post_id, user_id (smallest author id among elements with an
    author, null if none), post_timestamp (earliest parsed time among those
    elements), first_time (earliest parsed time among all elements), location
    (smallest trimmed lower-cased location, empty as null), post_location
    (smallest location, unchanged), the nine measures
    (maximum over elements with an author, null if none), reactions (six
    counts summed) and engagement (reactions + shares + comments).
    """
    fields = ("post_id", "location", "timestamp", "shares", "tags", "reactions", "comments")
    posts = post_elements(records, "user_id", fields=fields).where(
        F.col("post.post_id").isNotNull()
    )
    p = F.col("post")
    authored = F.col("user_id").isNotNull()
    values = post_measures(p) | {"tags_count": _count(p["tags"]).cast("int")}
    ts = parse_iso_time(p["timestamp"])
    agg = posts.groupBy(p["post_id"].alias("post_id")).agg(
        F.min(F.when(authored, F.col("user_id"))).alias("user_id"),
        F.min(F.when(authored, ts)).alias("post_timestamp"),
        F.min(ts).alias("first_time"),
        F.min(normalize_text(p["location"])).alias("location"),
        F.min(p["location"]).alias("post_location"),
        *[F.max(F.when(authored, v)).alias(k) for k, v in values.items()],
    )
    reaction_sum = sum((F.col(f"{r}_reaction_count") for r in REACTIONS), F.lit(0))
    return agg.withColumn("reactions", reaction_sum.cast("bigint")).withColumn(
        "engagement",
        (F.col("reactions") + F.col("no_post_shares") + F.col("comments_count")).cast("bigint"),
    )


def post_metrics(records: DataFrame) -> DataFrame:
    """Posts that have an engagement-fact row (a post id and an author)."""
    return post_summary(records).where(F.col("user_id").isNotNull())


def unique_comments(records: DataFrame) -> DataFrame:
    """Comment rows with identical (post_id, user_id, comment_text, time) counted once."""
    return (
        comment_dim(records)
        .select("post_id", "user_id", "comment_text", "comment_timestamp")
        .distinct()
    )


def post_authors(records: DataFrame) -> DataFrame:
    """post_id -> author: the smallest non-null record user id holding the post."""
    posts = post_elements(records, "user_id", fields=("post_id",)).where(
        F.col("post.post_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return posts.groupBy(F.col("post.post_id").alias("post_id")).agg(
        F.min("user_id").alias("author_id")
    )


def post_tag_pairs(records: DataFrame) -> DataFrame:
    """Distinct (post_id, tag) with tags trimmed and lower-cased, blanks dropped."""
    posts = post_elements(records, fields=("post_id", "tags")).where(
        F.col("post.post_id").isNotNull()
    )
    tags = posts.select(
        F.col("post.post_id").alias("post_id"), F.explode("post.tags").alias("raw")
    )
    return (
        tags.select("post_id", normalize_text("raw").alias("tag"))
        .where(F.col("tag").isNotNull())
        .distinct()
    )


def post_tag_authors(records: DataFrame) -> DataFrame:
    """Distinct (post_id, tag, user_id) over post elements, user id possibly null."""
    posts = post_elements(records, "user_id", fields=("post_id", "tags")).where(
        F.col("post.post_id").isNotNull()
    )
    tags = posts.select(
        F.col("post.post_id").alias("post_id"),
        "user_id",
        F.explode("post.tags").alias("raw"),
    )
    return (
        tags.select("post_id", "user_id", normalize_text("raw").alias("tag"))
        .where(F.col("tag").isNotNull())
        .distinct()
    )


def interaction_edges(records: DataFrame) -> DataFrame:
    """Unique comments joined to their post's author: commenter_id, author_id, post_id."""
    comments = unique_comments(records).where(F.col("user_id").isNotNull())
    return comments.join(post_authors(records), "post_id").select(
        F.col("user_id").alias("commenter_id"), "author_id", "post_id"
    )
