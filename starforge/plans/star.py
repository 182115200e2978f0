"""Star-schema builders: nested user records to four dimensions and one fact.

Every builder reads the nested records directly (Parquet or JSON), so each one
scans only the nested fields it needs, and none triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import calendar_parts, comment_key, parse_age, parse_iso_time
from starforge.schema import REACTIONS

def flatten_posts(records: DataFrame) -> DataFrame:
    """One row per (record, post element); records without posts give one row.

    Author columns are copied unchanged except ``date_created``, which is
    parsed; post fields are renamed and the post time is parsed. Repeated
    records and posts are kept.
    """
    exploded = records.select(
        "age",
        parse_iso_time("date_created").alias("date_created"),
        "email",
        "gender",
        "name",
        "user_id",
        "username",
        F.explode_outer("posts").alias("post"),
    )
    return exploded.select(
        "age",
        "date_created",
        "email",
        "gender",
        "name",
        "user_id",
        "username",
        F.col("post.post_id").alias("post_id"),
        F.col("post.location").alias("post_location"),
        F.col("post.post_text").alias("post_text"),
        F.col("post.reactions").alias("post_reaction"),
        F.col("post.shares").alias("no_post_shares"),
        F.col("post.tags").alias("post_tags"),
        parse_iso_time(F.col("post.timestamp")).alias("post_timestamp"),
        F.col("post.comments").alias("post_comments"),
    )


def _batch(batch: str | None) -> list[str]:
    return [batch] if batch else []


def user_dim(records: DataFrame, batch: str | None = None) -> DataFrame:
    """Distinct user attribute rows over all records, users without posts included.

    Text is unchanged (case and white space matter, nulls compare equal); age
    is parsed to int. One user id with two emails gives two rows. With
    ``batch``, that record column is kept in front and rows are distinct per
    batch (as if each batch were built alone).
    """
    return records.select(
        *_batch(batch),
        "user_id", "username", "name", "gender", "email", parse_age("age").alias("age"),
    ).distinct()


ALL_POST_FIELDS = (
    "post_id", "post_text", "location", "timestamp", "shares", "tags", "reactions", "comments",
)


def post_elements(
    records: DataFrame, *extra: str, fields: tuple[str, ...] = ALL_POST_FIELDS
) -> DataFrame:
    """One row per post element (``post`` struct), with chosen record columns.

    With a subset of ``fields``, the post struct is rebuilt from the per-field
    arrays ``posts.<field>`` before exploding. Spark prunes such array
    accesses down to the Parquet scan, so a job reads only the nested fields
    it uses (comment text, the bulk of the data, is read only when needed).
    """
    if tuple(fields) == ALL_POST_FIELDS:
        return records.select(*extra, F.explode("posts").alias("post"))
    zipped = F.arrays_zip(*[F.col(f"posts.{f}").alias(f) for f in fields])
    return records.select(*extra, F.explode(zipped).alias("post"))


def post_dim(records: DataFrame, batch: str | None = None) -> DataFrame:
    """Attributes of every post element, all-null rows dropped, not deduplicated."""
    fields = ("post_id", "post_text", "location", "tags")
    posts = post_elements(records, *_batch(batch), fields=fields).select(
        *_batch(batch),
        F.col("post.post_id").alias("post_id"),
        F.col("post.post_text").alias("post_text"),
        F.col("post.location").alias("post_location"),
        F.col("post.tags").alias("post_tags"),
    )
    return posts.dropna(how="all", subset=["post_id", "post_text", "post_location", "post_tags"])


def comment_elements(records: DataFrame, batch: str | None = None) -> DataFrame:
    """One row per comment element: post_id, comment_text, user_id, time text.

    The text is null if the records were read without it, which saves most of the reading.
    """
    has_text = "comment" in records.schema["posts"].dataType.elementType["comments"].dataType.elementType.names
    per_post = post_elements(records, *_batch(batch), fields=("post_id", "comments")).select(
        *_batch(batch),
        F.col("post.post_id").alias("post_id"),
        F.explode("post.comments").alias("c"),
    )
    return per_post.select(
        *_batch(batch),
        "post_id",
        (F.col("c.comment") if has_text else F.lit(None).cast("string")).alias("comment_text"),
        F.col("c.user_id").alias("user_id"),
        F.col("c.timestamp").alias("time_text"),
    )


def comments_with_key(comments: DataFrame) -> DataFrame:
    """Parse the comment time and add the comment surrogate key."""
    extra = [c for c in comments.columns if c not in ("post_id", "comment_text", "user_id", "time_text")]
    parsed = comments.select(
        *extra,
        "post_id",
        "comment_text",
        "user_id",
        parse_iso_time("time_text").alias("comment_timestamp"),
    )
    return parsed.withColumn(
        "comment_id", comment_key("user_id", "post_id", "comment_timestamp")
    )


def comment_dim(records: DataFrame, batch: str | None = None) -> DataFrame:
    """One row per nested comment, repeats kept, with its hash key."""
    return comments_with_key(comment_elements(records, batch))


def _count(c):
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def engagement_fact(
    records: DataFrame, batch: str | None = None, dedupe: bool = True
) -> DataFrame:
    """Per post copy: shares, six reaction counts, comment and tag counts.

    Post elements need a post id and an author id. Null measures become 0,
    other reaction names are ignored, negative values stay. Identical rows
    collapse; copies that differ in any column stay separate and are never
    summed. ``dedupe=False`` skips the deduplication (one shuffle) for callers
    that only need the set of values, such as the calendar.
    """
    fields = ("post_id", "timestamp", "shares", "tags", "reactions", "comments")
    posts = post_elements(records, *_batch(batch), "user_id", "date_created", fields=fields).where(
        F.col("user_id").isNotNull() & F.col("post.post_id").isNotNull()
    )
    reactions = F.col("post.reactions")
    fact = posts.select(
        *_batch(batch),
        F.col("post.post_id").alias("post_id"),
        "user_id",
        parse_iso_time(F.col("post.timestamp")).alias("post_timestamp"),
        parse_iso_time("date_created").alias("user_created_date"),
        F.coalesce(F.col("post.shares"), F.lit(0).cast("bigint")).alias("no_post_shares"),
        *[
            F.coalesce(F.try_element_at(reactions, F.lit(r)), F.lit(0).cast("bigint")).alias(
                f"{r}_reaction_count"
            )
            for r in REACTIONS
        ],
        _count(F.col("post.comments")).cast("bigint").alias("comments_count"),
        _count(F.col("post.tags")).cast("int").alias("tags_count"),
    )
    return fact.distinct() if dedupe else fact


def calendar_dim(fact: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per distinct non-null post, signup and comment instant, with parts.

    Signups come from the fact, so only authors contribute. The union is
    deduplicated once.
    """
    instants = (
        fact.select(F.col("post_timestamp").alias("datetime"))
        .unionByName(fact.select(F.col("user_created_date").alias("datetime")))
        .unionByName(comments.select(F.col("comment_timestamp").alias("datetime")))
        .where(F.col("datetime").isNotNull())
        .distinct()
    )
    return instants.select(*calendar_parts("datetime"))
