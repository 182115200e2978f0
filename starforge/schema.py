"""Declared schemas, the reaction list and the star-schema table specs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The six reaction names the engagement fact counts, in output order.
REACTIONS = ("angry", "haha", "like", "love", "sad", "wow")

COMMENT_TYPE = T.StructType(
    [
        T.StructField("comment", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

POST_TYPE = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("reactions", T.MapType(T.StringType(), T.LongType())),
        T.StructField("comments", T.ArrayType(COMMENT_TYPE)),
    ]
)

# One exported user document. Every field is nullable; age and times stay text
# and are parsed by the builders, so a bad value becomes null instead of
# failing the read.
USER_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("date_created", T.StringType()),
        T.StructField("posts", T.ArrayType(POST_TYPE)),
    ]
)

# A landed document: the user document plus the landing file and time.
USER_RECORD_SCHEMA = T.StructType(
    USER_DOCUMENT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

USER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

FACT_MEASURES = (
    "no_post_shares",
    *(f"{r}_reaction_count" for r in REACTIONS),
    "comments_count",
    "tags_count",
)


@dataclass(frozen=True)
class StarTable:
    """A star-schema table: its name, warehouse target, load key and checks."""

    name: str
    target: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = field(default_factory=tuple)
    non_negative: tuple[str, ...] = field(default_factory=tuple)


USER_DIM = StarTable("user_dim", "user_d", ("user_id",), ("user_id", "username"), ("age",))
POST_DIM = StarTable("post_dim", "post_d", ("post_id",), ("post_id", "post_text"))
COMMENT_DIM = StarTable(
    "comment_dim", "comment_d", ("comment_id",), ("post_id", "user_id", "comment_timestamp")
)
CALENDAR_DIM = StarTable("calendar_dim", "calendar_d", ("datetime",))
ENGAGEMENT_FACT = StarTable(
    "engagement_fact", "engagement_fact", ("post_id",), ("user_id", "post_id"), FACT_MEASURES
)

# Build and quality-report order; loads go dimensions first, then the fact.
STAR_TABLES = (USER_DIM, POST_DIM, COMMENT_DIM, ENGAGEMENT_FACT, CALENDAR_DIM)
LOAD_ORDER = (USER_DIM, POST_DIM, COMMENT_DIM, CALENDAR_DIM, ENGAGEMENT_FACT)
