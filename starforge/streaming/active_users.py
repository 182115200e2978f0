"""How many users are active in each hour, estimated from one mergeable sketch an hour.

A sketch of distinct users can be merged with another without counting anybody twice. So landed
records only add to the sketches of the hours they mention, however late they land, and a trigger that is
repeated after a stop changes nothing. No list of users is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.star import comment_dim, engagement_fact
from starforge.session import use_utc
from starforge.sources.published import KeyedTable
from starforge.streaming.records import read_landed_stream, run_to_end

# 2 ** 12 registers: a standard error of about 1.6% in busy hours; quiet hours are nearly exact
SKETCH_BITS = 12

SKETCHES = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("commenters", T.BinaryType()),
        T.StructField("active_users", T.BinaryType()),
    ]
)


def hourly_sketches(records: DataFrame) -> DataFrame:
    """Per UTC hour, a sketch of the users who commented and one of those who posted or commented."""
    comments = comment_dim(records).select("user_id", F.col("comment_timestamp").alias("at"), F.lit(True).alias("comment"))
    posts = engagement_fact(records, dedupe=False).select(
        "user_id", F.col("post_timestamp").alias("at"), F.lit(False).alias("comment")
    )
    active = comments.unionByName(posts).where("user_id IS NOT NULL AND at IS NOT NULL")
    commenter = F.when(F.col("comment"), F.col("user_id"))
    return active.groupBy(F.date_trunc("hour", "at").alias("hour_start")).agg(
        F.hll_sketch_agg(commenter, SKETCH_BITS).alias("commenters"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("active_users"),
    )


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One row for each hour, with its sketches merged."""
    return sketches.groupBy("hour_start").agg(
        F.hll_union_agg("commenters").alias("commenters"), F.hll_union_agg("active_users").alias("active_users")
    )


def hourly_table(root: str, parts: int = 16) -> KeyedTable:
    """The stored sketches."""
    return KeyedTable(root, SKETCHES, ("hour_start",), parts)


def stream_hourly_active_users(
    spark: SparkSession, landing_uri: str, table: KeyedTable, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Add all landed files that weren't read before to the stored sketches."""
    use_utc(spark)
    records = read_landed_stream(spark, landing_uri, files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.update(hourly_sketches(batch), merged_sketches)

    run_to_end(records.writeStream.foreachBatch(update), checkpoint)


def hourly_active_users(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The estimated number of commenters and of active users in each hour."""
    estimates = [F.hll_sketch_estimate(c).alias(c) for c in ("commenters", "active_users")]
    return table.read(spark).select("hour_start", *estimates)
