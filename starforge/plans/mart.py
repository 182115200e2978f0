"""The engagement mart: each post once, with its author as they were when it was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import calendar_parts
from starforge.plans.metrics import post_metrics
from starforge.plans.warehouse import scd2_user_history
from starforge.session import job_dir, use_utc
from starforge.sources import read_user_records
from starforge.sources.published import PublishedTarget

AUTHOR = ("username", "gender", "age")


def author_versions_at(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each post with the version of its author that was valid at ``post_timestamp``.

    Earlier posts take the author's first version, posts without a time the current one. Versions are
    joined by user and month, so an author with very many posts and versions doesn't bring all of them together.
    """
    known = history.groupBy("user_id").agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
    as_of = F.greatest("first", F.least(F.coalesce("post_timestamp", "last"), "last"))
    dated = posts.join(known, "user_id", "left").withColumn("as_of", as_of).drop("first", "last")
    months = F.sequence(
        F.trunc("valid_from", "month"), F.trunc(F.coalesce("valid_to", "valid_from"), "month"), F.expr("INTERVAL 1 MONTH")
    )
    versions = history.select("user_id", *AUTHOR, "valid_from", "valid_to", F.explode(months).alias("month"))
    valid = (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
    right = versions.withColumnRenamed("user_id", "author")
    same = (F.col("user_id") == F.col("author")) & (F.trunc("as_of", "month") == F.col("month")) & valid
    return dated.join(right, same, "left").drop("author", "month", "valid_from", "valid_to", "as_of")


def engagement_mart(records: DataFrame) -> DataFrame:
    """One row for each post of the engagement fact: measures, location, calendar parts and author."""
    posts = author_versions_at(post_metrics(records), scd2_user_history(records))
    return posts.select("*", *calendar_parts("post_timestamp")).select(
        "post_id", "post_timestamp", F.col("date").alias("post_date"), "weekday", "hour", "post_location",
        "user_id", *AUTHOR, "tags_count", "reactions", "no_post_shares", "comments_count", "engagement",
    )


def write_engagement_mart(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Replace the stored mart under ``root``, readable all the while, and return it."""
    target = PublishedTarget("engagement_mart", root)
    target.replace(engagement_mart(records))
    return target.read(spark)


def engagement_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart of the landed records."""
    use_utc(spark)
    records = read_user_records(spark, data_dir, comment_text=False)
    return write_engagement_mart(spark, records, job_dir(spark, "engagement_mart", fresh=True))
