"""Keep stored tables current: publish rebuilt star tables, erase users, refresh the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.analytics import commenter_leaderboard
from starforge.plans.etl import build_star_schema, read_star_schema
from starforge.plans.star import engagement_fact
from starforge.schema import FACT_MEASURES, STAR_TABLES
from starforge.session import job_dir, use_utc
from starforge.sources import read_user_records
from starforge.sources.published import KeyedTable, PublishedFolder


def publish_star_schema(spark: SparkSession, records: DataFrame, store: PublishedFolder) -> DataFrame:
    """Rebuild the five star tables and switch readers to all of them at once.

    If the build stops midway, readers keep the earlier tables, and running it again finishes
    the work. Returns (table_name, row_count).
    """
    built = build_star_schema(spark, records, store.spare(spark))
    store.publish(spark)
    return built


def published_star_schema(spark: SparkSession, store: PublishedFolder) -> dict[str, DataFrame]:
    """The five tables of the latest publication, by name."""
    return read_star_schema(spark, store.current(spark))


# Erasing users -------------------------------------------------------------------


def without_users(records: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """The records as if some users had never had an account nor commented; null ids stay."""

    def stays(user_id):
        return user_id.isNull() | ~user_id.isin(list(user_ids))

    def cleaned(post):
        return post.withField("comments", F.filter(post["comments"], lambda comment: stays(comment["user_id"])))

    return records.where(stays(F.col("user_id"))).withColumn("posts", F.transform("posts", cleaned))


def erase_users(
    spark: SparkSession, records: DataFrame, store: PublishedFolder, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Erase users and all that was derived from them from the published star tables.

    ``records`` are those that the tables were built from; the tables are rebuilt without the users'
    records and comments, since counts and instants of other users' posts depend on them too. Once
    readers have switched, the earlier copy of each table is overwritten with no rows. By default the ten most
    active commenters are erased. Returns (table_name, rows_before, rows_after).
    """
    use_utc(spark)
    if user_ids is None:
        user_ids = [r.user_id for r in commenter_leaderboard(records, 10).collect()]
    before = {name: table.count() for name, table in published_star_schema(spark, store).items()}
    built = publish_star_schema(spark, without_users(records, user_ids), store).collect()
    tables = published_star_schema(spark, store)
    for name, table in tables.items():
        spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{store.spare(spark)}/{name}")
    rows = [(r.table_name, before[r.table_name], r.row_count) for r in built]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# Refreshing the fact ---------------------------------------------------------------

FACT_COLUMNS = ("post_id", "user_id", "post_timestamp", "user_created_date", *FACT_MEASURES)


def stored_fact(root: str, parts: int = 64) -> KeyedTable:
    """The engagement fact with one row for each post, and the landing it came from."""
    kinds = {
        "post_timestamp": T.TimestampType(), "user_created_date": T.TimestampType(), "tags_count": T.IntegerType(),
        "post_id": T.StringType(), "user_id": T.StringType(),
    }
    fields = [T.StructField(c, kinds.get(c, T.LongType())) for c in FACT_COLUMNS]
    landing = [T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
    return KeyedTable(root, T.StructType([*fields, *landing]), ("post_id",), parts)


def newest_posts(rows: DataFrame) -> DataFrame:
    """Each post's row of the latest landing; ties go to the greater file name, then to the greater row."""
    order = F.struct("landed_at", "source_file", *FACT_COLUMNS[1:])
    newest = rows.groupBy("post_id").agg(F.max(order).alias("newest"))
    return newest.select("post_id", "newest.*").select(*rows.columns)


def refresh_engagement_fact(records: DataFrame, fact: KeyedTable) -> None:
    """Update the stored fact with newly landed records.

    A post exported again replaces its earlier row whole, even with lower counts, unless a later landing is already stored. So
    the order of batches doesn't matter, and a batch applied twice changes nothing.
    """
    use_utc(records.sparkSession)
    landed = records.withColumn("landing", F.struct("landed_at", "source_file"))
    rows = engagement_fact(landed, batch="landing", dedupe=False).select(*FACT_COLUMNS, "landing.*")
    fact.update(newest_posts(rows), newest_posts)


def refresh_by_month(records: DataFrame, fact: KeyedTable) -> DataFrame:
    """One update of the stored fact for each month of landing, in order; returns the fact."""
    use_utc(records.sparkSession)
    month = F.trunc("landed_at", "month")
    for landed in sorted(r.month for r in records.select(month.alias("month")).distinct().collect()):
        refresh_engagement_fact(records.where(month == F.lit(landed)), fact)
    return fact.read(records.sparkSession).drop("source_file")


def refreshed_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after one update for each month in which records landed."""
    fact = stored_fact(job_dir(spark, "current_fact", fresh=True))
    return refresh_by_month(read_user_records(spark, data_dir, comment_text=False), fact)
