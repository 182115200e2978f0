"""Structured Streaming over landed user-record files.

Landed files are read as a file stream with the declared record schema, one
or more files per trigger in landing order. Progress lives in a checkpoint
folder, so a stopped query restarts where it left off.

* ``stream_engagement_fact`` appends engagement-fact rows to a Parquet sink;
  a streaming deduplication over all fact columns makes sure no row is ever
  emitted twice, however late its record lands.
* ``stream_insert_only_load`` builds and loads the star schema once per
  trigger through ``foreachBatch``; the insert-only load is idempotent, so a
  replayed batch stores nothing twice.
* ``stream_hourly_comment_counts`` keeps the distinct comments seen so far in
  a table and recomputes only the days a batch touched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starforge.operators import anti_join_new_rows
from starforge.plans.etl import load_landing_batches
from starforge.plans.star import comment_dim, engagement_fact
from starforge.schema import USER_RECORD_SCHEMA
from starforge.session import shared_dir, use_utc
from starforge.sources.files import JSON_TIME_FORMAT
from starforge.sources.targets import ParquetTarget, Target


def read_landed_stream(
    spark: SparkSession, landing_uri: str, files_per_trigger: int | None = None, fmt: str = "json"
) -> DataFrame:
    """Landed record files as a stream, oldest file first, with the declared schema.

    ``files_per_trigger`` caps the files per micro-batch (None: all files
    present when the trigger starts).
    """
    # files count by what they hold, however much older than the newest one they are dated
    reader = spark.readStream.schema(USER_RECORD_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIME_FORMAT)
    return reader.format(fmt).load(landing_uri)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all files present now, with progress saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_engagement_fact(
    spark: SparkSession, landing_uri: str, sink_path: str, checkpoint: str
) -> None:
    """Append new, never-seen engagement-fact rows to a Parquet sink.

    Runs until the files present now are processed (``availableNow``); a later
    call with the same checkpoint resumes with files that arrived since. No
    watermark: records landing weeks late still produce their rows, so the
    deduplication state keeps every distinct fact row (use a disk-backed
    state store, such as RocksDB, for large inputs).
    """
    use_utc(spark)
    records = read_landed_stream(spark, landing_uri)
    writer = engagement_fact(records).writeStream.format("parquet").option("path", sink_path)
    run_to_end(writer.outputMode("append"), checkpoint)


def stream_insert_only_load(
    spark: SparkSession,
    landing_uri: str,
    targets: Mapping[str, Target],
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Build and load the five star tables of each landing date, insert-only.

    A trigger takes all files present and loads their landing dates in date
    order, each as one batch however many files it came in. A trigger that is
    repeated after a stop stores nothing twice.
    """
    use_utc(spark)
    records = read_landed_stream(spark, landing_uri, files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        # The five builders all read the batch; keep it in memory for the trigger.
        batch.persist()
        try:
            load_landing_batches(batch.sparkSession, batch, targets)
        finally:
            batch.unpersist()

    run_to_end(records.writeStream.foreachBatch(load), checkpoint)


COMMENT_KEY = ("post_id", "user_id", "comment_text", "comment_timestamp")
SEEN_COMMENTS = "post_id string, user_id string, comment_text string, comment_timestamp timestamp, day date"
HOURLY_COUNTS = "hour_start timestamp, comments bigint, commenters bigint, day date"


def hourly_comment_counts(comments: DataFrame) -> DataFrame:
    """Per UTC hour: distinct comment rows and distinct non-null commenters."""
    timed = comments.where(F.col("comment_timestamp").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "comment_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("user_id").alias("commenters")
    )


def stream_hourly_comment_counts(
    spark: SparkSession, landing_uri: str, state_dir: str, checkpoint: str
) -> None:
    """Maintain per-hour comment and commenter counts as records land.

    ``<state_dir>/comments`` holds each distinct comment once, partitioned by
    comment day; ``<state_dir>/hourly`` holds the counts, partitioned by day.
    Each trigger appends the comments not seen before and rewrites all days that
    its comments fall on, known ones included, so late records update their hours
    and a trigger repeated after a stop between the two writes makes up the second.
    """
    use_utc(spark)
    seen_path = f"{state_dir.rstrip('/')}/comments"
    hourly_path = f"{state_dir.rstrip('/')}/hourly"
    records = read_landed_stream(spark, landing_uri)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        shared_dir(session)
        timed = comment_dim(batch).select(*COMMENT_KEY).where(F.col("comment_timestamp").isNotNull()).distinct()
        timed = timed.withColumn("day", F.to_date("comment_timestamp")).checkpoint(eager=True)
        days = [r.day for r in timed.select("day").distinct().collect()]
        if not days:
            return
        seen = session.read.schema(SEEN_COMMENTS)
        if ParquetTarget("comments", seen_path).exists(session):
            timed = anti_join_new_rows(timed, seen.parquet(seen_path).where(F.col("day").isin(days)), COMMENT_KEY)
        timed.write.mode("append").partitionBy("day").parquet(seen_path)
        counts = hourly_comment_counts(seen.parquet(seen_path).where(F.col("day").isin(days)))
        (
            counts.withColumn("day", F.to_date("hour_start"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(hourly_path)
        )

    run_to_end(records.writeStream.foreachBatch(update), checkpoint)


def read_hourly_comment_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained hourly counts; none before the first comment."""
    stored = ParquetTarget("hourly", f"{state_dir.rstrip('/')}/hourly")
    if not stored.exists(spark):
        return spark.createDataFrame([], HOURLY_COUNTS).drop("day")
    return spark.read.schema(HOURLY_COUNTS).parquet(stored.path).drop("day")
