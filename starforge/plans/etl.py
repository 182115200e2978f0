"""The whole ETL: stage raw JSON, build and validate the star schema, load it.

* ``build_star_schema`` writes the five tables as Parquet, the calendar last
  and from the written fact and comment tables, and publishes the quality
  report next to them.
* ``run_etl`` chains staging, reading with the declared schema, the build and
  the insert-only load in one application; any error stops the run.
* ``load_landing_batches`` loads landed records date by date, in date order;
  ``replay_landing_batches`` is the literal one-load-per-date loop.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import calendar_parts
from starforge.operators import anti_join_new_rows
from starforge.plans.jobs import quality_report
from starforge.plans.star import calendar_dim, comment_dim, engagement_fact, post_dim, user_dim
from starforge.plans.warehouse import for_storage, load_star_schema
from starforge.schema import LOAD_ORDER, STAR_TABLES
from starforge.session import shared_dir, use_utc
from starforge.sources.files import scan_nested_json, stage_raw_json, write_parquet
from starforge.sources.targets import Target

log = logging.getLogger(__name__)

BUILD_RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def build_star_schema(
    spark: SparkSession, records: DataFrame, out_dir: str, partitions: int | None = None
) -> DataFrame:
    """Build, write and check the five star tables of nested records under ``out_dir``."""
    use_utc(spark)
    tables = {
        "user_dim": user_dim(records),
        "post_dim": post_dim(records),
        "comment_dim": comment_dim(records),
        "engagement_fact": engagement_fact(records),
    }
    return write_star_schema(spark, tables, out_dir, partitions)


def write_star_schema(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str, partitions: int | None = None
) -> DataFrame:
    """Write and check five star tables, given all but the calendar.

    Each table replaces ``<out_dir>/<table_name>``; the four independent
    tables are written as concurrent jobs, and the calendar is built last,
    from the written fact and comment tables. The quality report is
    written to ``<out_dir>/quality_report`` and logged; findings never stop
    the job. Returns (table_name, row_count) for the five tables.
    """
    out_dir = out_dir.rstrip("/")
    # The four tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [
            pool.submit(write_parquet, table, f"{out_dir}/{name}", partitions) for name, table in tables.items()
        ]
        for w in writes:
            w.result()
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}
    write_parquet(
        calendar_dim(written["engagement_fact"], written["comment_dim"]),
        f"{out_dir}/calendar_dim",
        partitions,
    )
    written["calendar_dim"] = spark.read.parquet(f"{out_dir}/calendar_dim")

    report_path = f"{out_dir}/quality_report"
    quality_report(written).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    for row in report.where(~F.col("passed")).collect():
        log.warning(
            "quality: %s %s %s has %d violations",
            row.table_name, row.check_name, row.column_name, row.violations,
        )
    counts = report.where(F.col("check_name") == "duplicates").select(
        "table_name", F.col("total_rows").alias("row_count")
    )
    order = {t.name: i for i, t in enumerate(STAR_TABLES)}
    rows = sorted(((r.table_name, r.row_count) for r in counts.collect()), key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, BUILD_RESULT_SCHEMA)


def read_star_schema(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The five written star tables, by name."""
    out_dir = out_dir.rstrip("/")
    return {t.name: spark.read.parquet(f"{out_dir}/{t.name}") for t in STAR_TABLES}


def run_etl(
    spark: SparkSession,
    export_uri: str,
    work_dir: str,
    targets: Mapping[str, Target],
    multi_line: bool = False,
) -> DataFrame:
    """Stage, read, build, check and load in one application.

    ``export_uri`` is the exported JSON (an array file with ``multi_line``, or
    JSON Lines). Staging rewrites it as splittable JSON Lines under
    ``<work_dir>/staged``; the star schema goes to ``<work_dir>/star``; the
    load appends unseen rows to ``targets``. Errors propagate: a failed stage
    stops the run before later stages. Returns (table_name, rows_inserted).
    """
    use_utc(spark)
    work_dir = work_dir.rstrip("/")
    staged = f"{work_dir}/staged"
    stage_raw_json(spark, export_uri, staged, multi_line=multi_line)
    records = scan_nested_json(spark, staged)
    build_star_schema(spark, records, f"{work_dir}/star")
    return load_star_schema(spark, read_star_schema(spark, f"{work_dir}/star"), targets)


LOAD_ACCOUNT_SCHEMA = "table_name string, rows_built bigint, rows_inserted bigint, rows_after bigint"


def run_etl_array_export(
    spark: SparkSession, export_uri: str, work_dir: str, targets: Mapping[str, Target]
) -> DataFrame:
    """The whole job on exported files that each hold one JSON array of user documents.

    A file that was cut short, even to nothing, stops the job before anything is built or loaded. Returns for
    each target the rows built for it, the rows inserted, and the rows it holds afterwards.
    """
    inserted = run_etl(spark, export_uri, work_dir, targets, multi_line=True).collect()
    tables = read_star_schema(spark, f"{work_dir.rstrip('/')}/star")
    built = {t.target: tables[t.name] for t in LOAD_ORDER}
    rows = [
        (r.table_name, built[r.table_name].count(), r.rows_inserted, targets[r.table_name].read(spark).count())
        for r in inserted
    ]
    return spark.createDataFrame(rows, LOAD_ACCOUNT_SCHEMA)


def rerun_etl(
    spark: SparkSession, export_uri: str, work_dir: str, targets: Mapping[str, Target]
) -> DataFrame:
    """Run the ETL twice on the same input; the second run must insert nothing.

    Returns per target the rows inserted by each run and the rows stored after.
    """
    work_dir = work_dir.rstrip("/")
    first = {r.table_name: r.rows_inserted for r in run_etl(spark, export_uri, f"{work_dir}/run1", targets).collect()}
    second = {r.table_name: r.rows_inserted for r in run_etl(spark, export_uri, f"{work_dir}/run2", targets).collect()}
    rows = [
        (name, first[name], second[name], targets[name].read(spark).count()) for name in first
    ]
    schema = "table_name string, rows_inserted_first bigint, rows_inserted_second bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def landing_dates(records: DataFrame) -> list:
    """The distinct UTC landing dates, ascending (one small aggregate)."""
    dates = records.select(landing_date().alias("d")).distinct()
    return [r.d for r in dates.orderBy("d").collect()]


def batch_star_tables(batch: DataFrame) -> dict[str, DataFrame]:
    """The five star tables built from one batch of records alone."""
    fact = engagement_fact(batch)
    comments = comment_dim(batch)
    return {
        "user_dim": user_dim(batch),
        "post_dim": post_dim(batch),
        "comment_dim": comments,
        "engagement_fact": fact,
        "calendar_dim": calendar_dim(engagement_fact(batch, dedupe=False), comments),
    }


def records_landed_on(records: DataFrame, day) -> DataFrame:
    """The records whose landed_at falls on the UTC date ``day``."""
    start = F.to_timestamp(F.lit(day.isoformat()))
    end = F.to_timestamp(F.lit(day.isoformat())) + F.expr("INTERVAL 1 DAY")
    return records.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))


def load_batch(
    spark: SparkSession, batch: DataFrame, targets: Mapping[str, Target], **load_args
) -> DataFrame:
    """Build one batch's star tables and load them insert-only."""
    return load_star_schema(spark, batch_star_tables(batch), targets, **load_args)


def replay_landing_batches(
    spark: SparkSession, records: DataFrame, targets: Mapping[str, Target]
) -> DataFrame:
    """One star-schema build and insert-only load per landing date, in date order.

    The literal replay: one Spark load per date and table. Its results equal
    ``load_landing_batches``, which computes all dates in one pass.
    """
    use_utc(spark)
    rows = []
    for day in landing_dates(records):
        result = load_batch(spark, records_landed_on(records, day), targets)
        rows.extend((day, r.table_name, r.rows_inserted) for r in result.collect())
    return spark.createDataFrame(rows, LANDING_RESULT_SCHEMA)


LANDING_RESULT_SCHEMA = "landing_date date, table_name string, rows_inserted bigint"


def landing_date() -> Column:
    """The UTC date on which a record landed; a record without a time stops the job instead of being left out."""
    missing = F.raise_error(F.lit("a record has no landed_at")).cast("date")
    return F.when(F.col("landed_at").isNull(), missing).otherwise(F.to_date("landed_at"))


def dated_star_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Every landing date's five star tables at once, tagged with ``landing_date``.

    Each date's tables equal those built from that date's records alone: the
    builders carry the date through and deduplicate per date, and the
    calendar takes each date's own instants.
    """
    dated = records.withColumn("landing_date", landing_date())
    fact = engagement_fact(dated, batch="landing_date")
    comments = comment_dim(dated, batch="landing_date")
    instants = (
        fact.select("landing_date", F.col("post_timestamp").alias("t"))
        .unionByName(fact.select("landing_date", F.col("user_created_date").alias("t")))
        .unionByName(comments.select("landing_date", F.col("comment_timestamp").alias("t")))
        .where(F.col("t").isNotNull())
        .distinct()
    )
    return {
        "user_dim": user_dim(dated, batch="landing_date"),
        "post_dim": post_dim(dated, batch="landing_date"),
        "comment_dim": comments,
        "engagement_fact": fact,
        "calendar_dim": instants.select("landing_date", *calendar_parts("t")),
    }


def load_landing_batches(
    spark: SparkSession, records: DataFrame, targets: Mapping[str, Target]
) -> DataFrame:
    """Insert-only loads of each landing date's star tables, in date order, in one pass.

    Replaying dates in order inserts a row exactly when its date is the first
    landing date holding its key and the key was not stored before the first
    date (all rows of that first date are inserted, repeats included). That
    rule is computed for all dates at once: per table one aggregation finds
    each key's first date, a semi join keeps the rows of that date, and one
    null-safe anti join drops keys already stored. Each target then gets one
    append. Returns (landing_date, table_name, rows_inserted) for every date
    and target, zeros included.
    """
    use_utc(spark)
    shared_dir(spark)
    tables = dated_star_tables(records)
    dates = records.select(landing_date().alias("landing_date")).distinct()

    def load(spec) -> DataFrame:
        rows = for_storage(tables[spec.name])
        first = rows.groupBy(*[F.col(k) for k in spec.key]).agg(
            F.min("landing_date").alias("__first")
        )
        cond = [rows[k].eqNullSafe(first[k]) for k in spec.key]
        cond.append(rows["landing_date"] == first["__first"])
        inserted = rows.join(first, cond, "left_semi")
        target = targets[spec.target]
        if target.exists(spark):
            key_schema = T.StructType([rows.schema[k] for k in spec.key])
            inserted = anti_join_new_rows(inserted, target.read_keys(spark, key_schema), spec.key)
        # Materialized before the append: afterwards the target holds these keys.
        inserted = inserted.checkpoint(eager=True)
        out = inserted.drop("landing_date")
        if target.commits_per_partition:
            out = out.repartition(*[F.col(k) for k in spec.key])
        target.append(out)
        per_date = inserted.groupBy("landing_date").agg(F.count(F.lit(1)).alias("n"))
        return dates.join(per_date, "landing_date", "left").select(
            "landing_date",
            F.lit(spec.target).alias("table_name"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_inserted"),
        )

    # The dimension targets are independent: load them concurrently, then the fact.
    dimensions = [spec for spec in LOAD_ORDER if spec.target != "engagement_fact"]
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        counts = list(pool.map(load, dimensions))
    counts += [load(spec) for spec in LOAD_ORDER if spec.target == "engagement_fact"]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.checkpoint(eager=True)
