"""Warehouse maintenance: insert-only loads, merges, history and rewrites.

Loads never update or delete stored rows. Each attempt works out anew which
rows are still missing (a null-safe anti join on the key), so a retry or a
restart after a partial write stores nothing twice.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import parse_age
from starforge.functions.scalars import json_list_text
from starforge.operators import anti_join_new_rows, pivot_sum
from starforge.plans.star import engagement_fact, post_elements
from starforge.schema import LOAD_ORDER
from starforge.session import shared_dir
from starforge.sources.published import PublishedTarget
from starforge.sources.targets import ParquetTarget, Target

log = logging.getLogger(__name__)

T_ = TypeVar("T_")

LOAD_RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_inserted", T.LongType())]
)


def parquet_warehouse(root: str) -> dict[str, Target]:
    """Parquet targets for the five star tables under one folder."""
    root = root.rstrip("/")
    return {t.target: ParquetTarget(t.target, f"{root}/{t.target}") for t in LOAD_ORDER}


def for_storage(df: DataFrame) -> DataFrame:
    """List columns become JSON array text, the warehouse's storage form."""
    return df.select(*[_stored(f) for f in df.schema.fields])


def _stored(f: T.StructField) -> Column:
    if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
        return json_list_text(f.name).alias(f.name)
    if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(f.name)).alias(f.name)
    return F.col(f.name)


def load_incremental(
    spark: SparkSession,
    df: DataFrame,
    target: Target,
    keys: tuple[str, ...],
    attempts: int = 3,
    wait_seconds: float = 3.0,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Append the rows of ``df`` whose key the target does not hold yet.

    Everything is appended when the target is absent (it is created). Keys
    match exactly and null-safely; only the target's key columns are read.
    Rows are not deduplicated within the batch and stored rows are never
    changed. For targets that commit each partition separately (JDBC), rows
    are hash-partitioned by key first, so rows sharing a key are written and
    committed by one task.
    Up to ``attempts`` tries, ``wait_seconds`` apart; each try recomputes the
    missing rows, and the last failure is raised. Returns rows inserted.
    """
    rows = for_storage(df)
    key_schema = T.StructType([rows.schema[k] for k in keys])

    def attempt() -> int:
        if target.exists(spark):
            new = anti_join_new_rows(rows, target.read_keys(spark, key_schema), keys)
        else:
            new = rows
        if target.commits_per_partition:
            new = new.repartition(*[F.col(k) for k in keys])
        counter = Observation(f"inserted_{target.name}_{time.time_ns()}")
        target.append(new.observe(counter, F.count(F.lit(1)).alias("rows")))
        return int(counter.get.get("rows", 0))

    return with_retry(attempt, f"load of {target.name}", attempts, wait_seconds, sleep)


def with_retry(
    action: Callable[[], T_],
    label: str,
    attempts: int = 3,
    wait_seconds: float = 3.0,
    sleep: Callable[[float], None] = time.sleep,
) -> T_:
    """Run ``action`` up to ``attempts`` times, ``wait_seconds`` apart.

    The last failure is raised, never reported as success. ``action`` must
    recompute its work on each call (loads recompute their missing rows).
    """
    for n in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if n == attempts:
                raise
            log.warning("%s failed (attempt %d of %d)", label, n, attempts)
            sleep(wait_seconds)
    raise ValueError("attempts must be at least 1")


def load_star_schema(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    targets: Mapping[str, Target],
    attempts: int = 3,
    wait_seconds: float = 3.0,
    sleep: Callable[[float], None] = time.sleep,
    concurrent_dimensions: bool = True,
) -> DataFrame:
    """Insert-only load of the five star tables, dimensions before the fact.

    ``tables`` maps star table names (user_dim, ...) to DataFrames, ``targets``
    maps warehouse names (user_d, ...) to targets. With
    ``concurrent_dimensions`` the four dimension loads run as concurrent Spark
    jobs (they are independent), and the fact is loaded after all of them.
    Returns (table_name, rows_inserted) per target.
    """

    def load(spec) -> tuple[str, int]:
        inserted = load_incremental(
            spark, tables[spec.name], targets[spec.target], spec.key, attempts, wait_seconds, sleep
        )
        return spec.target, inserted

    dimensions = [spec for spec in LOAD_ORDER if spec.target != "engagement_fact"]
    facts = [spec for spec in LOAD_ORDER if spec.target == "engagement_fact"]
    if concurrent_dimensions:
        with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
            results = list(pool.map(load, dimensions))
    else:
        results = [load(spec) for spec in dimensions]
    results += [load(spec) for spec in facts]
    return spark.createDataFrame(results, LOAD_RESULT_SCHEMA)


def preview_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    stored: Mapping[str, DataFrame],
) -> DataFrame:
    """Rows each target would receive from an insert-only load, without writing.

    ``stored`` maps warehouse names to their current contents; a target not in
    it counts as absent, so all of its rows would be inserted. Returns
    (table_name, rows_to_insert, rows_stored) in load order, computed in one
    job.
    """
    parts = []
    for spec in LOAD_ORDER:
        rows = tables[spec.name]
        current = stored.get(spec.target)
        new = anti_join_new_rows(rows, current, spec.key) if current is not None else rows
        flags = new.select(F.lit(1).alias("new"), F.lit(0).alias("old"))
        if current is not None:
            flags = flags.unionByName(current.select(F.lit(0).alias("new"), F.lit(1).alias("old")))
        parts.append(
            flags.agg(
                F.lit(spec.target).alias("table_name"),
                F.coalesce(F.sum("new"), F.lit(0)).cast("bigint").alias("rows_to_insert"),
                F.coalesce(F.sum("old"), F.lit(0)).cast("bigint").alias("rows_stored"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut lineage to the source files by checkpointing to the shared folder."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal) with ``copies``, its stored count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_warehouse_posts(spark: SparkSession, target: PublishedTarget) -> DataFrame:
    """Replace a post table by one copy of each row; report the copies."""
    counted = _materialize(spark, dedupe_rows(target.read(spark)))
    target.replace(counted.drop("copies"))
    return counted


def latest_user_versions(records: DataFrame) -> DataFrame:
    """Per non-null user id, the attributes of its latest record.

    Latest is the greatest landed_at, then source_file, then email, username,
    name, gender and age text, nulls lowest: one struct max per user, no sort.
    """
    order = F.struct("landed_at", "source_file", "email", "username", "name", "gender", "age")
    latest = (
        records.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(order).alias("r"))
    )
    return latest.select(
        "user_id",
        F.col("r.username").alias("username"),
        F.col("r.name").alias("name"),
        F.col("r.gender").alias("gender"),
        F.col("r.email").alias("email"),
        parse_age(F.col("r.age")).alias("age"),
    )


def merge_latest_users(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The user table after merging each user's latest record version.

    Stored rows of a merged user id are replaced by one current row; other
    stored rows (null ids included) stay as they are.
    """
    latest = latest_user_versions(records)
    kept = stored.join(latest.select("user_id"), "user_id", "left_anti")
    return kept.select(*latest.columns).unionByName(latest)


def upsert_user_dim(spark: SparkSession, records: DataFrame, target: PublishedTarget) -> DataFrame:
    """Update changed users in place and insert new ones; returns the new table."""
    target.replace(merge_latest_users(target.read(spark), records))
    return target.read(spark)


def scd2_user_history(records: DataFrame) -> DataFrame:
    """Dated versions of each user's attributes as they changed across records.

    Records are ordered per user by landed_at, then source_file, email,
    username, name, gender and age text (nulls first). A version is a maximal
    run of consecutive records with equal attributes (nulls equal, age
    parsed). Returns valid_from (the run's first landed_at), valid_to (the
    next version's valid_from) and is_current.

    A user may own a large share of all records, so no window runs over all
    of one user's records: runs are found inside (user, landing day)
    partitions, and only each day's first and last record are compared
    across days, on one row per (user, day).
    """
    attrs = ["username", "name", "gender", "email", "age"]
    order = ["landed_at", "source_file", "email", "username", "name", "gender", "age_text"]
    rows = records.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "username",
        "name",
        "gender",
        "email",
        F.col("age").alias("age_text"),
        parse_age("age").alias("age"),
        "landed_at",
        "source_file",
        F.to_date("landed_at").alias("day"),
    )

    def same(left, right) -> Column:
        out = None
        for a in attrs:
            cond = left[a].eqNullSafe(right[a])
            out = cond if out is None else out & cond
        return out

    w_day = Window.partitionBy("user_id", "day").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev = F.struct(*[F.lag(a).over(w_day).alias(a) for a in attrs])
    local = rows.withColumn("first_in_day", F.row_number().over(w_day) == 1).withColumn(
        "differs_from_prev", ~same(F.struct(*attrs), prev)
    )

    # One row per (user, day): its first and last record's attributes.
    key = F.struct(*[F.col(c) for c in order], *[F.col(a).alias(f"v_{a}") for a in attrs])
    days = rows.groupBy("user_id", "day").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    w_days = Window.partitionBy("user_id").orderBy("day")
    first_attrs = F.struct(*[F.col(f"first.v_{a}").alias(a) for a in attrs])
    prev_last = F.lag(F.struct(*[F.col(f"last.v_{a}").alias(a) for a in attrs])).over(w_days)
    day_starts = days.select(
        "user_id",
        "day",
        (prev_last.isNull() | ~same(first_attrs, prev_last)).alias("day_starts_version"),
    )

    starts = (
        local.join(day_starts, ["user_id", "day"])
        .where(
            (F.col("first_in_day") & F.col("day_starts_version"))
            | (~F.col("first_in_day") & F.col("differs_from_prev"))
        )
        .select("user_id", *attrs, "landed_at", "day", *[c for c in order if c not in attrs + ["landed_at"]])
    )
    w_starts = Window.partitionBy("user_id", "day").orderBy(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    with_next = starts.withColumn("next_same_day", F.lead("landed_at").over(w_starts))
    first_start = with_next.groupBy("user_id", "day").agg(F.min("landed_at").alias("first_start"))
    next_day = first_start.select(
        "user_id",
        "day",
        F.lead("first_start").over(Window.partitionBy("user_id").orderBy("day")).alias("next_day_start"),
    )
    out = with_next.join(next_day, ["user_id", "day"])
    valid_to = F.coalesce(F.col("next_same_day"), F.col("next_day_start"))
    return out.select(
        "user_id",
        *attrs,
        F.col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def write_fact_partitioned_by_month(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write the engagement fact partitioned by post month; read it back.

    ``post_month`` is the first day of the UTC month of the post time; rows
    without a post time form their own (null) partition. Readers filtering on
    ``post_month`` prune to the matching folders.
    """
    fact = engagement_fact(records).withColumn("post_month", F.trunc("post_timestamp", "month"))
    dealt = fact.hint("rebalance", "post_month")  # a large month goes to several tasks
    dealt.write.mode("overwrite").partitionBy("post_month").parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


def pivot_discovered_reactions(records: DataFrame) -> DataFrame:
    """Per post id, one column per reaction name found in the data.

    A post exported several times counts with its highest number of each
    reaction. The names are discovered with one small distinct query before the
    pivot. Names that differ only in case, or equal ``post_id``, get a number
    (``like_2``), so that the result can be stored.
    """
    entries = post_elements(records, fields=("post_id", "reactions")).where(
        F.col("post.post_id").isNotNull()
    ).select(
        F.col("post.post_id").alias("post_id"),
        F.explode("post.reactions").alias("reaction", "n"),
    )
    highest = (
        entries.where(F.col("reaction").isNotNull())
        .groupBy("post_id", "reaction")
        .agg(F.max("n").alias("n"))
    )
    names = sorted(r[0] for r in highest.select("reaction").distinct().collect())
    columns = ["post_id"]
    for name in names:
        taken = {c.lower() for c in columns}
        spellings = chain([name], (f"{name}_{k}" for k in count(2)))
        columns.append(next(c for c in spellings if c.lower() not in taken))
    return pivot_sum(highest, ["post_id"], "reaction", "n", names).toDF(*columns)
