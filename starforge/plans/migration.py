"""Migrate the legacy flat table into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import legacy
from starforge.plans.etl import read_star_schema, write_star_schema
from starforge.plans.warehouse import load_star_schema
from starforge.schema import LOAD_ORDER
from starforge.session import use_utc
from starforge.sources.targets import Target


def migrate_legacy_posts(
    spark: SparkSession, staged: DataFrame, work_dir: str, targets: Mapping[str, Target]
) -> DataFrame:
    """Build the five star tables from the flat table, check them, and load them insert-only.

    The tables and their quality report go to ``work_dir``. Stored rows never change, and a second run inserts
    nothing. Returns (table_name, rows_built, rows_inserted) for each target.
    """
    use_utc(spark)
    tables = {
        "user_dim": legacy.user_dim_from_text(staged),
        "post_dim": legacy.post_dim_from_text(staged),
        "comment_dim": legacy.comment_dim_from_text(staged),
        "engagement_fact": legacy.engagement_fact_from_text(staged),
    }
    built = {r.table_name: r.row_count for r in write_star_schema(spark, tables, work_dir).collect()}
    inserted = load_star_schema(spark, read_star_schema(spark, work_dir), targets).collect()
    names = {t.target: t.name for t in LOAD_ORDER}
    rows = [(r.table_name, built[names[r.table_name]], r.rows_inserted) for r in inserted]
    return spark.createDataFrame(rows, "table_name string, rows_built bigint, rows_inserted bigint")
