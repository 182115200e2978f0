"""Load only rows that pass the quality rules, and account for every row that was built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.warehouse import for_storage, load_incremental
from starforge.schema import LOAD_ORDER, StarTable
from starforge.session import shared_dir, use_utc
from starforge.sources.targets import Target

ACCOUNT_SCHEMA = (
    "table_name string, rows_built bigint, rows_quarantined bigint, rows_repeated bigint, "
    "rows_known bigint, rows_inserted bigint"
)


def failed_rules(spec: StarTable) -> Column:
    """The columns on which a row breaks one of its table's rules; empty if it passes."""
    rules = [(c, F.col(c).isNull()) for c in spec.not_null] + [(c, F.col(c) < 0) for c in spec.non_negative]
    broken = [F.when(rule, F.lit(column)) for column, rule in rules]
    return F.array_compact(F.array(*broken, F.lit(None).cast("string")))


def load_with_quarantine(
    spark: SparkSession, tables: Mapping[str, DataFrame], targets: Mapping[str, Target], quarantine_dir: str
) -> DataFrame:
    """Insert-only load of one copy of each passing row, dimensions before the fact.

    Failing rows go to ``<quarantine_dir>/<target>``, once each, with ``copies`` and the columns they
    ``failed_on``. Returns one account for each target: the rows built are those quarantined, left out as
    repeated, known by key before, and inserted.
    """
    use_utc(spark)
    shared_dir(spark)
    accounts = []
    for spec in LOAD_ORDER:
        rows = for_storage(tables[spec.name])
        distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
        checked = distinct.withColumn("failed_on", failed_rules(spec)).checkpoint()
        passed = F.size("failed_on") == 0
        built, quarantined, accepted = checked.agg(
            F.coalesce(F.sum("copies"), F.lit(0)),
            F.coalesce(F.sum(F.when(~passed, F.col("copies"))), F.lit(0)),
            F.count_if(passed),
        ).first()
        checked.where(~passed).write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/{spec.target}")
        inserted = load_incremental(spark, checked.where(passed).select(*rows.columns), targets[spec.target], spec.key)
        repeated = built - quarantined - accepted
        accounts.append((spec.target, built, quarantined, repeated, accepted - inserted, inserted))
    return spark.createDataFrame(accounts, ACCOUNT_SCHEMA)
