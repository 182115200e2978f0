"""Data-quality checks that report findings as rows instead of failing the job.

A table is checked in one pass. Rows are grouped by a digest of all their
columns, so the shuffle carries short digests instead of texts; the groups give the
number of duplicates, and the counts of broken rules are summed along the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "violations", "total_rows", "passed"]


def row_digest(schema: T.StructType) -> Column:
    """SHA-256 of a row: equal for two rows just if all their values are equal, nulls included.

    The entries of a map count in any order.
    """

    def text(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.MapType):
            value = F.array_sort(F.map_entries(value))
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(value, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        return value.cast("string")

    # each value with its length, so that no two rows run together to the same text
    values = [text(f) for f in schema.fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def validate_table(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    non_negative: Sequence[str] = (),
) -> DataFrame:
    """Duplicate, not-null and non-negative checks as one report DataFrame.

    Columns: table_name, check_name, column_name, violations, total_rows,
    passed. 'duplicates' counts rows minus distinct rows with nulls equal;
    'not_null' counts nulls; 'non_negative' counts values below 0 (null and 0
    pass).
    """
    rules = [("not_null", c, F.col(c).isNull()) for c in not_null]
    rules += [("non_negative", c, F.col(c) < 0) for c in non_negative]
    broken = [F.count_if(rule).alias(f"broken{i}") for i, (_, _, rule) in enumerate(rules)]
    grouped = df.groupBy(row_digest(df.schema).alias("digest")).agg(F.count(F.lit(1)).alias("copies"), *broken)
    totals = grouped.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates"),
        *[F.coalesce(F.sum(f"broken{i}"), F.lit(0)).alias(f"broken{i}") for i in range(len(rules))],
    )
    checks = [("duplicates", None, "duplicates")]
    checks += [(check, column, f"broken{i}") for i, (check, column, _) in enumerate(rules)]
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                F.col(metric).alias("violations"),
            )
            for check, column, metric in checks
        ]
    )
    return totals.select("total_rows", F.inline(rows)).select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        "column_name",
        "violations",
        "total_rows",
        (F.col("violations") == 0).alias("passed"),
    )


def check_duplicates(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Report rows minus distinct rows (nulls equal)."""
    return validate_table(df, table_name)


def check_not_null(df: DataFrame, columns: Sequence[str], table_name: str = "table") -> DataFrame:
    """Report the null count of each listed column."""
    return validate_table(df, table_name, not_null=columns).where("check_name = 'not_null'")


def check_non_negative(
    df: DataFrame, columns: Sequence[str], table_name: str = "table"
) -> DataFrame:
    """Report the count of values below zero in each listed column."""
    return validate_table(df, table_name, non_negative=columns).where(
        "check_name = 'non_negative'"
    )
