"""Totals over rows in a global order, with the rows spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tasks import StoredTable


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal columns, null matching null; the columns come from the left side."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    same = reduce(and_, (left[c].eqNullSafe(renamed[f"_right_{c}"]) for c in columns))
    return left.join(renamed, same, how).drop(*[f"_right_{c}" for c in columns])


def running_totals(
    table: DataFrame, name: str, order: Sequence[Column], amount: str | None = None, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the total of ``amount`` over a group's earlier rows, and a unique ``row_id``.

    Without an ``amount`` each row counts as one, so ``before`` numbers the rows
    from 0. The rows are sorted by range, so a large group is spread over many
    tasks; each range adds up its own rows, and one short row for each range and group
    carries the totals on. The sorted rows are stored under ``name`` in the shared folder, which
    keeps the ranges the same however often they are read.
    """
    keys = [*[F.col(g).asc_nulls_first() for g in group], *order]
    dealt = table.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # the id holds the range's number in its upper bits and the row's place in its lower 33
    rows = StoredTable(dealt.withColumn("row_id", F.monotonically_increasing_id()), name).rows
    rows = rows.withColumn("_range", F.shiftright("row_id", 33))
    value = F.lit(1) if amount is None else F.col(amount)

    def total_before(summed: Column, *parts: str, by: str) -> Column:
        window = Window.partitionBy(*parts).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(summed).over(window), F.lit(0)).cast("long")

    ranges = rows.groupBy(*group, "_range").agg(F.sum(value).alias("_total"))
    ranges = ranges.select(*group, "_range", total_before(F.col("_total"), *group, by="_range").alias("_ranges_before"))
    within = rows.withColumn("_rows_before", total_before(value, *group, "_range", by="row_id"))
    joined = join_same(within, ranges, [*group, "_range"])
    return joined.withColumn("before", F.col("_ranges_before") + F.col("_rows_before")).select(
        *table.columns, "row_id", "before"
    )
