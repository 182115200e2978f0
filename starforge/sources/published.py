"""Stored tables that stay readable and whole while they are replaced.

Every part of a stored table has two copies, of which readers use one. New
contents go to the other copy; once that is complete, an empty marker file
switches all changed parts over at once. A write that stops midway never shows: the marker is missing,
and the next write replaces what it left behind. Storage stays bounded, and a reader that opened
a table before a switch can finish, until the same part is written again.
One writer at a time; a second one that switches meanwhile is told so.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.session import shared_dir
from starforge.sources.targets import Target


@dataclass
class Switch:
    """The current copy (0 or 1) of each part, as bits of one number in the latest marker's name."""

    root: str

    def _folder(self, spark: SparkSession):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/_published")
        return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(self, spark: SparkSession) -> tuple[int, int]:
        """How often the table was published, and its current copies."""
        folder, files = self._folder(spark)
        if not files.exists(folder):
            return 0, 0
        latest = max((status.getPath().getName() for status in files.listStatus(folder)), default="0-0")
        number, copies = latest.split("-")
        return int(number), int(copies, 16)

    def move(self, spark: SparkSession, number: int, copies: int) -> None:
        """Publish as number ``number``; fails if another writer has done so meanwhile."""
        folder, files = self._folder(spark)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{copies:x}")
        if self.read(spark)[0] >= number or not files.createNewFile(marker):
            raise RuntimeError(f"{self.root} was published by another writer")


@dataclass
class PublishedFolder:
    """A folder of tables that are replaced together."""

    root: str

    def _copy(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/copy-{number % 2}"

    def current(self, spark: SparkSession) -> str | None:
        """The folder that readers use, or None before the first publication."""
        number, _ = Switch(self.root).read(spark)
        return self._copy(number) if number else None

    def spare(self, spark: SparkSession) -> str:
        """The folder to write the next contents to."""
        return self._copy(Switch(self.root).read(spark)[0] + 1)

    def publish(self, spark: SparkSession) -> None:
        """Switch readers to the contents of the spare folder."""
        switch = Switch(self.root)
        switch.move(spark, switch.read(spark)[0] + 1, 0)


@dataclass
class PublishedTarget(Target):
    """A warehouse table in Parquet that can be appended to, and replaced safely."""

    name: str
    root: str
    commits_per_partition: bool = False

    def exists(self, spark: SparkSession) -> bool:
        return PublishedFolder(self.root).current(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(PublishedFolder(self.root).current(spark))

    def append(self, df: DataFrame) -> None:
        current = PublishedFolder(self.root).current(df.sparkSession)
        if current is None:
            self.replace(df)
        else:
            df.write.mode("append").parquet(current)

    def replace(self, df: DataFrame) -> None:
        """Store ``df``, which may read this table, in place of the present rows."""
        folder = PublishedFolder(self.root)
        df.write.mode("overwrite").parquet(folder.spare(df.sparkSession))
        folder.publish(df.sparkSession)


@dataclass
class KeyedTable:
    """A table with rows of unique keys, divided by key into parts; an update rewrites only the parts it touches.

    Take so many parts that one fits a few tasks. ``schema`` is that of the stored rows.
    """

    root: str
    schema: T.StructType
    keys: tuple[str, ...]
    parts: int = 64

    def _stored(self, spark: SparkSession, copies: int, parts: list[int]) -> DataFrame:
        """The current rows of some parts; Spark opens only their folders."""
        layout = T.StructType([*self.schema, T.StructField("copy", T.IntegerType()), T.StructField("part", T.IntegerType())])
        current = [
            (F.col("copy") == copy) & F.col("part").isin([p for p in parts if copies >> p & 1 == copy]) for copy in (0, 1)
        ]
        rows = spark.read.schema(layout).option("basePath", self.root).parquet(self.root)
        return rows.where(reduce(or_, current)).select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        number, copies = Switch(self.root).read(spark)
        if not number:
            return spark.createDataFrame([], self.schema)
        return self._stored(spark, copies, list(range(self.parts)))

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge rows into the table.

        ``merge`` gets stored and new rows of the touched parts together, and returns
        one row for each key among them. It must keep every key.
        """
        spark = rows.sparkSession
        shared_dir(spark)
        rows = rows.select(*self.schema.names).checkpoint()  # read twice
        touched = [r.part for r in rows.select(self._part().alias("part")).distinct().collect()]
        if not touched:
            return
        switch = Switch(self.root)
        number, copies = switch.read(spark)
        if number:
            rows = rows.unionByName(self._stored(spark, copies, touched))
        filled = [p for p in touched if copies >> p & 1]
        placed = merge(rows).select(
            *self.schema.names, F.when(self._part().isin(filled), 0).otherwise(1).alias("copy"), self._part().alias("part")
        )
        placed.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "copy", "part"
        ).parquet(self.root)
        switch.move(spark, number + 1, copies ^ sum(1 << p for p in touched))

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
