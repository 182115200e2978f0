"""How Spark hands texts to Python tasks, and where intermediate rows are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import job_dir

ROWS_PER_BATCH = 256


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python workers few rows at a time, so that long texts need little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


class StoredTable:
    """A DataFrame written as Parquet to the shared folder, to be read several times.

    Takes much less room than a checkpoint when there are many short rows. With
    ``few_files``, one task per core writes it: right for short rows that need
    little work after the last shuffle.
    ``drop`` removes the files once nothing reads them any more.
    """

    def __init__(self, table: DataFrame, name: str, few_files: bool = False):
        self._spark = table.sparkSession
        if few_files:
            table = table.coalesce(self._spark.sparkContext.defaultParallelism)
        self._path = job_dir(self._spark, name, fresh=True)
        table.write.parquet(self._path)
        self.rows = self._spark.read.parquet(self._path)

    def drop(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
