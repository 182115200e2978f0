"""Parquet and JSON readers and writers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schema import USER_RECORD_SCHEMA

# Timestamps in staged JSON carry microseconds, so JSON round trips keep them.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_DAMAGED = "_damaged_record"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_user_records(spark: SparkSession, data_dir: str, comment_text: bool = True) -> DataFrame:
    """The landed user records of a data folder.

    Comment text is most of the data. Jobs that only count comments or use
    their times leave it out, and the scan then doesn't read it.
    """
    if comment_text:
        return read_table(spark, data_dir, "user_records")
    path = f"{data_dir.rstrip('/')}/user_records.parquet"
    return spark.read.schema(without_field(USER_RECORD_SCHEMA, "comment")).parquet(path)


def without_field(kind: T.DataType, name: str) -> T.DataType:
    """A type without the fields of one name, at any depth of structs and arrays."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(without_field(kind.elementType, name), kind.containsNull)
    if isinstance(kind, T.StructType):
        kept = (f for f in kind if f.name != name)
        return T.StructType([T.StructField(f.name, without_field(f.dataType, name), f.nullable) for f in kept])
    return kind


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a modelled table back."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the Parquet table at ``path``.

    ``partitions`` optionally fixes the number of output files; by default the
    plan's own partitioning (coalesced by adaptive execution) is kept.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def _has_empty_files(spark: SparkSession, source: str) -> bool:
    """Whether Spark lists files that it then passes over because they have no bytes.

    Spark lists and counts them in parallel; asking for each by itself takes minutes for thousands of files.
    """
    files = spark.read.format("binaryFile").load(source).select("path")
    return len(files._jdf.inputFiles()) != files.count()


def _empty_files(spark: SparkSession, source: str) -> Iterator[str]:
    """Files without a single byte, found one by one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.globStatus(pattern) or []:
        listed = files.listFiles(found.getPath(), True)
        while listed.hasNext():
            status = listed.next()
            if status.getLen() == 0 and not status.getPath().getName().startswith(("_", ".")):
                yield status.getPath().toString()


def stage_raw_json(
    spark: SparkSession,
    source: str,
    staging_uri: str,
    schema: T.StructType = USER_RECORD_SCHEMA,
    multi_line: bool = True,
) -> None:
    """Land raw JSON in a staging area as splittable JSON Lines.

    A JSON array spread over many lines cannot be split, so the export is read
    once with the declared schema and written back one record per line; every
    later read is parallel. Text is kept as UTF-8, untouched. A value of the wrong
    type becomes null, but a record of which nothing can be read, as in a file
    that was cut off, stops the job. So does an empty file where an array is expected.
    """
    if multi_line and _has_empty_files(spark, source):
        for path in _empty_files(spark, source):
            raise ValueError(f"damaged record: {path} is empty")
    raw = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(_DAMAGED, T.StringType())]))
        .option("columnNameOfCorruptRecord", _DAMAGED)
        .option("multiLine", multi_line)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(source)
    )
    lost = reduce(and_, (F.col(name).isNull() for name in schema.names), F.col(_DAMAGED).isNotNull())
    first = schema.names[0]
    stop = F.raise_error(F.concat(F.lit("damaged record: "), F.substring(_DAMAGED, 1, 200)))
    checked = raw.withColumn(first, F.when(lost, stop).otherwise(F.col(first)))
    write_json_lines(checked.drop(_DAMAGED), staging_uri)


def scan_nested_json(
    spark: SparkSession, uri: str, schema: T.StructType | None = USER_RECORD_SCHEMA
) -> DataFrame:
    """Read staged JSON records with a declared schema (inferred only when None)."""
    reader = spark.read.option("timestampFormat", JSON_TIME_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON Lines, replacing earlier output."""
    (
        df.write.mode("overwrite")
        .option("encoding", "UTF-8")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(path)
    )
