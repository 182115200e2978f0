"""A copy of the star schema for outside analysts: nobody's name or words, and keys instead of ids."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.jobs import star_tables
from starforge.schema import STAR_TABLES
from starforge.session import job_dir, use_utc
from starforge.sources import read_user_records, write_parquet

PRIVATE = ("username", "name", "email", "post_text", "comment_text")
IDS = ("user_id", "post_id", "comment_id")


def keyed(value: Column, secret: str) -> Column:
    """The HMAC-SHA256 of an id: equal ids get equal keys, which can't be computed without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shared_table(table: DataFrame, secret: str) -> DataFrame:
    """A star table without private columns and with keys instead of ids."""
    kept = [c for c in table.columns if c not in PRIVATE]
    return table.select(*[keyed(F.col(c), secret).alias(c) if c in IDS else F.col(c) for c in kept])


def share_star_schema(spark: SparkSession, records: DataFrame, out_dir: str, secret: str | None = None) -> DataFrame:
    """Write the five shared tables under ``out_dir``, replacing earlier ones.

    The same secret gives the same keys on every run; by default it is random and forgotten afterwards. Returns
    (table_name, row_count, users, posts), the last two counting distinct keys.
    """
    use_utc(spark)
    secret = secret or secrets.token_hex(32)
    counts = []
    for spec in STAR_TABLES:
        table = shared_table(star_tables(records)[spec.name], secret)
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        write_parquet(table.distinct() if spec.name == "user_dim" else table, path)
        stored = spark.read.parquet(path)
        distinct = [F.count_distinct(c) if c in stored.columns else F.lit(0).cast("long") for c in ("user_id", "post_id")]
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"), distinct[0].alias("users"), distinct[1].alias("posts")).first())
    rows = [(spec.name, *found) for spec, found in zip(STAR_TABLES, counts, strict=True)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, users bigint, posts bigint")


def share_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share the star schema of the landed records under a new secret."""
    out_dir = job_dir(spark, "shared_star_schema", fresh=True)
    return share_star_schema(spark, read_user_records(spark, data_dir), out_dir)
