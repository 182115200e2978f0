"""Reports on the raw records and the star schema: bad values, duplicates,
versions, orphans and referential integrity.

Counts over nested lists use higher-order functions (``filter``,
``aggregate``) on each record, so most reports need no explode and at most
one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_text, parse_age, parse_iso_time, trim_space
from starforge.plans.star import comment_dim, comment_elements, post_elements, user_dim
from starforge.schema import REACTIONS


def _size(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0))


def location_variants(records: DataFrame) -> DataFrame:
    """Per raw post location: its normalized form and the post elements using it."""
    posts = post_elements(records, fields=("location",)).where(F.col("post.location").isNotNull())
    return (
        posts.groupBy(F.col("post.location").alias("location_raw"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select("location_raw", normalize_text("location_raw").alias("location_norm"), "posts")
    )


def landing_file_quality(records: DataFrame) -> DataFrame:
    """Per landing file: records, landing times, and missing or bad values."""
    # posts.timestamp is the array of post times; Spark reads only that field.
    times = F.col("posts.timestamp")
    bad_times = F.size(
        F.filter(F.coalesce(times, F.array()), lambda t: t.isNotNull() & parse_iso_time(t).isNull())
    )
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("landed_min"),
        F.max("landed_at").alias("landed_max"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_ids"),
        F.count_if(_size(times) == 0).alias("empty_posts"),
        F.sum(_size(times)).cast("bigint").alias("posts"),
        F.sum(bad_times).cast("bigint").alias("bad_post_times"),
    )


def duplicate_post_versions(records: DataFrame) -> DataFrame:
    """Posts found in more than one element: copies, differing versions, authors."""
    posts = post_elements(records, "user_id").where(F.col("post.post_id").isNotNull())
    p = F.col("post")
    content = F.struct(
        p["post_text"],
        p["location"],
        p["timestamp"],
        p["shares"],
        p["tags"],
        F.array_sort(F.map_entries(p["reactions"])).alias("reactions"),
        p["comments"],
    )
    stats = posts.groupBy(p["post_id"].alias("post_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.count_distinct("user_id").alias("authors"),
    )
    return stats.where(F.col("copies") > 1)


def comment_id_collisions(records: DataFrame) -> DataFrame:
    """Comment keys shared by comments whose texts differ (null is one text)."""
    c = comment_dim(records)
    stats = c.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (
            F.count_distinct("comment_text")
            + F.max(F.col("comment_text").isNull().cast("int"))
        ).cast("bigint").alias("texts"),
    )
    return stats.where(F.col("texts") > 1)


def unknown_reaction_keys(records: DataFrame) -> DataFrame:
    """Reaction names outside the six known ones: post elements holding them, sum."""
    entries = post_elements(records, fields=("reactions",)).select(
        F.explode("post.reactions").alias("reaction", "n")
    )
    return (
        entries.where(~F.col("reaction").isin(*REACTIONS))
        .groupBy("reaction")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("n").alias("total"))
    )


def unparseable_values_report(records: DataFrame) -> DataFrame:
    """Per raw field: values seen, nulls, and non-null values that do not parse.

    Post and comment times are counted inside each record with higher-order
    functions, so the whole report is one aggregation without explode.
    """
    times = F.coalesce(F.col("posts.timestamp"), F.array())
    comments = F.coalesce(F.col("posts.comments"), F.array())

    def over_posts(pred) -> Column:
        return F.size(F.filter(times, pred))

    def over_comments(pred) -> Column:
        return F.aggregate(
            comments,
            F.lit(0),
            lambda acc, cs: acc
            + F.size(F.filter(F.coalesce(cs, F.array()), lambda c: pred(c["timestamp"]))),
        )

    def is_bad_time(v: Column) -> Column:
        return v.isNotNull() & parse_iso_time(v).isNull()

    def is_null(v: Column) -> Column:
        return v.isNull()

    comments_total = F.aggregate(comments, F.lit(0), lambda acc, cs: acc + _size(cs))
    sums = records.agg(
        F.count(F.lit(1)).alias("rec"),
        F.count_if(F.col("date_created").isNull()).alias("dc_null"),
        F.count_if(is_bad_time(F.col("date_created"))).alias("dc_bad"),
        F.count_if(F.col("age").isNull()).alias("age_null"),
        F.count_if(F.col("age").isNotNull() & parse_age("age").isNull()).alias("age_bad"),
        F.sum(F.size(times)).alias("pt_total"),
        F.sum(over_posts(is_null)).alias("pt_null"),
        F.sum(over_posts(is_bad_time)).alias("pt_bad"),
        F.sum(comments_total).alias("ct_total"),
        F.sum(over_comments(is_null)).alias("ct_null"),
        F.sum(over_comments(is_bad_time)).alias("ct_bad"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias("total"),
                F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias("unparseable"),
            )
            for name, t, n, b in [
                ("date_created", "rec", "dc_null", "dc_bad"),
                ("age", "rec", "age_null", "age_bad"),
                ("post_timestamp", "pt_total", "pt_null", "pt_bad"),
                ("comment_timestamp", "ct_total", "ct_null", "ct_bad"),
            ]
        ]
    )
    return sums.select(F.inline(rows))


def _checks_against(parent: DataFrame, key: str, children: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Reference checks that share one parent: children are tagged and unioned,
    so one join with the parent's distinct keys serves them all."""
    refs = None
    for name, child, ref in children:
        tagged = child.where(F.col(ref).isNotNull()).select(
            F.lit(name).alias("check_name"), F.col(ref).alias("__ref")
        )
        refs = tagged if refs is None else refs.unionByName(tagged)
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("__key")).distinct()
    found = refs.join(keys, F.col("__ref") == F.col("__key"), "left")
    return found.groupBy("check_name").agg(
        F.count_if(F.col("__key").isNull()).alias("violations"),
        F.count(F.lit(1)).alias("checked"),
    )


def referential_integrity_report(
    user: DataFrame, post: DataFrame, comment: DataFrame, fact: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Per reference: child rows checked and those finding no parent row.

    Checks against the same parent table run as one join, three in all.
    Every check has a row, with zeros when its child has no references.
    """
    names = [
        "fact_user", "fact_post", "comment_post", "comment_user",
        "fact_post_time", "fact_signup_time", "comment_time",
    ]
    found = (
        _checks_against(user, "user_id", [("fact_user", fact, "user_id"), ("comment_user", comment, "user_id")])
        .unionByName(
            _checks_against(post, "post_id", [("fact_post", fact, "post_id"), ("comment_post", comment, "post_id")])
        )
        .unionByName(
            _checks_against(
                calendar,
                "datetime",
                [
                    ("fact_post_time", fact, "post_timestamp"),
                    ("fact_signup_time", fact, "user_created_date"),
                    ("comment_time", comment, "comment_timestamp"),
                ],
            )
        )
    )
    spark = user.sparkSession
    all_checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    return all_checks.join(found, "check_name", "left").select(
        "check_name",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
    )


def orphan_commenters(records: DataFrame) -> DataFrame:
    """Commenters whose id is no record's user id: comments and distinct posts."""
    comments = comment_elements(records).where(F.col("user_id").isNotNull())
    known = records.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    orphans = comments.join(known, "user_id", "left_anti")
    return orphans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("post_id").alias("posts")
    )


def late_landing_report(records: DataFrame, lag_days: float = 7) -> DataFrame:
    """Records that landed more than ``lag_days`` after their latest parseable post."""
    last = F.array_max(
        F.transform(F.coalesce(F.col("posts.timestamp"), F.array()), parse_iso_time)
    )
    with_last = records.select("user_id", "source_file", "landed_at", last.alias("last_post_at"))
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("last_post_at")
    return (
        with_last.where(F.col("last_post_at").isNotNull())
        .where(lag_micros > F.lit(int(lag_days * 86_400 * 1_000_000)))
        .select(
            "user_id",
            "source_file",
            "landed_at",
            "last_post_at",
            (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
        )
    )


def user_version_changes(records: DataFrame) -> DataFrame:
    """Users with several user-dimension rows: versions, emails, usernames."""
    dim = user_dim(records).where(F.col("user_id").isNotNull())
    stats = dim.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("email").alias("emails"),
        F.count_distinct("username").alias("usernames"),
    )
    return stats.where(F.col("versions") > 1)


PROFILED_COLUMNS = (
    "user_id", "username", "name", "gender", "email", "age", "date_created", "source_file",
)


def profile_user_columns(records: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Per text column: rows, nulls, blanks, distinct values and longest value.

    Columns are stacked into (column, value) rows and grouped by both first,
    which spreads the distinct counting over all tasks before the small final
    aggregation per column.
    """
    stacked = records.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    )
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (trim_space("value") == "")
    profiled = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )
    # Every column gets a row, with zero counts when the table is empty.
    names = records.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(profiled, "column_name", "left").select(
        "column_name",
        F.coalesce("total_rows", zero).alias("total_rows"),
        F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce("blanks", zero).alias("blanks"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        "max_chars",
    )


def stale_warehouse_users(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored user rows equal to none of that user's versions in the records."""
    dim = user_dim(records).where(F.col("user_id").isNotNull())
    ids = dim.select("user_id").distinct()
    rows = stored.where(F.col("user_id").isNotNull()).join(ids, "user_id", "left_semi")
    cols = ["user_id", "username", "name", "gender", "email", "age"]
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(dim[c]) for c in cols])
    unmatched = rows.join(dim, cond, "left_anti").withColumn("__u", F.lit(1))
    matched = rows.join(dim, cond, "left_semi").withColumn("__u", F.lit(0))
    stats = unmatched.unionByName(matched).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum("__u").cast("bigint").alias("unmatched_rows")
    )
    return stats.where(F.col("unmatched_rows") > 0)
