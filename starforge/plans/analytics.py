"""Analytical queries over the modelled posts, comments and tags.

Each function takes the nested user records and returns a DataFrame. They are
built on the shared views of ``metrics`` and use only built-in Spark
operators. Where a hot key (the brand account, a popular tag) could put most
rows into one task, aggregation happens before the shuffle or windows run on
pre-aggregated, bounded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import parse_age, parse_iso_time, trim_space
from starforge.plans.metrics import (
    interaction_edges,
    post_authors,
    post_measures,
    post_metrics,
    post_summary,
    post_tag_authors,
    post_tag_pairs,
    unique_comments,
)
from starforge.plans.star import post_elements
from starforge.schema import REACTIONS


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one small
    merge, so no task ever sorts the whole input.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_engagement(records: DataFrame) -> DataFrame:
    """Per UTC post date: posts, reactions, shares, comments and engagement."""
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    return m.groupBy(F.to_date("post_timestamp").alias("post_date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("reactions").alias("reactions"),
        F.sum("no_post_shares").alias("shares"),
        F.sum("comments_count").alias("comments"),
        F.sum("engagement").alias("engagement"),
    )


def monthly_engagement_by_location(records: DataFrame) -> DataFrame:
    """Per (UTC month, normalized location): posts, engagement and its average."""
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    return (
        m.groupBy(
            F.trunc("post_timestamp", "month").alias("month"), F.col("location")
        )
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"))
        .withColumn("avg_engagement", F.col("engagement") / F.col("posts"))
    )


def top_posts_by_engagement(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` posts with the highest engagement, ties by post id."""
    m = post_metrics(records)
    top = _top(m, n, [F.col("engagement").desc(), F.col("post_id").asc()])
    return top.select(
        "rank",
        "post_id",
        "user_id",
        "post_timestamp",
        "reactions",
        "comments_count",
        "no_post_shares",
        "engagement",
    )


def _author_totals(records: DataFrame) -> DataFrame:
    m = post_metrics(records)
    return m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("reactions").alias("reactions"),
        F.sum("engagement").alias("engagement"),
        *[F.sum(f"{r}_reaction_count").alias(r) for r in REACTIONS],
    )


def top_authors_by_reactions(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` authors whose posts received the most reactions, ties by id."""
    totals = _author_totals(records)
    top = _top(totals, n, [F.col("reactions").desc(), F.col("user_id").asc()])
    return top.select("rank", "user_id", "posts", "reactions", "engagement")


def reaction_mix_by_author(records: DataFrame) -> DataFrame:
    """Per author and reaction kind: the total received and its share of all six."""
    totals = _author_totals(records)
    kinds = F.array(
        *[F.struct(F.lit(r).alias("reaction"), F.col(r).alias("total")) for r in REACTIONS]
    )
    six = sum((F.col(r) for r in REACTIONS), F.lit(0))
    rows = totals.select("user_id", six.alias("__all"), F.inline(kinds))
    return rows.select(
        "user_id",
        "reaction",
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("__all") != 0, F.col("total") / F.col("__all")).alias("share"),
    )


def tag_frequency(records: DataFrame) -> DataFrame:
    """Per normalized tag: distinct posts and distinct authors using it."""
    t = post_tag_authors(records)
    return t.groupBy("tag").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
    )


def weekly_top_tags(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used tags of each Monday-starting week of posting."""
    weeks = (
        post_summary(records)
        .where(F.col("first_time").isNotNull())
        .select("post_id", F.to_date(F.date_trunc("week", "first_time")).alias("week_start"))
    )
    counts = (
        post_tag_pairs(records)
        .join(weeks, "post_id")
        .groupBy("week_start", "tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("week_start").orderBy(F.col("posts").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("week_start", "rank", "tag", "posts")


def tag_cooccurrence(records: DataFrame) -> DataFrame:
    """Per unordered pair of different tags: distinct posts carrying both.

    Each post's tags are gathered into one sorted set, and the pairs are formed
    inside that row, so no self-join shuffles the tag rows.
    """
    per_post = post_tag_pairs(records).groupBy("post_id").agg(
        F.array_sort(F.collect_set("tag")).alias("tags")
    )
    pairs = per_post.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a, i: F.transform(
                        F.slice("tags", i + 2, F.greatest(F.size("tags"), F.lit(1))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(
        F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b")
    ).agg(F.count(F.lit(1)).alias("posts"))


def location_engagement_rank(records: DataFrame, top: int = 3) -> DataFrame:
    """Per location, posts at the top ``top`` distinct engagement levels, ties kept.

    Distinct (location, engagement) levels are ranked first; that table is
    bounded by the range of engagement values, so a popular location never
    sorts all of its posts in one task. The posts at the kept levels are then
    found by an equi-join.
    """
    m = post_metrics(records).where(F.col("location").isNotNull())
    levels = m.select("location", "engagement").distinct()
    w = Window.partitionBy("location").orderBy(F.col("engagement").desc())
    kept = levels.withColumn("rank", F.dense_rank().over(w).cast("int")).where(
        F.col("rank") <= top
    )
    return m.join(kept, ["location", "engagement"]).select(
        "location", "rank", "post_id", "engagement"
    )


def engagement_rollup(records: DataFrame) -> DataFrame:
    """Posts and engagement by year, quarter and month, with subtotals and a total."""
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    rolled = (
        m.select(
            F.year("post_timestamp").alias("year"),
            F.quarter("post_timestamp").alias("quarter"),
            F.month("post_timestamp").alias("month"),
            "engagement",
        )
        .rollup("year", "quarter", "month")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("engagement").alias("engagement"),
            F.grouping_id().alias("__g"),
        )
    )
    level = (
        F.when(F.col("__g") == 0, "month")
        .when(F.col("__g") == 1, "quarter")
        .when(F.col("__g") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("month").cast("int"),
        "posts",
        "engagement",
    )


def rolling_7day_author_engagement(records: DataFrame, days: int = 7) -> DataFrame:
    """Per (author, post date): that day's engagement and the trailing ``days`` days'.

    Posts are summed per (author, date) before the window, so an author's
    window holds at most one row per calendar day.
    """
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    daily = m.groupBy("user_id", F.to_date("post_timestamp").alias("post_date")).agg(
        F.sum("engagement").alias("day_engagement")
    )
    day_no = F.datediff("post_date", F.lit("1970-01-01").cast("date"))
    w = (
        Window.partitionBy("user_id")
        .orderBy(day_no)
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "user_id",
        "post_date",
        "day_engagement",
        F.sum("day_engagement").over(w).alias("rolling_7d"),
    )


def comment_activity_heatmap(records: DataFrame) -> DataFrame:
    """Comments and distinct commenters by weekday (1 = Sunday) and UTC hour."""
    c = unique_comments(records).where(F.col("comment_timestamp").isNotNull())
    return c.groupBy(
        F.dayofweek("comment_timestamp").alias("weekday"),
        F.hour("comment_timestamp").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("user_id").alias("commenters"),
    )


def commenter_leaderboard(records: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most active commenters, ties by user id."""
    c = unique_comments(records).where(F.col("user_id").isNotNull())
    stats = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_id").alias("posts"),
        F.min("comment_timestamp").alias("first_comment_at"),
        F.max("comment_timestamp").alias("last_comment_at"),
    )
    top = _top(stats, n, [F.col("comments").desc(), F.col("user_id").asc()])
    return top.select(
        "rank", "user_id", "comments", "posts", "first_comment_at", "last_comment_at"
    )


def comment_peaks(records: DataFrame, minutes: int = 60) -> DataFrame:
    """Per post, the ``minutes`` with the most comments, starting at one of them; the earliest if several are equal.

    Comments are counted within one day of a post at a time, together with those of the next day that a window
    begun on that day can reach, so a post with very many comments is spread over many tasks.
    """
    day, width = 86_400_000_000, minutes * 60_000_000
    timed = unique_comments(records).where("post_id IS NOT NULL AND comment_timestamp IS NOT NULL")
    at = F.unix_micros("comment_timestamp")
    instants = timed.groupBy("post_id", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own, first = F.floor(F.col("at") / day), F.floor((F.col("at") - width + 1) / day)
    spread = instants.withColumn("own", own).withColumn("day", F.explode(F.sequence(first, own)))
    ahead = Window.partitionBy("post_id", "day").orderBy("at").rangeBetween(0, width - 1)
    windows = spread.withColumn("within", F.sum("n").over(ahead)).where("day = own")
    peaks = windows.groupBy("post_id").agg(
        F.max(F.struct("within", -F.col("at"))).alias("peak"), F.sum("n").alias("comments")
    )
    return peaks.select(
        "post_id", F.timestamp_micros(-F.col("peak.col2")).alias("peak_start"),
        F.col("peak.within").alias("peak_comments"), "comments",
    )


def self_comment_share(records: DataFrame) -> DataFrame:
    """Per author with comments received: how many are the author's own replies."""
    c = unique_comments(records).join(post_authors(records), "post_id")
    stats = c.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("user_id") == F.col("author_id")).alias("self"),
    )
    return stats.withColumn("self_share", F.col("self") / F.col("received"))


def first_comment_delay(records: DataFrame) -> DataFrame:
    """Per post with a post time and a timed comment: delay to the first comment."""
    first = (
        unique_comments(records)
        .where(F.col("comment_timestamp").isNotNull() & F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.min("comment_timestamp").alias("first_comment_at"))
    )
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    joined = m.select("post_id", "post_timestamp").join(first, "post_id")
    micros = F.unix_micros("first_comment_at") - F.unix_micros("post_timestamp")
    return joined.select(
        "post_id",
        "post_timestamp",
        "first_comment_at",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def inactive_users(records: DataFrame) -> DataFrame:
    """Users none of whose records holds a post element."""
    has_posts = F.coalesce(F.size("posts.post_id"), F.lit(0)) > 0
    per_user = records.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("first_landed_at"),
        F.max(has_posts.cast("int")).alias("__any"),
    )
    return per_user.where(F.col("__any") == 0).select("user_id", "records", "first_landed_at")


def user_engagement_summary(records: DataFrame) -> DataFrame:
    """Per user (record user, author or commenter): posts, engagement received,
    comments written and first and last post time.

    The three sources are unioned and aggregated once, so a single shuffle on
    user id replaces two outer joins.
    """
    zero = F.lit(0).cast("bigint")
    no_time = F.lit(None).cast("timestamp")
    m = post_metrics(records).select(
        "user_id",
        F.lit(1).cast("bigint").alias("posts"),
        F.col("reactions").alias("reactions_received"),
        F.col("comments_count").alias("comments_received"),
        zero.alias("comments_written"),
        F.col("post_timestamp").alias("t"),
    )
    written = (
        unique_comments(records)
        .where(F.col("user_id").isNotNull())
        .select("user_id", zero.alias("posts"), zero.alias("reactions_received"),
                zero.alias("comments_received"), F.lit(1).cast("bigint").alias("comments_written"),
                no_time.alias("t"))
    )
    users = records.where(F.col("user_id").isNotNull()).select(
        "user_id", zero.alias("posts"), zero.alias("reactions_received"),
        zero.alias("comments_received"), zero.alias("comments_written"), no_time.alias("t"),
    )
    return (
        m.unionByName(written)
        .unionByName(users)
        .groupBy("user_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("reactions_received").alias("reactions_received"),
            F.sum("comments_received").alias("comments_received"),
            F.sum("comments_written").alias("comments_written"),
            F.min("t").alias("first_post_at"),
            F.max("t").alias("last_post_at"),
        )
    )


def author_commenter_pairs(records: DataFrame) -> DataFrame:
    """Per (commenter, author): comments, distinct posts, and whether it is a self pair."""
    e = interaction_edges(records)
    return e.groupBy("commenter_id", "author_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_id").alias("posts"),
    ).withColumn("self_pair", F.col("commenter_id") == F.col("author_id"))


def reciprocal_commenters(records: DataFrame) -> DataFrame:
    """Unordered pairs of users who each commented on the other's posts."""
    pairs = (
        interaction_edges(records)
        .where(F.col("commenter_id") != F.col("author_id"))
        .groupBy("commenter_id", "author_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    forward = pairs.where(F.col("commenter_id") < F.col("author_id")).select(
        F.col("commenter_id").alias("user_a"), F.col("author_id").alias("user_b"),
        F.col("n").alias("a_to_b"),
    )
    backward = pairs.where(F.col("commenter_id") > F.col("author_id")).select(
        F.col("author_id").alias("user_a"), F.col("commenter_id").alias("user_b"),
        F.col("n").alias("b_to_a"),
    )
    return forward.join(backward, ["user_a", "user_b"])


def signup_cohort_activity(records: DataFrame) -> DataFrame:
    """Signup-month cohorts and their active authors in each month since signup."""
    cohorts = (
        records.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(parse_iso_time("date_created")).alias("signup"))
        .where(F.col("signup").isNotNull())
        .select("user_id", F.trunc("signup", "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        post_metrics(records)
        .where(F.col("post_timestamp").isNotNull())
        .select("user_id", F.trunc("post_timestamp", "month").alias("post_month"))
        .distinct()
    )
    joined = active.join(cohorts, "user_id").select(
        "cohort_month",
        (
            (F.year("post_month") - F.year("cohort_month")) * 12
            + F.month("post_month")
            - F.month("cohort_month")
        ).cast("int").alias("months_since"),
        "user_id",
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_authors")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_authors"
    )


def posting_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each author's posts grouped into sessions split by gaps over ``gap_minutes``.

    A per-author window would put a prolific author into one task. Instead,
    sessions are first found inside (author, time bucket) partitions, buckets
    being an hour or the gap, whichever is longer. Only the first local
    session of a bucket can continue a session from an earlier bucket (it is
    compared with the last post of the previous non-empty bucket), so the
    cross-bucket chaining runs on one row per (author, bucket), a table
    bounded by the time span rather than the data volume.
    """
    gap = gap_minutes * 60 * 1_000_000
    bucket_len = max(3_600 * 1_000_000, gap)
    m = post_metrics(records).where(F.col("post_timestamp").isNotNull())
    posts = m.select(
        "user_id",
        F.unix_micros("post_timestamp").alias("t"),
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_len)))

    w_local = Window.partitionBy("user_id", "bucket").orderBy("t")
    flagged = posts.withColumn(
        "new", F.coalesce((F.col("t") - F.lag("t").over(w_local) > gap).cast("int"), F.lit(1))
    ).withColumn("local_id", F.sum("new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
    local = flagged.groupBy("user_id", "bucket", "local_id").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("posts")
    )

    per_bucket = local.groupBy("user_id", "bucket").agg(
        F.count(F.lit(1)).alias("n_local"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
        F.max("start").alias("last_start"),
    )
    w_b = Window.partitionBy("user_id").orderBy("bucket")
    chained = (
        per_bucket.withColumn(
            "cont",
            F.coalesce(F.col("first_start") - F.lag("last_end").over(w_b) <= gap, F.lit(False)),
        )
        .withColumn("prev_single", F.lag("n_local").over(w_b) == 1)
        .withColumn(
            "base",
            F.when(F.col("cont"), F.lag("last_start").over(w_b)).otherwise(F.col("first_start")),
        )
        .withColumn(
            "new_group",
            (~(F.col("cont") & F.coalesce(F.col("prev_single"), F.lit(False)))).cast("int"),
        )
        .withColumn("grp", F.sum("new_group").over(w_b.rowsBetween(Window.unboundedPreceding, 0)))
    )
    w_g = Window.partitionBy("user_id", "grp").orderBy("bucket")
    starts = chained.withColumn("chain_start", F.first("base").over(w_g)).select(
        "user_id", "bucket", "chain_start"
    )
    keyed = local.join(starts, ["user_id", "bucket"]).withColumn(
        "session_key",
        F.when(F.col("local_id") == 1, F.col("chain_start")).otherwise(F.col("start")),
    )
    sessions = keyed.groupBy("user_id", "session_key").agg(
        F.min("start").alias("s"), F.max("end").alias("e"), F.sum("posts").alias("posts")
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros("e").alias("session_end"),
        F.col("posts").cast("bigint").alias("posts"),
    )


def _band(age):
    return (
        F.when(age.isNull() | (age < 13), "unknown")
        .when(age <= 17, "13-17")
        .when(age <= 24, "18-24")
        .when(age <= 34, "25-34")
        .when(age <= 44, "35-44")
        .when(age <= 54, "45-54")
        .when(age <= 64, "55-64")
        .otherwise("65+")
    )


def demographic_engagement(records: DataFrame) -> DataFrame:
    """Posts and engagement by author age band and gender (from the latest record)."""
    latest = (
        records.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("landed_at", "source_file", "gender", "age")).alias("r"))
    )
    letter = F.upper(F.substring(trim_space(F.col("r.gender")), 1, 1))
    profile = latest.select(
        "user_id",
        F.when(letter.isin("F", "M", "X"), letter).otherwise("unknown").alias("gender"),
        _band(parse_age(F.col("r.age"))).alias("age_band"),
    )
    per_author = post_metrics(records).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement")
    )
    return (
        per_author.join(profile, "user_id")
        .groupBy("age_band", "gender")
        .agg(
            F.count(F.lit(1)).alias("authors"),
            F.sum("posts").alias("posts"),
            F.sum("engagement").alias("engagement"),
        )
        .withColumn("avg_engagement", F.col("engagement") / F.col("posts"))
    )


def approx_distinct_commenters(records: DataFrame) -> DataFrame:
    """Per author: the distinct commenters on their posts.

    The answer must be within 10% for every author, including authors with a
    handful of commenters, where a HyperLogLog sketch can be far off (two ids
    sharing a register count as one). Distinct (author, commenter) pairs are
    counted instead: a two-phase aggregation with partial deduplication before
    each shuffle, so it is exact and still fully distributed.
    """
    e = interaction_edges(records)
    return e.groupBy(F.col("author_id").alias("user_id")).agg(
        F.count_distinct("commenter_id").alias("commenters")
    )


def approx_engagement_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact post count and approximate 50th, 90th and 99th engagement percentiles."""
    m = post_metrics(records)
    q = F.percentile_approx("engagement", [0.5, 0.9, 0.99], accuracy)
    return m.agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "posts",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_daily_active_users(records: DataFrame) -> DataFrame:
    """Per UTC date: the distinct users who posted or commented.

    Counted exactly from distinct (date, user) pairs, for the same reason as
    ``approx_distinct_commenters``: small days must be within 10% too.
    """
    authors = post_metrics(records).where(F.col("post_timestamp").isNotNull()).select(
        "user_id", F.to_date("post_timestamp").alias("activity_date")
    )
    commenters = unique_comments(records).where(
        F.col("user_id").isNotNull() & F.col("comment_timestamp").isNotNull()
    ).select("user_id", F.to_date("comment_timestamp").alias("activity_date"))
    return (
        authors.unionByName(commenters)
        .groupBy("activity_date")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def approx_top_tags(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags carried by at least ``share`` of all distinct posts, with post counts.

    Counts come from distinct (post, tag) pairs aggregated before the shuffle,
    so they are exact, which meets any approximation bound.
    """
    posts = post_summary(records).select("post_id")
    total = posts.agg(F.count(F.lit(1)).alias("__p"))
    counts = post_tag_pairs(records).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(F.broadcast(total), F.col("posts") >= F.col("__p") * F.lit(share)).select(
        "tag", "posts"
    )


def tag_trends(records: DataFrame) -> DataFrame:
    """Week-over-week use of each tag: posts this week, the previous week, the change.

    A post's week is the Monday-starting UTC week of its earliest parseable
    time; tags are normalized and counted once per post. One row per (tag,
    week) with posts; ``previous_posts`` is the tag's count in the calendar
    week before (0 when it was not used) and ``change`` the difference. The
    window runs per tag over its weekly counts, at most one row per week.
    """
    weeks = (
        post_summary(records)
        .where(F.col("first_time").isNotNull())
        .select("post_id", F.to_date(F.date_trunc("week", "first_time")).alias("week_start"))
    )
    counts = (
        post_tag_pairs(records)
        .join(weeks, "post_id")
        .groupBy("tag", "week_start")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("tag").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_posts = F.when(
        F.datediff("week_start", prev_week) == 7, F.lag("posts").over(w)
    ).otherwise(F.lit(0))
    return counts.select(
        "tag",
        "week_start",
        "posts",
        prev_posts.cast("bigint").alias("previous_posts"),
        (F.col("posts") - prev_posts).cast("bigint").alias("change"),
    )


def post_engagement_growth(records: DataFrame) -> DataFrame:
    """How much each post's engagement grew between its first and its latest export.

    Exports in between don't matter. Of several copies landed at one instant the
    most engaged one counts, and posts landed at one instant only are left out.
    """
    posts = post_elements(
        records, "user_id", "landed_at", fields=("post_id", "shares", "reactions", "comments")
    ).where(F.col("post.post_id").isNotNull() & F.col("user_id").isNotNull())
    copies = posts.select(
        F.col("post.post_id").alias("post_id"),
        "landed_at",
        sum(post_measures(F.col("post")).values(), F.lit(0).cast("bigint")).alias("engagement"),
    )
    ends = copies.groupBy("post_id").agg(
        F.min(F.struct("landed_at", (-F.col("engagement")).alias("negated"))).alias("first"),
        F.max(F.struct("landed_at", "engagement")).alias("last"),
    )
    return ends.where("first.landed_at < last.landed_at").select(
        "post_id",
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("last.landed_at").alias("last_landed_at"),
        (-F.col("first.negated")).alias("first_engagement"),
        F.col("last.engagement").alias("last_engagement"),
        (F.col("last.engagement") + F.col("first.negated")).alias("growth"),
    )
