"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the landed tables as ``<name>.parquet``:
``user_records`` (nested user documents), ``staged_posts`` (the legacy flat
table), ``warehouse_users`` and ``warehouse_posts`` (current warehouse
contents). Every job pins the session time zone to UTC first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import validate_table
from starforge.plans import analytics, audit, graph, legacy, star
from starforge.schema import STAR_TABLES
from starforge.session import use_utc
from starforge.sources import read_table, read_user_records


def _records(spark: SparkSession, data_dir: str, comment_text: bool = False) -> DataFrame:
    use_utc(spark)
    return read_user_records(spark, data_dir, comment_text)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "staged_posts")


def star_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The five star tables built from nested records, by table name."""
    fact = star.engagement_fact(records)
    comments = star.comment_dim(records)
    return {
        "user_dim": star.user_dim(records),
        "post_dim": star.post_dim(records),
        "comment_dim": comments,
        "engagement_fact": fact,
        "calendar_dim": star.calendar_dim(star.engagement_fact(records, dedupe=False), comments),
    }


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The quality checks of all five star tables as one report."""
    reports = [
        validate_table(tables[t.name], t.name, t.not_null, t.non_negative) for t in STAR_TABLES
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Star schema -----------------------------------------------------------------


def flatten_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat (record, post) rows of the nested records."""
    return star.flatten_posts(_records(spark, data_dir, comment_text=True))


def user_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension."""
    return star.user_dim(_records(spark, data_dir))


def post_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post dimension."""
    return star.post_dim(_records(spark, data_dir))


def comment_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment dimension."""
    return star.comment_dim(_records(spark, data_dir, comment_text=True))


def engagement_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement fact."""
    return star.engagement_fact(_records(spark, data_dir))


def calendar_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension."""
    records = _records(spark, data_dir)
    fact_rows = star.engagement_fact(records, dedupe=False)
    return star.calendar_dim(fact_rows, star.comment_dim(records))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality findings for the five star tables."""
    return quality_report(star_tables(_records(spark, data_dir, comment_text=True)))


def pivot_discovered_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id, one summed column per reaction name found in the data."""
    from starforge.plans.warehouse import pivot_discovered_reactions

    return pivot_discovered_reactions(_records(spark, data_dir))


# Legacy flat table -----------------------------------------------------------


def repair_comment_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment records recovered from the legacy comment text."""
    return legacy.repaired_comments(_staged(spark, data_dir))


def repair_reaction_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction entries recovered from the legacy reaction text."""
    return legacy.repaired_reactions(_staged(spark, data_dir))


def count_list_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts of the legacy tag text."""
    return legacy.tag_counts(_staged(spark, data_dir))


def engagement_fact_from_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement fact built from the legacy flat table."""
    return legacy.engagement_fact_from_text(_staged(spark, data_dir))


def comment_dim_from_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment dimension built from the legacy flat table."""
    return legacy.comment_dim_from_text(_staged(spark, data_dir))


def user_dim_from_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension built from the legacy flat table."""
    return legacy.user_dim_from_text(_staged(spark, data_dir))


# Reports -----------------------------------------------------------------------


def location_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post location: its normalized form and the post elements using it."""
    return audit.location_variants(_records(spark, data_dir))


def landing_file_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: records, landing times, and missing or bad values."""
    return audit.landing_file_quality(_records(spark, data_dir))


def duplicate_post_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts found in more than one element: copies, differing versions, authors."""
    return audit.duplicate_post_versions(_records(spark, data_dir, comment_text=True))


def comment_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment keys shared by comments whose texts differ (null is one text)."""
    return audit.comment_id_collisions(_records(spark, data_dir, comment_text=True))


def unknown_reaction_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction names outside the six known ones: post elements holding them, sum."""
    return audit.unknown_reaction_keys(_records(spark, data_dir))


def unparseable_values_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: values seen, nulls, and non-null values that do not parse."""
    return audit.unparseable_values_report(_records(spark, data_dir))


def referential_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference: child rows checked and those finding no parent row."""
    t = star_tables(_records(spark, data_dir, comment_text=True))
    return audit.referential_integrity_report(
        t["user_dim"], t["post_dim"], t["comment_dim"], t["engagement_fact"], t["calendar_dim"]
    )


def orphan_commenters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commenters whose id is no record's user id: comments and distinct posts."""
    return audit.orphan_commenters(_records(spark, data_dir))


def late_landing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that landed more than ``lag_days`` after their latest parseable post."""
    return audit.late_landing_report(_records(spark, data_dir))


def user_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several user-dimension rows: versions, emails, usernames."""
    return audit.user_version_changes(_records(spark, data_dir))


def profile_user_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: rows, nulls, blanks, distinct values and longest value."""
    return audit.profile_user_columns(_records(spark, data_dir))


def stale_warehouse_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user rows equal to none of that user's versions in the records."""
    records = _records(spark, data_dir)
    return audit.stale_warehouse_users(read_table(spark, data_dir, "warehouse_users"), records)


# Analytics ---------------------------------------------------------------------


def daily_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC post date: posts, reactions, shares, comments and engagement."""
    return analytics.daily_engagement(_records(spark, data_dir))


def post_engagement_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each post's engagement between its first and its latest export."""
    return analytics.post_engagement_growth(_records(spark, data_dir))


def monthly_engagement_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (UTC month, normalized location): posts, engagement and its average."""
    return analytics.monthly_engagement_by_location(_records(spark, data_dir))


def top_posts_by_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` posts with the highest engagement, ties by post id."""
    return analytics.top_posts_by_engagement(_records(spark, data_dir))


def top_authors_by_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` authors whose posts received the most reactions, ties by id."""
    return analytics.top_authors_by_reactions(_records(spark, data_dir))


def reaction_mix_by_author_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and reaction kind: the total received and its share of all six."""
    return analytics.reaction_mix_by_author(_records(spark, data_dir))


def tag_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized tag: distinct posts and distinct authors using it."""
    return analytics.tag_frequency(_records(spark, data_dir))


def weekly_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` most used tags of each Monday-starting week of posting."""
    return analytics.weekly_top_tags(_records(spark, data_dir))


def tag_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered pair of different tags: distinct posts carrying both."""
    return analytics.tag_cooccurrence(_records(spark, data_dir))


def location_engagement_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, posts at the top ``top`` distinct engagement levels, ties kept."""
    return analytics.location_engagement_rank(_records(spark, data_dir))


def engagement_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and engagement by year, quarter and month, with subtotals and a total."""
    return analytics.engagement_rollup(_records(spark, data_dir))


def rolling_7day_author_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (author, post date): that day's engagement and the trailing ``days`` days'."""
    return analytics.rolling_7day_author_engagement(_records(spark, data_dir))


def comment_activity_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and distinct commenters by weekday (1 = Sunday) and UTC hour."""
    return analytics.comment_activity_heatmap(_records(spark, data_dir, comment_text=True))


def commenter_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` most active commenters, ties by user id."""
    return analytics.commenter_leaderboard(_records(spark, data_dir, comment_text=True))


def self_comment_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author with comments received: how many are the author's own replies."""
    return analytics.self_comment_share(_records(spark, data_dir, comment_text=True))


def first_comment_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post with a post time and a timed comment: delay to the first comment."""
    return analytics.first_comment_delay(_records(spark, data_dir))


def inactive_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users none of whose records holds a post element."""
    return analytics.inactive_users(_records(spark, data_dir))


def user_engagement_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user (record user, author or commenter): posts, engagement received,"""
    return analytics.user_engagement_summary(_records(spark, data_dir, comment_text=True))


def author_commenter_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (commenter, author): comments, distinct posts, and whether it is a self pair."""
    return analytics.author_commenter_pairs(_records(spark, data_dir, comment_text=True))


def reciprocal_commenters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of users who each commented on the other's posts."""
    return analytics.reciprocal_commenters(_records(spark, data_dir, comment_text=True))


def comment_peaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The liveliest hour of each post's discussion."""
    return analytics.comment_peaks(_records(spark, data_dir, comment_text=True))


def signup_cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-month cohorts and their active authors in each month since signup."""
    return analytics.signup_cohort_activity(_records(spark, data_dir))


def posting_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts grouped into sessions split by gaps over ``gap_minutes``."""
    return analytics.posting_sessions(_records(spark, data_dir))


def demographic_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and engagement by author age band and gender (from the latest record)."""
    return analytics.demographic_engagement(_records(spark, data_dir))


def approx_distinct_commenters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: the distinct commenters on their posts."""
    return analytics.approx_distinct_commenters(_records(spark, data_dir))


def approx_engagement_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact post count and approximate 50th, 90th and 99th engagement percentiles."""
    return analytics.approx_engagement_percentiles(_records(spark, data_dir))


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: the distinct users who posted or commented."""
    return analytics.approx_daily_active_users(_records(spark, data_dir))


def approx_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags carried by at least ``share`` of all distinct posts, with post counts."""
    return analytics.approx_top_tags(_records(spark, data_dir))


def interaction_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked by commenting on each other's posts, grouped into communities."""
    return graph.interaction_components(_records(spark, data_dir))


def commenter_influence_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of each user in the commenter -> author graph, weighted by comments."""
    return graph.commenter_influence_rank(_records(spark, data_dir, comment_text=True))


# Jobs that write tables ----------------------------------------------------------


def _output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The job's own output folder under the shared folder, per input folder."""
    from starforge.session import job_dir

    label = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    return job_dir(spark, name, label)


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and write the five star tables; returns rows written per table."""
    from starforge.plans.etl import build_star_schema

    records = _records(spark, data_dir, comment_text=True)
    return build_star_schema(spark, records, _output_dir(spark, data_dir, "star_schema"))


def write_fact_partitioned_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the engagement fact partitioned by post month and read it back."""
    from starforge.plans.warehouse import write_fact_partitioned_by_month

    records = _records(spark, data_dir)
    path = _output_dir(spark, data_dir, "engagement_fact_by_month")
    return write_fact_partitioned_by_month(spark, records, path)


def scd2_user_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of each user's attribute versions."""
    from starforge.plans.warehouse import scd2_user_history

    return scd2_user_history(_records(spark, data_dir))


def tag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week use of each tag."""
    return analytics.tag_trends(_records(spark, data_dir))


def load_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows an insert-only load of the star tables would add to the warehouse."""
    from starforge.plans.warehouse import preview_load

    stored = {
        "user_d": read_table(spark, data_dir, "warehouse_users"),
        "post_d": read_table(spark, data_dir, "warehouse_posts"),
    }
    return preview_load(spark, star_tables(_records(spark, data_dir, comment_text=True)), stored)
