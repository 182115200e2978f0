"""Resolve not-modified captures of web pages to the content they refer to.

A crawler that asks for a page again may be told that nothing changed. It then
stores a revisit record without content. Each revisit takes its content from
the latest earlier full response with the same canonical URL, if their
validators agree, and the headers that a not-modified answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may send, and which then replace the stored ones (RFC 9110, 15.4.5)
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")

# Query parameters that name a visit's origin, not a page
_TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|mc_cid|mc_eid)(=|$)"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, fragment, default port and tracking parameters.

    The host is in lower case, the remaining parameters are sorted, and a
    trailing slash of the path is dropped. Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    address = F.substring_index(bare, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(address, "/", 1)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(address, "^[^/]*(/.*)$", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(_TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def resolve_revisits(captures: DataFrame, bucket: str = "day") -> DataFrame:
    """Match every revisit with the full response that it confirms.

    ``captures`` holds ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``headers`` (a map with lower-case
    names) and ``payload_digest``. Returns a row per revisit: ``record_id``,
    ``url_key``, ``captured_at``, ``source_id`` (the response), ``outcome`` and
    the merged ``headers``. ``outcome`` is ``resolved``; ``changed`` if the entity
    tag, the modification time or the digest contradicts the response; or
    ``missing`` if there is no earlier response. Only resolved revisits have a
    source. A response captured at the same instant counts as earlier; of
    several at one instant, the one with the largest id is taken. Revisits with
    a null URL or time are ``missing``.

    The as-of join goes through time buckets: the last response of each bucket
    is carried over to later ones, so not even a URL with very many captures is
    sorted as a whole in one task. Contents are not read.
    """
    rows = captures.select(
        "record_id",
        "record_type",
        canonical_url(F.col("url")).alias("url_key"),
        "captured_at",
        F.date_trunc(bucket, "captured_at").alias("bucket"),
        "headers",
        "payload_digest",
    )
    dated = rows.where("url_key is not null and captured_at is not null")
    response = F.when(
        F.col("record_type") == "response",
        F.struct("captured_at", "record_id", "headers", "payload_digest"),
    )
    # a map can't be compared, so the latest response is chosen by time and id
    order = F.struct("captured_at", "record_id")
    last = (
        dated.where("record_type = 'response'")
        .groupBy("url_key", "bucket")
        .agg(F.max_by(response, order).alias("last"))
    )
    carried = Window.partitionBy("url_key").orderBy("bucket")
    starts = (
        dated.select("url_key", "bucket")
        .distinct()
        .join(last, ["url_key", "bucket"], "left")
        .withColumn("before", F.last("last", ignorenulls=True).over(carried.rowsBetween(Window.unboundedPreceding, -1)))
        .select("url_key", "bucket", "before")
    )
    within = (
        Window.partitionBy("url_key", "bucket")
        .orderBy("captured_at", F.col("record_type") == "revisit", "record_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        dated.withColumn("own", F.last(response, ignorenulls=True).over(within))
        .where("record_type = 'revisit'")
        .join(starts, ["url_key", "bucket"])
        .withColumn("found", F.coalesce("own", "before"))
    )

    def agree(a: Column, b: Column) -> Column:
        return a.isNull() | b.isNull() | (a == b)

    def tag(headers: Column) -> Column:  # weak and strong tags name the same entity here
        return F.regexp_replace(headers["etag"], "^W/", "")

    held = F.col("found.headers")
    valid = (
        agree(tag(F.col("headers")), tag(held))
        & agree(F.col("headers")["last-modified"], held["last-modified"])
        & agree(F.col("payload_digest"), F.col("found.payload_digest"))
    )
    newer = F.map_filter(
        F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(*UPDATED_HEADERS)
    )
    kept = F.map_filter(
        F.coalesce(held, F.create_map().cast("map<string,string>")), lambda k, v: ~F.map_contains_key(newer, k)
    )
    outcome = F.when(F.col("found").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    resolved = matched.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("source_id"),
        "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, newer)).otherwise(F.col("headers")).alias("headers"),
    )
    undated = rows.where("record_type = 'revisit' and (url_key is null or captured_at is null)").select(
        "record_id",
        "url_key",
        "captured_at",
        F.lit(None).cast(captures.schema["record_id"].dataType).alias("source_id"),
        F.lit("missing").alias("outcome"),
        "headers",
    )
    return resolved.unionByName(undated)
