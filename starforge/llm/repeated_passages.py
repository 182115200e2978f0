"""Passages of fifty or more words that repeat in several documents.

Compact windows of different documents with the same smallest shingle mark places
to compare; their intervals are joined over the hash functions, and the passages
are verified there. Around places that many documents have in common, every
stretch of passage length is looked up by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.shared_windows import shared_windows
from starforge.llm.shingles import WORDS_PER_SHINGLE, mix, shingle_hashes, word_hashes
from starforge.llm.tasks import StoredTable, use_small_batches
from starforge.session import shared_dir

PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASH_FUNCTIONS = 4  # with two, one in twenty short passages with a changed word or two has no key in common
FEW_TEXTS = 8  # with the same key, all compared with each other

_PROFILE = "n_words int, shingles binary, stretches array<struct<key: long, first: int, last: int>>"
_PASSAGES = "array<struct<side: int, first_word: int, last_word: int>>"


def stretch_keys(words: np.ndarray, places: np.ndarray, length: int) -> list[dict]:
    """Two keys for each stretch of ``length`` words that holds one of the shingles at ``places``.

    One stands for all its words, the other for its first and last shingle only,
    so that stretches with a changed word in between can meet too. A key that
    occurs at several places spans them all.
    """
    least = length - WORDS_PER_SHINGLE + 1
    starts = np.unique(places[:, None] - np.arange(least))
    starts = starts[(starts >= 0) & (starts <= words.size - length)]
    shingles = shingle_hashes(words)
    ends = mix(shingles[starts] * np.uint64(29) + shingles[starts + least - 1])
    keys = np.concatenate([shingle_hashes(words, length)[starts], ends]).view(np.int64)
    starts = np.tile(starts, 2)
    found, first = np.unique(keys, return_index=True)
    last = keys.size - 1 - np.unique(keys[::-1], return_index=True)[1]
    return [
        {"key": k, "first": a, "last": b + least - 1}
        for k, a, b in zip(found.tolist(), starts[first].tolist(), starts[last].tolist(), strict=True)
    ]


def matching_runs(own: np.ndarray, other: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` shingles of which enough occur in the other text.

    One changed word breaks five shingles in a row; gaps of up to two changes are bridged.
    Where that leaves too few matches, the dense parts stay: stretches that overlap are joined.
    """
    if not other.size:
        return []
    known = np.sort(other)
    hits = np.flatnonzero(known[np.searchsorted(known[:-1], own)] == own)
    if hits.size < SIMILARITY * least:
        return []
    breaks = np.flatnonzero(np.diff(hits) > 2 * WORDS_PER_SHINGLE + 1)
    runs = zip(np.append(0, breaks + 1), np.append(breaks + 1, hits.size), strict=True)
    return [part for a, b in runs for part in _dense_parts(hits[a:b], least)]


def _dense_parts(hits: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The union of all stretches between two hits that are long enough and hold enough hits."""
    # a stretch holds enough hits if its balance at the end is at least the one before its start
    place = np.arange(hits.size)
    before = place - SIMILARITY * hits
    after = before + 1 - SIMILARITY
    best_to_come = np.maximum.accumulate(after[::-1])[::-1]
    furthest = np.searchsorted(-best_to_come, -before + 1e-6, side="right") - 1
    last = hits[furthest]
    long_enough = last - hits + 1 >= least
    first, last = hits[long_enough], np.maximum.accumulate(last[long_enough])
    if not first.size:
        return []
    apart = np.flatnonzero(first[1:] > last[:-1] + 1)
    return list(zip(first[np.append(0, apart + 1)].tolist(), last[np.append(apart, -1)].tolist(), strict=True))


def _profiler(words: int):
    def profile(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        """Half of each shingle's hash, and the stretches around the given places."""
        hashes = [word_hashes(t) for t in texts]
        halves = [(shingle_hashes(h) >> np.uint64(32)).astype("<u4").tobytes() for h in hashes]
        stretches = [
            stretch_keys(h, np.asarray(p), words) if len(p) else [] for h, p in zip(hashes, places, strict=True)
        ]
        return pd.DataFrame({"n_words": [h.size for h in hashes], "shingles": halves, "stretches": stretches})

    return F.pandas_udf(profile, _PROFILE)


def _verifier(words: int):
    least = words - WORDS_PER_SHINGLE + 1

    def verify(left: pd.Series, right: pd.Series, a0: pd.Series, b0: pd.Series) -> pd.Series:
        """Passages of the left (side 0) and the right interval (side 1), which start at a0 and b0."""
        found = []
        for a, b, i, k in zip(left, right, a0, b0, strict=True):
            own, other = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            found.append(
                [
                    {"side": side, "first_word": at + x, "last_word": at + y + WORDS_PER_SHINGLE - 1}
                    for side, at, pair in ((0, i, (own, other)), (1, k, (other, own)))
                    for x, y in matching_runs(*pair, least)
                ]
            )
        return pd.Series(found, dtype=object)

    return F.pandas_udf(verify, _PASSAGES)


def _with_pivots(entries: DataFrame, *order: str) -> DataFrame:
    """Each text of a key beside the key's first text by a hash of the ``order`` columns."""
    pivots = (
        entries.groupBy("key")
        .agg(
            F.min("id").alias("lowest"),
            F.max("id").alias("highest"),
            F.min_by(F.struct("id", "first", "last"), F.struct(F.xxhash64(*order), "id")).alias("pivot"),
        )
        .where("lowest != highest")
        .select("key", "pivot")
    )
    return entries.join(pivots, "key").where("id != pivot.id").select("id", "first", "last", "pivot")


def repeated_passages(
    documents: DataFrame, words: int = PASSAGE_WORDS, functions: int = HASH_FUNCTIONS
) -> DataFrame:
    """Find passages of at least ``words`` words that occur in more than one document.

    Returns a row per document and passage: ``doc_id``, ``first_word`` and
    ``last_word`` (word numbers from 0, both included), and ``other_id``, a
    document that also holds it. Passages count as the same when at least 0.8 of
    their five-word shingles agree; those that overlap are given as one. Documents without such a passage, null texts
    and shorter texts have no row. Equal texts of enough words repeat as a whole.

    Copies of a text are compared once. Windows with the same key are all compared
    with each other if they are few, else with one text that has it. Passages that
    only some of many such texts share are found by the stretches around the window.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    use_small_batches(spark)
    source = documents.select("doc_id", "text").where("text is not null")
    copies = source.select(
        "doc_id",
        F.md5("text").alias("same"),
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("size"),
    ).checkpoint()
    texts = (
        copies.groupBy("same")
        .agg(F.min("doc_id").alias("id"), F.max("doc_id").alias("twin"), F.first("text_hash").alias("text_hash"))
        .checkpoint()
    )
    text_bytes = copies.agg(F.sum("size")).first()[0] or 0
    hashed = source.select(F.xxhash64("text").alias("text_hash"), "text")
    shared = StoredTable(
        shared_windows(hashed, text_bytes, words, functions)
        .join(texts.select("text_hash", "id"), "text_hash")
        .groupBy("text_hash", "id", "key")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("at").alias("places"))
        .drop("text_hash"),
        "shared-windows",
    )
    sizes = shared.rows.groupBy("key").count().where("count > 2")
    few = shared.rows.join(sizes.where(F.col("count") <= FEW_TEXTS), "key", "left_semi")
    all_of_few = (
        few.select("key", "id", "first", "last")
        .join(few.select("key", F.struct("id", "first", "last").alias("pivot")), "key")
        .where("id > pivot.id")
        .select("id", "first", "last", "pivot")
    )
    crowded = shared.rows.join(sizes.where(F.col("count") > FEW_TEXTS), "key", "left_semi")
    copied = texts.where("id != twin")
    no_place = F.lit(None).cast("int").alias("at")
    places = (
        crowded.select("id", F.explode("places").alias("at"))
        .unionByName(shared.rows.select("id", no_place))
        .unionByName(copied.select("id", no_place))
        .groupBy("id")
        .agg(F.collect_set("at").alias("places"))
    )
    profiles = StoredTable(
        source.withColumnRenamed("doc_id", "id")
        .join(places, "id")
        .select("id", _profiler(words)("text", "places").alias("profile"))
        .select("id", "profile.*"),
        "passage-profiles",
    )
    whole = (
        profiles.rows.where(F.col("n_words") >= words)
        .join(copied.select("id", "twin"), "id")
        .select(
            "id",
            F.lit(0).alias("first_word"),
            (F.col("n_words") - 1).alias("last_word"),
            F.col("twin").alias("other_id"),
        )
    )
    stretches = profiles.rows.select("id", F.inline("stretches"))
    pairs = (
        _with_pivots(shared.rows, "id", "key")
        .unionByName(all_of_few)
        .unionByName(_with_pivots(stretches, "id"))
        .groupBy("id", F.col("pivot.id").alias("pivot"))
        .agg(
            F.min("first").alias("a0"),
            F.max("last").alias("a1"),
            F.min("pivot.first").alias("b0"),
            F.max("pivot.last").alias("b1"),
        )
        .checkpoint()
    )
    shared.drop()

    def interval(first: str, last: str) -> Column:
        """The shingles of an interval, cut out before they are shuffled on."""
        return F.substring("shingles", F.col(first) * 4 + 1, (F.col(last) - F.col(first) + 1) * 4)

    shingles = profiles.rows.select("id", "shingles")
    verified = (
        pairs.join(shingles, "id")
        .select("id", "pivot", "a0", "b0", "b1", interval("a0", "a1").alias("left"))
        .join(shingles.withColumnRenamed("id", "pivot"), "pivot")
        .select("id", "pivot", "a0", "b0", "left", interval("b0", "b1").alias("right"))
        .select("id", "pivot", F.inline(_verifier(words)("left", "right", "a0", "b0")))
    )
    passages = (
        verified.select(
            F.when(F.col("side") == 0, F.col("id")).otherwise(F.col("pivot")).alias("id"),
            "first_word",
            "last_word",
            F.when(F.col("side") == 0, F.col("pivot")).otherwise(F.col("id")).alias("other_id"),
        )
        .unionByName(whole)
        .groupBy("id", "first_word", "last_word")
        .agg(F.min("other_id").alias("other_id"))
        .checkpoint()
    )
    profiles.drop()
    return (
        copies.join(texts.select("same", "id"), "same")
        .join(passages, "id")
        .select(
            "doc_id",
            "first_word",
            "last_word",
            F.when(F.col("other_id") == F.col("doc_id"), F.col("id"))
            .otherwise(F.col("other_id"))
            .alias("other_id"),
        )
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that each document shares with others."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
