"""Near-duplicate documents by Order MinHash and banded alignment.

A document is a sequence of five-word shingles, each labelled with its
occurrence number. For each of several hash functions its sketch keeps the three
smallest shingles in text order, so two documents share a sketch value when
they share content in the same order. Documents that share a value are aligned
within a band around the diagonal; those that are at least 0.8 alike are
linked, and linked documents form a class. Where too many documents share their
values to align them all, those with a rare shingle in common are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.shingles import mix, shingle_hashes, word_hashes
from starforge.llm.tasks import StoredTable, use_small_batches
from starforge.plans.graph import connected_components

SIMILARITY = 0.8
SKETCH_VALUES = 16
SHINGLES_PER_VALUE = 3
FEW_TEXTS = 21  # a bucket of more is crowded; its texts are not all aligned with each other
COUNTERS = 1 << 20  # for the frequency of shingles; some share one, which changes only how many pairs are aligned
TEXTS_AT_ONCE = 256  # of those with a shingle in common, joined with the others by one task
PARITIES = 1024  # bits that tell how far two texts differ; more tell it for longer texts

_BUCKET = ["slot", "value"]

_RANKS_AT_ONCE = 1 << 20
_MULTIPLIERS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(text: str | None) -> np.ndarray:
    """Shingle hashes in text order; a shingle's repeats get hashes of their own."""
    hashes = shingle_hashes(word_hashes(text))
    order = np.argsort(hashes, kind="stable")
    inorder = hashes[order]
    first = np.ones(hashes.size, dtype=bool)
    first[1:] = inorder[1:] != inorder[:-1]
    if first.all():
        return hashes
    place = np.arange(hashes.size)
    repeat = np.empty(hashes.size, dtype=np.uint64)
    repeat[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(repeat > 0, mix(hashes + repeat), hashes)


def order_minhash(shingles: np.ndarray, values: int = SKETCH_VALUES) -> list[int]:
    """Per hash function, one value for its three smallest shingles in text order."""
    if not shingles.size:
        return []
    sketch: list[int] = []
    together = max(1, _RANKS_AT_ONCE // shingles.size)  # hash functions; bounds the memory of long texts
    for k in range(0, values, together):
        ranks = shingles * _MULTIPLIERS[k : min(k + together, values), None]
        rows = np.arange(len(ranks))
        places = []
        for _ in range(min(SHINGLES_PER_VALUE, shingles.size)):
            places.append(ranks.argmin(axis=1))
            ranks[rows, places[-1]] = np.uint64(2**64 - 1)
        value = np.zeros(len(ranks), dtype=np.uint64)
        for place in np.sort(places, axis=0):
            value = mix(value + shingles[place])
        sketch += value.view(np.int64).tolist()
    return sketch


def alignment_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles matched by the best in-order alignment, as a share of all shingles of both.

    Only matches within a band around the diagonal count; it is as wide as two
    texts that reach the threshold can drift apart.
    """
    if min(a.size, b.size) < threshold * max(a.size, b.size) or not a.size:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= (1 - threshold) * (a.size + b.size)
    order = np.argsort(i[near])
    places = j[near][order]
    if (np.diff(places) > 0).all():
        matched = places.size
    else:  # longest increasing subsequence: the alignment that keeps most matches
        tails: list[int] = []
        for p in places.tolist():
            k = bisect_left(tails, p)
            tails[k : k + 1] = [p]
        matched = len(tails)
    return matched / (a.size + b.size - matched)


def _sketch(texts: pd.Series) -> pd.DataFrame:
    shingles = texts.map(labelled_shingles, na_action=None)
    return pd.DataFrame({"size": shingles.map(len), "sketch": shingles.map(order_minhash)})


def _profile(texts: pd.Series) -> pd.Series:
    """The labelled shingles at 32 bits each, enough to align two texts."""
    return texts.map(lambda t: (labelled_shingles(t) >> np.uint64(32)).astype("<u4").tobytes())


def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = zip(left, right, strict=True)
    found = [alignment_similarity(*(np.frombuffer(x, "<u4") for x in pair)) for pair in pairs]
    return pd.Series(found, dtype="float64")


def _candidates(buckets: DataFrame, pivots_each: int, threshold: float) -> DataFrame:
    """Pairs (id, class, pivot, pivot_class) to align: every text of a bucket with the bucket's pivots.

    Pivots are the texts of a bucket that share sketch values with the most texts, and are
    aligned with those after them. In a large family of edited copies that is the text closest to
    what was edited, which is alike to far more of them than they are to each other. Pairs
    within one class are left out, and so are pairs whose sizes alone keep them
    below the threshold.
    """
    order = F.struct(-F.col("shared"), F.xxhash64("id")).alias("order")
    ordered = buckets.select(*_BUCKET, "id", "size", "class", order)
    place = F.row_number().over(Window.partitionBy(*_BUCKET).orderBy("order"))
    pivots = (
        ordered.withColumn("place", place)
        .where(F.col("place") <= pivots_each)
        .select(*_BUCKET, *(F.col(name).alias(f"pivot_{name}") for name in ("id", "size", "class", "order")))
    )
    fits = F.least("size", "pivot_size") >= threshold * F.greatest("size", "pivot_size")
    return (
        ordered.join(pivots, _BUCKET)
        .where((F.col("order") > F.col("pivot_order")) & (F.col("class") != F.col("pivot_class")) & fits)
        .select("id", "class", F.col("pivot_id").alias("pivot"), "pivot_class")
        .distinct()
    )


def _crowded(buckets: DataFrame) -> DataFrame:
    """The buckets of several classes with too many texts to align them all with each other."""
    return (
        buckets.groupBy(_BUCKET)
        .agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where((F.col("n") > FEW_TEXTS) & (F.col("low") != F.col("high")))
        .select(_BUCKET)
    )


def _split_by_second_value(buckets: DataFrame, sketches: DataFrame, values: int) -> DataFrame:
    """Group the texts of each crowded bucket anew, by another sketch value that they share too.

    Thousands of documents may quote one passage and so meet in its buckets. Those
    that are alike share further values and then meet by themselves.
    """
    crowded = _crowded(buckets)
    both = F.array(*(
        F.xxhash64("value", F.lit(step), F.get("sketch", (F.col("slot") + step) % values))
        for step in range(1, values // 2 + 1)  # from either of the two, the other is at most half way round
    ))
    finer = (
        buckets.join(crowded, _BUCKET, "left_semi")
        .join(sketches.select("id", "sketch"), "id")
        .select("id", "size", "class", "shared", "slot", F.explode(both).alias("value"))
    )
    return buckets.join(crowded, _BUCKET, "left_anti").unionByName(finer)


def _shingle_counts(profiles: DataFrame) -> np.ndarray:
    """How often shingles occur, by their hash modulo ``COUNTERS``; 0 for those that occur once."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for shingles in batch["shingles"]:
                np.add.at(counts, np.frombuffer(shingles, "<u4") % COUNTERS, 1)
        slots = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": slots, "n": counts[slots]})

    # each task adds up its texts first, so that what a large family shares is passed on once a task
    tasks = profiles.sparkSession.sparkContext.defaultParallelism
    by_task = profiles.select("shingles").coalesce(tasks).mapInPandas(add_up, "slot int, n long")
    found = by_task.groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[found["slot"]] = found["n"]
    return counts


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """So many of a text's rarest shingles that any text alike has one of them among its own rarest."""
    different = np.unique(shingles)
    ordered = different[np.lexsort((different, counts[different % COUNTERS]))]
    return ordered[: max(0, different.size - ceil(threshold * shingles.size - 1e-9) + 1)]


def shingle_parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of a text's different shingles falls into each of ``PARITIES`` slots, as bits.

    Each shingle that only one of two texts has changes one bit, so the texts differ in at least
    as many shingles as these bits differ.
    """
    odd = np.bincount(np.unique(shingles) % PARITIES, minlength=PARITIES) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _rare_candidates(texts: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts (id, size, class) that can be alike, as ``_candidates`` gives them.

    Texts that are alike share one of their rarest shingles and enough shingles from there on, and
    the parities of their shingles differ in few places.
    """
    of_texts = profiles.join(texts.select("id"), "id", "left_semi")
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(of_texts))

    def rarest(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for text in batch:
            shingles = np.frombuffer(text, "<u4")
            found = rarest_shingles(shingles, counts.value, threshold)
            places = np.flatnonzero(counts.value[found % COUNTERS])  # no other text has the rest
            rows.append((places, found[places].astype("int64"), shingle_parities(shingles)))
        return pd.DataFrame(rows, columns=["place", "shingle", "parities"])

    found = F.pandas_udf(rarest, "place array<long>, shingle array<long>, parities array<long>")("shingles")
    rare = StoredTable(
        of_texts.select("id", found.alias("of"))
        .select("id", "of.parities", F.explode(F.arrays_zip("of.place", "of.shingle")).alias("at"))
        .join(texts, "id")
        .select("at.shingle", "id", "class", "size", (F.col("size") - F.col("at.place")).alias("rest"), "parities"),
        "near_duplicates/rare_shingles", few_files=True,
    ).rows
    # texts of one class need no comparison, however many of them share a shingle: only those outside
    # the shingle's largest class are compared with all that have it
    shared = (
        rare.groupBy("shingle", "class").count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("texts"), F.count("*").alias("classes"), F.max(F.struct("count", "class")).alias("largest"))
        .where("classes > 1")
        .select(
            "shingle",
            F.col("largest.class").alias("main"),
            F.ceil(F.col("texts") / TEXTS_AT_ONCE).cast("int").alias("parts"),
        )
    )
    dealt = rare.join(shared, "shingle")
    every = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts", "main")
    others = dealt.where("class != main").select(
        "shingle",
        "main",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        *(F.col(name).alias(f"pivot_{name}") for name in ("id", "class", "size", "rest", "parities")),
    )
    both = F.col("size") + F.col("pivot_size")
    differing = sum(
        F.bit_count(F.col("parities")[k].bitwiseXOR(F.col("pivot_parities")[k])) for k in range(PARITIES // 64)
    )
    return (
        every.join(others, ["shingle", "part"])
        .where((F.col("class") != F.col("pivot_class")) & ((F.col("class") == F.col("main")) | (F.col("id") > F.col("pivot_id"))))
        .where(F.least("rest", "pivot_rest") >= threshold / (1 + threshold) * both - 1e-6)
        .where(differing <= (1 - threshold) / (1 + threshold) * both + 1e-6)
        .select("id", "class", F.col("pivot_id").alias("pivot"), "pivot_class")
        .distinct()
    )


def _links(pairs: DataFrame, profiles: DataFrame, threshold: float) -> DataFrame:
    """The classes that a pair of texts links, as (a, b) with a > b.

    The few texts that serve as pivots are stored by themselves: while they are
    small, Spark sends them to all tasks instead of shuffling every text.
    """
    chosen = pairs.select(F.col("pivot").alias("id")).distinct()
    pivots = StoredTable(profiles.join(chosen, "id", "left_semi"), "near_duplicates/pivot_texts").rows
    alike = F.pandas_udf(_alike, "double")("shingles", "pivot_shingles")
    return (
        pairs.join(profiles, "id")
        .join(pivots.select(F.col("id").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
        .select("class", "pivot_class", alike.alias("alike"))
        .where(F.col("alike") >= threshold)
        .select(F.greatest("class", "pivot_class").alias("a"), F.least("class", "pivot_class").alias("b"))
        .distinct()
    )


def near_duplicate_classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = SIMILARITY,
    values: int = SKETCH_VALUES,
) -> DataFrame:
    """Assign every document to a class of near-duplicates.

    Returns one row per document: its id, ``class_id`` (the smallest id of its
    class) and ``class_size``. Equal texts are always in one class. Different
    texts are in one class when a chain of pairs that are at least
    ``threshold`` alike links them. Null texts and texts without words are
    alike only if they are equal and not empty; a null or empty text is a
    class of its own. Ids are integers that occur once and are never null.

    Copies are reduced to one text before any comparison. Within a bucket of
    texts that share a sketch value, each text is first aligned with one pivot, which
    settles most large groups. Then crowded buckets are split by a second shared value. The
    second turn aligns all pairs of the buckets that are small by then. The third aligns all texts of
    buckets that are still crowded and not yet one class, unless their rarest shingles rule out
    that they are alike.
    """
    use_small_batches(documents.sparkSession)
    text = F.col(text_column)
    copies = StoredTable(
        documents.select(
            F.col(id_column).alias("id"),
            F.when(F.length(text) > 0, F.md5(text))
            .otherwise(F.concat(F.lit("empty "), F.col(id_column).cast("string")))
            .alias("same"),
        ),
        "near_duplicates/copies",
    ).rows
    texts = StoredTable(copies.groupBy("same").agg(F.min("id").alias("id")), "near_duplicates/texts", few_files=True).rows

    sketched = F.pandas_udf(_sketch, "size long, sketch array<long>")(text)
    sketches = StoredTable(
        documents.select(F.col(id_column).alias("id"), sketched.alias("of"))
        .join(texts.select("id"), "id", "left_semi")
        .select("id", "of.size", F.slice("of.sketch", 1, values).alias("sketch")),
        "near_duplicates/sketches", few_files=True,
    ).rows
    entries = sketches.select("id", "size", F.posexplode("sketch").alias("slot", "value"))
    several = entries.groupBy(_BUCKET).count().where("count > 1")
    shared = F.sum("count").over(Window.partitionBy("id")).alias("shared")  # texts met in all buckets of a text
    buckets = StoredTable(
        entries.join(several, _BUCKET).select(*_BUCKET, "id", "size", F.col("id").alias("class"), shared),
        "near_duplicates/buckets", few_files=True,
    ).rows
    profiles = StoredTable(
        documents.select(F.col(id_column).alias("id"), text.alias("text"))
        .join(buckets.select("id").distinct().hint("merge"), "id", "left_semi")  # too many ids to send to all tasks
        .select("id", F.pandas_udf(_profile, "binary")("text").alias("shingles")),
        "near_duplicates/profiles",
    ).rows

    classes = texts.select("id", F.col("id").alias("class"))
    for turn in range(3):
        if turn == 1:
            finer = _split_by_second_value(buckets, sketches, values)
            buckets = StoredTable(finer, "near_duplicates/finer_buckets", few_files=True).rows
        if turn == 0:
            candidates = _candidates(buckets, 1, threshold)
        elif turn == 1:
            few = buckets.join(_crowded(buckets), _BUCKET, "left_anti")
            candidates = _candidates(few, FEW_TEXTS, threshold)
        else:
            crowded = buckets.join(_crowded(buckets), _BUCKET, "left_semi").select("id", "size", "class").distinct()
            texts_left = StoredTable(crowded, "near_duplicates/crowded_texts", few_files=True).rows
            if texts_left.isEmpty():
                break
            candidates = _rare_candidates(texts_left, profiles, threshold)
        pairs = StoredTable(candidates, "near_duplicates/pairs", few_files=True)
        links = StoredTable(_links(pairs.rows, profiles, threshold), "near_duplicates/links", few_files=True).rows
        pairs.drop()
        if not links.isEmpty():
            merged = connected_components(links).toDF("class", "merged")
            joined = classes.join(merged, "class", "left").select("id", F.coalesce("merged", "class").alias("class"))
            classes = StoredTable(joined, "near_duplicates/classes", few_files=True).rows
            classed = buckets.drop("class").join(classes, "id")
            buckets = StoredTable(classed, "near_duplicates/classed", few_files=True).rows

    of_copies = texts.join(classes, "id").select("same", F.col("class").alias("class_id"))
    members = StoredTable(copies.join(of_copies, "same").select("id", "class_id"), "near_duplicates/members", few_files=True).rows
    sizes = members.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return members.join(sizes, "class_id").select(F.col("id").alias(id_column), "class_id", "class_size")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
