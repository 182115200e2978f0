"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Words are joined on asymmetric chunks. One word is cut into two disjoint chunks;
the other offers the parts of itself that lie at a chunk's place, or one place further on. A single
edit leaves one of the two chunks as it was, so every near pair meets in at least one
of them, and is then verified by edit distance.

A chunk that very many words share, such as a common beginning, would bring together all
of them. There the edit must lie in the rest of the word, so that rest is cut in two
again and its untouched half joins the chunk. This goes on until few words share
a key, at the latest when the key leaves out a single character; no pair is lost.

Defined results for odd input: null texts hold no words; letter case counts only
beyond A to Z; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tasks import StoredTable

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# a word's standard form is a near word at least this many times as frequent
FORM_RATIO = 5
# a key that more words share is made longer
CROWDED = 16


def text_words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for every run of Latin letters in ``text``, with A to Z in lower case."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """(word, n) for words that are long and frequent enough to be compared."""
    counted = words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= MIN_COUNT)


def _windows(words: DataFrame) -> DataFrame:
    """Each word in three roles, with the two windows in which the one edit may lie.

    Equally long words differ by a replaced character, at a place from ``first`` to ``last``. Otherwise
    the ``longer`` word has a character inserted at one of these places of the ``shorter`` one.
    """
    roles = F.array(*[F.lit(role) for role in ("equal", "shorter", "longer")])
    long = words.select("word", "n", F.explode(roles).alias("role"))
    length = F.char_length("word") - F.when(F.col("role") == "longer", 1).otherwise(0)
    half = F.floor(length / 2).cast("int")
    end = length - F.when(F.col("role") == "equal", 1).otherwise(0)
    first_half = half - F.when(F.col("role") == "equal", 1).otherwise(0)
    return _with_windows(long, (F.lit(0), first_half), (half, end))


def _with_windows(entries: DataFrame, *windows: tuple[Column, Column]) -> DataFrame:
    spans = F.array(*[F.struct(a.cast("int").alias("first"), b.cast("int").alias("last")) for a, b in windows])
    return entries.select("word", "n", "role", F.inline(spans))


def _key() -> Column:
    """What surrounds the window: the same for two words if the edit lies inside it."""
    skipped = F.when(F.col("role") == "shorter", 0).otherwise(1)
    return F.xxhash64(
        F.col("role") == "equal", "first", "last",
        F.substring("word", F.lit(1), F.col("first")),
        F.substring("word", F.col("last") + skipped + 1, F.char_length("word")),
    )


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) at edit distance one, each in both directions, from distinct words."""
    entries, found = _windows(words), []
    while True:
        keyed = StoredTable(entries.withColumn("key", _key()), "spelling-keys").rows
        shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
        shared = StoredTable(keyed.join(shared, "key"), "spelling-shared").rows
        crowded = (F.col("words") > CROWDED) & (F.col("first") < F.col("last"))
        found.append(_verified(shared.where(~crowded)))
        entries = shared.where(crowded)
        if entries.isEmpty():
            break
        middle = F.floor((F.col("first") + F.col("last")) / 2)
        entries = _with_windows(entries, (F.col("first"), middle), (middle + 1, F.col("last")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = StoredTable(pairs.distinct(), "spelling-pairs").rows
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
    ))


def _verified(entries: DataFrame) -> DataFrame:
    """Pairs of words with the same key that are one edit apart."""
    others = entries.where("role != 'shorter'").select(
        "key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("role").alias("near_role")
    )
    one_way = (F.col("near_role") == "longer") | (F.col("word") < F.col("near"))
    near = F.levenshtein("word", "near", 1) == 1
    return entries.where("role != 'longer'").join(others, "key").where(one_way & near).select(
        "word", "n", "near", "near_n"
    )


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word's standard form, the root reached by following forms, and its number of near words.

    ``words`` has distinct words with their count ``n``. The form is the most frequent near word (the
    smallest of several) if it is at least ``FORM_RATIO`` times as frequent as the word, else null.
    """
    words = StoredTable(words.select("word", "n"), "spelling-words").rows
    best = near_pairs(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    )
    is_form = -F.col("best.col1") >= F.col("n") * FORM_RATIO
    variants = StoredTable(best.select(
        "word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.col1")).alias("form_n"),
    ), "spelling-forms").rows
    return words.join(variants, "word", "left").join(_roots(variants), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )


def _roots(variants: DataFrame) -> DataFrame:
    """The last form reached from each word that has one; every turn doubles the steps taken.

    Each form is ``FORM_RATIO`` times as frequent as the word before it, so chains are short and never close.
    """
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = StoredTable(roots.join(further, "root", "left"), "spelling-roots").rows
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next IS NOT NULL").isEmpty():
            return roots
