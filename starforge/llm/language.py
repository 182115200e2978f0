"""Language identification with a word-first backoff model.

Every word that the model knows is scored by its log frequency in each
language. A word it does not know is scored by its longest known character
n-grams: five characters first, then four, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tasks import use_small_batches

UNDETERMINED = "und"
LONGEST_GRAM = 5
ROWS_PER_LANGUAGE = 2000
VOCABULARY = 100_000

_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 50_000


def _grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word marked at both ends, so that endings count as such."""
    marked = f"^{word}$"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: one row per known word or n-gram.

    ``tables[0]`` holds words and ``tables[n]`` n-grams of n characters, each a
    pair of an index (text to row) and a matrix (row x language).
    """

    languages: list[str]
    tables: list[tuple[dict[str, int], np.ndarray]]

    def unseen_word(self, word: str) -> np.ndarray:
        """Mean log frequencies of the longest n-grams of a word that the model knows."""
        for n in range(LONGEST_GRAM, 0, -1):
            index, scores = self.tables[n]
            rows = [index[g] for g in _grams(word, n) if g in index]
            if rows:
                return scores[rows].mean(axis=0)
        return np.zeros(len(self.languages))

    def scorer(self):
        """A function from a text to (language, score), with its own memory of unseen words."""
        index, scores = self.tables[0]
        seen: dict[str, np.ndarray] = {}

        def score(text: str | None) -> tuple[str, float]:
            if text is None or not self.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            words = _WORD.findall(text.lower())
            rows = np.fromiter((index.get(w, -1) for w in words), dtype=np.int64, count=len(words))
            total = scores[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
            for k in np.flatnonzero(rows < 0).tolist():
                word = words[k]
                value = seen.get(word)
                if value is None:
                    if len(seen) >= _REMEMBERED:
                        seen.clear()
                    value = seen[word] = self.unseen_word(word)
                total += value
            # the geometric mean of the words' likelihoods, as shares of all languages
            share = np.exp((total - total.max()) / max(1, len(words)))
            best = int(total.argmax())
            return self.languages[best], float(share[best] / share.sum())

        return score


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of words (n = 0) and n-grams per language within each batch."""
    for batch in batches:
        rows = []
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for text in texts for w in _WORD.findall(text.lower()))
            rows += [(0, w, lang, c) for w, c in words.items()]
            for n in range(1, LONGEST_GRAM + 1):
                grams: Counter[str] = Counter()
                for word, count in words.items():
                    for gram in _grams(word, n):
                        grams[gram] += count
                rows += [(n, g, lang, c) for g, c in grams.items()]
        yield pd.DataFrame(rows, columns=["n", "gram", "lang", "uses"])


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    vocabulary: int = VOCABULARY,
    seed: int = 7,
) -> LanguageModel:
    """Learn word and n-gram frequencies from rows of ``text`` and ``lang``.

    The model is fitted on a random sample of about ``rows_per_language`` rows
    of each language, and keeps the ``vocabulary`` most used entries of each
    n-gram length that occur at least twice; these two parameters bound its
    size whatever the input. Rows whose text or label is null are ignored.
    Without labelled rows the model knows no language.
    """
    use_small_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    fractions = {lang: min(1.0, rows_per_language / n) for lang, n in sizes.items()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [({}, np.empty((0, 0)))] * (LONGEST_GRAM + 1))
    counts = (
        labelled.sampleBy("lang", fractions, seed)
        .mapInPandas(_count_grams, "n int, gram string, lang string, uses long")
        .groupBy("n", "gram")
        .pivot("lang", languages)
        .agg(F.sum("uses"))
        .na.fill(0)
        .toDF("n", "gram", *(f"uses_{k}" for k in range(len(languages))))
        .withColumn("total", sum(F.col(f"uses_{k}") for k in range(len(languages))))
        .where("total >= 2")
        .persist()
    )
    tables = []
    for n in range(LONGEST_GRAM + 1):
        top = counts.where(F.col("n") == n).orderBy(F.desc("total"), "gram").limit(vocabulary)
        found = top.toPandas()
        uses = found[[f"uses_{k}" for k in range(len(languages))]].to_numpy(dtype=np.float64)
        smoothed = uses + 0.5
        scores = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
        tables.append(({g: i for i, g in enumerate(found["gram"])}, scores))
    counts.unpersist()
    return LanguageModel(languages, tables)


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function: text column to a struct of ``lang`` and ``score``.

    Null text, and text without a letter, is ``und`` with score 0. Otherwise
    ``lang`` is one of the learned languages (the first in alphabetical order
    on a tie) and ``score``, from 0 to 1, is its share of the likelihood per word.
    """
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for texts in batches:
            yield pd.DataFrame([score(t) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(predict, "lang string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labels.

    Documents whose id has a CRC-32 divisible by 5 are held out of training, so
    that accuracy can be measured on them.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    predict = language_of(spark, fit_language_model(documents.where("not held_out")))
    return documents.select("doc_id", "held_out", predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
