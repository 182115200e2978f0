"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Every result
is stored as Parquet and read again as the next stage's input, so a lost
executor costs at most part of one stage. All stages but the last return the
columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import benchmark_passages
from starforge.llm.language import UNDETERMINED, fit_language_model, language_of
from starforge.llm.near_duplicates import near_duplicate_classes
from starforge.llm.packing import pack_texts
from starforge.llm.personal_data import fit_span_model, mask_personal_data, span_candidates
from starforge.llm.tasks import StoredTable
from starforge.session import job_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and name the language of those without a label.

    Rejected are null texts and texts without letters. If no document has a label, none gets one.
    """
    predict = language_of(spark, fit_language_model(docs))
    named = docs.withColumn("found", predict("text")["lang"])
    known = F.when(F.col("found") != UNDETERMINED, F.col("found"))
    readable = named.where((F.col("found") != UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
    return readable.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the smallest id."""
    surplus = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = StoredTable(found.where(F.size("found.hits") > 0).select("doc_id"), "benchmark-documents").rows
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def mask_personal_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    model = fit_span_model(docs.select(span_candidates("text").alias("spans")))
    masked = docs.withColumn("text", mask_personal_data(spark, model)("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return pack_texts(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", mask_personal_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = job_dir(spark, "corpus", fresh=True)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
