"""Mix documents of several sources to target weights by weighted fair queueing.

Each source is shuffled, and serves its documents at a rate in proportion to its
target. A document's virtual finish time is the number of words its source has
served by then, divided by the source's target. Sorting all documents by that time
gives a mix in which every source keeps its share from beginning to end, and the
mix ends where the total budget is reached. A source whose target is larger than
its text is served again from its start; one whose target is smaller ends early.
The document that a source is serving when it reaches its target is cut there.

Defined results for odd input: a null source is a source; null texts and texts
without words have size 0 and aren't in the mix; rows that repeat are documents of
their own; an empty table gives an empty mix. The order depends only on the rows and the
seed. Columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ordering import join_same, running_totals
from starforge.llm.tasks import StoredTable

REPEATS = 3  # how often a document may be used at most
SEED = 20
WEIGHTS = 3  # the query's sources weigh 1, 2, ... up to this, and again from 1


def word_count(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: int, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: the budget shared by weight, at most ``repeats`` times a source's size.

    ``sources`` has ``source_size`` and ``weight``. What a full source can't take is
    shared among the others by weight, until none is above its limit; only sums reach the driver.
    """
    limit = F.col("source_size") * repeats
    full, share = 0, 0.0
    while True:
        is_full = F.col("weight") * F.lit(share) > limit
        now_full, taken, weight = sources.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)),
        ).first()
        if share and now_full == full or not weight:
            break
        full, share = now_full, (budget - taken) / weight
        if not share:
            break
    target = F.when(is_full, limit.cast("double")).otherwise(F.col("weight") * F.lit(share))
    return sources.withColumn("target", target)


def queued_documents(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of each source in shuffled order, with the words ``before`` each and its source's target.

    ``docs`` has ``doc_id``, ``source`` and ``size``.
    """
    order = [F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("doc_id"), F.col("size")]
    queued = running_totals(docs.select("doc_id", "source", "size"), "mix-queues", order, "size", ["source"])
    return join_same(queued, targets.select("source", "source_size", "target"), ["source"])


def mix_documents(queued: DataFrame, budget: int) -> DataFrame:
    """The mix: one row for each use of a document, with its place ``at`` in words and the words ``taken``."""
    quota = F.ceil("target")  # the sum may pass the budget by less than a word a source
    uses = queued.where("size > 0 AND target > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil(quota / F.col("source_size")).cast("int") - 1)).alias("use")
    )
    start = F.col("use") * F.col("source_size") + F.col("before")
    served = uses.withColumn("taken", F.least(F.col("size"), quota - start)).where("taken > 0")
    timed = served.withColumn("finish", (start + F.col("taken")) / F.col("target")).drop("before")
    placed = running_totals(
        timed.withColumnRenamed("row_id", "document"), "mix-order", [F.col("finish"), F.col("document"), F.col("use")],
        "taken",
    )
    return placed.where(F.col("before") < budget).select(
        F.col("before").alias("at"), "document", "doc_id", "source", "use", "finish",
        F.least(F.col("taken"), budget - F.col("before")).alias("taken"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with the sources weighing 1, 2 and 3 in turn.

    The mix is as large as all documents together.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = StoredTable(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes").rows
    sources = running_totals(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources",
        [F.col("source").asc_nulls_last()],
    )
    weighted = sources.select("source", "source_size", (F.col("before") % WEIGHTS + 1).alias("weight"))
    weighted = StoredTable(weighted, "mix-weights").rows
    budget = weighted.agg(F.sum("source_size")).first()[0] or 0
    queued = StoredTable(queued_documents(sized, source_targets(weighted, budget)), "mix-queued").rows
    taken = mix_documents(queued, budget).groupBy(F.col("document").alias("row_id")).agg(F.sum("taken").alias("taken"))
    return queued.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
