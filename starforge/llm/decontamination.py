"""Find benchmark passages in documents with Aho-Corasick automata.

Texts are normalised to lower-case words joined by single spaces. Each run of
``window`` consecutive words of a benchmark item (or the whole item, if it is
shorter) is a pattern. One scan of a document finds all patterns at once; hits
are mapped back to offsets in the original text. An automaton takes far more
memory than its patterns, so a large benchmark is cut into blocks of bounded
size: documents are scanned once for each, and what the scans find is merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tasks import StoredTable, use_small_batches

WINDOW = 10
BLOCK_CHARS = 2_000_000

# ASCII digits and letters (lower-cased) and all bytes of non-ASCII characters stay; the rest
# separates words
_NORMAL = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20
    for b in range(256)
)

HITS = "array<struct<first_word: long, last_word: long, start: long, end: long>>"
FOUND = f"n_words long, hits {HITS}, items array<string>"


def _normal_bytes(text: str) -> bytes:
    """UTF-8 bytes of the same length as the text's, with separators as spaces."""
    return text.encode("utf-8", "replace").translate(_NORMAL)


class _Patterns:
    """An automaton over the word windows of some items.

    Every word of the items is one character to it, so that a window takes as
    many nodes as it has words. Each window carries its length and its items.
    """

    def __init__(self, items: Iterable[tuple[str, str]], size: int):
        self.letters: dict[bytes, str] = {}
        patterns: dict[str, set[str]] = {}
        for item, text in items:
            words = _normal_bytes(text).split()
            line = "".join([self.letters.setdefault(w, chr(len(self.letters) + 1)) for w in words])
            for i in range(max(1, len(line) - size + 1) if line else 0):
                patterns.setdefault(line[i : i + size], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, owners in patterns.items():
            self.automaton.add_word(window, (len(window), tuple(owners)))
        self.automaton.make_automaton()

    def found_in(self, words: list[bytes]) -> list[tuple[int, int, tuple[str, ...]]]:
        """(first word, last word, items) of every window in a text."""
        if not self.letters or not words:
            return []
        line = "".join([self.letters.get(w, "\0") for w in words])
        return [(last - length + 1, last, owners) for last, (length, owners) in self.automaton.iter(line)]


def _scan(text: str | None, patterns: _Patterns) -> tuple[int, list, list]:
    data = _normal_bytes(text or "")
    words = data.split()
    found = patterns.found_in(words)
    if not found:
        return len(words), [], []
    # each word's place in the original
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(raw != 0x20, prepend=False, append=False))
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    hits = [
        {
            "first_word": first,
            "last_word": last,
            "start": int(characters[edges[2 * first]]),
            "end": int(characters[edges[2 * last + 1]]),
        }
        for first, last, _ in found
    ]
    return len(words), _joined(hits), sorted(set().union(*(owners for *_, owners in found)))


def _joined(hits: Iterable[dict]) -> list[dict]:
    """Hits that overlap or follow each other directly, as one."""
    runs: list[dict] = []
    for hit in sorted(hits, key=lambda h: h["first_word"]):
        if not runs or hit["first_word"] > runs[-1]["last_word"] + 1:
            runs.append(dict(hit))
        elif hit["last_word"] > runs[-1]["last_word"]:
            runs[-1] |= {"last_word": hit["last_word"], "end": hit["end"]}
    return runs


def passages_of(spark: SparkSession, items: list[tuple[str, str]], window: int = WINDOW):
    """A column function: text column to ``n_words``, ``hits`` and ``items``.

    ``hits`` are the maximal runs of covered words, with word numbers (both
    ends included) and code-point offsets (end excluded) in the original text;
    ``items`` are the ids of the items found, sorted as text. Null text has no
    words and no hits.
    """
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(items)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = _Patterns(shared.value, window)
        for texts in batches:
            yield pd.DataFrame(
                [_scan(t, patterns) for t in texts], columns=["n_words", "hits", "items"]
            )

    return F.pandas_udf(scan, FOUND)


def _pieces(text: str, limit: int, window: int) -> Iterator[str]:
    """A text in pieces of about ``limit`` characters that hold all its word windows."""
    if len(text) <= limit:
        yield text
        return
    words = _normal_bytes(text).split()
    step = max(1, limit * len(words) // len(text))
    for i in range(0, max(1, len(words) - window + 1), step):
        yield b" ".join(words[i : i + step + window - 1]).decode("utf-8", "replace")


def benchmark_blocks(
    benchmark: DataFrame, limit: int = BLOCK_CHARS, window: int = WINDOW
) -> Iterator[list[tuple[str, str]]]:
    """The items to look for, as (id, text), in blocks of about ``limit`` characters.

    They are read one after the other, so only one block is in memory at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        "item_id is not null and text is not null"
    )
    block, size = [], 0
    for item, text in items.toLocalIterator():
        for piece in _pieces(text, limit, window):
            if block and size + len(piece) > limit:
                yield block
                block, size = [], 0
            block.append((item, piece))
            size += len(piece)
    yield block


def _merged(hits: pd.Series) -> pd.Series:
    return pd.Series([_joined(of_blocks) for of_blocks in hits], dtype=object)


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, limit: int = BLOCK_CHARS, window: int = WINDOW
) -> DataFrame:
    """``doc_id`` and ``found`` (see ``passages_of``) of every document, for a benchmark of any size.

    ``doc_id`` is unique. Of the scans after the first, only documents with hits are kept.
    """
    spark = documents.sparkSession

    def scan(items: list[tuple[str, str]]) -> DataFrame:
        return documents.select("doc_id", passages_of(spark, items, window)("text").alias("found"))

    blocks = benchmark_blocks(benchmark, limit, window)
    everything = scan(next(blocks))
    second = next(blocks, None)
    if second is None:
        return everything
    scans = everything.select("doc_id", "found.*")
    for items in chain([second], blocks):
        hits = scan(items).select("doc_id", "found.*").where(F.size("hits") > 0)
        scans = scans.unionByName(StoredTable(hits, "benchmark-hits", few_files=True).rows)
    merged = F.pandas_udf(_merged, HITS)
    return (
        scans.groupBy("doc_id")
        .agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .select("doc_id", F.struct("n_words", merged("hits").alias("hits"), "items").alias("found"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it occurs in the benchmark and in which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = benchmark_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate(
        "found.hits", F.lit(0).cast("long"), lambda n, h: n + h.last_word - h.first_word + 1
    )
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
        "found.hits",
    )
