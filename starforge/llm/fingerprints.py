"""Document fingerprints: a threshold-scaled sketch of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of all hash
values, so it grows with its text. Fingerprints of parts can be merged, and a
short text's share in a much longer one can be estimated. If no hash is below
the fraction, the smallest one is kept, so only a text without words has an
empty fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.shingles import shingle_hashes, word_hashes
from starforge.llm.tasks import use_small_batches

KEPT_FRACTION = 1 / 4  # leaves a text of 50 words about a dozen hashes to estimate from
RANGES_PER_PARTITION = 4
_BITS = 40
_BELOW = np.uint64(int(KEPT_FRACTION * 2**_BITS))


def _kept(hashes: np.ndarray) -> np.ndarray:
    """The hashes of a sorted set that a fingerprint keeps."""
    return hashes[: max(1, int(np.searchsorted(hashes, _BELOW)))]


def sketch(text: str | None) -> np.ndarray:
    """The sorted 40-bit hashes that the fingerprint of a text holds."""
    return _kept(np.unique(shingle_hashes(word_hashes(text)) >> np.uint64(64 - _BITS)))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return _kept(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b holds too; 1 if a has none."""
    return float(np.isin(a, b, assume_unique=True).mean()) if a.size else 1.0


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; 1 for two sketches without hashes."""
    common = int(np.isin(a, b, assume_unique=True).sum())
    union = a.size + b.size - common
    return common / union if union else 1.0


def fingerprint(hashes: np.ndarray) -> str:
    """A sketch as text: ten hexadecimal digits per hash, in ascending order."""
    return "".join([f"{h:010x}" for h in hashes.tolist()])


def spliced(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of another text."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _compare(doc: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    edited = spliced(text, following)
    changed = sketch(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return (
        doc, len(text), digest, fingerprint(own), fingerprint(changed),
        likeness(own, changed), likeness(own, other),
    )


def _along_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document with the next one; a range's last row is a copy of the document after it."""
    last = None
    for batch in batches:
        rows = []
        for doc, copied, text in zip(batch["doc_id"].tolist(), batch["copied"], batch["text"], strict=True):
            current = doc, text or "", sketch(text)
            if last is not None:
                rows.append(_compare(*last, *current[1:]))
            last = None if copied else current
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _COMPARED.split(", ")])


def range_starts(documents: DataFrame) -> np.ndarray:
    """The first ids of ranges of about equal numbers of documents, a few for each shuffle partition."""
    ranges = RANGES_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    first, starts = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 20 * ranges)).first()
    return np.unique(np.array([] if first is None else [first, *starts], dtype=np.int64))


def compare_with_successors(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and its successor by ``doc_id``.

    The edited text ends in the start of the next document (after the last one
    comes the first). Null text counts as empty. ``doc_id`` is unique and not null.
    The documents are dealt out by ranges of ids, found from the ids alone. Each range also gets a copy of
    the first document after it, so one pass over the texts compares all neighbours.
    """
    use_small_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    starts = range_starts(documents)

    @F.pandas_udf("array<struct<range: int, copied: boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(starts, ids, side="right") - 1
        own = [[{"range": r, "copied": False}] for r in found.tolist()]
        for row in np.flatnonzero(starts[found] == ids.to_numpy()).tolist():
            own[row].append({"range": (int(found[row]) - 1) % len(starts), "copied": True})
        return pd.Series(own, dtype=object)

    dealt = documents.select("doc_id", "text", F.inline(places("doc_id"))).repartition("range")
    return dealt.sortWithinPartitions("range", "copied", "doc_id").mapInPandas(_along_ranges, _COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they react to an edit."""
    return compare_with_successors(spark.read.parquet(f"{data_dir}/documents.parquet"))
