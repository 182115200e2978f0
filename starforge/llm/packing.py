"""Pack tokenized documents into training sequences with a grouping genetic algorithm.

Documents longer than a sequence are cut; all pieces are then packed into as
few sequences as possible. The pieces are dealt over shards of bounded size.
Several islands evolve packings of each shard: crossover injects well-filled
sequences of one parent whole into the other, removes the sequences that now
hold duplicates, and places the displaced pieces where they fit best. Between
epochs each shard's islands exchange their best packings.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.tasks import use_small_batches
from starforge.session import shared_dir

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 2

_RANKS = "byte_bpe_50k.tiktoken"
_TOKENIZER = "byte_bpe_50k.json"
# the fast encoder fails on a run of about a million white-space characters
_LONG_SPACE = 100_000
_END_OF_TEXT = {"<|endoftext|>": 50256}
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


class TokenEncoder:
    """Encodes texts to little-endian 32-bit token ids of a byte-level BPE vocabulary.

    Texts with very long runs of white space go to a slower encoder of the same vocabulary.
    """

    def __init__(self, ranks: bytes, tokenizer: bytes):
        self._tokenizer = tokenizer
        pairs = (line.split() for line in ranks.splitlines())
        self._encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=_END_OF_TEXT,
        )

    @cached_property
    def _slower(self) -> Tokenizer:
        return Tokenizer.from_str(self._tokenizer.decode())

    def encode(self, text: str) -> bytes:
        if len(text) > _LONG_SPACE and re.search(rf"\s{{{_LONG_SPACE}}}", text):
            return np.array(self._slower.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def cut(ids: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """Pieces of a token sequence as (piece, start, length, CRC-32); only the first may be short."""
    total = len(ids) // 4
    starts = [0, *range(total % size or size, total, size)]
    return [
        (k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True))
    ]


def pieces_of(spark: SparkSession, tokenizer_dir: str, size: int = SEQUENCE_TOKENS):
    """A column function: text column to the document's pieces; null counts as empty text.

    A document's tokens are those of its text and a closing id 0.
    """
    contents = [Path(tokenizer_dir, name).read_bytes() for name in (_RANKS, _TOKENIZER)]
    vocabulary = spark.sparkContext.broadcast(contents)

    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TokenEncoder(*vocabulary.value)
        names = ("piece", "start", "length", "ids_crc32")
        for texts in batches:
            yield pd.Series(
                [
                    [dict(zip(names, p, strict=True)) for p in cut(encoder.encode(t or "") + bytes(4), size)]
                    for t in texts
                ]
            )

    return F.pandas_udf(pieces, _PIECES)


class _Bins:
    """A packing under construction, with its sequences indexed by free space."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.by_space: dict[int, list[list[int]]] = {}
        self.spaces = 0  # bit s is set when some sequence has s tokens free

    def add(self, items: list[int], space: int) -> None:
        self.by_space.setdefault(space, []).append(items)
        self.spaces |= 1 << space

    def best_fit(self, items: list[int]) -> None:
        """Put each item where it leaves the least space, or into a new sequence."""
        for item in items:
            length = self.lengths[item]
            fitting = self.spaces >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                same = self.by_space[space]
                chosen = same.pop()
                if not same:
                    self.spaces ^= 1 << space
                chosen.append(item)
            else:
                space, chosen = self.capacity, [item]
            self.add(chosen, space - length)

    def sequences(self) -> list[tuple[int, list[int]]]:
        """(free space, items) of every sequence, fullest first."""
        return [(s, items) for s in sorted(self.by_space) for items in self.by_space[s]]


def _cost(packing: list[tuple[int, list[int]]]) -> tuple[int, int]:
    """Fewer sequences first, then space gathered in few of them."""
    return len(packing), -sum(space * space for space, _ in packing)


def _crossover(a: list, b: list, lengths: list[int], capacity: int, rng) -> list:
    """Inject some of b's fullest sequences into a and repair what they disturb."""
    pool = b[: max(1, len(b) // 2)]
    injected = [pool[k] for k in np.flatnonzero(rng.random(len(pool)) < 0.3)]
    taken = {item for _, items in injected for item in items}
    child, displaced = _Bins(lengths, capacity), []
    for space, items in injected:
        child.add(list(items), space)
    loosened = a[-max(1, len(a) // 50) :]  # the emptiest are packed anew
    for space, items in a[: len(a) - len(loosened)]:
        if taken.isdisjoint(items):
            child.add(list(items), space)
        else:
            displaced += [i for i in items if i not in taken]
    displaced += [i for _, items in loosened for i in items if i not in taken]
    child.best_fit(sorted(displaced, key=lengths.__getitem__, reverse=True))
    return child.sequences()


def evolve(
    lengths: list[int],
    capacity: int,
    seed: int,
    migrants: list[list[int]] = (),
    population: int = 4,
    generations: int = 12,
) -> tuple[int, int, list[int], list[int]]:
    """The best packing an island finds: its cost, and each item's sequence number and offset."""
    rng = np.random.default_rng(seed)
    packings = []
    for numbers in migrants:
        groups: dict[int, list[int]] = {}
        for item, number in enumerate(numbers):
            groups.setdefault(number, []).append(item)
        packings.append(
            sorted(((capacity - sum(lengths[i] for i in g), g) for g in groups.values()), key=lambda x: x[0])
        )
    noise = np.zeros(len(lengths))
    while len(packings) < population:
        packing = _Bins(lengths, capacity)
        packing.best_fit(np.argsort(-(np.array(lengths) + noise), kind="stable").tolist())
        packings.append(packing.sequences())
        noise = rng.normal(0, capacity / 50, len(lengths))
    fewest = -(-sum(lengths) // capacity)
    for _ in range(generations):
        packings.sort(key=_cost)
        if len(packings[0]) <= fewest:
            break
        a, b = rng.permutation(len(packings))[:2]
        child = _crossover(packings[min(a, b)], packings[max(a, b)], lengths, capacity, rng)
        packings[-1] = min(packings[-1], child, key=_cost)
    best = min(packings, key=_cost)
    numbers, offsets = [0] * len(lengths), [0] * len(lengths)
    for number, (_, items) in enumerate(best):
        offset = 0
        for item in items:
            numbers[item], offsets[item] = number, offset
            offset += lengths[item]
    return *_cost(best), numbers, offsets


_PACKING = "sequences: int, spread: long, numbers: array<int>, offsets: array<int>"


def _island(size: int):
    @F.pandas_udf(f"struct<{_PACKING}>")
    def best(lengths: pd.Series, seeds: pd.Series, migrants: pd.Series) -> pd.DataFrame:
        found = [
            evolve([int(n) for n in items], size, int(seed), [list(m) for m in elites])
            for items, seed, elites in zip(lengths, seeds, migrants, strict=True)
        ]
        return pd.DataFrame(found, columns=["sequences", "spread", "numbers", "offsets"])

    return best


def pack(
    pieces: DataFrame,
    size: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    islands: int = ISLANDS,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) into sequences.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence,
    without gaps from 0. ``pieces`` should be stored (a checkpoint or a table),
    as it is read several times. A piece that fills a sequence gets one of its own.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full = pieces.where(F.col("length") >= size).select(
        *columns,
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    loose = pieces.where(F.col("length") < size)
    shards = max(1, round(loose.count() / shard_pieces))
    state = (
        loose.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("items"))
        .withColumn("elites", F.from_json(F.lit("[]"), f"array<struct<{_PACKING}>>"))
    )
    for epoch in range(epochs):
        island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
        seed = F.pmod(F.xxhash64("shard", "island", F.lit(epoch)), F.lit(2**31))
        state = (
            state.select("shard", "items", "elites", island)
            .select(
                "shard",
                "items",
                _island(size)("items.length", seed, "elites.numbers").alias("elite"),
            )
            .groupBy("shard")
            .agg(F.first("items").alias("items"), F.collect_list("elite").alias("elites"))
        )
    best = F.array_min("elites")
    packed = (
        state.select("shard", "items", best.alias("best"))
        .select("shard", F.explode(F.arrays_zip("items", "best.numbers", "best.offsets")).alias("at"))
        .select(
            "at.items.*",
            (F.col("shard") * 2**32 + F.col("at.numbers")).alias("sequence_id"),
            F.col("at.offsets").cast("long").alias("offset"),
        )
    )
    return packed.unionByName(full)


def pack_texts(documents: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack all ``documents`` (``doc_id``, ``text``); one row per piece.

    Null text counts as empty: one piece that holds the closing id alone.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    use_small_batches(spark)
    pieces = documents.select(
        "doc_id", F.explode(pieces_of(spark, tokenizer_dir, size)("text")).alias("p")
    ).select("doc_id", "p.*")
    return pack(pieces.checkpoint(), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_texts(documents, os.environ["TOKENIZER_DIR"])
