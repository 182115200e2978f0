"""Compact windows of texts, and those among them that several texts have in common.

For a hash function, all stretches of a text whose smallest shingle hash is the
same form one compact window. A Cartesian tree over the hashes, built only as
deep as stretches are long enough, gives these windows: about two per passage
length instead of one per stretch.

Most windows occur in one text only. Tasks therefore pack theirs into a few
binary rows, dealt by key, and only windows of several texts become rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starforge.llm.shingles import WORDS_PER_SHINGLE, mix, shingle_hashes, word_hashes

WINDOWS_PER_PART = 1 << 19
BYTES_PER_GROUP = 16 << 20  # of text, which has about half a million windows

_MULTIPLIERS = mix(np.arange(101, 117, dtype=np.uint64)) | np.uint64(1)
_WINDOW = np.dtype([("key", "<i8"), ("text_hash", "<i8"), ("first", "<i4"), ("last", "<i4"), ("at", "<i4")])
_COLUMNS = "key long, text_hash long, first int, last int, at int"


def compact_windows(ranks: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(first, smallest, last) of every node of the Cartesian tree that spans ``least`` values."""
    found, open_ranges = [], [(0, ranks.size)] if ranks.size >= least else []
    while open_ranges:
        first, end = open_ranges.pop()
        smallest = first + int(ranks[first:end].argmin())
        found.append((first, smallest, end - 1))
        if smallest - first >= least:
            open_ranges.append((first, smallest))
        if end - smallest > least:
            open_ranges.append((smallest + 1, end))
    return found


def window_keys(shingles: np.ndarray, words: int, functions: int) -> np.ndarray:
    """The windows of a text with their keys, as an array with named fields.

    A key joins the smallest shingle with the one 20 words before or after it,
    since a repeated passage holds at least one of these pairs; a short common
    line holds none. Windows at an edge of the text keep the pairs that exist.
    """
    least = words - WORDS_PER_SHINGLE + 1
    reach = (least - 1) // 2
    found = [np.empty(0, _WINDOW)]
    for number, multiplier in enumerate(_MULTIPLIERS[:functions]):
        windows = np.array(compact_windows(shingles * multiplier, least), dtype=np.int64).reshape(-1, 3)
        for side in (-reach, reach):
            other = windows[:, 1] + side
            inside = windows[(other >= windows[:, 0]) & (other <= windows[:, 2])]
            pair = shingles[inside[:, 1]] * np.uint64(31 + number) + shingles[inside[:, 1] + side]
            part = np.zeros(len(inside), _WINDOW)
            part["key"] = mix(pair + np.uint64(side > 0)).view(np.int64)
            part["first"], part["at"], part["last"] = inside.T
            found.append(part)
    return np.concatenate(found)


def _pack(windows: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well."""
    return windows.view(np.uint8).reshape(-1, _WINDOW.itemsize).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(_WINDOW.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(_WINDOW).ravel()


def _by_key(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows in order of their keys without repeats, and each one's first and last place with its key."""
    windows = windows[np.lexsort((windows["at"], windows["text_hash"], windows["key"]))]
    new = np.ones(windows.size, bool)
    new[1:] = windows[1:] != windows[:-1]
    windows = windows[new]
    starts = np.flatnonzero(np.diff(windows["key"], prepend=~windows["key"][:1]))
    sizes = np.diff(starts, append=windows.size)
    return windows, np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)


def _deal(windows: np.ndarray, groups: int) -> pd.DataFrame:
    """Packed windows by group of keys.

    Of a key that several of these texts have, two windows are enough to tell its
    group so; the others are settled and need not meet there. A key that very many
    texts have thus adds two windows a part to its group.
    """
    windows, start, end = _by_key(windows)
    place = np.arange(windows.size)
    several = windows["text_hash"][start] != windows["text_hash"][end]
    settled = windows[several & (place > start) & (place < end)]
    windows = windows[~several | (place == start) | (place == end)]
    windows = windows[np.argsort(windows["text_hash"], kind="stable")]
    group = (windows["key"].view(np.uint64) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    present, starts = np.unique(group[order], return_index=True)
    rows = list(zip(present.tolist(), map(_pack, np.split(windows[order], starts[1:])), strict=True))
    if settled.size:
        rows.append((-1 - abs(int(settled["text_hash"].sum()) >> 8), _pack(settled)))
    return pd.DataFrame(rows, columns=["group", "windows"])


def shared_windows(texts: DataFrame, text_bytes: int, words: int, functions: int) -> DataFrame:
    """The windows whose key occurs in several different texts.

    ``texts`` has the columns ``text_hash`` and ``text``; copies may repeat.
    ``text_bytes``, their total size, sets how many groups the keys are dealt to.
    Returns ``key``, ``text_hash``, and the ``first``, ``last`` and smallest
    shingle (``at``) of each window; windows of copies may repeat.
    """
    groups = 1 + text_bytes // BYTES_PER_GROUP

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text_hash, text in zip(batch["text_hash"], batch["text"], strict=True):
                found = window_keys(shingle_hashes(word_hashes(text)), words, functions)
                found["text_hash"] = text_hash
                held.append(found)
                size += found.size
                if size >= WINDOWS_PER_PART:
                    yield _deal(np.concatenate(held), groups)
                    held, size = [], 0
        if size:
            yield _deal(np.concatenate(held), groups)

    def settle(group: tuple[int], parts: pd.DataFrame) -> pd.DataFrame:
        windows = np.concatenate([_unpack(p) for p in parts["windows"]])
        if group[0] >= 0:
            windows, start, end = _by_key(windows)
            windows = windows[windows["text_hash"][start] != windows["text_hash"][end]]
        return pd.DataFrame({name: windows[name] for name in _WINDOW.names})

    dealt = texts.select("text_hash", "text").mapInPandas(send, "group long, windows binary")
    return dealt.groupBy("group").applyInPandas(settle, _COLUMNS)
