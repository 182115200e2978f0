"""Personal data in text: e-mail and IP addresses, payment cards and phone numbers.

Spans that match a kind's exact rule are always found. Further candidates, such
as addresses written as "name (at) host (dot) org", have no such rule. Several
labelers vote on them: patterns, gazetteers and the words around. Expectation
maximisation estimates how reliable each labeler is from how they agree, and
its verdicts train a logistic classifier that decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tasks import use_small_batches

KINDS = ("email", "ip", "card", "phone")
ACCEPTED = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Written-out e-mail addresses, phone numbers without a country code, IPv6 addresses, and
# cards grouped by dots or slashes
_LOOSE = {
    "email": re.compile(
        r"(?<![\w.])[A-Za-z0-9][\w.+-]{0,63} ?[\[({<] ?at ?[\])}>] ?"
        r"[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({<] ?dot ?[\])}>]) ?[A-Za-z0-9-]{1,63}){1,8}"
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"[0-9](?<![\w.][0-9])[0-9]{3}(?:[./][0-9]{4}){3}(?![\w./])"),
    "phone": re.compile(
        r"[(0-9](?<![\w+.-][(0-9])[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"
    ),
}
_WRITTEN_AT = re.compile(r"[\[({<] ?at ?[\])}>]")

# Words that make a kind likely or unlikely when they stand shortly before a candidate
_CUES = {
    "email": "mail e-mail email contact write address reply",
    "ip": "ip host server client address login from",
    "card": "card visa mastercard amex credit debit payment pay",
    "phone": "phone tel telephone call mobile cell fax contact",
}
_COUNTER_CUES = "version order invoice isbn serial article part ticket section chapter build"

# Common top-level domains; first digits of card networks
_TOP_LEVEL = frozenset("com org net edu gov io de fr es uk eu info biz co us ca".split())
_CARD_STARTS = ("4", "5", "2", "34", "37", "36", "38", "6")

LABELERS = ("pattern", "gazetteer", "context", "checksum")
CANDIDATES = (
    "array<struct<kind: string, start: int, end: int, base: boolean, votes: array<int>>>"
)


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * v, 10)) for v in values[1::2]) % 10


def _emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _addresses(text: str) -> list[tuple[int, int]]:
    """Groups of four numbers joined by dots, each number at most 255."""
    found = []
    for run in _NUMBERS.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k : k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                found.append((start, end))
            start = end + 1
    return found


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans that match a kind's exact rule, leftmost first and without overlaps in a kind."""
    cards = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(m.span())
    phones = [
        m.span()
        for m in (_PHONE.finditer(text) if "+" in text else ())
        if 8 <= sum(map(str.isdigit, m[0])) <= 15
    ]
    return {"email": _emails(text), "ip": _addresses(text), "card": cards, "phone": phones}


def _votes(text: str, kind: str, start: int, end: int, base: bool) -> list[int]:
    """One vote per labeler: 1 for personal data of this kind, -1 against, 0 undecided."""
    span = text[start:end]
    digits = "".join(filter(str.isdigit, span))
    before = re.findall(r"[\w-]+", text[max(0, start - 40) : start].lower())[-5:]
    if kind == "email":
        known = re.split(r"[^A-Za-z]+", span.rstrip("0123456789.-"))[-1].lower() in _TOP_LEVEL
        sound = len(span) <= 254
    elif kind == "card":
        known = digits.startswith(_CARD_STARTS)
        sound = luhn(digits)
    elif kind == "phone":
        known = not digits.startswith("000")
        sound = len(set(digits)) > 2
    else:
        known = not span.startswith(("0.", "255."))
        sound = len(span) >= 7
    cue = bool(set(before) & set(_CUES[kind].split()))
    counter = bool(set(before) & set(_COUNTER_CUES.split()))
    return [1 if base else 0, 1 if known else -1, cue - counter, 1 if sound else -1]


def candidates(text: str | None) -> list[dict]:
    """Exact spans and looser candidates that don't overlap them, by kind and start."""
    if not text or "@" not in text and not _DIGIT.search(text) and not _WRITTEN_AT.search(text):
        return []
    exact = base_spans(text)
    loose: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    taken = bytearray(len(text))  # 1 at each character inside a span
    for spans in exact.values():
        for a, b in spans:
            taken[a:b] = b"\1" * (b - a)
    for kind in KINDS:
        if kind == "email" and not _WRITTEN_AT.search(text) or kind == "ip" and text.count(":") < 7:
            continue
        for m in _LOOSE[kind].finditer(text):
            if 1 not in taken[m.start() : m.end()]:
                loose[kind].append(m.span())
                taken[m.start() : m.end()] = b"\1" * (m.end() - m.start())
    return [
        {"kind": kind, "start": a, "end": b, "base": base, "votes": _votes(text, kind, a, b, base)}
        for kind in KINDS
        for a, b, base in sorted([(*s, True) for s in exact[kind]] + [(*s, False) for s in loose[kind]])
    ]


def _candidate_lists(texts: pd.Series) -> pd.Series:
    return pd.Series([candidates(t) for t in texts], dtype=object)


def span_candidates(text: str) -> Column:
    """The candidate spans of a text column, with the labelers' votes."""
    return F.pandas_udf(_candidate_lists, CANDIDATES)(text)


@dataclass
class SpanModel:
    """Labeler reliabilities by kind and vote, and the classifier's weights."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, kind: str, votes: list[int]) -> float:
        return float(1 / (1 + np.exp(-_features([kind], [votes]) @ self.weights)[0]))


def _features(kinds: list[str], votes: list[list[int]]) -> np.ndarray:
    kind = np.array([[k == name for name in KINDS] for k in kinds], dtype=float)
    votes = np.array(votes, dtype=float).reshape(-1, len(LABELERS))
    return np.hstack([kind, votes > 0, votes < 0])


def fit_span_model(found: DataFrame, rounds: int = 50) -> SpanModel:
    """Learn from rows of ``spans`` (see ``span_candidates``) which votes to trust.

    Only the counts of each combination of kind and votes reach the driver: at
    most ``len(KINDS) * 3 ** len(LABELERS)`` rows, whatever the input. Each
    labeler is taken as independent of the others given the truth, and starts
    out as more often right than wrong. Without candidates, votes count equally.
    """
    use_small_batches(found.sparkSession)
    patterns = (
        found.select(F.explode("spans").alias("span"))
        .groupBy("span.kind", "span.votes")
        .count()
        .collect()
    )
    start = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])  # of votes -1, 0, 1 on false and true spans
    rates = np.repeat(start[:, None, :], len(LABELERS), axis=1)
    weights = np.concatenate([np.zeros(len(KINDS)), np.ones(len(LABELERS)), -np.ones(len(LABELERS))])
    if not patterns:
        return SpanModel(rates, weights)
    kinds, votes = [p["kind"] for p in patterns], np.array([p["votes"] for p in patterns])
    n = np.array([p["count"] for p in patterns], dtype=float)
    share = 0.5
    labeler = np.arange(len(LABELERS))
    for _ in range(rounds):
        false, true = (np.log(r[labeler, votes + 1]).sum(axis=1) for r in rates)
        truth = 1 / (1 + (1 - share) / share * np.exp(false - true))
        share = float(np.clip((n @ truth + 1) / (n.sum() + 2), 0.01, 0.99))
        for k, mass in enumerate((n * (1 - truth), n * truth)):
            counts = np.stack([((votes == v) * mass[:, None]).sum(axis=0) for v in (-1, 0, 1)], axis=1)
            prior = 5 * start[k]
            rates[k] = (counts + prior) / (counts + prior).sum(axis=1, keepdims=True)
    x = _features(kinds, votes.tolist())
    for _ in range(rounds):  # Newton steps of a ridge-regularised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (truth - p)) - weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return SpanModel(rates, weights)


def accepted_spans(text: str | None, model: SpanModel) -> list[dict]:
    """The exact spans of a text, and the candidates that the classifier accepts."""
    return [
        c
        for c in candidates(text)
        if c["base"] or model.probability(c["kind"], c["votes"]) >= ACCEPTED
    ]


def masked_text(text: str | None, model: SpanModel) -> str | None:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; null stays null."""
    parts, done = [], 0
    for span in sorted(accepted_spans(text, model), key=lambda c: (c["start"], -c["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]]) if parts else text


def _with_model(spark: SparkSession, model: SpanModel, function, returns: str):
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([function(t, shared.value) for t in texts], dtype=object)

    return F.pandas_udf(apply, returns)


def personal_spans(spark: SparkSession, model: SpanModel):
    """Column function: text to its accepted spans, ordered by kind and start.

    Offsets count code points and ``end`` is exclusive. Null and empty texts have none.
    """
    return _with_model(spark, model, accepted_spans, CANDIDATES)


def mask_personal_data(spark: SparkSession, model: SpanModel):
    """Column function: text to the same text with personal data masked."""
    return _with_model(spark, model, masked_text, "string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind, a digest of exact spans, all spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_span_model(documents.select(span_candidates("text").alias("spans")))
    found = documents.select("doc_id", personal_spans(spark, model)("text").alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [
        F.expr(f"cast(size(filter(found, s -> s.base and s.kind = '{kind}')) as long) as n_{kind}")
        for kind in KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(F.filter("found", lambda s: s.base)), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )
