"""Texts that once stopped a text operator."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm.packing import pieces_of
from starforge.llm.personal_data import candidates


@pytest.mark.parametrize(
    "text, spans",
    [
        ("made-up address 1@2.3 here", [("email", 16, 21)]),
        ("0" * 5000 + "1.2.3.4", [("ip", 0, 5007)]),
        ("9" * 5000 + ".2.3.4", []),
        ("x@y.com" * 2000, None),
    ],
)
def test_personal_data_in_odd_numbers_and_addresses(text, spans):
    found = [(c["kind"], c["start"], c["end"]) for c in candidates(text) if c["base"]]
    assert spans is None and found or found == spans


def test_two_million_spaces_are_tokens_like_any_other(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [" " * 2_000_000 + "word", "a" + "\n" * 150_000 + " b", "plain text"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(pieces_of(spark, folder)("text").alias("p"))
    for text, row in zip(texts, rows.collect()):
        assert sum(p.length for p in row.p) == np.size(reference.encode(text, add_special_tokens=False).ids) + 1
