"""Spelling variants against a comparison of all words with all words."""

from __future__ import annotations

import random

from starforge.llm.spelling import frequent_words, spelling_variants, text_words

RNG = random.Random(11)


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes two words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set:
    partners = {w: [v for v in counts if near(v, w)] for w in counts}
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(partners[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def variants(spark, counts):
    table = spark.createDataFrame([(w, n, None) for w, n in counts.items()], "word string, n long, key string")
    return [tuple(r) for r in spelling_variants(table).collect()]


def test_words_of_few_letters_have_every_kind_of_near_word(spark):
    words = {"".join(RNG.choices("aabé", k=RNG.randint(6, 9))) for _ in range(700)}
    counts = {w: 5 ** RNG.randint(1, 8) for w in words}
    got = variants(spark, counts)
    assert len(got) == len(counts) and set(got) == expected(counts)


def test_words_that_share_most_of_their_letters(spark):
    """A long common beginning and a long common end: keys that hundreds of words share."""
    ends = {"".join(RNG.choices("abcdef", k=RNG.randint(4, 6))) for _ in range(400)}
    counts = {w: RNG.randint(5, 200) for e in ends for w in (f"beginning{e}", f"{e}conclusion")}
    counts |= {"x" * 3000: 9, "x" * 3001: 90}
    assert set(variants(spark, counts)) == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 ?!", "ÀÉ Don't stop×here", "Planet planet PLANET planets plan"] + ["planet"] * 3
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = text_words(docs)
    assert [r.word for r in words.where("doc_id = 3").collect()] == ["ÀÉ", "don", "t", "stop×here"]
    assert [tuple(r) for r in frequent_words(words).collect()] == [("planet", 6)]
    assert variants(spark, {}) == []
