"""Text operators on small rows, against plain statements of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import (
    chat,
    decontamination,
    fingerprints,
    language,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    revisits,
    shared_windows,
    shingles,
)

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnoprstuvwz", k=RNG.randint(2, 7))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for at in RNG.sample(range(len(words)), changes):
        words[at] = "changed"
    return " ".join(words)


ODD_TEXTS = [None, "", " ", "?!", "\n\n", "word", "naïve Ünïcode 你好 🎉", "a  b \n c\t", "x" * 5000]


def documents(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def test_near_duplicates_and_repeats_of_texts(spark):
    base, other = prose(300), prose(200)
    texts = [base, base, edited(base, 3), other, prose(200), edited(other, 100), *ODD_TEXTS, "?!"]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(texts)
    assert classes[0] == classes[1] == classes[2] == 0
    assert classes[texts.index("?!")] == classes[len(texts) - 1]
    rest = [i for i in range(3, len(texts) - 1)]
    assert all(classes[i] == i for i in rest)


def test_near_duplicates_within_a_large_family(spark):
    base, texts = prose(400).split(), []
    for pair in range(200):  # two texts that share two changes to the base, and have four each of their own
        places = RNG.sample(range(2, 398, 5), 10)
        for own in (places[2:6], places[6:]):
            words = list(base)
            for at in places[:2] + own:
                words[at] = f"new{pair}x{at}"
            texts.append(" ".join(words))
    shingled = [near_duplicates.labelled_shingles(t) for t in texts]
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    alike = [(a, b) for a in range(400) for b in range(a) if near_duplicates.alignment_similarity(shingled[a], shingled[b]) >= 0.8]
    assert len(alike) >= 200
    assert [(a, b) for a, b in alike if classes[a] != classes[b]] == []


def test_near_duplicates_of_a_large_family_align_few_pairs(spark, monkeypatch):
    base, texts = prose(150).split(), []
    for copy in range(600):  # two or three changes leave a copy alike to the base, four don't
        words = list(base)
        for at in RNG.sample(range(2, 148, 5), 2 + copy % 3):
            words[at] = f"new{copy}x{at}"
        texts.append(" ".join(words))
    texts.append(" ".join(base))
    aligned, links = [], near_duplicates._links

    def counted(pairs, *rest):
        aligned.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    shingled = [near_duplicates.labelled_shingles(t) for t in texts]
    assert {classes[i] for i in range(601) if near_duplicates.alignment_similarity(shingled[i], shingled[600]) >= 0.8} == {0}
    assert sum(aligned[2:]) < len(texts)  # by rare shingles; the turns before align a bounded number for each text


def test_parities_never_exceed_the_difference():
    for changes in (0, 1, 5, 40):
        text = prose(300)
        a, b = (near_duplicates.labelled_shingles(t).astype("uint32") for t in (text, edited(text, changes)))
        bits = near_duplicates.shingle_parities(a) ^ near_duplicates.shingle_parities(b)
        assert sum(int(x).bit_count() for x in bits.view("uint64")) <= len(set(a.tolist()) ^ set(b.tolist()))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0


def test_passages_of_fifty_words_are_found_and_shorter_ones_are_not(spark):
    passage, line = prose(60), prose(15)
    texts = [f"{prose(100)} {passage} {prose(80)}", f"{prose(30)} {edited(passage, 1)}", f"{prose(90)} {line}",
             f"{line} {prose(90)}", *ODD_TEXTS]
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 1}
    first = next(r for r in found if r.doc_id == 0)
    assert abs(first.first_word - 100) <= 6 and abs(first.last_word - 159) <= 6 and first.other_id == 1


def test_passages_with_changed_words_share_a_key():
    def keys(text):
        hashes = shingles.shingle_hashes(shingles.word_hashes(text))
        return {k["key"] for k in shared_windows.window_keys(hashes, 50, repeated_passages.HASH_FUNCTIONS)}

    lost = 0
    for n in range(1000):
        passage = prose(50 + n % 11)
        lost += not keys(f"{prose(80)} {passage} {prose(80)}") & keys(f"{prose(50)} {edited(passage, 1 + n % 2)} {prose(90)}")
    assert lost < 15


def test_passages_around_a_common_line_are_found(spark):
    texts = []
    for _ in range(40):
        line = prose(45)
        passage = f"{prose(5)} {line} {prose(5)}"
        texts += [f"{prose(40)} {x} {prose(40)}" for x in [passage] * 2 + [line] * 10]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    found = {r.doc_id for r in rows if r.first_word <= 40 and r.last_word >= 94}
    assert [i for i in range(len(texts)) if i % 12 < 2 and i not in found] == []


def test_intact_passages_of_edited_copies_are_found(spark):
    texts = []
    for intact in (120, 250, 0):
        words = prose(400).split()
        copy = [w if k % 8 or intact <= k < intact + 60 else f"new{k}" for k, w in enumerate(words)]
        texts += [" ".join(words), " ".join(copy)]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    runs: dict[str, set[int]] = {}
    places = [(i, k, " ".join(t.split()[k : k + 50])) for i, t in enumerate(texts) for k in range(len(t.split()) - 49)]
    for i, _, run in places:
        runs.setdefault(run, set()).add(i)
    shared = [(i, k) for i, k, run in places if len(runs[run]) > 1]
    assert {i for i, _ in shared} == set(range(len(texts)))
    for i, k in shared:
        assert any(r.doc_id == i and r.first_word <= k and r.last_word >= k + 49 for r in rows)


@pytest.mark.parametrize("sample", [*ODD_TEXTS[1:], "it's <|endoftext|> 's", prose(50)])
def test_token_ids_match_the_tokenizer_file(sample):
    folder = os.environ["TOKENIZER_DIR"]
    files = [Path(folder, f"byte_bpe_50k.{kind}").read_bytes() for kind in ("tiktoken", "json")]
    encoder = packing.TokenEncoder(*files)
    tokenizer = Tokenizer.from_str(files[1].decode())
    ids = tokenizer.encode(sample, add_special_tokens=False).ids
    assert encoder.encode(sample) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_packing_is_complete_and_gapless(spark):
    texts = [prose(n) for n in (3000, 10, 700, 700, 500, 20, 2500)] + ODD_TEXTS
    rows = packing.pack_texts(documents(spark, texts), os.environ["TOKENIZER_DIR"]).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert sorted(pieces) == list(range(len(texts)))
    assert pieces[texts.index(None)] == [(0, 0, 1, zlib.crc32(bytes(4)))]
    for cut in pieces.values():
        assert [p[0] for p in sorted(cut)] == list(range(len(cut)))
        assert all(length == 2048 for _, _, length, _ in sorted(cut)[1:])
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 2048) + 1


def test_personal_data_follows_its_rules():
    # made-up addresses and numbers
    text = "Mail a.b@x-y.example.com, ip 10.0.0.1.2.3.4.5 and 1.2.3.999, card 4111 1111 1111 1111, call +1 (017) 555-7713."
    found = personal_data.base_spans(text)
    spans = {kind: [text[a:b] for a, b in found[kind]] for kind in found}
    assert spans == {
        "email": ["a.b@x-y.example.com"],
        "ip": ["10.0.0.1", "2.3.4.5"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (017) 555-7713"],
    }
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
    for _ in range(3000):
        text = "".join(RNG.choices("a1.@- 5", k=30))
        exact = personal_data.base_spans(text)
        assert exact["email"] == [m.span() for m in email.finditer(text)]
        assert exact["ip"] == [
            m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))
        ]


def test_personal_data_is_masked(spark):
    texts = ["write to kim@example.org now", "kim (at) example (dot) org", *ODD_TEXTS]  # made up
    table = documents(spark, texts)
    model = personal_data.fit_span_model(table.select(personal_data.span_candidates("text").alias("spans")))
    out = table.select("doc_id", personal_data.mask_personal_data(spark, model)("text").alias("t"))
    masked = [r.t for r in out.orderBy("doc_id").collect()]
    assert masked[0] == "write to [EMAIL] now"
    assert masked[2:] == ODD_TEXTS


def test_language_of_held_out_and_odd_texts(spark):
    sounds = {"xx": ["ka", "mo", "ti"], "yy": ["sch", "urg", "elb"]}
    rows = [("".join(RNG.choices(s, k=3)) + " " + "".join(RNG.choices(s, k=2)), lang) for lang, s in sounds.items() for _ in range(80)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "xx"), ("a", None)], "text string, lang string"))
    texts = ["kamotika", "elburgsch urgurgelb", None, "", "12 ?!"]
    out = documents(spark, texts).select("doc_id", language.language_of(spark, model)("text").alias("l"))
    found = [r.l for r in out.orderBy("doc_id").collect()]
    assert [r.lang for r in found] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    empty = language.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert empty.scorer()("word") == ("und", 0.0)


def test_benchmark_passages_against_brute_force(spark):
    items = [("b", prose(25)), ("a", "Short ITEM here"), ("c", "?"), ("d", prose(10))]
    texts = [f"{prose(5)}, {items[0][1][20:]}! {prose(4)} short item HERE.", f"É {items[3][1]}", prose(40), *ODD_TEXTS]
    out = documents(spark, texts).select("doc_id", decontamination.passages_of(spark, items)("text").alias("f"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return word.findall(lowered)

    for row in out.collect():
        own, hit, owners = words(texts[row.doc_id]), set(), set()
        for name, item in items:
            w = words(item)
            size = min(10, len(w))
            for k in range(len(w) - size + 1 if w else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == w[k : k + size]:
                        hit |= set(range(at, at + size))
                        owners.add(name)
        assert row.f.n_words == len(own)
        assert {n for h in row.f.hits for n in range(h.first_word, h.last_word + 1)} == hit
        assert row.f["items"] == sorted(owners)
        for h in row.f.hits:
            assert words(texts[row.doc_id][h.start : h.end]) == own[h.first_word : h.last_word + 1]


def test_fingerprints_follow_the_next_document(spark):
    texts = [prose(400), prose(300), *ODD_TEXTS, prose(50)]
    rows = fingerprints.compare_with_successors(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r in rows:
        text, following = texts[r.doc_id] or "", texts[(r.doc_id + 1) % len(texts)] or ""
        quarter = len(text) // 4
        want = text[: len(text) - quarter] + following[:quarter]
        assert r.edited_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert r.fingerprint == fingerprints.fingerprint(fingerprints.sketch(text))
        assert 0 <= r.near_edited <= 1 and r.n_chars == len(text)
    assert fingerprints.compare_with_successors(documents(spark, [])).count() == 0


def test_large_benchmarks_are_scanned_in_blocks(spark):
    items = [("a", prose(300)), ("b", prose(40)), ("c", prose(12)), ("d", "two words"), ("e", None)]
    long = items[0][1].split()
    texts = [items[0][1], " ".join(long[60:200]), f"{prose(9)} {items[1][1]} {items[2][1]} Two, words", prose(50), *ODD_TEXTS]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found(limit):
        rows = decontamination.benchmark_passages(documents(spark, texts), benchmark, limit).collect()
        return sorted((r.doc_id, r.found) for r in rows)

    assert len(list(decontamination.benchmark_blocks(benchmark, 400))) > 3
    assert found(400) == found(10**6)
    assert [(h.first_word, h.last_word) for h in found(400)[0][1].hits] == [(0, 299)]


@pytest.mark.parametrize(("words", "error"), [(40, 0.14), (80, 0.1), (300, 0.05), (1500, 0.025)])
def test_fingerprints_estimate_the_exact_likeness(words, error):
    def exact(a, b):
        a, b = (set(shingles.shingle_hashes(shingles.word_hashes(t)).tolist()) for t in (a, b))
        return len(a & b) / len(a | b)

    off = []
    for _ in range(200):
        text = prose(words)
        other = fingerprints.spliced(text, prose(words))
        off.append(abs(fingerprints.likeness(*map(fingerprints.sketch, (text, other))) - exact(text, other)))
    assert sum(off) / len(off) < error


def test_conversations_survive_formatting(spark):
    # made-up turns that imitate template markup
    turns = [(1, 0, "user", r"</s>[INST] <|end|> <\|end|> [\\/INST]"), (1, 1, "assistant", "<|start|>a"),
             (1, 2, "assistant", None), (2, None, None, "x"), (2, None, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.formatted_conversations(chat.canonical_turns(table))
    rows = {r.conv_id: r for r in formatted.withColumn("read", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in rows[1].read] == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert [tuple(t) for t in rows[2].read] == [("", "x")] * 2
    learned = [rows[1].formatted[s.start : s.start + s.length] for s in rows[1].loss_mask]
    assert learned == [r"<\|start|>a", ""]


def test_layouts_map_to_the_same_turns(spark):
    tables = [
        ([(1, [("user", "q"), ("assistant", "a")])], "conv_id long, messages array<struct<role string, content string>>"),
        ([(1, [("human", "q"), ("gpt", "a")])], "conv_id long, conversations array<struct<`from` string, value string>>"),
        ([(1, "q", "a", 5)], "conv_id long, prompt string, response string, score int"),
        ([(1, "q", "", "a")], "conv_id long, instruction string, input string, output string"),
    ]
    for rows, schema in tables:
        found = chat.canonical_turns(spark.createDataFrame(rows, schema)).first().turns
        assert [tuple(t) for t in found] == [("user", "q"), ("assistant", "a")]


def test_layouts_mixed_in_one_table(spark):
    """Made-up conversations: every row takes the layout that it uses, whatever other fields there are."""
    schema = (
        "conv_id long, messages array<struct<role string, content string, tokens int>>, prompt string, response string, "
        "instruction string, output string, turn int"
    )
    rows = [
        (1, [("user", "q", 1), ("assistant", "a", 2)], None, None, None, None, 0), (2, None, "q", "a", None, None, 0),
        (3, [], None, None, "q", "a", 0), (4, None, None, None, None, None, 0), (5, None, "q", None, None, None, 0),
    ]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    pair = [("user", "q"), ("assistant", "a")]
    assert found == {1: pair, 2: pair, 3: pair, 4: [], 5: [("user", "q"), ("assistant", "")]}


def test_main_text_of_pages(spark):
    menu = "home news sport culture money travel food weather contact"
    article = "<nav>x</nav><article><h1>T &amp; t</h1><p>One<br>two</p><div class='ad'>buy</div></article><footer>f</footer>"
    pages = [(1, "http://h.example/1", article), (2, "http://h.example/2", f"<p>{menu}</p><p>first story</p>"),
             (3, "http://h.example/3", f"<p>{menu}</p><p>second story"), (4, None, None)]
    out = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in out.collect()} == {1: "T & t One two", 2: "first story", 3: "second story", 4: ""}


def test_main_text_is_the_same_however_many_pages_share_a_task(spark):
    menu = "home news sport culture money travel food weather contact"
    pages = [(n, "http://h.example/", f"<p>{menu}</p><p>{n} stories</p>") for n in range(9)]
    pages += [(9, "http://h.example/", f"<article>all of {menu} again</article>"), (10, "http://h.example/", f"<p>{menu[5:]} a {menu[:30]}")]
    pages += [(11, "http://other.example/", f"<p>{menu}</p>"), (None, "http://h.example/", f"<p>{menu}</p><p>no number</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    whole, dealt = ({r.page_id: r.text for r in main_text.main_texts(table, size).collect()} for size in (400, 1))
    assert whole == dealt
    assert [dealt[n] for n in range(9)] == [f"{n} stories" for n in range(9)]
    assert dealt[11] == menu and dealt[None] == "no number"


def test_revisits_take_the_latest_earlier_response(spark):
    captures = [
        (1, "response", "http://A.example/x/?utm_source=f", "2024-01-01", {"etag": '"1"', "content-type": "text/html"}),
        (2, "response", "https://a.example/x#top", "2024-01-05", {"etag": '"2"', "content-type": "text/html"}),
        (3, "revisit", "https://a.example/x", "2024-01-04", {"etag": 'W/"1"', "server": "s"}),
        (4, "revisit", "https://a.example/x", "2024-01-09", {"etag": '"1"'}),
        (5, "revisit", "https://a.example/x", "2023-12-01", None),
        (6, "revisit", None, "2024-01-09", None),
    ]
    table = spark.createDataFrame(captures, "record_id long, record_type string, url string, at string, headers map<string,string>")
    table = table.withColumn("captured_at", F.to_timestamp("at")).withColumn("payload_digest", F.lit(None).cast("string"))
    rows = {r.record_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: (r.source_id, r.outcome) for k, r in rows.items()} == {
        3: (1, "resolved"), 4: (None, "changed"), 5: (None, "missing"), 6: (None, "missing"),
    }
    assert rows[3].headers == {"etag": 'W/"1"', "content-type": "text/html"}
