"""Licence scan against a comparison of every run of words with every notice. Texts are made up for the tests."""

import random
import re
import textwrap

from ordermart.llm.license_scan import NOTICES, PHRASES, longest_block, notice_blocks, notice_words, scan_licenses

SCHEMA = "doc_id long, text string, labels string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def make_texts():
    rng = random.Random(3)
    pool = [w for *_, n in NOTICES for w in n.split()] + ["été", "x", "K"]
    texts = [None, "", "\n\n", "all rights reserved", "ALL-RIGHTS... Reserved all rights reserved", "small rights reserved", "cc\nby", "écc by", "cc by-nc 4.0"]
    for *_, notice in NOTICES:
        texts += [notice, f"Some text first.\n{notice.upper()}!\nMore.", " ".join(notice.split()[1:]), " ".join(notice.split()[2:])]
    texts += [" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(150)]
    return texts


def test_blocks_match_all_pairs(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    expected = {}
    for i, t in enumerate(texts):
        w = re.findall(WORD, lower(t))
        for label, name, notice in NOTICES:
            known, before = set(notice_words(notice)), 0
            for k in (k for k, word in enumerate(w) if word in known):
                block = w[k : k + longest_block(notice)]
                n = len(known & set(block))
                n = n if n >= 0.85 * len(known) - 1e-9 and (not name or f" {name} " in f" {' '.join(block)} ") else 0
                if n > before:
                    expected[i, k, label] = max(n / len(known), expected.get((i, k, label), 0))
                before = n
    found = {(r.doc_id, r.start, r.label): r.containment for r in notice_blocks(docs).collect()}
    assert found == expected and len(found) > 20


def test_each_notice_has_its_own_label(spark):
    texts = [f"Made-up text first. This work is {notice[0].lower()}{notice[1:]}. More text." for *_, notice in NOTICES]
    scattered = "We released it. " + "Nothing to see here. " * 40 + "The old mit building stands. " + "Under a tree we sat. " * 40 + "My driving license is new."
    texts += [texts[5], texts[5], scattered, "licensed under the terms of the GNU General Public License, version 3", "licensed under CC BY-NC-SA 4.0"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    labels = {r.doc_id: set(r.labels.split(",")) - {"cc-by", "gpl"} for r in scan_licenses(docs).collect()}
    assert labels == {i: {label} for i, (label, *_) in enumerate(NOTICES)} | {10: {"cc-by-4.0"}, 11: {"cc-by-4.0"}, 12: {""}, 13: {"gpl-3.0"}, 14: set()}


def test_very_long_text(spark):
    text = "the of and " * 300_000 + NOTICES[0][2] + " to any person" * 100_000
    (row,) = scan_licenses(spark.createDataFrame([(1, text, None)], SCHEMA)).collect()
    assert (row.n_words, row.labels) == (1_200_005, "mit")


def test_phrases(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        w = re.findall(WORD, lower(t))
        hits = [(k, label) for p, label in PHRASES for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(w), len(hits)), t
        assert (r.first_word, r.last_word) == (min((h[0] for h in hits), default=None), max((h[0] for h in hits), default=None))
        assert r.base_labels == ",".join(sorted({h[1] for h in hits}))
        assert {h[1] for h in hits} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_wrapped_notices(spark):
    mit, bsd = NOTICES[1][2], NOTICES[8][2]
    texts = [f"Made-up title\n\n{textwrap.fill(notice, width)}\n\nMore text." for notice in (mit, bsd) for width in (80, 30)]
    texts.append("\n".join(f"{w} and many other words that stand between those of the notice, line after line of them" for w in mit.split()))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {0: "mit", 1: "mit", 2: "bsd", 3: "bsd", 4: ""}
    assert {(r.doc_id, r.start) for r in notice_blocks(docs).collect()} == {(i, 3) for i in range(4)}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
