"""Decontamination against a search for every run of item words. Texts are made up for the tests."""

import random
import re

from ordermart.llm.decontaminate import benchmark_hits, without_benchmark

DOCS = "doc_id long, text string, items string, row int"
ITEMS = "item_id long, text string, key string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    w, hit, ids = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(10, len(v))
        runs = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in runs:
                hit |= set(range(i, i + n))
                ids.add(str(item_id))
    return (len(w), len(hit), sorted(ids))


def test_hits_match_a_full_search(spark):
    rng = random.Random(5)
    pool = ["a", "B", "c", "é", "the", "of", "X1", "漢", "to"]
    some = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(i, some(rng.choice([11, 10, 14, 40, 9, 25]))) for i in range(25)]
    items += [(90, "just four short words"), (91, "Hello"), (92, ""), (93, None), (5, some(12)), (94, "five words in this item"), (95, "a a a a a a a a a a a a")]
    docs = [None, "", "...", "hello, world", "JUST four-short\nwords", "xhello", "a " * 3000, "now five words in this item ok"]
    docs += [some(rng.choice([5, 9, 10, 60, 400])) for _ in range(80)]
    for _ in range(60):
        v = words(rng.choice(items)[1])
        i = rng.randint(0, max(0, len(v) - 10))
        docs.append(f"{some(rng.randint(0, 30))} {' , '.join(v[i : i + rng.choice([9, 10, 11, 50])]).upper()} {some(rng.randint(0, 30))}")
    found = benchmark_hits(
        spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(docs)], DOCS),
        spark.createDataFrame([(i, t, "clash") for i, t in items], ITEMS),
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: expected(t, items) for i, t in enumerate(docs)}


def test_clean_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "one two three four", "x", 1), (2, "five six", "x", 2), (2, "five six", "x", 2), (3, None, None, None)], DOCS)
    items = spark.createDataFrame([(1, "two three", "k"), (None, "five six", "k")], ITEMS)
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert without_benchmark(docs, items.limit(0)).count() == 4
    assert without_benchmark(docs.limit(0), items).count() == 0
