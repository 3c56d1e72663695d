"""Near-duplicate groups against a comparison of all pairs. Texts are made up for the tests."""

import random
import re

from ordermart.llm.near_dedup import (
    confirmed,
    connected_components,
    least_difference,
    near_duplicates,
    parities,
    possible,
    shingle_set,
    signatures,
    without_near_duplicates,
)

SCHEMA = "doc_id long, text string, gone_id string, digest string"


def groups(texts, size, percent):
    """Number of shingles and least reachable ID of each text."""
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    head = {i: i for i in texts}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    ids = sorted(texts)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((find(x), find(y)))
                head[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def make_texts():
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One  two", "one two three", "one two three", "É a b", "é a b"]
    for _ in range(12):
        base = fresh(rng.choice([8, 40, 300, 1500]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 3, 25])):  # copies with more and more changes
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, len(base) // 60, len(base) // 30])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append("\n".join(copy))
            if rng.random() < 0.3:
                base = copy
    texts += [" ".join(fresh(50)) for _ in range(40)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_match_all_pairs(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(6)
    for size, percent in ((3, 85), (5, 80)):
        expected = groups(texts, size, percent)
        found = near_duplicates(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in expected.items() if i == c}


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 501), (501, 500), (600, 600)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}


def test_odd_rows(spark):
    rows = [(None, "a b c", None, None), (4, "a b c", None, None), (4, "a b c", None, None), (9, "a b c", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(-1, -1, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_words_with_equal_checksums_differ(spark):
    docs = spark.createDataFrame([(1, "plumless", None, None), (2, "buckeroo", None, None)], SCHEMA)  # equal under CRC-32
    assert {r.component_id for r in near_duplicates(docs).collect()} == {1, 2}


def test_parities_tell_long_texts_of_one_template_apart(spark):
    """Documents just below the threshold go before their texts are compared, and no link does."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(1500)]
    texts = {}
    for i in range(60):  # every 20th has few changes, the others make pairs a little less similar than 0.8
        words = list(base)
        for at in rng.sample(range(0, 1500, 5), 10 if i % 20 == 0 else 19):
            words[at] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    pairs = spark.createDataFrame([(a, b) for b in texts for a in range(b)], "a long, b long")
    left = possible(pairs, signatures(docs, 5), 80)
    links = {tuple(r) for r in confirmed(pairs, docs, 5, 80).collect()}
    found = {tuple(r) for r in left.collect()}
    assert links and links <= found
    assert len(found - links) < 0.2 * (60 * 59 / 2 - len(links))
    assert least_difference(parities(shingle_set(texts[0], 5), 64).tobytes(), parities(shingle_set(texts[0], 5), 8192).tobytes()) == 0
