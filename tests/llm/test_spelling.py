"""Spelling variants against a comparison of all pairs. Words are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ordermart.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def make_words():
    rng = random.Random(2)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcdeéÿ", k=rng.randint(6, 11)))
        for _ in range(6):
            words[word] += rng.choice([5, 5, 30, 200, 5000])
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "b", "é", word[k] * 2]) + word[k + 1 :]
    return words


def test_variants_match_all_pairs(spark):
    words = make_words()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: r for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()
    }
    assert sum(form[w] in form for w in form) > 5


def test_words_of_the_same_letters_are_told_apart(spark):
    words = spark.createDataFrame([("listen", 5), ("silent", 5), ("listens", 5)], "word string, n long")
    assert {(r.word, r.near) for r in near_words(words).collect()} == {("listen", "listens"), ("listens", "listen")}


def test_word_counts(spark):
    long = "Straße " * 50_000
    rows = [(1, "Écoles ÉCOLES écoles, writing-Writing_writing9", "x"), (1, None, "x"), (2, "", None), (3, long, None), (3, long, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    counts = {r.word: r.n for r in word_counts(docs, least_count=1).collect()}
    assert counts == {"Écoles": 2, "écoles": 1, "writing": 3, "straße": 100_000}  # only A-Z become small letters
    assert spelling_variants(word_counts(docs.where(F.lit(False)))).count() == 0
