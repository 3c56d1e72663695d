"""Language identification: accuracy on held-out documents, and odd texts made up for the tests."""

import os

import numpy as np

from ordermart.llm import language_id
from ordermart.llm.language_id import bundles, gram_vectors, held_out, identify_languages, learn_languages, letter_grams


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    prototypes = learn_languages(docs.where(~held_out()))
    assert set(prototypes) == {"de", "en", "es", "fr"}
    found = identify_languages(docs.where(held_out()), prototypes).collect()
    assert len(found) > 100
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_bundle_is_the_sum_of_bound_runs():
    texts = ["Abc abc, d!", "", "x", "İß漢 " * 50]
    blocks = [next(letter_grams(t)) for t in texts]
    assert blocks[0][1].sum() == 7  # a b c a b c d: one run around each letter
    for row, (keys, counts) in zip(bundles(blocks), blocks, strict=True):
        assert np.array_equal(row, counts @ gram_vectors(keys).astype(int)) if len(keys) else not row.any()


def test_parts_of_a_text_add_up_to_the_whole(monkeypatch):
    text = "Ab, cde!  f\n\n" * 3 + "漢字かな交じり文" + " ... " * 4 + "z"
    whole = bundles(list(letter_grams(text)))
    for size in (1, 2, 3, 7, 20):
        monkeypatch.setattr(language_id, "BLOCK_LETTERS", size)
        monkeypatch.setattr(language_id, "EXPANDED", size)
        parts = list(letter_grams(text))
        assert len(parts) > 1 and np.array_equal(bundles(parts).sum(0), whole[0])


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en", "clash"), (2, "der hund und die katze", "de", None), (None, None, None, None), (4, "", "en", None),
         (5, "123 !?", "de", None), (6, "the dog " * 30_000, None, None), (6, "the dog", None, None), (7, "???", "xx", None)],
        schema,
    )
    rows = identify_languages(docs, learn_languages(docs)).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "en", "en", "und"]
    assert [r.score for r in rows if r.lang_pred == "und"] == [0, 0, 0, 0]
    nothing = learn_languages(docs.where("lang IS NULL"))
    assert nothing == {} and {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), nothing).count() == 0
