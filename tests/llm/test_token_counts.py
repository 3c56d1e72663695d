"""Token counts against the tokenizer libraries. Texts are made up for the tests."""

import os

import pytest

from ordermart.llm.token_counts import count_tokens, token_counter

TEXTS = [
    None, "", " ", "a", "It's 12 o'clock, isn't it?  \n\n  Été ça 漢字 \U0001f600", "x <|endoftext|> y<|endoftext|>", "a" * 50_000,
    " " * 200_000 + "b", "\t\n\r\x0b\x00\x1f ­​  ", "word " * 20_000, "It's 12 o'clock, isn't it?  \n\n  Été ça 漢字 \U0001f600",
    "ǅ ² ½ Ⅷ ٣ ़ ᠎ \U00010330 \U0001e900", "don'T WE'RE 's's 'S",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_files_count_as_tokenizers_does(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path(name))
    with open(path(name), "rb") as f:
        count = token_counter(name, f.read())
    for text in TEXTS[1:]:
        assert count(text) == len(plain.encode(text, add_special_tokens=False)), text[:40]


def test_cache_holds_each_text_once(spark, tmp_dir):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int, digest string")
    expected = {i: len(plain.encode(t or "")) for i, t in enumerate(TEXTS)}
    for part in (docs.where("doc_id < 5"), docs, docs):
        rows = count_tokens(part.drop("digest"), path("piece_bpe_32k.model"), tmp_dir).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: n for i, n in expected.items() if len(rows) > 5 or i < 5}
    assert spark.read.parquet(tmp_dir).count() == len({t or "" for t in TEXTS})


def test_clashing_columns_and_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, digest string, tokenizer string")
    found = count_tokens(docs, path("byte_bpe_50k.json"), tmp_dir)
    assert found.columns == ["doc_id", "text", "digest", "tokenizer", "n_tokens"]
    assert [tuple(r) for r in found.collect()] == [(1, "a b", "x", "y", 2)]
    assert count_tokens(docs.limit(0), path("byte_bpe_50k.json"), tmp_dir).count() == 0
