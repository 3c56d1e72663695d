"""Quality ledger against a plain count of the same measurements. All texts are made up for the tests."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.quality_rules import RULES, apply_policy, policy_ablation, quality_ledger, rule_mask

SCHEMA = "doc_id long, text string, n_words string"
TEXTS = [
    None, "", "   \n\t ", "one", "a b c", "a b c a b c", "a a a a a a", "x y z " * 30, "line one here\nline one here\n\nline one here",
    "### $$$ %%%", "  　 Été \U0001f600 ok", "STOP SHOUTING AT ME NOW " * 12, " ".join(f"w{i}" for i in range(3000)) + " w1 w2 w3",
    " ".join(f"clean{i} words" for i in range(40)),
]


def expected(text):
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(zip(w, w[1:], w[2:]))
    covered = {i + j for i in range(len(w) - 2) for j in range(3) if grams[tuple(w[i : i + 3])] > 1}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def measured(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = quality_ledger(docs).collect()
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}


def test_measurements(spark):
    assert measured(spark, TEXTS) == {i: expected(t) for i, t in enumerate(TEXTS)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n#é", max_size=60), min_size=40, max_size=40))
def test_measurements_on_random_texts(spark, texts):
    assert measured(spark, texts) == {i: expected(t) for i, t in enumerate(texts)}


def test_policies_and_ablation(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA)
    ledger = apply_policy(quality_ledger(docs), "v1")
    rows = {r.doc_id: r for r in ledger.collect()}
    assert rows[13].kept and not rows[0].kept and not rows[11].kept
    assert rows[11].failed_rules & rule_mask(("shouting",))
    names = [name for name, _ in RULES]
    for r in policy_ablation(ledger, "v1").collect():
        bit = 1 << names.index(r.rule)
        assert r.n_failed == sum(bool(x.failed_rules & bit) for x in rows.values())
        assert r.n_regained == sum(x.failed_rules == bit for x in rows.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_ledger(docs).count() == 0
    assert {r.n_failed for r in policy_ablation(quality_ledger(docs), "v1").collect()} == {0}
