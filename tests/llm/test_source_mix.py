"""Source mixing against step-by-step sharing of the targets. All rows are made up for the tests."""

import random
from collections import defaultdict

import pytest

from ordermart.llm.source_mix import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes, weights=(5, 2, 1), total_share=1.5, most=2.0):
    """Give every open source its share by weight; close those above their cap; repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, target, open_ = total_share * sum(sizes.values()), {}, set(sizes)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * unit for s in open_}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([0, 3, 40, 400]), rng.choice(["b", "b", "b", "a", "c", None, "é"]), "clash") for i in range(3000)]
    return spark.createDataFrame(rows + [(9001, None, "a", None), (9002, "only one", "rare", None), (9003, "", "empty", None)], SCHEMA)


def test_targets_and_copies(spark, docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        most[r.source] = max(most[r.source], r.size)
        assert 0 <= r.copies <= 2
    targets = shared_out(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source], abs=1e-6)
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 0.02 * t + most[s]


def test_reruns_agree_whatever_the_partitions(spark, docs):
    one = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(7)).collect()}
    assert one == {(r.doc_id, r.copies) for r in mix_sources(docs.coalesce(1)).collect()}


def test_mixed_documents_repeat_rows(spark, docs):
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {k: v for k, v in copies.items() if v}


def test_empty_table(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
