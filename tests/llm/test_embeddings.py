"""Embedding operators against direct computations. Vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.embedding_dedup import linked_embeddings
from ordermart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, node string, ball int"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA)


def groups(vectors):
    """Number of links and least reachable ID of each vector."""
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    head = np.arange(len(x))
    while (new := np.array([head[row].min() for row in linked])).tolist() != head.tolist():
        head = new
    return linked.sum(1) - 1, head


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = list(rng.normal(size=(150, 16)))
    for spread, copies in [(0.02, 60), (0.1, 40), (0.3, 40)]:  # a tight group, a wide one, and one around the threshold
        vectors += list(rng.normal(size=16) * 2 + rng.normal(size=(copies, 16)) * 2 * spread)
    vectors += [vectors[0], vectors[0] * 3, vectors[160]]
    vectors = [v.tolist() for v in vectors]
    n_links, head = groups(vectors)
    rows = list(enumerate(vectors)) + [(1000 + k, v) for k, v in enumerate(ODD)]
    found = {r.vec_id: r for r in linked_embeddings(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    missed = [i for i in range(len(vectors)) if (found[i].n_links, found[i].component_id) != (n_links[i], head[i])]
    assert sum(abs(found[i].n_links - n_links[i]) for i in missed) <= 0.01 * n_links.sum()
    assert all(found[i].n_links <= n_links[i] for i in missed) and len(missed) < 10
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all((found[1000 + k].n_links, found[1000 + k].component_id) == (0, 1000 + k) for k in range(len(ODD)))


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(400):
        a, b = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        rows += [(2 * k, a.tolist()), (2 * k + 1, (0.901 * a + np.sqrt(1 - 0.901**2) * b).tolist())]
    assert linked_embeddings(table(spark, rows)).where("n_links = 1").count() >= 2 * 0.98 * 400


def test_repeated_and_missing_ids(spark):
    v, w = [1.0] * 16, [1.0] * 8 + [-1.0] * 8
    found = linked_embeddings(table(spark, [(5, v), (5, v), (None, v), (None, w), (9, w[:8])])).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id or -1, r.kept) for r in found) == [
        (-1, 0, -1, True), (-1, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (9, 0, 9, True)
    ]
    assert linked_embeddings(table(spark, [(1, v)]).limit(0)).count() == 0


@pytest.mark.parametrize("offset", [0, 5000])
def test_whitening_matches_a_direct_one(spark, offset):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(500, 16)) * np.linspace(1, 3, 16) + offset).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + k, v) for k, v in enumerate(ODD) if k != 2] + [(2000, [1.0, 2.0])]
    found = whiten(table(spark, rows).repartition(5), 4).orderBy("vec_id", "component").collect()
    x = np.floor(vectors.astype(float) * 1024)
    values, axes = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [(r.vec_id, r.component) for r in found] == [(i, k) for i in range(500) for k in range(1, 5)]
    whitened = np.array([r.whitened for r in found]).reshape(500, 4)
    assert np.allclose(whitened * np.sign(whitened[0]), expected * np.sign(expected[0]), atol=1e-6)
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-6 and found[0].identity_error < 1e-6
    whole = [[int(c) for c in row] for row in x]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    assert [int(r.deviation) for r in found[::4]] == [sum((500 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in whole]


def test_whitening_of_few_or_equal_vectors(spark):
    v, w = [1.0, 2.0, 3.0], [1.0, 2.0, 5.0]
    assert whiten(table(spark, [(1, v), (2, v)])).count() == 0
    assert whiten(table(spark, [(1, v)]).limit(0)).count() == 0
    found = whiten(table(spark, [(1, v), (1, v), (None, w), (3, w)])).select("vec_id", F.abs("whitened").alias("w"), "component", "explained").collect()
    assert sorted((r.vec_id or 0, round(r.w, 9), r.component, round(r.explained, 9)) for r in found) == [(0, 1, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1), (3, 1, 1, 1)]
    huge = whiten(table(spark, [(1, [1e30, 1.0]), (2, [-1e30, 2.0])])).collect()
    assert [abs(round(r.whitened, 6)) for r in huge] == [1, 1]
