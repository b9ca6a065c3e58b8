"""Nearest vectors against a search of all pairs."""

from __future__ import annotations

import numpy as np

from snapledger.llm.neighbours import nearest_neighbours, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def test_recall_order_and_scores(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16))
    v = (centres[draw.integers(0, 12, 3000)] + 0.5 * draw.normal(size=(3000, 16))).astype("f4")
    v[100:160] = v[100]  # many equal vectors
    table = usable_vectors(spark.createDataFrame(
        [(i, x.tolist(), "x") for i, x in enumerate(v)], SCHEMA)).cache()
    rows = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect()
    exact, hits = v.astype(float), 0
    for q in range(0, 3000, 20):
        found = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda r: (-r["score"], r["vec_id"]))
        for r in found:
            assert abs(r["score"] - exact[q] @ exact[r["vec_id"]]) < 1e-9 and r["vec_id"] != q
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in found} & set(np.lexsort((np.arange(3000), -scores))[:20]))
    assert hits >= 0.9 * 150 * 20


def test_other_columns_and_double_precision(spark):
    rows = [(i, [1.0 + i * 1e-12, 0.0], "x", "y", 1) for i in range(5)]
    table = usable_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, part string, v string, score int"))
    got = nearest_neighbours(table, table.where("vec_id = 0"), k=2).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [
        (1, 4, 1.0 + 4e-12), (2, 3, 1.0 + 3e-12)]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], "a"), (0, [1.0, 0.0], "a"), (1, [0.5, 0.5], "a"), (2, None, "a"),
            (3, [0.0, 0.0], "a"), (4, [float("nan"), 1.0], "a"), (5, [None, 1.0], "a"),
            (6, [float("inf"), 1.0], "a"), (7, [], "a"), (8, [1.0], "a"), (None, [1.0, 1.0], "a")]
    table = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(r) for r in nearest_neighbours(table, table, k=3).collect()]
    assert sorted(got) == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    empty = table.where("false")
    assert nearest_neighbours(empty, empty).count() == 0
