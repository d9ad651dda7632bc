import math
import random

import pytest

from shopfloor.llm import vector_search
from shopfloor.llm.vector_search import highest_products


def by_comparing_all(vectors: dict, queries: list, k: int, scale: float) -> set:
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    found = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        found |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_results_equal_comparing_all(spark, monkeypatch, spread):
    """Many small blocks and parts of queries; with a few strong dimensions the search can stop early."""
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 400)
    draw = random.Random(2)
    vectors = {i: [draw.gauss(0, 1) * math.exp(-spread * d) for d in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)}  # ties
    vectors |= {400: [1e30 / 2 ** 90] * 6, 401: [0.5, 2.0], 402: [1.0, 1.0], 403: [5.0]}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(7, vectors[7], "x")]
    rows += [(500, None, "x"), (501, [1.0, None] * 3, "x"), (502, [math.nan] * 6, "x"), (503, [math.inf] * 6, "x"),
             (None, vectors[7], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string").repartition(7)
    found = highest_products(table.where("vec_id % 9 = 0 or vec_id > 400"), table, k=4, scale=16)
    queries = [i for i in vectors if i % 9 == 0 or i > 400]
    assert {tuple(x) for x in found.collect()} == by_comparing_all(vectors, queries, 4, 16)


def test_scores_beyond_floating_point_are_exact(spark):
    rows = [(1, [float(2 ** 30 + 1), 1.0]), (2, [float(2 ** 30 + 1), 3.0]), (3, [float(2 ** 30 + 1), 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert {tuple(x) for x in highest_products(table, table, k=2, scale=1).collect()} == by_comparing_all(
        dict(rows), [1, 2, 3], 2, 1)


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert highest_products(table, table).count() == 0
