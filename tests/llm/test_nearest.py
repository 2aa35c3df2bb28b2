import numpy as np
import pytest

from costbook.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<double>"


def expected(rows, query_ids, k):
    good = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in query_ids:
        if q in good:
            scores = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)
            out[q] = [i for _, i in scores[:k]]
    return out


def found(vectors, queries, k):
    out = {}
    for r in sorted(nearest(vectors, queries, k).collect()):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    rows += [(60, None), (61, [0.0] * 4), (62, [1.0, None, 0.0, 0.0]), (63, [float("nan")] * 4), (64, [float("inf"), 0.0, 0.0, 0.0])]
    rows += [(65, rows[5][1]), (66, rows[5][1])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert found(vectors, vectors.where("vec_id % 5 = 0"), 7) == expected(rows, range(0, 67, 5), 7)
    few = vectors.where("vec_id < 3")
    assert {q: len(v) for q, v in found(few, few, 20).items()} == {0: 2, 1: 2, 2: 2}
    assert found(vectors.limit(0), vectors.limit(0), 20) == {}


def test_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 24))
    matrix = centres[rng.integers(0, 20, 4000)] + 0.6 * rng.normal(size=(4000, 24))
    rows = list(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    got, right = found(vectors, vectors.where("vec_id % 100 = 0"), 20), expected(rows, range(0, 4000, 100), 20)
    assert np.mean([len(set(got[q]) & set(right[q])) / 20 for q in right]) == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("spread", ["one long vector", "log-normal"])
def test_recall_at_unequal_lengths(spark, spread):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(4000, 64))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    matrix *= np.where(np.arange(4000) == 17, 5, 1)[:, None] if spread == "one long vector" else np.exp(0.3 * rng.normal(size=(4000, 1)))
    rows = list(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    got, right = found(vectors, vectors.where("vec_id % 100 = 0"), 20), expected(rows, range(0, 4000, 100), 20)
    assert np.mean([len(set(got[q]) & set(right[q])) / 20 for q in right]) >= 0.9


def test_lengths_far_apart_and_copies_of_the_query(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(900, 6)) * 10.0 ** rng.integers(-3, 3, 900)[:, None]
    matrix[300:600] = matrix[0]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    got, right = found(vectors, vectors.where("vec_id % 20 = 0"), 20), expected(list(enumerate(matrix.tolist())), range(0, 900, 20), 20)
    assert np.mean([len(set(got[q]) & set(right[q])) / 20 for q in right]) >= 0.9
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(50)], SCHEMA)
    assert found(same, same.where("vec_id = 7"), 5) == {7: [0, 1, 2, 3, 4]}
