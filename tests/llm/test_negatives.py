"""Hard negatives against a plain search, and Strassen's products against direct ones."""

import numpy as np
import pytest

from gridcast.llm.negatives import in_units, mine, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 35), (100, 64, 257), (70, 129, 66), (5, 200, 90), (0, 64, 64)])
@pytest.mark.parametrize("size", [50, 1 << 28])
def test_strassen_is_exact(shape, size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    assert np.array_equal(strassen(a, b), a @ b)


def plain(rows, anchors):
    out = set()
    for anchor, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, k) for i, k, v in rows if i != anchor)
        for down, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(-s, i) for s, i, k in scored if k != label and -50 * down <= -100 * s <= -95 * down]
            out |= {(anchor, positive, rank, i, -down, s) for rank, (s, i) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("values", [40, 1 << 20])
def test_negatives_equal_a_plain_search(spark, values):
    """Few distinct components, so that scores tie; one label holds most rows; 40 numbers a tile make many tiles."""
    rng = np.random.default_rng(2)
    rows = [(i * 3, int(min(rng.integers(0, 9), 3)), rng.integers(-2, 4, 4 if i % 9 else 3).tolist()) for i in range(150)]
    odd = [(None, 1, [1, 1, 1, 1]), (999, None, [1, 1, 1, 1]), (998, 1, None)]
    vectors = spark.createDataFrame([(*r, "own", 1) for r in rows + odd], "vec_id long, label int, vector array<long>, Heap string, c int")
    found = mine(vectors, vectors.filter("vec_id % 10 = 0"), values=values).collect()
    expected = plain(rows, [r for r in rows if r[0] % 10 == 0])
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert mine(none, none).count() == 0


def test_unsound_vectors_are_left_out(spark):
    rows = [(1, 0, [0.5, -0.001]), (2, 0, None), (3, 0, [1.0, None]), (4, 0, [float("nan")]), (5, 0, [float("inf")])]
    found = in_units(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), 256).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [128, -1])]
