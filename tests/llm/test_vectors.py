"""Whitening and inner-product search against plain versions, on small made-up vectors."""

import numpy as np
import pytest

from postwatch.llm import products, vectors, whitening

DRAW = np.random.default_rng(3)
SCHEMA = "vec_id long, embedding array<float>, x string, square string, n int, score string"


def table(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if e is None else float(e) for e in v], "", "", 1, "") for i, v in rows], SCHEMA)


#: No vector, holes, numbers that are none, and another length.
ODD = [(9001, None), (9002, [1.0, None, 1, 1, 1, 1]), (9003, [float("nan")] + [0] * 5), (9004, [float("inf")] * 6), (9005, [1.0]), (9006, [])]


def whole(rows, factor, size):
    """The rows that take part, as whole numbers."""
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v is not None and len(v) == size and None not in v]
    return [(i, np.floor(v * factor).astype(np.int64)) for i, v in good if np.isfinite(v).all()]


@pytest.mark.parametrize("kind", ["usual", "repeated variance", "flat", "wide range"])
def test_whitening_equals_singular_vectors(spark, kind):
    if kind == "repeated variance":  # the corners of a cube: all directions vary alike
        x = np.array(np.meshgrid(*[[-1, 1]] * 6)).reshape(6, -1).T.astype(float)
    elif kind == "flat":  # two dimensions say the same, and one nothing
        x = DRAW.normal(size=(80, 6)).round(2)
        x[:, 4], x[:, 5] = x[:, 0], 3
    else:
        x = DRAW.normal(size=(80, 6)) * ([1, 2, 3, 4, 5, 6] if kind == "usual" else [1, 1, 1, 1, 1, 9000])
    rows = [*enumerate(x), *[(100 + i, x[0]) for i in range(40)], (1, x[1]), *ODD]
    got = whitening.whitened(table(spark, rows), 4).toPandas()
    kept = whole(rows, 256, 6)
    fit = np.unique([v for _, v in kept], axis=0)
    n, mean = len(fit), fit.mean(0)
    _, values, axes = np.linalg.svd(fit - mean)  # more precise than the eigenvectors of the covariance
    values, axes = values**2 / n, axes.T
    assert len(got) == 4 * len(kept) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = {i: int(((n * v - fit.sum(0)) ** 2).sum()) for i, v in kept}
    assert (got["deviation"] == got["vec_id"].map(deviation)).all()
    for c in range(4):
        one = got[got["component"] == c + 1]
        assert np.allclose(one["explained"], values[c] / values.sum(), rtol=1e-9)
        if kind != "repeated variance":  # there, any directions will do
            want = {i: (v - mean) @ axes[:, c] / np.sqrt(values[c]) for i, v in kept}
            want = one["vec_id"].map(want)
            assert min(np.abs(one["whitened"] - s * want).max() for s in (1, -1)) < 1e-8


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [(1, None), (2, [])])).count() == 0
    assert whitening.whitened(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    line = whitening.whitened(table(spark, [(1, [0, 2]), (2, [1, 2])])).collect()
    assert sorted((r.vec_id, r.component, r.explained, abs(round(r.whitened, 9))) for r in line) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


@pytest.mark.parametrize("longest, tile, queries", [(4096, 2048, 1 << 16), (30, 7, 5)])
@pytest.mark.parametrize("scale", [1.0, 2000.0])
def test_search_equals_all_products(spark, monkeypatch, longest, tile, queries, scale):
    for name, value in (("LONGEST", longest), ("TILE", tile), ("QUERIES", queries)):
        monkeypatch.setattr(products, name, value)
    x = DRAW.normal(size=(150, 6)) * DRAW.exponential(size=(150, 1)) * scale
    rows = [*enumerate(x), *[(200 + i, x[4]) for i in range(60)], *[(300 + i, np.zeros(6)) for i in range(9)], *ODD]
    got = products.largest_products(table(spark, rows), products.F.col("vec_id") % 4 == 0, k=5).collect()
    kept = whole(rows, 64, 6)
    want = [(i, rank + 1, j, -s) for i, v in kept if i % 4 == 0
            for rank, (s, j) in enumerate(sorted((-int(v @ w), j) for j, w in kept if j != i)[:5])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_in_small_tables(spark):
    search = lambda rows: sorted(map(tuple, products.largest_products(table(spark, rows), products.F.col("vec_id") > 0, k=3).collect()))
    assert search([]) == search(ODD[:1]) == search([(1, [1, 1])]) == []
    assert search([(1, [1, 1]), (2, [1, 0])]) == [(1, 1, 2, 4096), (2, 1, 1, 4096)]
    # Repeated rows are queries of their own, and no results of each other.
    assert search([(1, [1, 1]), (1, [1, 1]), (2, [1, 0])]) == [(1, 1, 2, 4096)] * 2 + [(2, 1, 1, 4096), (2, 2, 1, 4096)]


def test_vectors_beyond_two_bytes_keep_their_values(spark):
    rows = [(1, [100, -200]), (2, [1e6, -3]), (3, [-1e6, 5])]
    got = vectors.packed(table(spark, rows), 64, 2).toArrow()
    x = vectors.unpacked(got["x"].combine_chunks(), 2)
    assert dict(zip(got["vec_id"].to_pylist(), x.tolist())) == {i: [int(64 * e) for e in v] for i, v in rows}
