import numpy as np

from fleetlens.llm import whitening

VECTORS = "vec_id long, embedding array<float>"


def brute_force(rows):
    """Usable rows on the grid, their distinct vectors, covariance and its spectrum by numpy alone."""
    usable = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    fit = np.array(sorted({tuple(x) for _, x in usable}))
    centred = fit - fit.mean(0)
    return usable, fit, np.linalg.eigvalsh(centred.T @ centred / len(fit))[::-1]


def test_whitened_vectors_equal_the_brute_force(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [0, 0, 0, 0, 900, -900]
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(1000 + i, mixed[0].tolist()) for i in range(150)]
    rows += [(2000, None), (2001, [None, *[0.0] * 5]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [1.0]), (2005, []), (None, mixed[1].tolist())]
    usable, fit, spectrum = brute_force([r for r in rows if r[0] not in (2004, 2005)])
    found, model = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5), components=4)
    found = found.collect()
    steps = {i: x for i, x in usable}
    assert len(found) == len(usable) and model.n == len(fit) == 300 and model.identity_error < 1e-9
    total = fit.sum(0)
    assert all(r.deviation == sum(int(d) ** 2 for d in model.n * steps[r.vec_id] - total) for r in found)
    assert np.allclose(model.explained, spectrum[:4] / spectrum.sum(), rtol=1e-9)
    places = np.array([next(r.whitened for r in found if r.vec_id == i) for i in range(300)])
    assert np.abs(np.cov(places.T, bias=True) - np.eye(4)).max() < 1e-9
    # Each component is an eigenvector: it maps back to the vectors' shares along it.
    centred = np.array([steps[i] for i in range(300)]) - total / model.n
    directions = centred.T @ places / 300
    assert np.allclose(np.linalg.norm(directions, axis=0) ** 2, spectrum[:4])


def test_polarised_sums_give_the_covariance_exactly():
    rng = np.random.default_rng(2)
    steps = rng.integers(-whitening.BOUND, whitening.BOUND, size=(3000, 3)) * 2
    squares = whitening.squared_sums(steps)
    n, sums = len(steps), [int(x) for x in steps.sum(0)]
    found = whitening.covariance(squares, np.array(sums), n)
    exact = [[(n * sum(int(a) * int(b) for a, b in zip(steps[:, i], steps[:, j])) - sums[i] * sums[j]) / (n * n) for j in range(3)] for i in range(3)]
    assert (found == exact).all()


def test_tables_without_spread_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found, model = whitening.whiten(spark.createDataFrame(rows, VECTORS))
        assert [r.whitened for r in found.collect()] == [[] for r in rows if r[1]] and model.explained == []


def test_flat_dimensions_and_huge_entries(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)]
    found, model = whitening.whiten(spark.createDataFrame(rows, VECTORS))
    assert model.explained == [1.0] and all(len(r.whitened) == 1 for r in found.collect())
    found, _ = whitening.whiten(spark.createDataFrame([*rows, (10, [3e38, -3e38, 0.0])], VECTORS))
    assert found.where("deviation > 0").count() == 11


def test_query_gives_every_component_of_every_row(spark, data_dir):
    found = whitening.whitened_embeddings(spark, f"{data_dir}/sf0.001")
    usable = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").count()
    assert found.count() == 16 * usable == found.select("vec_id", "component").distinct().count()
    assert found.where("identity_error > 0.0001 or not explained between 0 and 1").count() == 0
