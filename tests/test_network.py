"""The network regressor: exact steps, a good fit, and independence of how rows are partitioned."""

import numpy as np

from cairn.operators.models import _forward, _grads, _init_weights, _newton_step, fit_mlp_regressor, mlp_predict


def test_newton_steps_find_the_minimum_of_a_quadratic():
    rng = np.random.default_rng(1)
    m = rng.normal(size=(6, 6))
    h, b = m @ m.T + np.eye(6), rng.normal(size=6)
    at, steps, changes = np.zeros(6), [], []
    for _ in range(12):
        g = h @ at - b
        if np.linalg.norm(g) < 1e-10:
            break
        d = _newton_step(steps, changes, g)
        if steps:
            # The estimate of the inverse maps the last change of the gradient to the step that made it.
            assert np.allclose(_newton_step(steps, changes, changes[-1]), -steps[-1])
        d *= -(g @ d) / (d @ h @ d)
        steps, changes, at = [*steps, d], [*changes, h @ d], at + d
    assert np.allclose(h @ at, b, atol=1e-6)


def test_one_pass_gives_the_error_and_its_gradient():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(40, 3)), rng.normal(size=40)
    # Without a bias, rows that wake no unit would lie exactly on the bend of the next layer.
    ws = [w + 0.1 for w in _init_weights([3, 5, 4, 1], rng)]
    gradient, squares = _grads(ws, x, y)
    assert np.isclose(squares, ((_forward(ws, x)[-1][:, 0] - y) ** 2).sum())
    for layer, slope in zip(ws, gradient):
        k = np.abs(slope).argmax()
        start, around = layer.flat[k], []
        for step in (1e-6, -1e-6):
            layer.flat[k] = start + step
            around.append(_grads(ws, x, y)[1] / len(y))
        layer.flat[k] = start
        assert np.isclose((around[0] - around[1]) / 2e-6, slope.flat[k], rtol=1e-3)


def test_fit_does_not_depend_on_the_partitions(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 2))
    y = 3.0 * np.sin(x[:, 0]) + x[:, 1] ** 2 + 10.0
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame([*rows, (0.0, 0.0, None)], "a double, b double, y double")
    scored = []
    for n in (1, 7):
        model = fit_mlp_regressor(df.repartition(n, "a"), ["a", "b"], "y", hidden=(16,), passes=60)
        scored.append(mlp_predict(df.where("y is not null"), model, ["a", "b"]).orderBy("a", "b").toPandas())
    errors = [((s["y"] - s["prediction"]) ** 2).mean() / s["y"].var() for s in scored]
    assert max(errors) < 0.05
    assert np.abs(scored[0]["prediction"] - scored[1]["prediction"]).max() < 0.05
