"""Sequence forecasters: gradient checks of the NumPy kernels, and the
distributed trainer learning a planted daily cycle from small windows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from zonepulse.operators import netkernels as nk
from zonepulse.operators import sequences


@pytest.mark.parametrize("arch", ["LSTM", "GRU", "Temporal CNN"])
@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradients_match_finite_differences(arch, dropout):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3, 5, 3))
    y = rng.normal(size=(3, 2))
    p = nk.init_params(arch, n_in=3, n_out=2, hidden=4, kernel=3, seed=1)
    # Non-zero biases so every branch of the activations is exercised.
    p = {k: v + rng.normal(scale=0.1, size=v.shape) for k, v in p.items()}

    def loss(params):
        return nk.loss_and_grads(arch, params, x, y, dropout, np.random.default_rng(3) if dropout else None)[0]

    _, grads = nk.loss_and_grads(arch, p, x, y, dropout, np.random.default_rng(3) if dropout else None)
    eps = 1e-6
    for name, value in p.items():
        flat = value.ravel()
        for i in range(0, flat.size, max(1, flat.size // 7)):
            up = {k: v.copy() for k, v in p.items()}
            dn = {k: v.copy() for k, v in p.items()}
            up[name].ravel()[i] += eps
            dn[name].ravel()[i] -= eps
            numeric = (loss(up) - loss(dn)) / (2 * eps)
            assert grads[name].ravel()[i] == pytest.approx(numeric, rel=1e-4, abs=1e-7), (name, i)


@pytest.mark.parametrize("arch", ["LSTM", "GRU", "Temporal CNN"])
def test_output_shapes(arch):
    p = nk.init_params(arch, n_in=7, n_out=24, hidden=16)
    out = nk.predict(arch, p, np.zeros((4, 48, 7)))
    assert out.shape == (4, 24)


def test_flatten_round_trip():
    p = nk.init_params("GRU", 7, 24, 8)
    back = nk.unflatten(nk.flatten(p), p)
    assert all(np.array_equal(p[k], back[k]) for k in p)


def _cycle_windows(spark, zones=6, hours=400, steps=12, horizon=4):
    """Windows over a planted daily cycle with zone-specific levels."""
    rows = []
    for z in range(zones):
        series = [3 + z + 2 * math.sin(2 * math.pi * h / 24) for h in range(hours)]
        for t in range(steps - 1, hours - horizon):
            feats = []
            for s in range(t - steps + 1, t + 1):
                feats += [series[s], math.sin(2 * math.pi * s / 24), math.cos(2 * math.pi * s / 24)]
            rows.append((z, t, feats, series[t + 1:t + 1 + horizon], t >= 0.8 * hours))
    return spark.createDataFrame(rows, "zone_id int, t int, x array<double>, y array<double>, "
                                       "is_validation boolean")


@pytest.mark.parametrize("arch", ["GRU", "Temporal CNN"])
def test_distributed_training_learns_cycle(spark, arch):
    from zonepulse.operators import neural
    windows = _cycle_windows(spark)
    cfg = neural.TrainConfig(arch=arch, hidden=16, epochs=6, patience=2, lr=5e-3, batch=64,
                             steps=12, n_in=3, n_out=4, shards=3)
    result = neural.train(windows, cfg)
    losses = [h["validation_loss"] for h in result.history]
    assert losses[-1] < losses[0]
    assert sum(h["is_best"] for h in result.history) == 1
    best = [h for h in result.history if h["is_best"]][0]
    assert best["validation_loss"] == min(losses)
    # Scoring returns one forecast array per window, never negative.
    scored = neural.score(windows, result.params, cfg, ["zone_id", "t"]).collect()
    assert len(scored) == windows.count()
    assert all(len(r["forecast"]) == 4 and min(r["forecast"]) >= 0 for r in scored)
    # Beats predicting the mean of the targets.
    ys = np.array([r["y"] for r in windows.where("is_validation").collect()])
    mean_mse = float(np.mean((ys - ys.mean()) ** 2))
    assert best["validation_loss"] < mean_mse


def test_network_does_not_depend_on_partitions_and_is_trained_once(spark, tmp_path):
    from zonepulse.operators import neural
    from zonepulse.sources.fits import FitStore
    windows = _cycle_windows(spark, zones=2, hours=120)
    cfg = neural.TrainConfig(hidden=4, epochs=2, batch=32, steps=12, n_in=3, n_out=4, shards=3)
    one = neural.train(windows.coalesce(1), cfg)
    many = FitStore(spark, str(tmp_path)).trained(cfg.key(), lambda: neural.train(windows.repartition(7), cfg))
    assert all(np.allclose(one.params[k], many.params[k], atol=1e-5) for k in one.params)
    again = FitStore(spark, str(tmp_path)).trained(cfg.key(), lambda: pytest.fail("trained again"))
    assert again.history == many.history and all(np.array_equal(again.params[k], many.params[k]) for k in many.params)


def test_latest_windows_hold_the_last_hours(spark):
    from datetime import datetime, timedelta
    from zonepulse.operators import sequences
    rows = [(z, datetime(2024, 1, 1) + timedelta(hours=h), h, *[0.0] * 6) for z, n in [(1, 5), (2, 2)] for h in range(n)]
    names = ", ".join(f"{c} double" for c in sequences.SEQUENCE_FEATURES[1:])
    found = sequences.latest_windows(spark.createDataFrame(rows, f"zone_id int, timestamp timestamp_ntz, pickup_count long, {names}"), 3).collect()
    assert [(r["zone_id"], [s[0] for s in r["input_window"]]) for r in found] == [(1, [2.0, 3.0, 4.0])]


def test_forecaster_accuracy_equals_plain_metrics(spark):
    rng = np.random.default_rng(8)
    rows = [(m, step, float(rng.integers(0, 9)), float(rng.random() * 9), float(rng.integers(0, 9)))
            for m in ("B", "A", "C") for _ in range(5) for step in (1, 2, 3)]
    rows += [("D", *r[1:]) for r in rows if r[0] == "A"]  # as good as A
    columns = "model_name string, horizon_step int, y_true double, y_pred double, y_pred_benchmark double"
    found = {(r["model_name"], r["horizon_step"]): r for r in sequences.forecaster_accuracy(spark.createDataFrame(rows, columns)).collect()}
    assert len(found) == 4 * 4
    rmse = {}
    for (model, step), r in found.items():
        y, p, b = np.array([x[2:] for x in rows if x[0] == model and step in (None, x[1])]).T
        for prefix, e in (("", p - y), ("benchmark_", b - y)):
            assert r[f"{prefix}mae"] == pytest.approx(np.abs(e).mean())
            assert r[f"{prefix}rmse"] == pytest.approx(np.sqrt((e ** 2).mean()))
            assert r[f"{prefix}r2"] == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum())
        assert r["n"] == len(y)
        rmse[model] = rmse.get(model) or found[model, None]["rmse"]
    best = min(rmse, key=lambda m: (rmse[m], m))
    assert {m for (m, _), r in found.items() if r["best"]} == {best} and all(r["best"] == (m == best) for (m, _), r in found.items())
