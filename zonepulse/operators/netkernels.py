"""NumPy forward and backward passes of the small sequence networks.

Three encoders feed the same head (Linear, ReLU, Linear): an LSTM and a GRU
(last hidden state) and a temporal CNN (two convolutions padded by k - 1 on
both sides, each followed by ReLU and dropout, then a mean over time).
Parameters are a dict of arrays; ``loss_and_grads`` returns the mean squared
error and its gradient for one batch. The kernels follow the dtype of their
inputs (float32 in training, float64 in gradient checks). Input projections
of all steps are one matrix product, and weight gradients are accumulated as
one product over all steps; convolutions are one product over stacked taps.
These kernels run inside Spark tasks on one partition's windows at a time.
"""

from __future__ import annotations

import numpy as np

ARCHITECTURES = ("LSTM", "GRU", "Temporal CNN")


def _sigmoid(x):
    # Same value as 1 / (1 + exp(-x)), without overflow for large |x|.
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def init_params(arch: str, n_in: int, n_out: int, hidden: int = 64, kernel: int = 3, seed: int = 42) -> dict:
    """Uniform(-1/sqrt(fan), 1/sqrt(fan)) weights and zero biases."""
    rng = np.random.default_rng(seed)

    def u(*shape, fan):
        b = 1.0 / np.sqrt(fan)
        return rng.uniform(-b, b, size=shape)

    p = {}
    if arch == "LSTM":
        p["W"] = u(n_in + hidden, 4 * hidden, fan=hidden)
        p["b"] = np.zeros(4 * hidden)
    elif arch == "GRU":
        p["Wi"] = u(n_in, 3 * hidden, fan=hidden)
        p["Wh"] = u(hidden, 3 * hidden, fan=hidden)
        p["bi"] = np.zeros(3 * hidden)
        p["bh"] = np.zeros(3 * hidden)
    elif arch == "Temporal CNN":
        p["C1"] = u(kernel, n_in, hidden, fan=n_in * kernel)
        p["c1"] = np.zeros(hidden)
        p["C2"] = u(kernel, hidden, hidden, fan=hidden * kernel)
        p["c2"] = np.zeros(hidden)
    else:
        raise ValueError(f"unknown architecture {arch}")
    p["W1"] = u(hidden, hidden, fan=hidden)
    p["b1"] = np.zeros(hidden)
    p["W2"] = u(hidden, n_out, fan=hidden)
    p["b2"] = np.zeros(n_out)
    return p


def _lstm(p, x):
    b, t, n_in = x.shape
    h_dim = p["b"].shape[0] // 4
    wx, wh = p["W"][:n_in], p["W"][n_in:]
    xt = np.ascontiguousarray(x.transpose(1, 0, 2))
    zx = (xt.reshape(t * b, n_in) @ wx).reshape(t, b, 4 * h_dim) + p["b"]
    h = np.zeros((b, h_dim), dtype=x.dtype)
    c = np.zeros((b, h_dim), dtype=x.dtype)
    hs = np.empty((t, b, h_dim), dtype=x.dtype)
    gates = np.empty((t, b, 4 * h_dim), dtype=x.dtype)
    cs = np.empty((t + 1, b, h_dim), dtype=x.dtype)
    tcs = np.empty((t, b, h_dim), dtype=x.dtype)
    cs[0] = c
    for s in range(t):
        hs[s] = h
        z = zx[s] + h @ wh
        g = gates[s]
        g[:, :2 * h_dim] = _sigmoid(z[:, :2 * h_dim])
        g[:, 2 * h_dim:3 * h_dim] = np.tanh(z[:, 2 * h_dim:3 * h_dim])
        g[:, 3 * h_dim:] = _sigmoid(z[:, 3 * h_dim:])
        c = g[:, h_dim:2 * h_dim] * c + g[:, :h_dim] * g[:, 2 * h_dim:3 * h_dim]
        cs[s + 1] = c
        tcs[s] = np.tanh(c)
        h = g[:, 3 * h_dim:] * tcs[s]
    return h, (xt, hs, gates, cs, tcs)


def _lstm_back(p, cache, dh, grads):
    xt, hs, gates, cs, tcs = cache
    t, b, h_dim = hs.shape
    n_in = xt.shape[2]
    wh = p["W"][n_in:]
    dz_all = np.empty((t, b, 4 * h_dim), dtype=dh.dtype)
    dc = np.zeros_like(dh)
    for s in range(t - 1, -1, -1):
        g = gates[s]
        i, f_, gg, o = g[:, :h_dim], g[:, h_dim:2 * h_dim], g[:, 2 * h_dim:3 * h_dim], g[:, 3 * h_dim:]
        dc = dc + dh * o * (1 - tcs[s] ** 2)
        dz = dz_all[s]
        dz[:, :h_dim] = dc * gg * i * (1 - i)
        dz[:, h_dim:2 * h_dim] = dc * cs[s] * f_ * (1 - f_)
        dz[:, 2 * h_dim:3 * h_dim] = dc * i * (1 - gg ** 2)
        dz[:, 3 * h_dim:] = dh * tcs[s] * o * (1 - o)
        dh = dz @ wh.T
        dc = dc * f_
    dz_flat = dz_all.reshape(t * b, 4 * h_dim)
    dwx = xt.reshape(t * b, n_in).T @ dz_flat
    dwh = hs.reshape(t * b, h_dim).T @ dz_flat
    grads["W"] = np.concatenate([dwx, dwh], axis=0)
    grads["b"] = dz_flat.sum(0)


def _gru(p, x):
    b, t, n_in = x.shape
    h_dim = p["bh"].shape[0] // 3
    xt = np.ascontiguousarray(x.transpose(1, 0, 2))
    gi_all = (xt.reshape(t * b, n_in) @ p["Wi"]).reshape(t, b, 3 * h_dim) + p["bi"]
    h = np.zeros((b, h_dim), dtype=x.dtype)
    hs = np.empty((t, b, h_dim), dtype=x.dtype)
    rz = np.empty((t, b, 2 * h_dim), dtype=x.dtype)
    ns = np.empty((t, b, h_dim), dtype=x.dtype)
    ghn = np.empty((t, b, h_dim), dtype=x.dtype)
    for s in range(t):
        hs[s] = h
        gi = gi_all[s]
        gh = h @ p["Wh"] + p["bh"]
        rz[s] = _sigmoid(gi[:, :2 * h_dim] + gh[:, :2 * h_dim])
        ghn[s] = gh[:, 2 * h_dim:]
        ns[s] = np.tanh(gi[:, 2 * h_dim:] + rz[s][:, :h_dim] * ghn[s])
        z = rz[s][:, h_dim:]
        h = ns[s] + z * (h - ns[s])
    return h, (xt, hs, rz, ns, ghn)


def _gru_back(p, cache, dh, grads):
    xt, hs, rz, ns, ghn = cache
    t, b, h_dim = hs.shape
    n_in = xt.shape[2]
    dgi_all = np.empty((t, b, 3 * h_dim), dtype=dh.dtype)
    dgh_all = np.empty((t, b, 3 * h_dim), dtype=dh.dtype)
    for s in range(t - 1, -1, -1):
        r, z, n = rz[s][:, :h_dim], rz[s][:, h_dim:], ns[s]
        dn_pre = dh * (1 - z) * (1 - n ** 2)
        dr_pre = dn_pre * ghn[s] * r * (1 - r)
        dz_pre = dh * (hs[s] - n) * z * (1 - z)
        dgi = dgi_all[s]
        dgi[:, :h_dim] = dr_pre
        dgi[:, h_dim:2 * h_dim] = dz_pre
        dgi[:, 2 * h_dim:] = dn_pre
        dgh = dgh_all[s]
        dgh[:, :2 * h_dim] = dgi[:, :2 * h_dim]
        dgh[:, 2 * h_dim:] = dn_pre * r
        dh = dh * z + dgh @ p["Wh"].T
    dgi_flat = dgi_all.reshape(t * b, 3 * h_dim)
    dgh_flat = dgh_all.reshape(t * b, 3 * h_dim)
    grads["Wi"] = xt.reshape(t * b, n_in).T @ dgi_flat
    grads["bi"] = dgi_flat.sum(0)
    grads["Wh"] = hs.reshape(t * b, h_dim).T @ dgh_flat
    grads["bh"] = dgh_flat.sum(0)


def _taps(x, k):
    """Zero-pad k - 1 steps on both sides and stack the k taps of every
    output step: (batch, steps + k - 1, k * features)."""
    xp = np.pad(x, ((0, 0), (k - 1, k - 1), (0, 0)))
    length = x.shape[1] + k - 1
    return np.concatenate([xp[:, j:j + length] for j in range(k)], axis=2)


def _conv(x, w, bias):
    k, f, c = w.shape
    cols = _taps(x, k)
    b, length, _ = cols.shape
    out = (cols.reshape(b * length, k * f) @ w.reshape(k * f, c)).reshape(b, length, c) + bias
    return out, cols


def _conv_back(cols, w, dout, x_len):
    k, f, c = w.shape
    b, length, _ = dout.shape
    d2 = dout.reshape(b * length, c)
    dw = (cols.reshape(b * length, k * f).T @ d2).reshape(k, f, c)
    db = d2.sum(0)
    dcols = (d2 @ w.reshape(k * f, c).T).reshape(b, length, k, f)
    dxp = np.zeros((b, x_len + 2 * (k - 1), f), dtype=dout.dtype)
    for j in range(k):
        dxp[:, j:j + length] += dcols[:, :, j]
    return dxp[:, k - 1:k - 1 + x_len], dw, db


def _dropout_mask(shape, rate, rng, dtype):
    """Inverted dropout: zero a share ``rate`` of units, scale the rest."""
    if not rate or rng is None:
        return None
    return ((rng.random(shape) >= rate) / (1.0 - rate)).astype(dtype)


def _tcn(p, x, dropout=0.0, rng=None):
    a1, cols1 = _conv(x, p["C1"], p["c1"])
    m1 = _dropout_mask(a1.shape, dropout, rng, x.dtype)
    r1 = np.maximum(a1, 0) if m1 is None else np.maximum(a1, 0) * m1
    a2, cols2 = _conv(r1, p["C2"], p["c2"])
    m2 = _dropout_mask(a2.shape, dropout, rng, x.dtype)
    r2 = np.maximum(a2, 0) if m2 is None else np.maximum(a2, 0) * m2
    return r2.mean(1), (x, cols1, a1, r1, cols2, a2, m1, m2)


def _tcn_back(p, cache, dh, grads):
    x, cols1, a1, r1, cols2, a2, m1, m2 = cache
    dr2 = np.broadcast_to(dh[:, None, :] / a2.shape[1], a2.shape)
    da2 = dr2 * (a2 > 0) if m2 is None else dr2 * (a2 > 0) * m2
    dr1, grads["C2"], grads["c2"] = _conv_back(cols2, p["C2"], da2, r1.shape[1])
    da1 = dr1 * (a1 > 0) if m1 is None else dr1 * (a1 > 0) * m1
    _, grads["C1"], grads["c1"] = _conv_back(cols1, p["C1"], da1, x.shape[1])


def forward(arch: str, p: dict, x: np.ndarray, dropout: float = 0.0, rng=None):
    """Network output for a batch ``x`` of shape (batch, steps, inputs).
    Dropout (convolutional encoder only, as single-layer recurrent encoders
    have none) is applied only when ``rng`` is given, that is in training."""
    if arch == "LSTM":
        h, enc = _lstm(p, x)
    elif arch == "GRU":
        h, enc = _gru(p, x)
    elif arch == "Temporal CNN":
        h, enc = _tcn(p, x, dropout, rng)
    else:
        raise ValueError(f"unknown architecture {arch}")
    a1 = h @ p["W1"] + p["b1"]
    r1 = np.maximum(a1, 0)
    out = r1 @ p["W2"] + p["b2"]
    return out, (h, enc, a1, r1)


def predict(arch: str, p: dict, x: np.ndarray) -> np.ndarray:
    return forward(arch, p, x)[0]


def loss_and_grads(arch: str, p: dict, x: np.ndarray, y: np.ndarray, dropout: float = 0.0, rng=None):
    """Mean squared error of one batch and its gradient per parameter."""
    out, (h, enc, a1, r1) = forward(arch, p, x, dropout, rng)
    diff = out - y
    loss = float(np.mean(diff ** 2))
    dout = (2.0 / diff.size) * diff
    g = {"W2": r1.T @ dout, "b2": dout.sum(0)}
    dr1 = dout @ p["W2"].T
    da1 = dr1 * (a1 > 0)
    g["W1"], g["b1"] = h.T @ da1, da1.sum(0)
    dh = da1 @ p["W1"].T
    if arch == "LSTM":
        _lstm_back(p, enc, dh, g)
    elif arch == "GRU":
        _gru_back(p, enc, dh, g)
    else:
        _tcn_back(p, enc, dh, g)
    return loss, g


class Adam:
    """Adam optimiser state over a parameter dict."""

    def __init__(self, params: dict, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps, self.t = lr, b1, b2, eps, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, params: dict, grads: dict) -> None:
        self.t += 1
        c1 = 1 - self.b1 ** self.t
        c2 = 1 - self.b2 ** self.t
        for k in params:
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * grads[k]
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * grads[k] ** 2
            params[k] -= (self.lr / c1) * self.m[k] / (np.sqrt(self.v[k] / c2) + self.eps)


def flatten(p: dict) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in sorted(p)])


def unflatten(vec: np.ndarray, like: dict, dtype=None) -> dict:
    out, i = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = vec[i:i + n].reshape(like[k].shape).astype(dtype or vec.dtype, copy=True)
        i += n
    return out
