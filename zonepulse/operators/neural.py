"""Data-parallel training and scoring of the sequence forecasters.

Windows stay in Spark partitions as flat ``array<double>`` columns (inputs
``x`` of steps x features, targets ``y``), so tasks read them as Arrow
buffers and reshape without touching rows one by one. Each epoch broadcasts
the current weights; every partition runs Adam over mini-batches of its own
training windows (``mapInArrow``) and emits its updated weights scaled by its
training-window count, one row per parameter, together with its loss sums
and the validation loss of the incoming weights on its validation windows.
Spark sums those rows by parameter index (a partial aggregation, so the
driver receives one model-sized vector however many partitions train) and
the driver divides by the total window count. Training stops when validation
loss (training loss if there are no validation windows) has not improved for
``patience`` epochs and keeps the best weights. Scoring maps the broadcast
weights over every window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.operators import netkernels as nk

# Statistic rows travel beside the weights under negative parameter indexes.
_N_TRAIN, _TRAIN_SSE, _N_VAL, _VAL_SSE = -1, -2, -3, -4


def _ship_by_value() -> None:
    """Send the task-side code with each task, so executors need not have
    this package installed."""
    import sys
    from pyspark import cloudpickle
    for mod in (nk, sys.modules[__name__]):
        try:
            cloudpickle.register_pickle_by_value(mod)
        except ValueError:
            pass


_ship_by_value()


@dataclass
class TrainConfig:
    """Network and optimiser settings. Defaults: hidden size and channels 64,
    one layer, kernel 3, dropout 0.1, Adam rate 0.001, batch 256, 8 epochs,
    patience 3, seed 42, 48 input steps of 7 inputs, 24 output steps. Each of
    the ``shards`` parts of the windows trains a copy of the weights."""
    arch: str = "GRU"
    hidden: int = 64
    kernel: int = 3
    dropout: float = 0.1
    lr: float = 1e-3
    batch: int = 256
    epochs: int = 8
    patience: int = 3
    seed: int = 42
    steps: int = 48
    n_in: int = 7
    n_out: int = 24
    shards: int = 8

    def key(self) -> tuple:
        return (self.arch, self.hidden, self.kernel, self.dropout, self.lr, self.batch, self.epochs,
                self.patience, self.seed, self.steps, self.n_in, self.n_out, self.shards)


@dataclass
class TrainResult:
    """Best weights and the per-epoch losses of one training run."""
    params: dict
    history: list = field(default_factory=list)
    best_epoch: int = 0


def flat_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list<double> Arrow column of fixed length ``width`` as an (n, width)
    float64 matrix, read from the value buffer without a per-row loop."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(len(column), width)


def _epoch_fn(cfg: TrainConfig, weights_bc, shapes: dict, train: bool, epoch: int):
    def run(batches):
        like = {k: np.zeros(s) for k, s in shapes.items()}
        start = nk.unflatten(weights_bc.value, like, np.float32)
        params = {k: v.copy() for k, v in start.items()}
        opt = nk.Adam(params, cfg.lr)
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        # Seeded by run, epoch and partition, so a re-run task draws the same batches.
        rng = np.random.default_rng([cfg.seed, epoch, part])
        n_train = tr_sse = n_val = va_sse = 0.0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = flat_matrix(rb.column("x"), cfg.steps * cfg.n_in).astype(np.float32).reshape(
                -1, cfg.steps, cfg.n_in)
            y = flat_matrix(rb.column("y"), cfg.n_out).astype(np.float32)
            val = rb.column("is_validation").to_numpy(zero_copy_only=False).astype(bool)
            if val.any():
                pv = nk.predict(cfg.arch, start, x[val])
                va_sse += float(np.sum((pv - y[val]) ** 2))
                n_val += float(val.sum())
            if not train:
                xt, yt = x[~val], y[~val]
                if len(xt):
                    pt = nk.predict(cfg.arch, start, xt)
                    tr_sse += float(np.sum((pt - yt) ** 2))
                    n_train += float(len(xt))
                continue
            xt, yt = x[~val], y[~val]
            order = rng.permutation(len(xt))
            for i in range(0, len(order), cfg.batch):
                idx = order[i:i + cfg.batch]
                loss, g = nk.loss_and_grads(cfg.arch, params, xt[idx], yt[idx], cfg.dropout, rng)
                g = {k: v.astype(np.float32, copy=False) for k, v in g.items()}
                opt.step(params, g)
                tr_sse += loss * len(idx) * cfg.n_out
                n_train += len(idx)
        flat = nk.flatten(params if train else start).astype(np.float64)
        idx = np.concatenate([np.arange(len(flat), dtype=np.int32),
                              np.array([_N_TRAIN, _TRAIN_SSE, _N_VAL, _VAL_SSE], dtype=np.int32)])
        vals = np.concatenate([flat * n_train if train else np.zeros_like(flat),
                               np.array([n_train, tr_sse, n_val, va_sse])])
        yield pa.RecordBatch.from_arrays([pa.array(idx), pa.array(vals)], names=["idx", "v"])
    return run


def _pass(windows: DataFrame, cfg: TrainConfig, current: np.ndarray, shapes: dict, train: bool,
          epoch: int) -> tuple[np.ndarray | None, dict]:
    """One distributed pass: summed weights (if training) and loss sums."""
    sc = windows.sparkSession.sparkContext
    bc = sc.broadcast(current)
    try:
        sums = (windows.mapInArrow(_epoch_fn(cfg, bc, shapes, train, epoch), "idx int, v double")
                .groupBy("idx").agg(F.sum("v").alias("v")).collect())
    finally:
        bc.unpersist()
    by_idx = {r["idx"]: r["v"] for r in sums}
    stats = {k: by_idx.get(i, 0.0) for k, i in
             (("n_train", _N_TRAIN), ("train_sse", _TRAIN_SSE), ("n_val", _N_VAL), ("val_sse", _VAL_SSE))}
    new = None
    if train and stats["n_train"]:
        new = np.array([by_idx.get(i, 0.0) for i in range(len(current))]) / stats["n_train"]
    return new, stats


def _mse(sse: float, n: float, width: int) -> float:
    return sse / (n * width) if n else float("nan")


def train(windows: DataFrame, cfg: TrainConfig) -> TrainResult:
    """Fit a network on ``windows`` (x: flat steps x inputs, y: targets,
    is_validation: bool); early stopping on validation loss."""
    params = nk.init_params(cfg.arch, cfg.n_in, cfg.n_out, cfg.hidden, cfg.kernel, cfg.seed)
    shapes = {k: v.shape for k, v in params.items()}
    # Shards and their order follow the windows' content, so any number of cores trains the same network.
    place = F.xxhash64("x", "y")
    data = (windows.select("x", "y", "is_validation", place.alias("place")).repartition(cfg.shards, F.pmod("place", F.lit(cfg.shards)))
            .sortWithinPartitions("place").select("x", "y", "is_validation").persist(StorageLevel.MEMORY_AND_DISK))
    current = nk.flatten(params)
    best, best_loss, best_epoch, wait = current, float("inf"), 0, 0
    history: list[dict] = []
    for epoch in range(1, cfg.epochs + 2):
        training = epoch <= cfg.epochs
        new, stats = _pass(data, cfg, current, shapes, training, epoch)
        if history:
            # This pass measured the weights the previous epoch produced.
            val = _mse(stats["val_sse"], stats["n_val"], cfg.n_out)
            history[-1]["validation_loss"] = None if np.isnan(val) else val
            score = val if stats["n_val"] else history[-1]["train_loss"]
            if score < best_loss - 1e-12:
                best, best_loss, best_epoch, wait = current, score, history[-1]["epoch"], 0
            else:
                wait += 1
            if wait >= cfg.patience:
                break
        if not training or new is None:
            break
        history.append({"epoch": epoch, "train_loss": _mse(stats["train_sse"], stats["n_train"], cfg.n_out),
                        "validation_loss": None, "train_windows": int(stats["n_train"]),
                        "validation_windows": int(stats["n_val"])})
        current = new
    data.unpersist()
    for h in history:
        h["is_best"] = h["epoch"] == best_epoch
    return TrainResult(nk.unflatten(best, params), history, best_epoch)


def score(windows: DataFrame, params: dict, cfg: TrainConfig, keys: list[str]) -> DataFrame:
    """Forecasts for every window: ``keys`` plus a ``forecast`` array of
    ``n_out`` non-negative values."""
    spark = windows.sparkSession
    bc = spark.sparkContext.broadcast(nk.flatten(params))
    shapes = {k: v.shape for k, v in params.items()}
    key_fields = [windows.schema[k] for k in keys]

    def run(batches):
        like = {k: np.zeros(s) for k, s in shapes.items()}
        p = nk.unflatten(bc.value, like, np.float32)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            x = flat_matrix(rb.column("x"), cfg.steps * cfg.n_in).astype(np.float32).reshape(
                -1, cfg.steps, cfg.n_in)
            pred = np.maximum(nk.predict(cfg.arch, p, x), 0.0).astype(np.float64)
            forecast = pa.FixedSizeListArray.from_arrays(pa.array(pred.ravel()), cfg.n_out).cast(
                pa.list_(pa.float64()))
            cols = [rb.column(k) for k in keys] + [forecast]
            yield pa.RecordBatch.from_arrays(cols, names=keys + ["forecast"])

    key_types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    return windows.select(*keys, "x").mapInArrow(run, f"{key_types}, forecast array<double>")
