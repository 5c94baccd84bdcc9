"""Finished model fits, kept on the shared folder so that no later session fits them again."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators.neural import TrainResult

NETWORK = "weights array<struct<name: string, shape: array<int>, values: array<double>>>, losses string"


class FitStore:
    """Fitted pipelines under ``root``, each by a key that says what it was fitted from.

    A fit counts once it is saved completely, so a stopped run keeps the fits it
    had finished and the next one goes on from there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _saved(self, key: tuple, last: str) -> tuple[str | None, str]:
        """Folder of a complete save of ``key``, if any, and a new folder for another.

        Runs at the same time may both save a fit; each has its own folder.
        """
        folder = f"{self.root}/{hashlib.sha1(repr(key).encode()).hexdigest()[:16]}"
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{last}/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        complete = sorted(f.getPath().getParent().getParent().toString() for f in found or [])
        return (complete[0] if complete else None), f"{folder}/{uuid.uuid4().hex}"

    def fitted(self, key: tuple, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """The stored fit of ``key``; without one, ``fit`` runs and its result is stored."""
        saved, new = self._saved(key, "complete")
        if saved is None:
            fit().save(f"{new}/model")
            self.spark.range(1).write.parquet(f"{new}/complete")
        return PipelineModel.load(f"{saved or new}/model")

    def table(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored result table of ``key``; without one, ``build`` runs and its rows are stored."""
        saved, new = self._saved(key, "rows")
        if saved is None:
            build().write.parquet(f"{new}/rows")
        return self.spark.read.parquet(f"{saved or new}/rows")

    def trained(self, key: tuple, train: Callable[[], TrainResult]) -> TrainResult:
        """The stored network of ``key``; without one, ``train`` runs and its weights and losses are stored."""
        saved, new = self._saved(key, "network")
        if saved is None:
            result = train()
            weights = [(k, list(v.shape), v.ravel().tolist()) for k, v in result.params.items()]
            losses = json.dumps([result.history, result.best_epoch])
            self.spark.createDataFrame([(weights, losses)], NETWORK).write.parquet(f"{new}/network")
        row = self.spark.read.schema(NETWORK).parquet(f"{saved or new}/network").first()
        params = {w["name"]: np.array(w["values"]).reshape(w["shape"]) for w in row["weights"]}
        return TrainResult(params, *json.loads(row["losses"]))
