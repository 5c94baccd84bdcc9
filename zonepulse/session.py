"""Session helpers: recommended settings and the shared staging folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times (no zone shifts), ANSI
# arithmetic, adaptive execution with skew handling and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Static settings for new sessions: Python tasks run NumPy kernels (sequence
# networks) one per core, so each keeps a single BLAS thread instead of
# starting one thread per core in every task.
LAUNCH_CONF = {
    "spark.ui.enabled": "false",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "zonepulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**LAUNCH_CONF, **RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    ensure_checkpoint_dir(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the session-level settings the jobs depend on."""
    for k, v in RECOMMENDED_CONF.items():
        if k == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        try:
            spark.conf.set(k, v)
        except Exception:  # static or locked settings keep their cluster value
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the cluster for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir") or None
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; set a local one only when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir``. A local
    scratch folder is created only for local sessions such as tests.
    """
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    d = tempfile.mkdtemp(prefix="zonepulse-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def staging_root(spark: SparkSession) -> str:
    """Per-application folder under the checkpoint dir for staged tables."""
    base = ensure_checkpoint_dir(spark)
    app = spark.sparkContext.applicationId or uuid.uuid4().hex
    return os.path.join(base.rstrip("/"), "zonepulse-stage", app)


def store_root(spark: SparkSession) -> str:
    """Folder for results that outlast the session: the configured checkpoint
    folder itself, or this session's own where none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join((configured or ensure_checkpoint_dir(spark)).rstrip("/"), "zonepulse-store")
