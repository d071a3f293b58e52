"""Session construction and shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "dealflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides; set
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running dealflow jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealflow-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/dealflow-{name}-{uuid.uuid4().hex[:12]}"


def page_store(spark: SparkSession) -> str:
    """The folder where all jobs of the application keep what they extracted from pages."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/dealflow-page-records"


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False):
    """Read the Parquet table ``name`` stored in ``data_dir``.

    ``spread=True`` is for inputs whose per-row work is heavy (text parsing,
    HTML): when the scan yields fewer splits than the application has cores
    (a small table in one row group), the rows are dealt round-robin over the
    cores.  Large tables already scan in many splits and are left alone.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df, partitions: int | None = None):
    """Round-robin ``df`` over ``partitions`` (default: all cores) if it has fewer partitions."""
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``dealflow`` package importable by Python workers in local mode.

    Stages that run Python on executors (``mapInPandas``) unpickle functions
    from this package.  On a cluster the package is submitted with
    ``--py-files``; a local session gets it zipped once and added with
    ``addPyFile`` (the driver serves the file, so a local folder is right).
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="dealflow-pyfiles-"), "dealflow.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
