"""Spark session settings and the shared folders a job writes to.

Jobs never invent a machine-local folder on a cluster: intermediate tables
and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``, and exports under ``stationflow.output.dir`` (or,
when that is unset, a subfolder of the checkpoint folder). Only a local
session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "stationflow.output.dir"


def build_session(master: str | None = "local[*]", app: str = "stationflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins from run-time sizes (a small side becomes a broadcast),
    coalesces small shuffle partitions towards the advisory size, and splits
    a skewed join partition, such as a station holding a large share of all
    trips. Scans split files into 256 MB pieces. The UI stays off. Pass
    ``master=None`` under ``spark-submit``, which sets the master itself.
    Keyword settings use ``__`` for dots (``spark__sql__shuffle__partitions``).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, set on the context if still unset.

    A cluster must name it in ``spark.checkpoint.dir``; only a local session
    falls back to a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="stationflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their exports and tables."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    root = checkpoint_root(spark)
    return root.rstrip("/") + "/stationflow-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{output_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex[:12]}"


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in the directory ``tables``."""
    return os.path.join(tables, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``) need
    the package there; when it is not installed on the executors, a zip of
    it is added with ``addPyFile``, which Spark copies to every node.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("stationflow", os.path.relpath(full, root)))
    target = os.path.join(tempfile.mkdtemp(prefix="stationflow-pkg-"), "stationflow.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
