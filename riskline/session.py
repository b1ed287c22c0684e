"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", app_name: str = "riskline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a machine-local folder would be
    lost with its executor). In local mode, where it is unset, a fresh folder
    is created and registered, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="riskline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a writing job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "riskline-work", job, uuid.uuid4().hex)


def shared_dir(spark: SparkSession, *names: str) -> str:
    """A folder that keeps its place between sessions, under the folder that ``spark.checkpoint.dir`` names."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "riskline-kept", *names)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one expensive input (such as the feature view) feeds several
    jobs; the checkpoint survives the loss of an executor, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, grouped maps) once per application.

    The package is zipped into the shared work folder and added with
    ``addPyFile``, so executors receive it through Spark itself whatever the
    driver's working directory or the cluster's Python path.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(checkpoint_root(spark), "riskline-code", uuid.uuid4().hex)
    if "://" in target and not target.startswith("file:"):
        staging = tempfile.mkdtemp(prefix="riskline-code-")
        archive = shutil.make_archive(os.path.join(staging, "riskline"), "zip",
                                      os.path.dirname(package_dir), "riskline")
    else:
        local = target[len("file:"):] if target.startswith("file:") else target
        os.makedirs(local, exist_ok=True)
        archive = shutil.make_archive(os.path.join(local, "riskline"), "zip",
                                      os.path.dirname(package_dir), "riskline")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
