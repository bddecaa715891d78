"""Session helpers: the shared work folder and a session for command-line entry points."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Work folders chosen for local sessions that name none, one per application.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their run folders and lineage cuts below it, so on a cluster it must be
    shared storage. Only a local session without one (as in tests) gets a fresh local
    folder; on a cluster a missing setting is an error rather than a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="orchard-")
        root = _local_roots[app]
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    except Exception:
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of a job under the shared work folder."""
    return f"{checkpoint_root(spark)}/orchard/{job}/{run_id or uuid.uuid4().hex}"


def build_session(app_name: str = "orchard", master: str | None = None) -> SparkSession:
    """Session used by the command-line entry points: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
