"""Session settings and the shared storage folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "commentlens.store.dir"

_lock = threading.Lock()
_run_dirs: dict[str, str] = {}
_counter = 0


def build_session(master: str | None = None, app_name: str = "commentlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time zone (feed timestamps are UTC instants), adaptive query
    execution with partition coalescing and skew-join splitting, and the
    web UI off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _require_local(spark: SparkSession) -> None:
    """Refuse a folder of this machine where executors run on others."""
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; only when none is configured (local runs and
    tests) a fresh local folder is made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not configured:
            _require_local(spark)
        base = configured or tempfile.mkdtemp(prefix="commentlens-ckpt-")
        sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base


def store_base(spark: SparkSession) -> str:
    """The shared folder for stored tables and models.

    ``commentlens.store.dir`` when set, else the cluster's configured
    checkpoint folder; only a session with neither (a local run) uses a
    folder under the machine's temporary directory.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        _require_local(spark)
        configured = os.path.join(tempfile.gettempdir(), "commentlens-store")
    return configured.rstrip("/")


def run_dir(spark: SparkSession) -> str:
    """A folder owned by this process for the tables it writes.

    It lies under :func:`store_base` and is new for every process, so
    nothing written by another run is ever replaced.
    """
    app = spark.sparkContext.applicationId
    with _lock:
        if app in _run_dirs:
            return _run_dirs[app]
    path = f"{store_base(spark)}/runs/{uuid.uuid4().hex[:12]}"
    with _lock:
        return _run_dirs.setdefault(app, path)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A new path inside this run's folder, never handed out before.

    Each call gets its own folder, so a table written by one job is never
    rewritten by a later job while a DataFrame still reads it.
    """
    global _counter
    with _lock:
        _counter += 1
        n = _counter
    name = "/".join(p.strip("/") for p in parts)
    return f"{run_dir(spark)}/{name}-{n:05d}"
