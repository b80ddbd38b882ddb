"""Session helpers: the shared work folder and tuning knobs read from the session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting naming the number of records one task should sort for one key.
# Keys holding more records than this are split into ordered chunks.
ROWS_PER_KEY_TASK_CONF = "keyledger.rowsPerKeyTask"
DEFAULT_ROWS_PER_KEY_TASK = 2_000_000

# Session setting bounding how many hot-key rows may be broadcast.
MAX_BROADCAST_KEYS_CONF = "keyledger.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 20_000


# Session setting capping the input bytes (a whole number) of one micro-batch of the streaming jobs.
MAX_BYTES_PER_TRIGGER_CONF = "keyledger.maxBytesPerTrigger"
DEFAULT_MAX_BYTES_PER_TRIGGER = str(1 << 30)


def max_bytes_per_trigger(spark: SparkSession, default: str | None = DEFAULT_MAX_BYTES_PER_TRIGGER) -> str | None:
    return spark.conf.get(MAX_BYTES_PER_TRIGGER_CONF, default)


def rows_per_key_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_KEY_TASK_CONF, str(DEFAULT_ROWS_PER_KEY_TASK)))


def max_broadcast_keys(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_KEYS_CONF, str(DEFAULT_MAX_BROADCAST_KEYS)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage every executor can reach.
    A cluster session must set it. Only in a local run is a fresh local
    folder made and set as the context's checkpoint folder, so later
    calls in the session reuse it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyledger-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def build_session(app_name: str = "keyledger", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
