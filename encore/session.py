"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "encore", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local session with settings that suit a single machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode, a fresh folder under the
    system temp directory is created and registered as the checkpoint folder.
    On a cluster an unset checkpoint folder is an error: a machine-local folder
    would not be visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="encore-checkpoint-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the outputs of one run of ``job``.

    Each run writes under its own folder, so no run ever overwrites or removes
    another run's files.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = shared_dir(spark)
    # The checkpoint folder itself may be a per-application subfolder; outputs sit beside it.
    parent = base.rsplit("/", 1)[0] if _looks_like_app_subdir(base) else base
    return f"{parent}/encore-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def _looks_like_app_subdir(path: str) -> bool:
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
    except ValueError:
        return False
    return True
