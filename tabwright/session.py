"""Session helpers: a configured local session for command-line use, and the shared
checkpoint folder that lineage cuts and streaming state are written to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tabwright", shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC timestamps."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read here. Only a
    local-mode session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="tabwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strips a ``file:`` scheme so a local path can be checked with ``os``."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder can be listed, on any file system Spark can read."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


def same_path(a: str, b: str) -> bool:
    return os.path.normpath(local_path(a)) == os.path.normpath(local_path(b))


STAGE_CHECKPOINT_KEY = "tabwright.stages.checkpoint"


def keep_stage(df):
    """Keeps a pipeline stage that later steps read several times.

    By default the stage is persisted (memory, spilling to disk); a lost executor's blocks are
    recomputed from lineage. With ``tabwright.stages.checkpoint=true`` in the session the stage
    is written once to the shared checkpoint folder instead, which cuts the lineage, so a
    lost executor costs a re-read rather than a replay of every fit before the stage.
    """
    spark = df.sparkSession
    if str(spark.conf.get(STAGE_CHECKPOINT_KEY, "false")).lower() == "true":
        checkpoint_root(spark)
        return df.checkpoint()
    return df.persist()


#: Rows of a small table, at most, that joins send to the other side's rows.
MOST_SENT_ROWS = 500_000


def with_known_size(df):
    """Keeps a table that is usually small. Joins send it to the other side's rows if it has few rows, instead of shuffling these,
    also after the session's cache was cleared and the table has to be computed again."""
    return F.broadcast(df) if df.persist().count() <= MOST_SENT_ROWS else df
