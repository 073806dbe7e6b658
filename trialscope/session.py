"""Session settings and the shared work folder.

Jobs that write (exports, new master versions, stream checkpoints) put their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so every executor sees them and a lost executor's work can be redone. The
folder is read from the session; only a local session without one gets a
private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "trialscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         # Stored pages and export files are large rows; smaller Arrow batches
         # keep the Python parsing step's memory per task bounded.
         .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
         .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private folder (one per
    application, made once), which is what tests and single-machine runs
    need; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    found = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_DIRS.get(sc.applicationId)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{found.rstrip('/')}/lineage")
        return found.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for job output")
    path = tempfile.mkdtemp(prefix="trialscope-")
    _LOCAL_DIRS[sc.applicationId] = path
    sc.setCheckpointDir(os.path.join(path, "lineage"))
    return path


def checkpointable(df: DataFrame) -> DataFrame:
    """``df`` after making sure reliable checkpoints have the shared folder to go to."""
    shared_dir(df.sparkSession)
    return df


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before CPU-heavy work on each, such as parsing pages or files in Python.

    Page tables are stored in few large row groups, each of which is one task,
    and pages differ much in size. Parsing costs far more than the exchange.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
