"""Session helpers: building a local session and locating the shared work folder.

Jobs that write intermediate or output tables put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system every executor
can reach.  Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "riskfold") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new private folder is created and registered
    as the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and context_dir.isDefined():
        root = context_dir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="riskfold-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not context_dir.isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return os.path.join(work_root(spark), *parts)


def output_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """Output folder of a job, distinct for each source folder it reads."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return job_path(spark, kind, f"{name}-{tag}")
