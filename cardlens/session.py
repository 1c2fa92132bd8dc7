"""Session helpers: a configured session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "cardlens", **conf: str) -> SparkSession:
    """Create or get a session with settings the jobs rely on.

    Adaptive execution re-plans joins at run time (broadcasting a side only once
    its measured size is below the threshold) and splits skewed join partitions.
    Time zone is pinned so that naive timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs write lineage cuts and their stored outputs below it, never to a
    machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cardlens/{job}/{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, in a single pass over the
    data, and the copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cardlens/{kind}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


#: Tables of at most so many rows, some 100 MB in memory, are sent to every executor for a join.
SMALL_ROWS = 1_000_000


def small_if_measured(df: DataFrame, kind: str) -> DataFrame:
    """A stored copy of one side of a join, to be broadcast if it turns out to be small.

    The other side then stays where it is. Without the measured size, Spark would move all its rows before it knows.
    """
    copy = stored_copy(df, kind)
    return F.broadcast(copy) if copy.count() <= SMALL_ROWS else copy
