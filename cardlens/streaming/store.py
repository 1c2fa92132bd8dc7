"""A stored table kept current by micro-batches.

Each micro-batch writes its rows into its own ``epoch=<batch id>`` folder,
replacing that folder (which only this store ever writes) if the batch runs
again after a stop, so a retried batch is never counted twice. Readers take
every epoch (append-only data), the newest version of each key (updated
aggregates), or the newest epoch as a whole (tables rewritten in full).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = re.compile(r"/epoch=([0-9]+)/[^/]*$")


class EpochStore:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, epoch: int, sort_by: Sequence[str] = ()) -> None:
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch)}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All stored epochs (with an ``epoch`` column), or None before the first write."""
        try:
            return spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException:
            return None

    def newest_epoch(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of the newest epoch (optionally older than ``before``), without ``epoch``.

        Epochs are told by their stored files, so one that was stored without rows counts too.
        """
        df = self.read(spark)
        found = [] if df is None else [int(_EPOCH.search(name)[1]) for name in df.inputFiles()]
        epochs = [epoch for epoch in found if before is None or epoch < before]
        return spark.read.parquet(f"{self.path}/epoch={max(epochs)}") if epochs else None

    def latest_per_key(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame | None:
        """The newest stored version of every key, without ``epoch``."""
        df = self.read(spark)
        if df is None:
            return None
        values = [c for c in df.columns if c not in keys and c != "epoch"]
        newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
