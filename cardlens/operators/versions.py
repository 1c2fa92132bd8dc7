"""Reduce repeated deliveries and corrections of a record to its current version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import small_if_measured


def current_versions(df: DataFrame, key: str = "id_x", time: str = "timestamp", count: str = "n_records") -> DataFrame:
    """One delivered row per ``key``, the latest by ``time``, and how many rows the key has.

    A NULL time is earlier than any other. Rows with equal times are compared column by column in table order, NULL lowest,
    so the choice does not depend on how the rows are stored. Only rows of repeated keys are compared, as that needs them
    sorted in memory. The largest row is found by a partial aggregate: a key that was delivered very often is reduced before
    anything moves.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
    repeated = small_if_measured(repeated, "repeated-keys")
    same = F.col(key).eqNullSafe(F.col("_key"))
    once = df.join(repeated, same, "left_anti").withColumn(count, F.lit(1).cast("long"))
    version = F.max(F.struct(F.col(time).alias("_time"), F.struct(*df.columns).alias("_row")))
    several = df.join(repeated, same, "left_semi").groupBy(F.col(key).alias("_key")).agg(version.alias("_latest"), F.count(F.lit(1)).alias(count))
    return once.unionByName(several.select("_latest._row.*", count))
