"""Global ranks and running totals without a single-task window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Instead the
rows are range-partitioned on the ordering keys (Spark samples the keys, so
partitions are balanced even when a leading key repeats, provided the key list
ends in a unique tie-breaker), sorted within each partition, and numbered with
``monotonically_increasing_id``, whose upper bits are the partition index and
lower bits the position inside it. The numbered rows are written once as a
table in the shared checkpoint folder, which fixes the numbering
(re-execution after a lost executor cannot renumber) and cuts the lineage.
Per-partition counts or sums are then turned into offsets; the broadcast
offset tables have at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import small_if_measured, stored_copy

_LOW_BITS = (1 << 33) - 1


def _numbered(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    # Without a given number, adaptive execution joins small neighbouring partitions.
    given = [partitions] if partitions else []
    ranged = (
        df.repartitionByRange(*given, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = stored_copy(ranged, "numbered")
    return numbered.withColumns(
        {
            "_part": F.shiftright("_mid", 33),
            "_local": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)),
        }
    )


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "position",
    group: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). With ``group``,
    whose columns must lead ``order``, the position restarts at 0 in each group:
    the group's first global position (a table of one row per group) is
    subtracted. That table is broadcast when it is small, so that the rows of
    a few large groups stay spread over all partitions.
    """
    numbered = _numbered(df, order, partitions)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )
    if not group:
        return ranked
    starts = small_if_measured(ranked.groupBy(*group).agg(F.min(out).alias("_start")), "group-starts")
    return ranked.join(starts, list(group)).withColumn(out, F.col(out) - F.col("_start")).drop("_start")


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    weights: dict[str, str | Column],
    group: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``weights`` along ``order``, restarting per ``group``.

    ``weights`` maps output names to weight columns. ``order`` must be a total
    order within each group (pre-aggregate repeated keys first) and ``group``
    columns must lead it. Only groups continued from an earlier partition need
    an offset, and each partition starts with at most one of them, so the
    broadcast offset table has at most one row per partition.
    """
    keyed = df.withColumns({f"_w_{k}": (F.col(v) if isinstance(v, str) else v) for k, v in weights.items()})
    numbered = _numbered(keyed, order, partitions)
    names = list(weights)
    inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    if group:
        inside = Window.partitionBy("_part", *group).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = numbered.withColumns({f"_in_{k}": F.sum(f"_w_{k}").over(inside) for k in names})
    totals = numbered.groupBy("_part", *group).agg(*[F.sum(f"_w_{k}").alias(f"_t_{k}") for k in names])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.select(
            "_part",
            *group,
            F.count(F.lit(1)).over(before).alias("_earlier"),
            *[F.sum(f"_t_{k}").over(before).alias(f"_o_{k}") for k in names],
        )
        .where(F.col("_earlier") > 0)
        .drop("_earlier")
    )
    out = local.join(F.broadcast(offsets), ["_part", *group], "left")
    out = out.withColumns({k: F.coalesce(F.col(f"_o_{k}"), F.lit(0)) + F.col(f"_in_{k}") for k in names})
    drop = ["_mid", "_part", "_local"] + [f"_{p}_{k}" for k in names for p in ("w", "in", "o")]
    return out.drop(*drop)
