"""Per-client window features that stay balanced under key skew.

A window partitioned by client sends each client to one task, and adaptive
execution never splits a window partition; a corporate client holding a large
share of the rows would then run alone. The rolling mean therefore numbers all
rows in ``(client, order)`` order with :func:`global_positions` (range
partitioned, so a hot client is spread over many tasks), cuts the numbering
into fixed-size blocks, copies the last ``n - 1`` rows of each block into the
next block as a halo, and runs the window per ``(client, block)``. A client
that continues into the next block occupies the end of the previous one, so
its preceding rows are always in the halo; halo rows of other clients find no
partner and are dropped. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.ranking import global_positions
from cardlens.session import small_if_measured

# Rows per window block; a hot client is split into blocks of this size.
BLOCK_ROWS = 200_000


def rolling_mean(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str | Column],
    n: int = 7,
    out: str = "weekly_avg",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it within ``key``.

    Rows are ordered by ``order`` (short windows at the start are allowed;
    NULL values are skipped by the mean). Rows tied on every ordering column
    are interchangeable for the result only when they are identical, so include
    enough columns to make the order total up to identical rows.
    """
    if block_rows < n - 1:
        raise ValueError("block_rows must be at least n - 1")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The trailing id only breaks ties between rows equal on every ordering
    # column, which then have the same value; it keeps range partitions balanced.
    keys = [F.col(key).asc_nulls_first(), *[c.asc_nulls_first() for c in order_cols], F.col("_tie")]
    numbered = global_positions(df.withColumn("_tie", F.monotonically_increasing_id()), keys, out="_pos")
    numbered = numbered.drop("_tie")
    block = F.floor(F.col("_pos") / block_rows)
    own = numbered.withColumns({"_block": block, "_halo": F.lit(False)})
    halo = (
        numbered.where((F.col("_pos") % block_rows) >= block_rows - (n - 1))
        .withColumns({"_block": block + 1, "_halo": F.lit(True)})
    )
    w = Window.partitionBy(key, "_block").orderBy("_pos").rowsBetween(-(n - 1), 0)
    return (
        own.unionByName(halo)
        .withColumn(out, F.avg(value).over(w))
        .where(~F.col("_halo"))
        .drop("_pos", "_block", "_halo")
    )


def group_count(df: DataFrame, key: str, counted: str, out: str) -> DataFrame:
    """Attach the number of non-NULL ``counted`` values of each ``key``."""
    counts = df.groupBy(key).agg(F.count(counted).alias(out))
    return df.join(small_if_measured(counts, "per-key"), key, "inner")


def transaction_frequency(df: DataFrame, key: str = "client_id_x", ts: str = "transaction_date", out: str = "transaction_frequency") -> DataFrame:
    """Attach each client's number of non-NULL ``ts`` values (an aggregate joined back)."""
    return group_count(df, key, ts, out)
