"""Per-entity spending statistics and their attachment to the fact rows.

The statistics are one ``groupBy().agg()`` per key, which Spark computes with a
map-side partial aggregate, so only one partial row per key and partition is
shuffled. Attaching them is an inner equi-join; the per-entity table is stored
and broadcast when it is small, so that the rows do not move. Otherwise Spark
runs a sort-merge join whose skewed partitions (a corporate client, a national
merchant) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import small_if_measured


def spending_stats(
    df: DataFrame,
    key: str,
    value: str = "amount",
    prefix: str = "",
    suffix: str = "_spending",
    count_name: str = "transaction_count",
    extra: tuple = (),
) -> DataFrame:
    """One row per ``key``: mean, min, max of non-NULL ``value`` and the row count.

    Column names follow ``avg{prefix}{suffix}``, e.g. ``avg_spending`` or
    ``avg_merchant_spending``. A key whose values are all NULL gets NULL
    statistics but still counts its rows. ``extra`` adds further aggregate
    columns to the same pass.
    """
    return df.groupBy(key).agg(
        F.avg(value).alias(f"avg{prefix}{suffix}"),
        F.min(value).alias(f"min{prefix}{suffix}"),
        F.max(value).alias(f"max{prefix}{suffix}"),
        F.count(F.lit(1)).alias(count_name),
        *extra,
    )


def client_spending_stats(df: DataFrame, key: str = "client_id_x", value: str = "amount") -> DataFrame:
    return spending_stats(df, key, value)


def merchant_spending_stats(df: DataFrame, key: str = "merchant_id", value: str = "amount") -> DataFrame:
    return spending_stats(df, key, value, prefix="_merchant", count_name="merchant_transaction_count")


def attach(df: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Inner-join per-key columns onto the rows; rows with a NULL key drop out."""
    return df.join(small_if_measured(per_key, "per-key"), key, "inner")


def client_transaction_count(df: DataFrame, key: str = "client_id_x", id_col: str = "id_x") -> DataFrame:
    """Attach ``transaction_count``: the client's non-NULL ids, repeats included."""
    return attach(df, df.groupBy(key).agg(F.count(id_col).alias("transaction_count")), key)


def merchant_transaction_count(df: DataFrame, key: str = "merchant_id", id_col: str = "id_x") -> DataFrame:
    """Attach ``merchant_transaction_count``: the merchant's non-NULL ids."""
    return attach(df, df.groupBy(key).agg(F.count(id_col).alias("merchant_transaction_count")), key)
