"""Batch upserts of client statistics.

The stored table keeps, per batch and client, the exact sum and count of valued
amounts (so the mean stays exact), the minimum, the maximum and the row count.
Batches may arrive in any order: each has a version of its own, which a repeated
batch replaces, and readers combine them by client key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.plans.clean import cleaned_amounts
from cardlens.plans.features import CLIENT_SPENDING_STATS_SQL
from cardlens.session import run_dir
from cardlens.sources.tables import read_payments
from cardlens.streaming.store import EpochStore

KEY = "client_id_x"


def batch_state(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Mergeable per-client state of one batch of processed rows (amount parsed)."""
    return rows.groupBy(key).agg(
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.min("amount").alias("min_spending"),
        F.max("amount").alias("max_spending"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def upsert_batch(store: EpochStore, rows: DataFrame, batch_id: int, key: str = KEY) -> None:
    """Store the state of one batch of processed rows; the same batch id replaces its earlier state."""
    store.write(batch_state(rows, key), batch_id)


def stored_stats(store: EpochStore, spark: SparkSession, key: str = KEY) -> DataFrame | None:
    """Statistics per client over all stored batches, whatever order they came in."""
    states = store.read(spark)
    if states is None:
        return None
    count = F.sum("amount_count")
    return states.groupBy(key).agg(
        F.try_divide(F.sum("amount_sum"), F.when(count > 0, count)).alias("avg_spending"),
        F.min("min_spending").alias("min_spending"),
        F.max("max_spending").alias("max_spending"),
        F.sum("transaction_count").alias("transaction_count"),
    )


def upsert_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the processed rows into a stored client table one posting year at a time.

    Rows without a posting time form the last batch. The batch keys are a
    handful of years, listed from a one-column aggregate.
    """
    store = EpochStore(run_dir(spark, "upsert_client_stats") + "/client_state")
    rows = cleaned_amounts(read_payments(spark, data_dir)).withColumn("_batch", F.coalesce(F.year("timestamp"), F.lit(9999)))
    years = sorted(r[0] for r in rows.select("_batch").distinct().collect())
    for batch_id in years:
        upsert_batch(store, rows.where(F.col("_batch") == batch_id).drop("_batch"), batch_id)
    return stored_stats(store, spark)


# As DuckDB SQL: after all batches the table equals the client statistics.
UPSERT_CLIENT_STATS_SQL = CLIENT_SPENDING_STATS_SQL
