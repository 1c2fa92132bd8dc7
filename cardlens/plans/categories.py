"""Spending per merchant category.

The category lookup has one row per merchant category code, a fixed list that
does not grow with the payment table, so it is broadcast to the aggregated
rows. Codes missing from the lookup are kept with a NULL description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.plans.clean import PROCESSED_AMOUNTS_SQL, cleaned_amounts
from cardlens.sources.tables import read_fraud_labels, read_merchant_codes, read_payments


def category_spending(rows: DataFrame, codes: DataFrame, labels: DataFrame) -> DataFrame:
    """``mcc, description, n_rows, total_amount, n_labelled, fraud_rate`` per category code.

    ``rows`` are processed rows with a parsed amount; ``total_amount`` sums the
    non-NULL amounts (0 when there are none); ``fraud_rate`` is the share of
    labelled rows marked fraud (NULL without labelled rows).
    """
    labelled = rows.join(labels.select("id_x", "is_fraud"), "id_x", "left")
    per_code = labelled.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count("is_fraud").alias("n_labelled"),
        F.try_divide(F.sum("is_fraud").cast("double"), F.when(F.count("is_fraud") > 0, F.count("is_fraud"))).alias("fraud_rate"),
    )
    lookup = codes.select("mcc", "description")
    return per_code.join(F.broadcast(lookup), "mcc", "left").select(
        "mcc", "description", "n_rows", "total_amount", "n_labelled", "fraud_rate"
    )


def mcc_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending, row count and fraud rate per merchant category with its description."""
    return category_spending(
        cleaned_amounts(read_payments(spark, data_dir)),
        read_merchant_codes(spark, data_dir),
        read_fraud_labels(spark, data_dir),
    )


# As DuckDB SQL over the raw tables; the tests compare the job with it.
MCC_SPENDING_SQL = f"""
WITH p AS ({PROCESSED_AMOUNTS_SQL}),
l AS (SELECT p.mcc, p.amount, f.is_fraud FROM p LEFT JOIN fraud_labels f USING (id_x)),
g AS (SELECT mcc, count(*) AS n_rows, coalesce(sum(amount), 0.0) AS total_amount, count(is_fraud) AS n_labelled,
             CASE WHEN count(is_fraud) > 0 THEN CAST(sum(is_fraud) AS DOUBLE) / count(is_fraud) END AS fraud_rate
      FROM l GROUP BY mcc)
SELECT g.mcc, c.description, g.n_rows, g.total_amount, g.n_labelled, g.fraud_rate
FROM g LEFT JOIN merchant_codes c USING (mcc)
"""
