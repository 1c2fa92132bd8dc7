"""The cleaning job: raw payment records to the processed table.

Both time columns are parsed, every other NULL is zero-filled (``0`` for numbers,
``'0'`` for text) and the table is stored in posting-time order. Repeated rows
and corrections are kept; deduplication is not part of this step.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardlens.functions.money import parse_money
from cardlens.operators.cleaning import fill_missing, invalid_amount_rows, parse_timestamps, sort_by_time
from cardlens.session import run_dir
from cardlens.sources.csv import write_mode
from cardlens.sources.labels import read_label_lookups
from cardlens.sources.published import publish, published_path
from cardlens.sources.tables import read_parquet, read_payments
from cardlens import schemas

log = logging.getLogger(__name__)


def clean(raw: DataFrame) -> DataFrame:
    """Parse times and zero-fill, without ordering (for further lazy composition)."""
    return raw.transform(parse_timestamps).transform(fill_missing)


def clean_pipeline(raw: DataFrame) -> DataFrame:
    """Parse times, zero-fill and order by posting time (the stored processed table)."""
    return clean(raw).transform(sort_by_time)


def cleaned_amounts(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``amount`` parsed to a double (NULL where invalid)."""
    return clean(raw).withColumn("amount", parse_money("amount"))


def write_processed(raw: DataFrame, out_path: str, replace: bool = False) -> None:
    """Clean ``raw`` and store it at ``out_path`` in posting-time order.

    With ``replace=True`` the write replaces earlier output at ``out_path``; the
    commit protocol publishes the files only when every task has finished, so
    a rerun after a stop leaves one complete copy.
    """
    clean_pipeline(raw).write.mode(write_mode(replace)).parquet(out_path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.PROCESSED_PAYMENTS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on ``data_dir`` and return the stored processed table, which replaces that of an earlier run."""
    processed = publish(clean_pipeline(read_payments(spark, data_dir)), published_path(spark, "clean_payments", data_dir))
    # Files are dealt to tasks by size, so the stored order has to be asked for again.
    return processed.transform(sort_by_time)


def import_labels(spark: SparkSession, delivered: str, out_dir: str) -> DataFrame:
    """Store the fraud labels delivered as JSON lookups below ``delivered`` at ``out_dir``, in place of earlier ones."""
    return publish(read_label_lookups(spark, delivered), out_dir)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's id, raw amount text and parsed amount."""
    raw = read_payments(spark, data_dir)
    return raw.select("id_x", "amount", parse_money("amount").alias("amount_value"))


def write_invalid_amounts(raw: DataFrame, out_path: str, replace: bool = False) -> int:
    """Store the quarantined rows (invalid or missing amount); return and log their count."""
    invalid_amount_rows(raw).write.mode(write_mode(replace)).parquet(out_path)
    count = raw.sparkSession.read.parquet(out_path).count()
    log.info("%d rows have a missing or invalid amount", count)
    return count


def invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows whose amount is missing or not money text; return the stored rows."""
    out = run_dir(spark, "invalid_amounts") + "/quarantine"
    write_invalid_amounts(read_payments(spark, data_dir), out)
    return read_parquet(spark, out, schemas.RAW_PAYMENTS)


# What each job returns, stated as DuckDB SQL over the raw tables; the tests compare the jobs with it.

# Money text to a double under the money rule, as a SQL expression of ``amount``.
MONEY_VALUE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(amount, '[$,]', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
    "THEN CAST(regexp_replace(amount, '[$,]', '', 'g') AS DOUBLE) END"
)

# The processed table: parsed times, zero-filled numbers, '0' for missing text.
PROCESSED_PAYMENTS_SQL = """
SELECT coalesce(id_x, 0) AS id_x,
       CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date,
       CAST(strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS timestamp,
       coalesce(client_id_x, 0) AS client_id_x, coalesce(card_id, 0) AS card_id,
       coalesce(amount, '0') AS amount, coalesce(use_chip, '0') AS use_chip,
       coalesce(merchant_id, 0) AS merchant_id, coalesce(merchant_city, '0') AS merchant_city,
       coalesce(merchant_state, '0') AS merchant_state, coalesce(zip, 0) AS zip,
       coalesce(mcc, 0) AS mcc, coalesce(errors, '0') AS errors, coalesce(id_y, 0) AS id_y,
       coalesce(client_id_y, 0) AS client_id_y, coalesce(card_brand, '0') AS card_brand,
       coalesce(card_type, '0') AS card_type, coalesce(credit_limit, '0') AS credit_limit,
       coalesce(acct_open_date, '0') AS acct_open_date
FROM card_payments
"""

# Processed rows with amount parsed to a double.
PROCESSED_AMOUNTS_SQL = f"""
SELECT * REPLACE ({MONEY_VALUE_SQL} AS amount) FROM ({PROCESSED_PAYMENTS_SQL})
"""

CLEAN_PAYMENTS_SQL = PROCESSED_PAYMENTS_SQL

PARSE_AMOUNTS_SQL = f"SELECT id_x, amount, {MONEY_VALUE_SQL} AS amount_value FROM card_payments"

INVALID_AMOUNTS_SQL = f"SELECT * FROM card_payments WHERE ({MONEY_VALUE_SQL}) IS NULL"
