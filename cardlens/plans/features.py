"""Feature jobs: the featured table and the model-ready rows.

The featured table adds, to every processed payment row, calendar fields, the
client's and the merchant's spending statistics and row counts, a z-score of
the amount over the whole table and dense integer codes of client and
merchant. On Spark this is one lazy plan: two per-entity aggregates (each also
carrying the entity's code) joined to the fact rows, plus two scalar
subqueries for the table mean and deviation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import calendar
from cardlens.functions.money import is_money, parse_money
from cardlens.operators.cleaning import columns_of_type, drop_missing, require_columns
from cardlens.operators.derived import zscore
from cardlens.operators.encoding import code_dictionary
from cardlens.operators.entity_stats import attach, client_spending_stats, merchant_spending_stats, spending_stats
from cardlens.operators.ranking import global_positions
from cardlens.operators.windows import group_count, rolling_mean
from cardlens.plans.clean import PROCESSED_AMOUNTS_SQL, PROCESSED_PAYMENTS_SQL, clean, cleaned_amounts
from cardlens.session import run_dir, stored_copy
from cardlens.sources.csv import write_mode
from cardlens.sources.published import publish, published_path
from cardlens.sources.tables import read_fraud_labels, read_parquet, read_payments

log = logging.getLogger(__name__)

REQUIRED_INPUT = ("id_x", "date", "client_id_x", "merchant_id", "amount")

FEATURE_COLUMNS = [
    "avg_spending",
    "min_spending",
    "max_spending",
    "day_of_week",
    "hour_of_day",
    "month",
    "transaction_count",
    "merchant_transaction_count",
    "avg_merchant_spending",
    "min_merchant_spending",
    "max_merchant_spending",
    "amount_normalized",
    "client_id_encoded",
    "merchant_id_encoded",
]

MODEL_COLUMNS = ["days_since_start", "weekly_avg", "transaction_frequency", "is_weekend", "holiday_indicator"]

# Ordering of a client's rows for the seven-row rolling mean: purchase time,
# id, posting time and amount, then the remaining columns so that rows tied on
# those four but otherwise different still have one fixed order.
ROLLING_ORDER = (
    "transaction_date", "id_x", "timestamp", "amount",
    "card_id", "use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors",
    "id_y", "client_id_y", "card_brand", "card_type", "credit_limit", "acct_open_date",
)


def _with_codes(stats: DataFrame, key: str, out: str) -> DataFrame:
    """Add the 0-based rank of ``key`` among the (unique) keys of ``stats``.

    Ranking reads its input twice, so the statistics are stored first.
    """
    return global_positions(stored_copy(stats, "stats"), [F.col(key).asc()], out=out)


def build_features(
    processed: DataFrame,
    client_stats: DataFrame | None = None,
    merchant_stats: DataFrame | None = None,
) -> DataFrame:
    """Featured rows from processed rows (amount still money text or already a number).

    Per-client and per-merchant statistics are computed from the rows unless
    they are passed in (for example kept current by a streaming job).
    """
    require_columns(processed, REQUIRED_INPUT)
    df = processed
    if dict(df.dtypes)["amount"] == "string":
        df = df.withColumn("amount", parse_money("amount"))
    df = df.withColumnRenamed("date", "transaction_date")
    df = df.withColumns(
        {
            "day_of_week": calendar.day_of_week("transaction_date"),
            "hour_of_day": calendar.hour_of_day("transaction_date"),
            "month": calendar.month_of_year("transaction_date"),
        }
    )
    # The joins run client first, then merchant: client statistics count rows
    # without a merchant, merchant statistics only rows that have a client, and
    # codes rank only keys that remain after both joins (NULL keys never do).
    has_client = F.col("client_id_x").isNotNull()
    if client_stats is None:
        with_merchant = F.count("merchant_id").alias("_with_merchant")
        client_stats = (
            spending_stats(df.where(has_client), "client_id_x", extra=(with_merchant,))
            .where(F.col("_with_merchant") > 0)
            .drop("_with_merchant")
        )
    if merchant_stats is None:
        merchant_stats = merchant_spending_stats(df.where(has_client & F.col("merchant_id").isNotNull()))
    clients = _with_codes(client_stats.where(F.col("client_id_x").isNotNull()), "client_id_x", "client_id_encoded")
    merchants = _with_codes(merchant_stats.where(F.col("merchant_id").isNotNull()), "merchant_id", "merchant_id_encoded")
    df = attach(df, clients, "client_id_x")
    df = attach(df, merchants, "merchant_id")
    df = zscore(df)
    base = [c for c in processed.columns if c != "date"]
    base.insert(processed.columns.index("date"), "transaction_date")
    return df.select(*base, *FEATURE_COLUMNS)


def build_model_features(featured: DataFrame) -> DataFrame:
    """Model-ready rows: complete featured rows with time, rolling and flag features."""
    kept = drop_missing(featured)
    kept = zscore(kept)
    start = kept.select(F.min("transaction_date")).scalar()
    kept = kept.withColumn("days_since_start", calendar.whole_days_between(start, F.col("transaction_date")))
    order = [c for c in ROLLING_ORDER if c in kept.columns]
    kept = rolling_mean(kept, "client_id_x", "amount", order, n=7, out="weekly_avg")
    kept = group_count(kept, "client_id_x", "transaction_date", "transaction_frequency")
    kept = kept.withColumns(
        {
            "is_weekend": calendar.is_weekend("transaction_date"),
            "holiday_indicator": calendar.holiday_indicator("transaction_date"),
        }
    )
    return kept.select(*featured.columns, *MODEL_COLUMNS)


def feature_pipeline(processed: DataFrame) -> DataFrame:
    """The featured table from processed rows (see :func:`build_features`)."""
    return build_features(processed)


def featured_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured rows computed lazily from the raw table."""
    return build_features(clean(read_payments(spark, data_dir)))


def featured_numbers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, labels: DataFrame | None = None
) -> DataFrame:
    """The featured rows without their text columns, or with only the given ``columns`` of the payments.

    Several passes over the rows make the features. Texts are parsed once before them, and only numbers and times are stored.
    With ``labels``, one per transaction id, the rows also get their ``target``. On large tables this join moves all rows, so
    it comes before the features widen them.
    """
    parsed = cleaned_amounts(read_payments(spark, data_dir))
    kept = columns or [name for name, kind in parsed.dtypes if kind != "string"]
    numbers = parsed.select(*kept)
    return build_features(stored_copy(numbers if labels is None else with_target(numbers, labels), "parsed-payments"))


def write_features(processed: DataFrame, out_path: str) -> DataFrame:
    """Build the featured table, store it at ``out_path`` in place of that of an earlier run, and return it as stored.

    The number of rows whose amount does not parse is logged.
    """
    require_columns(processed, REQUIRED_INPUT)
    bad = processed.where(~F.coalesce(is_money("amount"), F.lit(False))).count()
    if bad:
        log.warning("%d rows have an amount that is not money text; their amount is NULL", bad)
    return publish(build_features(processed), out_path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the featured table for the tables in ``data_dir``."""
    return write_features(clean(read_payments(spark, data_dir)), published_path(spark, "feature_table", data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows; the featured rows are stored once because several passes read them."""
    return build_model_features(stored_copy(featured_rows(spark, data_dir), "featured-rows"))


def client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client over the processed rows."""
    return client_spending_stats(cleaned_amounts(read_payments(spark, data_dir)))


def merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merchant over the processed rows."""
    return merchant_spending_stats(cleaned_amounts(read_payments(spark, data_dir)))


def write_code_dictionary(processed: DataFrame, out_path: str, replace: bool = False) -> DataFrame:
    """Store the client and merchant code dictionary and return it as stored."""
    codes = code_dictionary(processed, {"client": "client_id_x", "merchant": "merchant_id"})
    codes.write.mode(write_mode(replace)).parquet(out_path)
    return processed.sparkSession.read.parquet(out_path)


def entity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense client and merchant codes, stored so later data is encoded the same way."""
    out = run_dir(spark, "entity_codes") + "/dictionary"
    return write_code_dictionary(clean(read_payments(spark, data_dir)), out).select("entity", "value", "code")


def with_target(featured: DataFrame, labels: DataFrame) -> DataFrame:
    """Profile rows: featured rows with ``target`` = the fraud label (NULL if unlabelled)."""
    return featured.join(labels.select("id_x", F.col("is_fraud").alias("target")), "id_x", "left")


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_target(featured_rows(spark, data_dir), read_fraud_labels(spark, data_dir))


def profile_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the profile rows."""
    rows = featured_numbers(spark, data_dir, labels=read_fraud_labels(spark, data_dir))
    return rows.select(*columns_of_type(rows.drop("target"), "numeric"), "target")


def read_featured(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path)



# What each job returns, stated as DuckDB SQL over the raw tables; the tests compare the jobs with it.

CLIENT_SPENDING_STATS_SQL = f"""
SELECT client_id_x, avg(amount) AS avg_spending, min(amount) AS min_spending,
       max(amount) AS max_spending, count(*) AS transaction_count
FROM ({PROCESSED_AMOUNTS_SQL}) GROUP BY client_id_x
"""

MERCHANT_SPENDING_STATS_SQL = f"""
SELECT merchant_id, avg(amount) AS avg_merchant_spending, min(amount) AS min_merchant_spending,
       max(amount) AS max_merchant_spending, count(*) AS merchant_transaction_count
FROM ({PROCESSED_AMOUNTS_SQL}) GROUP BY merchant_id
"""

ENTITY_CODES_SQL = f"""
WITH p AS ({PROCESSED_PAYMENTS_SQL}),
v AS (SELECT DISTINCT 'client' AS entity, client_id_x AS value FROM p
      UNION SELECT DISTINCT 'merchant', merchant_id FROM p)
SELECT entity, value, (dense_rank() OVER (PARTITION BY entity ORDER BY value) - 1) AS code FROM v
"""

FEATURED_SQL = f"""
WITH p AS ({PROCESSED_AMOUNTS_SQL}),
c AS (SELECT client_id_x, avg(amount) AS avg_spending, min(amount) AS min_spending, max(amount) AS max_spending,
             count(*) AS transaction_count, dense_rank() OVER (ORDER BY client_id_x) - 1 AS client_id_encoded
      FROM p GROUP BY client_id_x),
m AS (SELECT merchant_id, avg(amount) AS avg_merchant_spending, min(amount) AS min_merchant_spending,
             max(amount) AS max_merchant_spending, count(*) AS merchant_transaction_count,
             dense_rank() OVER (ORDER BY merchant_id) - 1 AS merchant_id_encoded
      FROM p GROUP BY merchant_id),
s AS (SELECT avg(amount) AS mu, stddev_samp(amount) AS sd FROM p)
SELECT p.id_x, p.date AS transaction_date, p.timestamp, p.client_id_x, p.card_id, p.amount, p.use_chip,
       p.merchant_id, p.merchant_city, p.merchant_state, p.zip, p.mcc, p.errors, p.id_y, p.client_id_y,
       p.card_brand, p.card_type, p.credit_limit, p.acct_open_date,
       c.avg_spending, c.min_spending, c.max_spending,
       CAST(isodow(p.date) - 1 AS INTEGER) AS day_of_week, CAST(hour(p.date) AS INTEGER) AS hour_of_day,
       CAST(month(p.date) AS INTEGER) AS month, c.transaction_count, m.merchant_transaction_count,
       m.avg_merchant_spending, m.min_merchant_spending, m.max_merchant_spending,
       CASE WHEN s.sd <> 0 THEN (p.amount - s.mu) / s.sd END AS amount_normalized,
       c.client_id_encoded, m.merchant_id_encoded
FROM p JOIN c USING (client_id_x) JOIN m USING (merchant_id) CROSS JOIN s
"""

FEATURE_TABLE_SQL = FEATURED_SQL

MODEL_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM ({FEATURED_SQL}) WHERE COLUMNS(*) IS NOT NULL),
s AS (SELECT avg(amount) AS mu, stddev_samp(amount) AS sd, min(transaction_date) AS t0 FROM f)
SELECT f.* REPLACE (CASE WHEN s.sd <> 0 THEN (f.amount - s.mu) / s.sd END AS amount_normalized),
       CAST(floor(epoch(f.transaction_date - s.t0) / 86400) AS BIGINT) AS days_since_start,
       avg(f.amount) OVER (PARTITION BY f.client_id_x ORDER BY {", ".join(f"f.{c}" for c in ROLLING_ORDER)}
                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_avg,
       count(f.transaction_date) OVER (PARTITION BY f.client_id_x) AS transaction_frequency,
       isodow(f.transaction_date) >= 6 AS is_weekend,
       CASE WHEN month(f.transaction_date) = 12 AND day(f.transaction_date) IN (25, 31) THEN 1 ELSE 0 END
           AS holiday_indicator
FROM f CROSS JOIN s
"""

# The seven-row rolling client mean of the model rows.
ROLLING_CLIENT_MEAN_SQL = f"SELECT id_x, client_id_x, transaction_date, weekly_avg FROM ({MODEL_FEATURES_SQL})"
