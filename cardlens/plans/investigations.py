"""Jobs on the current version of each payment: client statements, fraud rates and merchants that may leak card data.

Payments are delivered repeatedly and corrected later. Statements and investigations have to count each of them once, so
they start from :func:`current_payments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.money import parse_money
from cardlens.operators.cleaning import parse_timestamps
from cardlens.operators.versions import current_versions
from cardlens.plans.clean import MONEY_VALUE_SQL
from cardlens.sources.tables import read_fraud_labels, read_payments

#: A fraud this many days after a card was used counts against the merchant.
FOLLOWED_DAYS = 30


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each transaction with all raw columns, and ``n_records``, the rows delivered for it."""
    return current_versions(read_payments(spark, data_dir))


def statements(payments: DataFrame) -> DataFrame:
    """Monthly figures per client from its first to its last month; ``payments`` has a parsed ``date`` and ``amount``.

    Rows without a client, date or amount are left out. Months without payments are added with zeros.
    """
    amount = F.col("amount")
    months = (
        payments.where("client_id_x is not null and date is not null and amount is not null")
        .groupBy("client_id_x", F.trunc("date", "month").alias("first"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("plus"),
            F.sum(F.when(amount < 0, -amount).otherwise(0.0)).alias("minus"),
        )
    )
    # A client has at most one row per month here, so its window stays small however much it pays.
    by_client = Window.partitionBy("client_id_x").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("first").over(Window.partitionBy("client_id_x").orderBy("first")), -1), F.col("first"))
    filled = months.withColumn("until", until).select("*", F.explode(F.expr("sequence(first, until, interval 1 month)")).alias("month"))
    paid = F.col("month") == F.col("first")
    figures = filled.select(
        "client_id_x",
        "month",
        F.when(paid, F.col("n")).otherwise(0).alias("n_payments"),
        F.when(paid, F.col("plus")).otherwise(0.0).alias("spent"),
        F.when(paid, F.col("minus")).otherwise(0.0).alias("refunded"),
    ).withColumn("net", F.col("spent") - F.col("refunded"))
    figures = figures.withColumn("net_change", F.col("net") - F.lag("net").over(by_client))
    return figures.withColumns({c: F.round(c, 2) for c in ("spent", "refunded", "net", "net_change")})


def monthly_client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, spending, refunds and change against the month before, per client and month."""
    payments = parse_timestamps(current_payments(spark, data_dir).select("client_id_x", "date", "amount"))
    return statements(payments.withColumn("amount", parse_money("amount")))


def channel_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled fraud rate per payment channel, home or foreign merchant region, and hour of day, over all delivered rows."""
    labels = read_fraud_labels(spark, data_dir)
    rows = parse_timestamps(read_payments(spark, data_dir).select("id_x", "date", "use_chip", "merchant_state")).join(labels, "id_x", "left")
    region = F.when(F.col("merchant_state").rlike(r"^[A-Za-z]{2}\z"), "home").when(F.col("merchant_state").isNotNull(), "foreign")
    hour = F.hour("date").cast("string")
    # All three values are counted together first; only their few combinations are then split into dimensions.
    counts = rows.groupBy("use_chip", region.alias("merchant_region"), hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("is_fraud").alias("n_labelled"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud")
    )
    sums = ["n_rows", "n_labelled", "n_fraud"]
    long = counts.unpivot(sums, ["use_chip", "merchant_region", "hour_of_day"], "dimension", "value")
    rates = long.groupBy("dimension", "value").agg(*[F.sum(c).alias(c) for c in sums])
    return rates.withColumn("fraud_rate", F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled")))


def exposed_merchants(payments: DataFrame) -> DataFrame:
    """How often cards used at a merchant see fraud within 30 days; ``payments`` has a parsed ``date`` and ``is_fraud``.

    Rows without a card, merchant or date are left out. Frauds are first summed up per card and day, so that each other
    payment needs one look-up by card and day, however many frauds its card has.
    """
    rows = payments.where("card_id is not null and merchant_id is not null and date is not null").withColumn("day", F.to_date("date"))
    fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    days = rows.where(fraud).groupBy("card_id", "day").agg(F.min("date").alias("earliest"), F.max("date").alias("latest"))
    before = F.explode(F.sequence(F.lit(0), F.lit(FOLLOWED_DAYS))).alias("days")
    ahead = (
        days.select("card_id", "day", "earliest", "latest", before)
        .groupBy("card_id", F.date_sub("day", F.col("days")).alias("day"))
        .agg(
            F.max(F.when(F.col("days") == 0, F.col("latest"))).alias("same_day"),
            F.max(F.col("days").between(1, FOLLOWED_DAYS - 1)).alias("between"),
            F.min(F.when(F.col("days") == FOLLOWED_DAYS, F.col("earliest"))).alias("last_day"),
        )
    )
    in_time = F.col("last_day") <= F.col("date") + F.expr(f"interval {FOLLOWED_DAYS} days")
    followed = F.coalesce(F.col("between"), F.lit(False)) | F.coalesce(F.col("same_day") > F.col("date"), F.lit(False)) | F.coalesce(in_time, F.lit(False))
    cards = (
        rows.where(~fraud)
        .join(ahead, ["card_id", "day"], "left")
        .groupBy("merchant_id", "card_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(followed).alias("n_after"))
    )
    merchants = cards.groupBy("merchant_id").agg(
        F.sum("n").alias("n_exposures"),
        F.sum("n_after").alias("n_followed"),
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if(F.col("n_after") > 0).alias("n_cards_followed"),
    )
    overall = merchants.agg(F.sum("n_followed") / F.sum("n_exposures")).scalar()
    merchants = merchants.withColumn("followed_rate", F.col("n_followed") / F.col("n_exposures"))
    return merchants.withColumn("lift", F.try_divide(F.col("followed_rate"), overall))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with the share of their payments whose card saw fraud soon afterwards, and its ratio to the overall share."""
    payments = current_payments(spark, data_dir).select("id_x", "card_id", "merchant_id", "date")
    return exposed_merchants(parse_timestamps(payments).join(read_fraud_labels(spark, data_dir), "id_x", "left"))


# As DuckDB SQL over the raw tables; the tests compare the jobs with it.

CURRENT_PAYMENTS_SQL = """
SELECT * EXCLUDE (version) FROM (
  SELECT *, count(*) OVER (PARTITION BY id_x) AS n_records,
         row_number() OVER (PARTITION BY id_x ORDER BY timestamp DESC NULLS LAST, date DESC NULLS LAST,
           client_id_x DESC NULLS LAST, card_id DESC NULLS LAST, amount DESC NULLS LAST, use_chip DESC NULLS LAST,
           merchant_id DESC NULLS LAST, merchant_city DESC NULLS LAST, merchant_state DESC NULLS LAST, zip DESC NULLS LAST,
           mcc DESC NULLS LAST, errors DESC NULLS LAST, id_y DESC NULLS LAST, client_id_y DESC NULLS LAST,
           card_brand DESC NULLS LAST, card_type DESC NULLS LAST, credit_limit DESC NULLS LAST,
           acct_open_date DESC NULLS LAST) AS version
  FROM card_payments)
WHERE version = 1
"""

MONTHLY_CLIENT_STATEMENTS_SQL = f"""
WITH p AS (SELECT client_id_x, CAST(date_trunc('month', CAST(date AS TIMESTAMP)) AS DATE) AS month, {MONEY_VALUE_SQL} AS amount
           FROM ({CURRENT_PAYMENTS_SQL}) WHERE client_id_x IS NOT NULL AND date IS NOT NULL),
u AS (SELECT * FROM p WHERE amount IS NOT NULL),
m AS (SELECT client_id_x, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM u GROUP BY client_id_x),
f AS (SELECT m.client_id_x, m.month, count(u.amount) AS n_payments,
             coalesce(sum(u.amount) FILTER (u.amount > 0), 0) AS spent, coalesce(-sum(u.amount) FILTER (u.amount < 0), 0) AS refunded
      FROM m LEFT JOIN u USING (client_id_x, month) GROUP BY ALL)
SELECT client_id_x, month, n_payments, round(spent, 2) AS spent, round(refunded, 2) AS refunded,
       round(spent - refunded, 2) AS net,
       round(spent - refunded - lag(spent - refunded) OVER (PARTITION BY client_id_x ORDER BY month), 2) AS net_change
FROM f
"""

CHANNEL_FRAUD_RATES_SQL = """
WITH r AS (SELECT p.*, l.is_fraud FROM card_payments p LEFT JOIN fraud_labels l USING (id_x)),
d AS (SELECT 'use_chip' AS dimension, use_chip AS value, is_fraud FROM r
      UNION ALL SELECT 'merchant_region', CASE WHEN regexp_full_match(merchant_state, '[A-Za-z]{2}') THEN 'home'
                                               WHEN merchant_state IS NOT NULL THEN 'foreign' END, is_fraud FROM r
      UNION ALL SELECT 'hour_of_day', CAST(hour(CAST(date AS TIMESTAMP)) AS VARCHAR), is_fraud FROM r)
SELECT dimension, value, count(*) AS n_rows, count(is_fraud) AS n_labelled, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_rate
FROM d GROUP BY ALL
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH p AS (SELECT c.id_x, c.card_id, c.merchant_id, CAST(c.date AS TIMESTAMP) AS date, coalesce(l.is_fraud = 1, false) AS fraud
           FROM ({CURRENT_PAYMENTS_SQL}) c LEFT JOIN fraud_labels l USING (id_x)
           WHERE c.card_id IS NOT NULL AND c.merchant_id IS NOT NULL AND c.date IS NOT NULL),
e AS (SELECT *, EXISTS (SELECT 1 FROM p f WHERE f.fraud AND f.card_id = p.card_id AND f.date > p.date
                        AND f.date <= p.date + INTERVAL 720 HOUR) AS followed
      FROM p WHERE NOT fraud)
SELECT merchant_id, count(*) AS n_exposures, count(*) FILTER (followed) AS n_followed, count(DISTINCT card_id) AS n_cards,
       count(DISTINCT card_id) FILTER (followed) AS n_cards_followed, count(*) FILTER (followed) / count(*) AS followed_rate,
       count(*) FILTER (followed) / count(*) / nullif((SELECT avg(CAST(followed AS INT)) FROM e), 0) AS lift
FROM e GROUP BY merchant_id
"""
