"""Declared schemas of the payment tables.

Readers always pass these schemas instead of inferring types, so a column
that changes type upstream fails loudly instead of silently turning into text.
"""

from pyspark.sql import types as T

# Raw payment records as delivered: a card transaction joined to its card.
RAW_PAYMENTS = T.StructType(
    [
        T.StructField("id_x", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("client_id_x", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("amount", T.StringType()),
        T.StructField("use_chip", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("zip", T.DoubleType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("errors", T.StringType()),
        T.StructField("id_y", T.LongType()),
        T.StructField("client_id_y", T.LongType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("acct_open_date", T.StringType()),
    ]
)

# The two purchase / posting time columns, parsed by the cleaning step.
TIME_COLUMNS = ("date", "timestamp")

# Processed payments: both time columns parsed to naive timestamps.
PROCESSED_PAYMENTS = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType()) if f.name in TIME_COLUMNS else f
        for f in RAW_PAYMENTS.fields
    ]
)

# Investigated fraud labels, one per transaction id.
FRAUD_LABELS = T.StructType(
    [
        T.StructField("id_x", T.LongType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

# Merchant category code lookup.
MERCHANT_CODES = T.StructType(
    [
        T.StructField("mcc", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

# Text format of both time columns.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
