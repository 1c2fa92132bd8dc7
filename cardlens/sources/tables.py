"""Readers of the stored payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment records with the declared raw schema."""
    return read_parquet(spark, table_path(data_dir, "card_payments"), schemas.RAW_PAYMENTS)


def read_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "fraud_labels"), schemas.FRAUD_LABELS)


def read_merchant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "merchant_codes"), schemas.MERCHANT_CODES)
