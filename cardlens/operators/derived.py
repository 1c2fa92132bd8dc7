"""Row-level derived features as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import calendar
from cardlens.operators.encoding import encode_columns


def calendar_features(df: DataFrame, ts: str = "transaction_date") -> DataFrame:
    """Add ``day_of_week`` (Monday 0), ``hour_of_day`` and ``month`` of ``ts``."""
    return df.withColumns(
        {
            "day_of_week": calendar.day_of_week(ts),
            "hour_of_day": calendar.hour_of_day(ts),
            "month": calendar.month_of_year(ts),
        }
    )


def weekend_flag(df: DataFrame, ts: str = "transaction_date", out: str = "is_weekend") -> DataFrame:
    """Add a boolean: Saturday or Sunday."""
    return df.withColumn(out, calendar.is_weekend(ts))


def holiday_flag(df: DataFrame, ts: str = "transaction_date", days=calendar.HOLIDAYS, out: str = "holiday_indicator") -> DataFrame:
    """Add 1 on the given (month, day) pairs, else 0."""
    return df.withColumn(out, calendar.holiday_indicator(ts, days))


def days_since_start(df: DataFrame, ts: str = "transaction_date", out: str = "days_since_start") -> DataFrame:
    """Whole 24-hour periods since the table's earliest ``ts`` (a scalar subquery)."""
    start = df.select(F.min(ts)).scalar()
    return df.withColumn(out, calendar.whole_days_between(start, F.col(ts)))


# Shares of the value range are summed as whole numbers of 2^-60, in parts of 20 bits: exact, so the result does not depend on
# the order in which partial sums are merged, and the sums of some 8 million million rows fit into a long.
_PART = 2.0**20


def _exact_sum(df: DataFrame, share: Column) -> Column:
    """Sum of ``share``, a number from 0 to 1, as a scalar subquery; 0 without any. What is not a number counts as missing."""
    rest = df.select(share.alias("_rest")).where("_rest between 0 and 1")
    for place in (1, 2, 3):
        rest = rest.withColumn("_rest", F.col("_rest") * _PART)
        rest = rest.withColumns({f"_part{place}": F.floor("_rest"), "_rest": F.col("_rest") - F.floor("_rest")})
    small, middle, large = (F.sum(f"_part{place}") / _PART**place for place in (3, 2, 1))
    return F.coalesce(rest.select(small + middle + large).scalar(), F.lit(0.0))


def table_moments(df: DataFrame, column: str):
    """Mean and sample deviation of ``column`` as scalar subqueries, reproducible bit for bit.

    Values enter the sums as shares of the column's range, between 0 and 1, so
    amounts of any size keep their precision. The deviation is NULL below two values.
    """
    x = F.col(column).cast("double")
    low = df.select(F.min(x)).scalar()
    width = df.select(F.max(x) - F.min(x)).scalar()
    n = df.select(F.count(column)).scalar()
    mean = low + width * F.try_divide(_exact_sum(df, F.try_divide(x - low, width)), n)
    squares = _exact_sum(df, F.pow(F.try_divide(x - mean, width), F.lit(2.0)))
    return mean, F.when(n >= 2, width * F.sqrt(F.try_divide(squares, n - 1)))


def zscore(df: DataFrame, column: str = "amount", out: str = "amount_normalized") -> DataFrame:
    """``(x - mean) / sample deviation`` over the table; NULL when the deviation is 0 or undefined."""
    mean, std = table_moments(df, column)
    return df.withColumn(out, F.try_divide(F.col(column) - mean, F.when(std != 0, std)))


def encode_category(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Add the 0-based rank of ``column`` among its sorted distinct values (-1 for NULL)."""
    encoded = encode_columns(df, [column])
    if out and out != column + "_encoded":
        encoded = encoded.withColumnRenamed(column + "_encoded", out)
    return encoded
