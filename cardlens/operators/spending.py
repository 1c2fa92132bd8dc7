"""Spend analysis operators over rows with a parsed ``amount``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.quantiles import APPROX_ACCURACY, approx_quantiles, exact_quantiles


def volume_over_time(df: DataFrame, ts: str = "date", value: str = "amount", grain: str | None = None) -> DataFrame:
    """Total ``value`` per distinct ``ts`` (or per ``grain`` such as ``'day'``), in time order.

    Rows with a NULL time are excluded; a group of only NULL values totals 0.
    """
    key = F.col(ts) if grain is None else F.date_trunc(grain, F.col(ts))
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(key.alias(ts))
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("volume"))
        .orderBy(ts)
    )


def daily_volume(df: DataFrame, ts: str = "date", value: str = "amount") -> DataFrame:
    """Total ``value`` and row count per calendar day of ``ts``, in day order."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("n_rows"))
        .orderBy("day")
    )


def top_clients(df: DataFrame, key: str = "client_id_x", value: str = "amount", k: int = 20) -> DataFrame:
    """The ``k`` keys with the largest total ``value`` (ties by key), ranked from 1.

    The per-key totals come from a partial aggregate; ordering and limit plan
    as a single top-k step, so only ``k`` rows per partition reach the last task.
    """
    totals = df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total_amount"))
    top = totals.orderBy(F.desc("total_amount"), F.asc(key)).limit(k)
    # At most k rows remain, so numbering them in one window partition is cheap.
    order = Window.orderBy(F.desc("total_amount"), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "total_amount")


def quantile_threshold(df: DataFrame, value: str = "amount", q: float = 0.99, exact: bool = True) -> DataFrame:
    """One row ``threshold, n, n_above`` (``n_above`` only when exact).

    The exact threshold interpolates linearly between order statistics; the
    approximate one is a value of the input within ``n / 10000`` ranks.
    """
    if exact:
        t = exact_quantiles(df, value, [q]).select("quantile").scalar()
        return df.agg(
            t.alias("threshold"),
            F.count(value).alias("n"),
            F.count_if(F.col(value) > t).alias("n_above"),
        )
    t = approx_quantiles(df, value, [q], accuracy=APPROX_ACCURACY).select("quantile").scalar()
    return df.agg(t.alias("threshold"), F.count(value).alias("n"))


def amount_anomalies(df: DataFrame, value: str = "amount", q: float = 0.99, exact: bool = True) -> DataFrame:
    """Rows whose ``value`` is strictly above its ``q`` quantile, all columns, repeats kept."""
    kept = df.where(F.col(value).isNotNull())
    if exact:
        t = exact_quantiles(kept, value, [q]).select("quantile").scalar()
    else:
        t = approx_quantiles(kept, value, [q]).select("quantile").scalar()
    return kept.where(F.col(value) > t)
