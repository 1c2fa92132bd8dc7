"""Cleaning operators: time parsing, zero-fill, column checks and ordering.

Every operator takes a DataFrame and returns a new one, so they chain with
``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.money import is_money, parse_money
from cardlens.schemas import TIME_COLUMNS, TIME_FORMAT


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail at once, naming the first required column that ``df`` lacks."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise KeyError(f"required column {name!r} is missing; columns are {df.columns}")
    return df


def parse_timestamps(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS, fmt: str = TIME_FORMAT) -> DataFrame:
    """Parse the given text columns into naive timestamps; absent columns are skipped.

    NULL stays NULL. Text in another shape raises, since a silently dropped
    purchase time would corrupt every time feature downstream.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.to_timestamp_ntz(F.col(c), F.lit(fmt)) for c in present if not isinstance(df.schema[c].dataType, T.TimestampNTZType)}
    )


def fill_missing(df: DataFrame, value: int = 0, skip: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Replace NULL with ``value`` in numeric columns and its text in text columns.

    A missing client or merchant becomes id 0, a missing amount the text ``'0'``.
    Columns in ``skip`` and columns of other types keep their NULLs.
    """
    fills: dict[str, Column] = {}
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, T.NumericType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(value).cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(str(value)))
    return df.withColumns(fills)


def sort_by_time(df: DataFrame, ts: str = "timestamp", tiebreak: Sequence[str] = ("id_x",)) -> DataFrame:
    """Order by ``ts`` ascending with NULL last.

    The tie-breakers spread rows that share a timestamp (and the NULL tail)
    over several range partitions instead of piling them into one task.
    """
    if ts not in df.columns:
        return df
    keys = [F.asc_nulls_last(ts)] + [F.asc_nulls_last(c) for c in tiebreak if c in df.columns]
    return df.orderBy(*keys)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def parse_currency(df: DataFrame, column: str = "amount", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the money text column by its parsed double."""
    return df.withColumn(out or column, parse_money(column))


def invalid_amount_rows(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows whose amount is NULL or not valid money text, all columns unchanged."""
    return df.filter(F.coalesce(~is_money(column), F.lit(True)))


def invalid_amounts(df: DataFrame, column: str = "amount", id_col: str = "id_x", n: int | None = None) -> DataFrame:
    """Id, raw text and parsed value (NULL) of rows whose amount does not parse.

    With ``n``, only the first ``n`` by id, as a short report; otherwise all of them.
    """
    bad = invalid_amount_rows(df, column).select(id_col, F.col(column).alias(f"{column}_text"), parse_money(column).alias(column))
    return bad.orderBy(id_col).limit(n) if n else bad


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Project the numeric or the text columns.

    ``numeric`` takes every integer and floating column (ids included, booleans
    not); ``text`` takes every string column.
    """
    return df.select(*columns_of_type(df, kind))


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    if kind == "numeric":
        wanted = (T.NumericType,)
    elif kind == "text":
        wanted = (T.StringType,)
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def standardize_columns(
    df: DataFrame,
    required: Sequence[str] = ("id_x", "date", "client_id_x", "merchant_id", "amount"),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Check the required input columns, then rename (``date`` to ``transaction_date``)."""
    require_columns(df, required)
    mapping = {"date": "transaction_date"} if rename is None else rename
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
