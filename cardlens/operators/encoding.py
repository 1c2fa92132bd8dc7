"""Dense integer codes for category values.

A value's code is its 0-based rank among the sorted distinct values. The
distinct values are ranked with :func:`cardlens.operators.ranking.global_positions`,
so no single task sees all of them, and the resulting dictionary can be stored
so later data is encoded the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ranking import global_positions


def code_dictionary(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Dictionary ``entity, value, code`` for each ``entity -> column`` in ``columns``.

    NULL values get no code (encoding maps them to -1).
    """
    parts = None
    for entity, column in columns.items():
        d = df.select(F.lit(entity).alias("entity"), F.col(column).cast("long").alias("value"))
        parts = d if parts is None else parts.unionByName(d)
    distinct = parts.where(F.col("value").isNotNull()).distinct()
    return global_positions(distinct, [F.col("entity"), F.col("value")], out="code", group=["entity"])


def encode_with(df: DataFrame, dictionary: DataFrame, entity: str, column: str, out: str) -> DataFrame:
    """Add ``out``: the code of ``column`` in ``dictionary`` for ``entity``, -1 when unknown."""
    codes = dictionary.where(F.col("entity") == entity).select(
        F.col("value").alias(column), F.col("code").alias(out)
    )
    return df.join(codes, column, "left").withColumn(out, F.coalesce(F.col(out), F.lit(-1).cast("long")))


def encode_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_encoded") -> DataFrame:
    """Encode each column with a dictionary built from ``df`` itself."""
    dictionary = code_dictionary(df, {c: c for c in columns})
    for c in columns:
        df = encode_with(df, dictionary, c, c, c + suffix)
    return df
