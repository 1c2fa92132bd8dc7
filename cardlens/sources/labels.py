"""Fraud labels delivered as JSON lookups from transaction id to label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MEMBER = r'^\s*\{?\s*"\s*(-?[0-9]+)\s*"\s*:\s*(-?[0-9]+)\s*\}?\s*$'
_EMPTY_OBJECT = r"^\s*(\{\s*\}\s*)?$"


def read_label_lookups(spark: SparkSession, path: str) -> DataFrame:
    """``id_x`` and ``is_fraud`` of every member of the flat JSON objects in the files below ``path``.

    A lookup such as ``{"7000012": 0, "7000015": 1}`` can hold billions of members on one line. No member contains a
    comma, so files are read as text with a comma as line end: Spark then splits large files between members and never
    holds an object as a whole. Line breaks and white space around members do not matter. Anything else than a member or
    an empty object fails the job.
    """
    members = spark.read.option("lineSep", ",").option("recursiveFileLookup", "true").text(path)
    member = F.col("value").rlike(_MEMBER)
    invalid = F.raise_error(F.concat(F.lit("not a member of a flat label lookup: "), F.substring("value", 1, 200)))
    return members.where(~F.col("value").rlike(_EMPTY_OBJECT)).select(
        F.when(member, F.regexp_extract("value", _MEMBER, 1).cast("long")).otherwise(invalid.cast("long")).alias("id_x"),
        F.regexp_extract("value", _MEMBER, 2).cast("int").alias("is_fraud"),
    )
