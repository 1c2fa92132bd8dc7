"""A cleaning and packing pipeline for training documents.

Every stage takes the documents that the one before kept and returns a table of the same columns; the last one returns
packed token sequences. Stages are joined by stored tables, so a failure costs one stage. Null and empty texts pass all
filters and are packed as their end mark; columns besides ``doc_id`` and ``text`` are passed on as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.leaks import benchmark_leaks
from cardlens.llm.near_duplicates import near_duplicates
from cardlens.llm.packing import packed_sequences
from cardlens.llm.personal_data import mask_personal_data
from cardlens.llm.toxicity import THRESHOLD, toxicity_scores
from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay, and rows that share one go together."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    scores = toxicity_scores(docs, read_parquet(spark, table_path(sf_dir, "labels")))
    return _without(docs, scores.where(F.col("score") >= THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_parquet(spark, table_path(sf_dir, "benchmark"))))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each mention."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the token ids of the documents into sequences of 2,048."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of a folder of tables; each result is stored and read again."""
    docs = read_parquet(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), name)
    return docs
