"""Quality scores of texts by a vote of their nearest labelled neighbours in a latent-semantic space.

The terms of a text are its runs of three bytes as written, so that case, symbols and separators count, and words that come
for the second, third or later time in a row. Term weights of a bounded labelled sample give the space: its strongest directions by singular
value decomposition. Every text is compared with every labelled text of the sample, in blocks of exact cosine products,
and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.words import BLANK_SEPARATED, find_words, text_slices, word_hashes
from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

#: Labelled texts of each class that vote, at most.
SAMPLE_PER_CLASS = 1_500
#: Buckets of hashed runs of bytes.
RUNS = 2_016
#: Repetitions of a word in a row that are told apart; later ones count as the last.
REPEATS = 32
TERMS = RUNS + REPEATS
#: Directions of the latent space.
DIRECTIONS = 64
#: Neighbours that vote; others that are just as near as the last one vote too.
NEIGHBOURS = 15
#: Texts compared at a time.
BLOCK = 256
#: Score from which a text counts as good.
THRESHOLD = 0.5


class Electorate(NamedTuple):
    """Term weights, directions of the space, and the labelled texts in it with labels and the number each stands for."""

    weights: np.ndarray
    directions: np.ndarray
    texts: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Logarithmic term counts of each text, in blocks of at most ``BLOCK`` rows."""
    for _, text, offsets in text_slices(column):
        wide = text.astype(np.uint32)
        runs = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(12)
        terms = (runs % np.uint32(RUNS)).astype(np.int64)
        words = find_words(text, offsets, BLANK_SEPARATED)
        hashes, place = word_hashes(words), np.arange(len(words.starts))
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[words.first[:-1][words.first[:-1] < len(hashes)]] = True
        repeats = np.minimum(place - np.maximum.accumulate(np.where(new, place, 0)), REPEATS)
        for begin in range(0, len(offsets) - 1, BLOCK):
            bounds = offsets[begin : begin + BLOCK + 1]
            sizes = np.maximum(np.diff(bounds) - 2, 0)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) + np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
            counts = np.bincount(row * TERMS + terms[place], minlength=len(sizes) * TERMS).reshape(len(sizes), TERMS)
            first = words.first[begin : begin + BLOCK + 1]
            row = np.repeat(np.arange(len(sizes)), np.diff(first))
            again = np.bincount(row * (REPEATS + 1) + repeats[first[0] : first[-1]], minlength=len(sizes) * (REPEATS + 1))
            counts[:, RUNS:] = again.reshape(len(sizes), REPEATS + 1)[:, 1:]
            yield np.log1p(counts).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


def learn_electorate(counts: np.ndarray, labels: np.ndarray, stands_for: np.ndarray) -> Electorate:
    """Latent-semantic space of the labelled texts, and their places in it."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = _unit(counts * weights)
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    directions = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
    return Electorate(weights, directions, _unit(weighted @ directions), labels.astype(float), stands_for.astype(float))


def vote(counts: np.ndarray, electorate: Electorate) -> np.ndarray:
    """Share of the votes for label 1 of each row of term counts."""
    places = _unit(_unit(counts * electorate.weights) @ electorate.directions)
    # Rounding keeps copies of a text together, whichever block they are in.
    nearness = np.round(places @ electorate.texts.T, 4)
    nearest = min(NEIGHBOURS, nearness.shape[1])
    least = np.partition(nearness, -nearest, axis=1)[:, -nearest, None]
    votes = np.where(nearness >= least, np.maximum(nearness, 1e-4), 0) * electorate.stands_for
    return np.clip(votes @ electorate.labels / votes.sum(axis=1), 0, 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for block in term_counts(batch.column(2)):
            rows = pa.array([row.tobytes() for row in block], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, len(block)), batch.column(1).slice(begin, len(block)), rows], ["doc_id", "quality", "terms"]
            )
            begin += len(block)


def _score(batches: Iterator[pa.RecordBatch], electorate: Electorate) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [vote(block, electorate) for block in term_counts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document between 0 and 1, higher the likelier it is of good quality.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1); further columns are
    ignored. At most 1,500 labelled documents of each class vote, those whose hashed ids come first; they stand for all
    labelled documents of their class. Documents that share an id count once among them. Null and empty texts, and texts
    of fewer than three bytes, are equally near to all voters and get the share of good ones. Without labelled
    documents every score is 0.5. Returns ``doc_id`` and ``score``, one row per document; an empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    labels = stored_copy(
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi"),
        "labels",
    )
    known = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    if not known:
        return documents.select("doc_id", F.lit(0.5).alias("score"))
    bad, good = (
        labels.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for kind in (0, 1)
    )
    voters = (
        documents.join(F.broadcast(bad.union(good)), "doc_id")
        .select("doc_id", "quality", "text")
        .mapInArrow(_counts, "doc_id long, quality int, terms binary")
        .groupBy("doc_id", "quality")
        .agg(F.min("terms").alias("terms"))
        .orderBy("doc_id")
        .toPandas()
    )
    quality = voters["quality"].to_numpy()
    stands_for = np.where(quality == 1, *(max(1.0, known.get(kind, 0) / SAMPLE_PER_CLASS) for kind in (1, 0)))
    counts = np.frombuffer(b"".join(voters["terms"]), np.float32).reshape(len(voters), TERMS)
    return documents.mapInArrow(
        partial(_score, electorate=learn_electorate(counts, quality, stands_for)), "doc_id long, score double"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of all ``documents`` of a folder of tables; labels of the held-out third are not used."""
    labels = read_parquet(spark, table_path(data_dir, "labels")).where(~held_out())
    scores = quality_scores(read_parquet(spark, table_path(data_dir, "documents")), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
