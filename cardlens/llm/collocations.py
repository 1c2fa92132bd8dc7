"""Phrases whose words stand together more often than their parts let expect, for each language.

Only the longest windows are counted: every word with the two that follow it in its piece of text, padded at the end of the
piece. All shorter phrases are beginnings of such windows, so a rollup of the window counts gives theirs as well, without
going over the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.words import find_words, mix, text_slices, word_hashes
from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

#: Bytes that no phrase reaches across, and those of words.
BREAK = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
WORD = ~(BREAK | np.isin(np.arange(256), [*b" \t"]))
BLANK, LINE_BREAK = pa.scalar(" ", pa.large_string()), pa.scalar("\n", pa.large_string())
#: Texts are counted in slices of about this many bytes; the counts take 40 times as much memory.
SLICE_BYTES = 3 << 19
#: Occurrences that a phrase must have.
LEAST = 10
#: A phrase is dropped if a longer one takes up at least this percentage of its occurrences.
TAKEN_UP = 50
#: Phrases reported for each language.
REPORTED = 2_000
#: Occurrences are multiplied exactly, up to 14 digits each.
_EXACT = "decimal(14,0)"


def _distinct(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One place and the count of each distinct row of columns of whole numbers from 0, in sorted order."""
    rows = columns[0].astype(np.int64)
    for column in columns[1:]:
        rows = np.unique(rows * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    _, first, counts = np.unique(rows, return_index=True, return_counts=True)
    return first, counts


def _windows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, windows, f): every word with the two after it in its piece, and how often each such window occurs.

    The windows of a slice of texts come as sorted lines, one block for each bucket of their first two words. They take a
    third of the space of single rows when they are moved.
    """
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        for begin, text, offsets in text_slices(batch.column(0), SLICE_BYTES):
            words = find_words(text, offsets, WORD)
            if not len(words.starts):
                continue
            lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
            letters = words.text[WORD[words.text]]
            encoded = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(lengths), pa.py_buffer(letters)).dictionary_encode()
            own = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            lang = langs.indices.to_numpy()[begin : begin + len(offsets) - 1][own]
            piece = np.cumsum(BREAK[words.text])[words.starts]
            # Number 0 is padding.
            places = [encoded.indices.to_numpy().astype(np.int64) + 1]
            for ahead in (1, 2):
                follows = (piece[ahead:] == piece[:-ahead]) & (own[ahead:] == own[:-ahead])
                places.append(np.concatenate((np.where(follows, places[0][ahead:], 0), np.zeros(min(ahead, len(own)), np.int64))))
            hashes = word_hashes(words)
            second = np.where(places[1] > 0, np.append(hashes[1:], hashes[:1]), np.uint64(0))
            bucket = (mix(hashes * np.uint64(3) + second) % np.uint64(buckets)).astype(np.int64)
            first, counts = _distinct([lang, bucket, *places])
            known = pa.concat_arrays([pa.array([None], pa.large_string()), encoded.dictionary])
            lines = pc.binary_join_element_wise(*(known.take(pa.array(place[first])) for place in places), BLANK, null_handling="skip")
            block = lang[first].astype(np.int64) * buckets + bucket[first]
            starts = np.flatnonzero(np.diff(block, prepend=-1))
            bounds = np.append(starts, len(block))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang[first][starts])),
                    pa.array(bucket[first][starts], pa.int32()),
                    pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), lines), LINE_BREAK).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int64())),
                ],
                ["lang", "bucket", "windows", "f"],
            )


def window_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``f`` of each padded window: ``lang``, a word ``w1`` and those after it in its piece, ``w2`` and ``w3``.

    Windows with the same first two words lie in the same partition and ``bucket``.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(
        partial(_windows, buckets=buckets), "lang string, bucket int, windows string, f array<long>"
    )
    lines = F.inline(F.arrays_zip(F.split("windows", "\n").alias("window"), F.col("f")))
    counts = blocks.repartition("lang", "bucket").select("lang", "bucket", lines).groupBy("lang", "bucket", "window").agg(F.sum("f").alias("f"))
    words = F.split("window", " ")
    return counts.select("lang", "bucket", *(F.get(words, F.lit(n)).alias(f"w{n + 1}") for n in range(3)), "f")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Occurrences ``f`` of all phrases of one to three words that have at least ``least``, and of all words.

    ``size`` is the number of words of ``phrase``, which joins them by spaces; it is 0 for the count of all words.
    """
    # A rare window, or one with a rare beginning, matters only to the sums of shorter phrases. Without its last words it is
    # added up before it moves again.
    pair = F.sum("f").over(Window.partitionBy("w1", "w2", "lang", "bucket"))
    kept = windows.withColumn("pair", pair).select(
        "lang",
        "w1",
        F.when(F.col("pair") >= least, F.col("w2")).alias("w2"),
        F.when(F.col("f") >= least, F.col("w3")).alias("w3"),
        "f",
    ).groupBy("lang", "w1", "w2", "w3")
    sums = kept.agg(F.sum("f").alias("f")).rollup("lang", "w1", "w2", "w3").agg(F.sum("f").alias("f"), F.grouping_id().alias("left_out"))
    # The bits of left_out stand for the columns that a sum goes over. A null in another column is padding, and no phrase.
    size = F.when(F.col("left_out") == 7, 0)
    for words, left_out in ((1, 3), (2, 1), (3, 0)):
        size = size.when((F.col("left_out") == left_out) & F.col(f"w{words}").isNotNull() & (F.col("f") >= least), words)
    return sums.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), size.alias("size"), "f").where("size is not null")


def _cuts() -> Column:
    """All ways to cut a phrase of two or three words in two."""
    words = F.split("phrase", " ")
    cuts = [
        F.struct(
            F.lit(cut).alias("cut"),
            F.array_join(F.slice(words, 1, cut), " ").alias("first"),
            F.array_join(F.slice(words, F.lit(cut + 1), F.size(words)), " ").alias("rest"),
        )
        for cut in (1, 2)
    ]
    return F.inline(F.slice(F.array(*cuts), F.lit(1), F.col("size") - 1))


def cut_score() -> Column:
    """A million times ``a * a / (l * r)``, rounded down. Products may pass 64 bits, so they are decimals."""
    a, l, r = (F.col(name).cast(_EXACT) for name in "alr")
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(documents: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` phrases of each language whose words hold together most.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); further columns are ignored. Every row counts, repeated ones
    too; null and empty texts hold no words. A phrase has two or three words and at least ``least`` occurrences ``a``. Cut in
    two parts with ``l`` and ``r`` occurrences it scores a million times ``a * a / (l * r)``, rounded down, and its
    lowest-scoring cut counts. Phrases mostly found inside one longer phrase are left out. Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. An empty table gives no rows.
    """
    counts = stored_copy(phrase_counts(window_counts(documents), least), "phrases")
    phrases = counts.where("size >= 2").withColumnRenamed("f", "a")
    firsts, rests = (
        counts.where("size in (1, 2)").select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
        for part, name in (("first", "l"), ("rest", "r"))
    )
    scored = (
        phrases.select("lang", "phrase", "size", "a", _cuts())
        .join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .groupBy("lang", "phrase", "size", "a")
        .agg(F.min(F.struct(cut_score().alias("score"), "cut", "l", "r")).alias("lowest"))
    )
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    longer = phrases.where("size = 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        (F.col("size") == 3) | F.col("longer").isNull() | (100 * F.col("longer") < TAKEN_UP * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocation_report(spark, data_dir: str) -> DataFrame:
    """Collocations of all ``documents`` of a folder of tables."""
    return collocations(read_parquet(spark, table_path(data_dir, "documents")))
