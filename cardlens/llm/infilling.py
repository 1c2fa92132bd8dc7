"""Fill-in-the-middle training texts: a text is cut into prefix, middle and suffix, and the middle moves to the end.

One match of a repeated group over the whole text finds all units, each a word with the white space before it. The regex
library keeps every repetition of the group, so the ends of its captures are the places where the text may be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import read_parquet, table_path

#: A word with the white space before it, or white space at the end of the text. Nothing is ever given back to try again.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of texts that are transformed, and percentage of those whose suffix comes first.
TRANSFORMED, SUFFIX_FIRST = 50, 80
SEED = 42


def infill(text: str, draws: tuple[int, int, int, int]) -> tuple[str, int, str, int | None, int | None]:
    """Output, number of units, form, and characters of prefix and middle, by four random numbers."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    units = len(ends) - 1
    if not text or draws[2] % 100 >= TRANSFORMED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, units, "plain", None, None
    begin, end = sorted(ends[draw % (units + 1)] for draw in draws[:2])
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", units, "spm", len(prefix), len(middle)
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", units, "psm", len(prefix), len(middle)


def _infill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        draws = zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True)
        rows = [infill(text.as_py(), drawn) for text, drawn in zip(batch.column(1), draws, strict=True)]
        columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "output", "n", "form", "prefix_chars", "middle_chars"])


def infilling_texts(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Transform about half of the documents, four fifths of these with the suffix first.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Returns one row per document: ``doc_id``,
    ``output``, its number of units ``n``, its ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars``
    (null if plain). Null texts count as empty; empty texts and texts that hold a mark stay plain. The draws depend on seed
    and id alone, so rows that share an id are cut by the same draws. An empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long").alias(f"draw{n}") for n in range(4)]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *draws).mapInArrow(
        _infill, "doc_id long, output string, n long, form string, prefix_chars long, middle_chars long"
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from: marks tell its parts apart, as no transformed text holds one."""
    middle_at = F.locate(MIDDLE, output)
    middle = F.substring(output, middle_at + len(MIDDLE), F.length(output))
    second_at = F.when(form == "psm", F.locate(SUFFIX, output)).otherwise(F.locate(PREFIX, output))
    first = F.substring(output, F.lit(len(PREFIX) + 1), second_at - len(PREFIX) - 1)
    second = F.substring(output, second_at + len(SUFFIX), middle_at - second_at - len(SUFFIX))
    return (
        F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
    )


def infilling_report(spark, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of all ``documents`` of a folder of tables, as transformed and as restored from that."""
    texts = infilling_texts(read_parquet(spark, table_path(data_dir, "documents")))
    return texts.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
