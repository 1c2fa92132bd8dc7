"""Near-duplicate documents by compressed min-hash registers, with every link confirmed on whole shingle sets.

1. Each text becomes its set of distinct word shingles. 128 registers keep, for the least hash of a bucket, its count of
   leading zeros and ten bits of what follows (two bytes each). Small sets would leave buckets empty; their registers
   take the least hash of the whole set under a different permutation each.
2. Texts with equal sets are one class from here on.
3. Bands of four registers bring classes together. A class joins the family of the smallest document of each of its
   bands, so two classes that share a band always share a family, and no pairs are listed.
4. Within a family, pairs whose register agreement, corrected for chance collisions, can belong to the wanted
   similarity are compared on their whole sets. Families over a size bound are split into blocks, and every pair
   of blocks is compared, so nothing is left out.
5. Connected components of the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.words import BLANK_SEPARATED, find_words, gram_hashes, text_slices, word_hashes
from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Sets of this size and more have bucketed registers; those below it divided by the similarity have permuted ones.
BUCKETED_FROM = 384
#: Shingles that one task compares at a time; larger families are split into blocks.
FAMILY_SHINGLES = 4_000_000
#: Chance that two different least hashes fill a register alike.
COLLISION = 2.0**-MANTISSA_BITS / 3

_PERMUTATIONS = np.random.default_rng(5).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BUCKET_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, text, offsets in text_slices(column):
        found = find_words(text, offsets, BLANK_SEPARATED)
        grams, bounds = gram_hashes(word_hashes(found), found.first, words)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            grams[begin:end].sort()
            part = grams[begin:end]
            yield part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) > 1 else part


def _compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, as 16-bit registers."""
    zeros = np.uint64(64) - np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    zeros = np.minimum(zeros, np.uint64(62))
    rest = (least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | rest).astype(np.uint16)


def bucketed_registers(shingles: np.ndarray) -> np.ndarray:
    """Registers of a large set: the least hash of each of 128 ranges of hashes."""
    place = np.searchsorted(shingles, _BUCKET_STARTS)
    least = np.append(shingles, np.uint64(0))[place]
    filled = (place < len(shingles)) & (least >> np.uint64(57) == np.arange(REGISTERS, dtype=np.uint64))
    return np.where(filled, _compress(least << np.uint64(7)), np.uint16(EMPTY))


def permuted_registers(shingles: np.ndarray) -> np.ndarray:
    """Registers of a small set: its least hash under each of 128 permutations."""
    return _compress((shingles[:, None] * _PERMUTATIONS).min(axis=0))


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with each of the others, from registers alone."""
    used = (one != EMPTY) | (others != EMPTY)
    agreeing = ((one == others) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    return (agreeing - COLLISION) / (1 - COLLISION)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    small_below = BUCKETED_FROM * 100 / percent
    for batch in batches:
        sizes, low, high, small, large = [], [], [], [], []
        for shingles in shingle_sets(batch.column(1), words):
            size = len(shingles)
            sizes.append(size)
            low.append(int(np.bitwise_xor.reduce(shingles * _PERMUTATIONS[0] >> np.uint64(1))) if size else 0)
            high.append(int(np.add.reduce(shingles * (shingles >> np.uint64(29))) >> np.uint64(1)) if size else 0)
            small.append(permuted_registers(shingles).tobytes() if 0 < size < small_below else None)
            large.append(bucketed_registers(shingles).tobytes() if size >= BUCKETED_FROM else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(low, pa.int64()),
                pa.array(high, pa.int64()),
                pa.array(small, pa.binary()),
                pa.array(large, pa.binary()),
            ],
            ["doc_id", "n_shingles", "low", "high", "small", "large"],
        )


def _linked(ids: list[int], sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """Smallest id of each set's component within one family."""
    count = len(ids)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(codes.max() + 1, np.int64)
    labels = np.arange(count)
    floor = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / (REGISTERS * 0.9))

    def visit(one: int) -> None:
        others = np.flatnonzero(labels != labels[one])
        others = others[estimated_similarity(registers[one], registers[others]) >= floor]
        if not len(others):
            return
        own = codes[starts[one] : starts[one] + sizes[one]]
        marked[own] = 1
        if len(others) * 8 < count:
            shared = np.array([marked[codes[starts[o] : starts[o] + sizes[o]]].sum() for o in others])
        else:
            shared = np.add.reduceat(marked[codes], starts)[others]
        marked[own] = 0
        close = others[100 * shared >= percent * (sizes[one] + sizes[others] - shared)]
        if len(close):
            labels[np.isin(labels, labels[close])] = labels[one]

    # Every pair of components is compared once all sets outside one of them, the main one, have been visited.
    first = min(count, 4)
    for one in range(first):
        visit(one)
    main = np.bincount(labels).argmax()
    anchor = int(np.flatnonzero(labels == main)[0])
    for one in range(first, count):
        if labels[one] != labels[anchor]:
            visit(one)
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, labels, np.array(ids))
    return least[labels]


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within families; rows arrive sorted by family, which may reach over several batches."""
    key, ids, sets, registers = None, [], [], []
    nodes: list[int] = []
    roots: list[int] = []

    def close() -> None:
        if len(ids) > 1:
            least = _linked(ids, sets, np.stack(registers), percent)
            for node, root in zip(ids, least.tolist(), strict=True):
                if node != root:
                    nodes.append(node)
                    roots.append(root)
        ids.clear(), sets.clear(), registers.clear()

    def links() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])
        nodes.clear(), roots.clear()
        return batch

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("leader", "bucketed", "one", "two")]
        for family, doc_id, shingles in zip(
            zip(*columns, strict=True), batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words), strict=True
        ):
            if family != key:
                close()
                key = family
            ids.append(doc_id)
            sets.append(shingles)
            registers.append(bucketed_registers(shingles) if family[1] else permuted_registers(shingles))
        yield links()
    close()
    yield links()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Words are lower-cased (A-Z) and separated by
    white space; a text with fewer than ``words`` words is one shingle, and one without words, or null, is linked
    with nothing. Rows without a ``doc_id`` take no part; rows that share one are one document. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (the document stands for its group).
    An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = stored_copy(
        documents.mapInArrow(
            partial(_sketch, words=words, percent=percent),
            "doc_id long, n_shingles long, low long, high long, small binary, large binary",
        ),
        "sketches",
    )
    same_set = ["n_shingles", "low", "high"]
    with_words = sketches.where("n_shingles > 0")
    classes = with_words.groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))

    bands = []
    width = 2 * BAND_REGISTERS
    blank = F.unhex(F.lit("FF" * width))
    for name, bucketed in (("small", False), ("large", True)):
        for band in range(REGISTERS // BAND_REGISTERS):
            part = F.substring(name, 1 + band * width, width)
            bands.append(F.when(part != blank, F.struct(F.lit(bucketed).alias("bucketed"), F.xxhash64(F.lit(band), F.lit(bucketed), part).alias("band"))))
    entries = (
        with_words.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
        .select("doc_id", "n_shingles", F.explode(F.filter(F.array(*bands), lambda b: b.isNotNull())).alias("b"))
        .select("doc_id", "n_shingles", "b.*")
    )
    shared = (
        entries.groupBy("bucketed", "band")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .where("leader < last")
        .drop("last")
    )
    members = stored_copy(
        entries.join(shared, ["bucketed", "band"]).select("leader", "bucketed", "doc_id", "n_shingles").distinct(),
        "families",
    )
    blocks = members.groupBy("leader", "bucketed").agg(
        F.ceil(F.sum("n_shingles") / F.lit(FAMILY_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (
        members.join(blocks, ["leader", "bucketed"])
        .select("leader", "bucketed", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("leader", "bucketed", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    family = ["leader", "bucketed", "one", "two"]
    # Families grow with the documents, so their ids are never sent to every task.
    links = (
        cells.hint("merge").join(documents, "doc_id")
        .repartition(*family)
        .sortWithinPartitions(*family, "doc_id")
        .select(*family, "doc_id", "text")
        .mapInArrow(partial(_confirm, words=words, percent=percent), "node long, root long")
    )
    roots = connected_components(links).withColumnRenamed("node", "class_id")
    return (
        sketches.join(classes, same_set, "left")
        .join(roots, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Groups of near-copies among all ``documents`` of a folder of tables."""
    return near_duplicates(read_parquet(spark, table_path(data_dir, "documents")))
