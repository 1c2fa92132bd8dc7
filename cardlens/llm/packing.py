"""Packing of tokenized documents into training sequences of one length, with next to no padding."""

from __future__ import annotations

import base64
import heapq
import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.sources.tables import read_parquet, table_path

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Sequences that are balanced against each other; the padding of a group is less than one sequence.
GROUP_SEQUENCES = 256
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Declares the tokens that stand for whole strings, such as ``<|endoftext|>``.
TOKENIZER_FILE = "byte_bpe_50k.json"

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def text_encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    Strings that the vocabulary declares as added tokens get the ids declared for them.
    """
    import tiktoken

    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as declared:
        added = {token["content"]: token["id"] for token in json.load(declared)["added_tokens"]}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    encode = partial(encoding.encode, allowed_special="all")

    def ids(text: str) -> bytes:
        found = encode(text)
        return struct.pack(f"<{len(found)}I", *found)

    return ids


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items (by index) into windows of nearly equal sums, by multiway differencing.

    Every item starts as a partition of its own, with all other windows empty. The two partitions with the widest gap
    between largest and smallest window are merged, the largest windows of one with the smallest of the other, until
    one is left. No items give empty windows.
    """
    heap = [(-size, number, [(size, (number,))]) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        one, two = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        meet = len(one) + len(two) - windows
        if meet <= 0:
            merged = one + two
        else:
            tail = one[len(one) - meet :]
            joined = [(a + b, (x, y)) for (a, x), (b, y) in zip(tail, reversed(two[len(two) - meet :]), strict=True)]
            merged = one[: len(one) - meet] + two[: len(two) - meet] + joined
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(total - least, items) for total, items in merged]
        heapq.heappush(heap, (-merged[0][0], number, merged))
        number += 1
    result = []
    for _, items in heap[0][2] if heap else []:
        flat, open_items = [], [items]
        while open_items:
            item = open_items.pop()
            if isinstance(item, tuple):
                open_items.extend(item)
            else:
                flat.append(item)
        result.append(flat)
    return result + [[] for _ in range(windows - len(result))]


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window, offset) that hold every token of the documents exactly once.

    Documents longer than a window fill windows of their own first. The rests are balanced over as few windows as can
    hold them; one more is added as long as they exceed the capacity together. What a single window then has too much
    is cut off and moved to windows with room.
    """
    pieces, rests, window = [], [], 0
    for document, length in enumerate(lengths):
        whole = length // capacity
        for part in range(whole):
            pieces.append((document, part * capacity, capacity, window, 0))
            window += 1
        if length % capacity:
            rests.append((document, whole * capacity, length % capacity))
    total = sum(rest[2] for rest in rests)
    windows = total // capacity
    while total > windows * capacity:
        windows += 1
    room, surplus = [], []
    for members in balanced_windows([rest[2] for rest in rests], windows) if windows else []:
        filled = 0
        for member in members:
            document, start, length = rests[member]
            fits = min(length, capacity - filled)
            if fits:
                pieces.append((document, start, fits, window, filled))
                filled += fits
            if fits < length:
                surplus.append((document, start + fits, length - fits))
        if filled < capacity:
            room.append((window, filled))
        window += 1
    for document, start, length in surplus:
        while length:
            target, filled = room.pop()
            fits = min(length, capacity - filled)
            pieces.append((document, start, fits, target, filled))
            start, length, filled = start + fits, length - fits, filled + fits
            if filled < capacity:
                room.append((target, filled))
    return pieces


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer_dir: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(tokenizer_dir)
    end = struct.pack("<I", END_OF_DOCUMENT)
    next_sequence = TaskContext.get().partitionId() << 32
    ids: list[int | None] = []
    tokens: list[bytes] = []
    waiting = 0

    def packed() -> pa.RecordBatch:
        nonlocal next_sequence, waiting
        pieces = pack([len(t) // 4 for t in tokens], capacity)
        document, start, length, window, offset = zip(*pieces, strict=True)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([ids[d] for d in document], pa.int64()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array([tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length, strict=True)], pa.binary()),
                pa.array([len(tokens[d]) // 4 for d in document], pa.int64()),
                pa.array([next_sequence + w for w in window], pa.int64()),
                pa.array(offset, pa.int64()),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        next_sequence += max(window) + 1
        ids.clear(), tokens.clear()
        waiting = 0
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            tokens.append(encode(text.as_py() or "") + end)
            waiting += len(tokens[-1]) // 4
            if waiting >= GROUP_SEQUENCES * capacity:
                yield packed()
    if tokens:
        yield packed()


def packed_sequences(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Cut the token ids of all documents into pieces and lay them into sequences of at most ``capacity`` tokens.

    Each document's ids end with id 1; a null or empty text has only that one. ``documents`` has ``doc_id`` and ``text``;
    further columns are ignored, and every row is packed, repeated or without an id as it may be. ``tokenizer_dir`` holds
    the vocabulary and must be readable by every executor; the environment variable TOKENIZER_DIR is its default.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there). An empty table gives no
    rows. Each task packs the documents it reads, in groups of about 256 sequences, so no row is moved between tasks.
    """
    pack_batches = partial(_pack_batches, tokenizer_dir=tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity=capacity)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where each token of the ``documents`` of a folder of tables lies, with a checksum of the ids of every piece."""
    pieces = packed_sequences(read_parquet(spark, table_path(data_dir, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
