"""Documents that contain passages of a benchmark, exactly or with a few edits.

A random walk over a text copies each character once or twice, as a table of random bits decides. Two texts that
differ by few edits fall back into step, so their walks agree in most places although their characters have moved.
Each repetition has a walk of its own and samples twelve of its steps; a window whose samples equal those of a benchmark
item is a candidate. Windows are as long as the item they are held against. Each item can be entered at its seven
longest words, so edits in some places hide nothing, and walks begin wherever a document has one of these words. The
samples are read in order, and a window is dropped at the first that no item shares, which leaves the matches as they
are. The edit distance of every candidate is then computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.words import ALPHANUMERIC, Words, find_words, text_slices, word_hashes
from cardlens.sources.tables import read_parquet, table_path

#: Share of an item's characters that may be edited.
EDIT_SHARE = 0.05
#: Walks, each with its own bits and sampled steps.
REPETITIONS = 3
#: Sampled steps of each walk, and the first and last step that may be sampled.
SAMPLES, FIRST_STEP, LAST_STEP = 12, 1, 36
#: Words of an item at which its windows can be entered; the longest ones, as they are the rarest.
ENTRIES = 7
#: Items handled in one pass; more items take more passes over the documents.
ITEMS_AT_ONCE = 2_000
#: Items with fewer characters than this are too short to tell a copy from ordinary text.
SHORTEST_ITEM = 40
#: Candidates whose edit distances are computed together.
_TOGETHER = 8192

_SYMBOL = np.where(np.arange(256) < 128, 0, 37 + np.arange(256) % 27).astype(np.int64)
_SYMBOL[48:58] = np.arange(1, 11)
_SYMBOL[97:123] = np.arange(11, 37)


def normalized(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one blank after each: (text, offsets of the texts, word starts)."""
    lengths = words.ends - words.starts
    places = np.concatenate(([0], np.cumsum(lengths + 1)))
    out = np.full(places[-1], 32, np.uint8)
    source = np.arange(places[-1]) + np.repeat(words.starts - places[:-1], lengths + 1)
    inside = np.ones(places[-1], bool)
    inside[places[1:] - 1] = False
    out[inside] = words.text[source[inside]]
    return out, places[words.first], places[:-1]


class Walks:
    """Sampled walks of a block of items, merged into one tree of samples for each repetition."""

    def __init__(self, texts: list[str]) -> None:
        encoded = [text.encode() for text in texts]
        offsets = np.concatenate(([0], np.cumsum([len(e) for e in encoded]))).astype(np.int64)
        words = find_words(np.frombuffer(b"".join(encoded), np.uint8), offsets, ALPHANUMERIC)
        text, bounds, starts = normalized(words)
        hashes = word_hashes(words)
        self.items = [text[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        rng = np.random.default_rng(11)
        self.advance = rng.integers(0, 2, (REPETITIONS, LAST_STEP + 1, 64), dtype=np.int64)
        self.steps = [
            sorted(rng.choice(np.arange(FIRST_STEP, LAST_STEP + 1), SAMPLES, replace=False)) for _ in range(REPETITIONS)
        ]
        entries, opening = [], []
        for number, item in enumerate(self.items):
            own = np.arange(words.first[number], words.first[number + 1])
            own = own[starts[own] - bounds[number] < len(item) - LAST_STEP]
            longest = own[np.argsort(words.starts[own] - words.ends[own], kind="stable")][:ENTRIES]
            if len(item) >= SHORTEST_ITEM:
                entries += [(number, start) for start in starts[longest] - bounds[number]]
                opening.append(hashes[longest])
        self.entries = np.array(entries, np.int64).reshape(-1, 2)
        self.opening = np.unique(np.concatenate(opening)) if opening else np.zeros(0, np.uint64)
        self.trees = [self._tree(r) for r in range(REPETITIONS)]

    def _tree(self, repetition: int) -> tuple[np.ndarray, pd.DataFrame]:
        children, leaves = [np.full(64, -1, np.int64)], []
        for entry, (number, begin) in enumerate(self.entries):
            node, at = 0, begin
            for step in range(LAST_STEP + 1):
                symbol = _SYMBOL[self.items[number][at]]
                if step in self.steps[repetition]:
                    if children[node][symbol] < 0:
                        children[node][symbol] = len(children)
                        children.append(np.full(64, -1, np.int64))
                    node = children[node][symbol]
                at += self.advance[repetition][step][symbol]
            leaves.append((node, entry))
        return np.stack(children), pd.DataFrame(leaves, columns=["node", "entry"])

    def openings(self, hashes: np.ndarray) -> np.ndarray:
        """Words, by index, at which some item can be entered."""
        if not len(self.opening):
            return np.zeros(0, np.int64)
        plausible = np.zeros(1 << 20, bool)
        plausible[self.opening >> np.uint64(44)] = True
        found = np.flatnonzero(plausible[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.opening, hashes[found]), len(self.opening) - 1)
        return found[self.opening[place] == hashes[found]]

    def candidates(self, text: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        """Windows (by index) and item entries whose samples agree in some repetition."""
        symbols = _SYMBOL[np.concatenate((text, np.zeros(LAST_STEP + 2, np.uint8)))]
        found = []
        for repetition, (children, leaves) in enumerate(self.trees):
            window, at = np.arange(len(starts)), starts
            node = np.zeros(len(starts), np.int64)
            for step in range(LAST_STEP + 1):
                symbol = symbols[at]
                if step in self.steps[repetition]:
                    node = children[node, symbol]
                    alive = node >= 0
                    window, at, node, symbol = window[alive], at[alive], node[alive], symbol[alive]
                at = at + self.advance[repetition][step][symbol]
            found.append(pd.DataFrame({"window": window, "node": node}).merge(leaves, on="node")[["window", "entry"]])
        return pd.concat(found).drop_duplicates()


def edit_distances(items: np.ndarray, lengths: np.ndarray, windows: np.ndarray, slack: int, most: np.ndarray) -> np.ndarray:
    """Least edits that turn each item into some stretch of its window, or -1 if there are over ``most``.

    ``items`` holds one item a row, padded. A window begins ``slack`` characters before the place where the item is
    expected and has as many to spare behind it. Stretches that begin or end further off count as unlike.
    """
    width = 2 * slack + 1
    ramp = np.arange(width, dtype=np.int16)
    result = np.full(len(items), -1)
    row = np.arange(len(items))
    costs = np.zeros((len(items), width), np.int16)
    for done in range(1, int(lengths.max(initial=0)) + 1):
        change = costs + (windows[:, done - 1 : done - 1 + width] != items[:, done - 1 : done])
        change[:, :-1] = np.minimum(change[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(change - ramp, axis=1) + ramp
        ends = lengths == done
        if done % 16 == 0 or ends.any():
            least = costs.min(axis=1)
            close = least <= most
            result[row[ends & close]] = least[ends & close]
            close &= ~ends
            costs, items, lengths, windows, most, row = (x[close] for x in (costs, items, lengths, windows, most, row))
            if not len(row):
                break
    return result


def _scan(batches: Iterator[pa.RecordBatch], walks: Walks, numbers: list[int]) -> Iterator[pa.RecordBatch]:
    sizes = np.array([len(item) for item in walks.items])
    longest = int(sizes.max())
    table = np.zeros((len(sizes), longest), np.uint8)
    for row, item in enumerate(walks.items):
        table[row, : len(item)] = np.frombuffer(item, np.uint8)
    slack = int(EDIT_SHARE * longest) + 1
    for batch in batches:
        doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
        out = []
        for begin, raw, raw_offsets in text_slices(batch.column(1)):
            words = find_words(raw, raw_offsets, ALPHANUMERIC)
            opening = walks.openings(word_hashes(words))
            if not len(opening):
                continue
            text, offsets, starts = normalized(words)
            found = walks.candidates(text, starts[opening])
            entry = walks.entries[found["entry"].to_numpy()]
            window = opening[found["window"].to_numpy()]
            doc = np.searchsorted(words.first, window, side="right") - 1
            found = pd.DataFrame({"doc": doc, "item": entry[:, 0], "at": starts[window] - entry[:, 1]}).drop_duplicates()
            padded = np.concatenate((np.full(slack + longest, 255, np.uint8), text, np.full(2 * slack + 2 * longest, 255, np.uint8)))
            for chunk in range(0, len(found), _TOGETHER):
                part = found.iloc[chunk : chunk + _TOGETHER]
                doc, item, at = (part[c].to_numpy() for c in ("doc", "item", "at"))
                place = at[:, None] - slack + np.arange(longest + 2 * slack + 1)
                own = (place >= offsets[doc][:, None]) & (place < offsets[doc + 1][:, None])
                windows = np.where(own, padded[place + slack + longest], np.uint8(255))
                edits = edit_distances(table[item], sizes[item], windows, slack, (EDIT_SHARE * sizes[item]).astype(int))
                near = edits >= 0
                out.append(pd.DataFrame({"doc_id": doc_ids[begin + doc[near]], "item": item[near], "edits": edits[near]}))
        rows = pd.concat(out) if out else pd.DataFrame({"doc_id": [], "item": [], "edits": []})
        rows = rows.sort_values("edits").drop_duplicates(["doc_id", "item"])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows["doc_id"], pa.int64()),
                pa.array([numbers[int(i)] for i in rows["item"]], pa.int64()),
                pa.array([int(sizes[int(i)]) for i in rows["item"]], pa.int64()),
                pa.array(rows["edits"], pa.int64()),
            ],
            ["doc_id", "item_id", "item_chars", "edits"],
        )


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item of which it contains a copy with at most 5% of characters edited.

    Texts are compared as lower-cased words (letters outside ASCII stay as they are), without punctuation. ``documents``
    has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; further columns are ignored, null texts
    are empty, and rows without an id take no part. Items of under 40 characters are never found. Returns ``doc_id``,
    ``item_id``, ``item_chars`` and ``edits``, one row per pair; empty tables give no rows.

    The items are sent to every task in blocks of 2,000; each block is one pass over the documents.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    schema = "doc_id long, item_id long, item_chars long, edits long"
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    result = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            scan = partial(_scan, walks=Walks([r["text"] for r in rows]), numbers=[r["item_id"] for r in rows])
            found = documents.mapInArrow(scan, schema)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return documents.sparkSession.createDataFrame([], schema)
    return result.groupBy("doc_id", "item_id").agg(F.max("item_chars").alias("item_chars"), F.min("edits").alias("edits"))


def leaked_benchmark_items(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` of a folder of tables."""
    return benchmark_leaks(
        read_parquet(spark, table_path(data_dir, "documents")), read_parquet(spark, table_path(data_dir, "benchmark"))
    )
