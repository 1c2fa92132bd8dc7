"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary documents.

Both models are word-pair models with absolute discounting. What the discount takes from frequent expressions goes to
the counts that both classes share, so an expression seen only a few times hardly tells the classes apart, while one
that is common among toxic documents alone does. A passage of a few words is as toxic as its log-likelihood under the
first model exceeds that under the second, divided by its length; a document is as toxic as its most toxic passage.
Expressions are counted by the different words before them, so copies of one document add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.words import ALPHANUMERIC, find_words, mix, text_slices, word_hashes
from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

#: Labelled documents of each class from which the models are counted, at most.
SAMPLE_PER_CLASS = 2_000
#: Contexts taken from every expression and given to the shared counts: so many at least, and this share of the texts.
#: Near-copies of a text bring a few contexts of their own, which must not count as evidence.
LEAST_DISCOUNT, DISCOUNT_SHARE = 4, 0.012
#: Words of a passage.
PASSAGE = 2
#: Score from which a document counts as toxic.
THRESHOLD = 0.3


class Evidence(NamedTuple):
    """Log-likelihood ratios, toxic to ordinary: of words, of falling back after a word, and of frequent pairs."""

    words: np.ndarray
    word_ratio: np.ndarray
    unknown: float
    contexts: np.ndarray
    context_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], default)


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def passage_scores(column: pa.Array, evidence: Evidence) -> Iterator[float]:
    """Highest length-normalised log-likelihood ratio of any passage of each text; 0 for texts without words."""
    for _, text, offsets in text_slices(column):
        words = find_words(text, offsets, ALPHANUMERIC)
        hashes = word_hashes(words)
        ratio = _look_up(evidence.words, evidence.word_ratio, hashes, evidence.unknown)
        if len(hashes):
            before, after = hashes[:-1], hashes[1:]
            follows = np.ones(len(hashes), bool)
            follows[words.first[:-1][words.first[:-1] < len(hashes)]] = False
            backed = ratio[1:] + _look_up(evidence.contexts, evidence.context_ratio, before, 0.0)
            seen = _look_up(evidence.pairs, evidence.pair_ratio, pair_hashes(before, after), np.nan)
            ratio[1:] = np.where(follows[1:], np.where(np.isnan(seen), backed, seen), ratio[1:])
        sums = np.concatenate(([0.0], np.cumsum(ratio)))
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            length = min(PASSAGE, last - first)
            own = sums[first : last + 1]
            yield float((own[length:] - own[: len(own) - length]).max() / length) if length else 0.0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, earlier, before, word) of every word of labelled texts; 0 stands for a word before the first."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for begin, text, offsets in text_slices(batch.column(1)):
            words = find_words(text, offsets, ALPHANUMERIC)
            hashes = word_hashes(words)
            place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
            padded = np.concatenate((np.zeros(2, np.uint64), hashes))
            before = np.where(place > 0, padded[1:-1], np.uint64(0))
            earlier = np.where(place > 1, padded[:-2], np.uint64(0))
            label = np.repeat(toxic[begin : begin + len(offsets) - 1], np.diff(words.first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(label, pa.int32()), *(pa.array(h.view(np.int64)) for h in (earlier, before, hashes))],
                ["toxic", "earlier", "before", "word"],
            )


def learn_evidence(labelled: DataFrame) -> Evidence:
    """Count both models on labelled texts (``toxic`` 0 or 1, ``text``) and reduce them to likelihood ratios.

    Only expressions seen more often than the discount reach the driver; the others all have the shared estimate.
    """
    pairs = stored_copy(
        labelled.select(F.col("toxic").cast("int"), "text")
        .mapInArrow(_count_words, "toxic int, earlier long, before long, word long")
        .groupBy("earlier", "before", "word")
        .agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("o"))
        .groupBy("before", "word")
        .agg(F.sum("t").alias("t"), F.sum("o").alias("o")),
        "pairs",
    )
    texts = [row["count"] for row in labelled.groupBy("toxic").count().collect()]
    discount = max(LEAST_DISCOUNT, int(DISCOUNT_SHARE * min(texts, default=0)))
    d = F.lit(discount)
    words = pairs.groupBy("word").agg(F.count_if(F.col("t") > 0).alias("t"), F.count_if(F.col("o") > 0).alias("o"))
    totals = words.agg(
        F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum(F.least("t", d)).alias("t_free"), F.sum(F.least("o", d)).alias("o_free")
    ).first()
    size = {c: float(totals[c] or 0) + 1 for c in ("t", "o", "t_free", "o_free")}
    share = {c: size[f"{c}_free"] / size[c] for c in ("t", "o")}
    frequent = words.where(F.greatest("t", "o") > d).toPandas()
    common = (frequent["t"] + frequent["o"]) / (size["t"] + size["o"])

    def word_share(c: str) -> np.ndarray:
        return np.maximum(frequent[c] - discount, 0) / size[c] + share[c] * common

    # How much likelier than the shared estimate each class makes a word; those no more frequent than the discount differ alike.
    rare = (share["t"], share["o"])
    known = dict(zip(frequent["word"], zip(word_share("t") / common, word_share("o") / common, strict=True), strict=True))
    contexts = (
        pairs.groupBy("before")
        .agg(F.sum("t").alias("t"), F.sum("o").alias("o"), F.sum(F.least("t", d)).alias("t_free"), F.sum(F.least("o", d)).alias("o_free"))
        .where("t_free < t or o_free < o")
        .toPandas()
        .set_index("before")
    )
    fallback = {c: ((contexts[f"{c}_free"] + 1) / (contexts[c] + 1)).to_dict() for c in ("t", "o")}
    total = {c: (contexts[c] + 1).to_dict() for c in ("t", "o")}
    often = pairs.where(F.greatest("t", "o") > d).toPandas()
    ratios = []
    for before, word, t, o in often.itertuples(index=False):
        # The shared count of the pair itself takes up the discount. Falling back to its words instead would make every
        # pair just above the discount in one class and just below it in the other look telling.
        shared = (t + o) / (total["t"][before] + total["o"][before])
        likely = [
            max(n - discount, 0) / total[c][before] + fallback[c][before] * shared * known.get(word, rare)[k]
            for k, (c, n) in enumerate((("t", t), ("o", o)))
        ]
        ratios.append(np.log(likely[0] / likely[1]))

    def table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], np.asarray(values, float)[order]

    # A pair may say no more than the most telling word: copies of one text can make a pair of common words look telling.
    word_ratio = np.log(word_share("t") / word_share("o"))
    bound = float(np.abs(word_ratio).max()) if len(frequent) else 0.0
    hashed = pair_hashes(often["before"].to_numpy(np.int64).view(np.uint64), often["word"].to_numpy(np.int64).view(np.uint64))
    return Evidence(
        *table(frequent["word"].to_numpy(), word_ratio),
        float(np.log(share["t"] / share["o"])),
        *table(contexts.index.to_numpy(), np.log([fallback["t"][b] / fallback["o"][b] for b in contexts.index])),
        *table(hashed.view(np.int64), np.clip(np.array(ratios, float), -bound, bound)),
    )


def fit_curve(values: np.ndarray, labels: np.ndarray, counts: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from passage scores to probabilities, lightly held to zero.

    Each value stands for ``counts`` documents.
    """
    inputs = np.column_stack((values, np.ones(len(values))))
    weights = np.zeros(2)

    def loss(tried: np.ndarray) -> float:
        return (counts * (np.logaddexp(0, inputs @ tried) - labels * (inputs @ tried))).sum() + 0.005 * tried @ tried

    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (guess - labels)) + 0.01 * weights
        bend = (inputs * (counts * guess * (1 - guess))[:, None]).T @ inputs + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        # A full step can overshoot when the classes are almost apart.
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return float(weights[0]), float(weights[1])


def _score(batches: Iterator[pa.RecordBatch], evidence: Evidence) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array(passage_scores(batch.column(1), evidence), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "passage"])


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document between 0 and 1, higher the likelier it is toxic.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); further columns are
    ignored. At most 2,000 labelled documents of each class are learned from, those whose hashed ids come first; they stand
    for all labelled documents of their class, so scores keep to the share of toxic documents at every size. Null and empty
    texts score as passages without evidence. If a class has no labelled document, all scores are equal.
    Returns ``doc_id`` and ``score``, one row per document; an empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = stored_copy(
        labels.where("doc_id is not null and toxic in (0, 1)").join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    known = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for kind in (0, 1)
    ]
    sample = stored_copy(documents.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled")
    evidence = learn_evidence(sample)
    score = partial(_score, evidence=evidence)
    fitted = (
        sample.select(F.col("toxic").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, passage double").toPandas()
    )
    toxic = fitted["doc_id"].to_numpy(float)
    stands_for = [max(1.0, known.get(kind, 0) / SAMPLE_PER_CLASS) for kind in (0, 1)]
    slope, intercept = fit_curve(fitted["passage"].to_numpy(), toxic, np.where(toxic == 1, stands_for[1], stands_for[0]))
    return documents.mapInArrow(score, "doc_id long, passage double").select(
        "doc_id", (1 / (1 + F.exp(-(F.col("passage") * slope + intercept)))).alias("score")
    )


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents`` of a folder of tables; labels of the held-out quarter are not used."""
    labels = read_parquet(spark, table_path(data_dir, "labels")).where(~held_out())
    scores = toxicity_scores(read_parquet(spark, table_path(data_dir, "documents")), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
