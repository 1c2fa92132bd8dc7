"""Nearest vectors by cosine: inverted lists, each scanned a few dimensions at a time.

Vectors are dealt into lists by their nearest centre, and a query looks into the lists whose centres are nearest to it.
Within a list all vectors are turned by one random rotation, which spreads their length evenly over the dimensions. The
distance over the first of them then tells the whole distance up to a small error, and a vector is given up as soon as a
test finds it further away than the nearest ones found so far. The scores of those left are computed on the vectors
as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

LISTS = 64
#: Vectors on which centres and the number of lists to look into are fitted, at most.
SAMPLE_VECTORS = 4_096
#: Share of true neighbours that the lists looked into must hold, on the sample.
TARGET_RECALL = 0.98
#: Vectors and queries that one task compares at a time; longer lists are split.
BLOCK_VECTORS = BLOCK_QUERIES = 4_096
#: Dimensions added between two tests, and standard errors by which a vector must be too far.
STEP_DIMENSIONS = 16
STRICTNESS = 2.1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_lists(sample: np.ndarray, neighbours: int) -> tuple[np.ndarray, int]:
    """Centres of the lists, and how many of the nearest ones hold the target share of a vector's neighbours."""
    points = _unit(sample)
    rng = np.random.default_rng(3)
    centres = points[rng.choice(len(points), min(LISTS, len(points)), replace=False)]
    for _ in range(10):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    nearest = (points @ centres.T).argmax(axis=1)
    tried = points[:512]
    close = tried @ points.T
    np.fill_diagonal(close, -2)
    true = np.argsort(-close, axis=1)[:, :neighbours]
    order = np.argsort(np.argsort(-(tried @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(order, nearest[true], axis=1).ravel() + 1
    return centres, int(np.quantile(needed, TARGET_RECALL, method="higher"))


def scan_list(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, neighbours: int) -> Iterator[np.ndarray]:
    """For each query the vectors (by index) that may be among its nearest, after the adaptive scan."""
    size = rotation.shape[0]
    turned, asked = _unit(vectors) @ rotation, _unit(queries) @ rotation
    blocks = [slice(at, min(size, at + STEP_DIMENSIONS)) for at in range(0, size, STEP_DIMENSIONS)]
    columns = [np.ascontiguousarray(turned[:, block]) for block in blocks]
    first = ((asked[:, None, blocks[0]] - columns[0][None, :64]) ** 2).sum(axis=2).argsort(axis=1)[:, : neighbours + 1]
    for query, near in zip(asked, first, strict=True):
        # The first few vectors give a distance that the others must beat; one more in case the query is among them.
        limit = ((turned[near] - query) ** 2).sum(axis=1).max() if len(near) > neighbours else np.inf
        left = np.arange(len(vectors))
        distance = np.zeros(len(vectors))
        for block, column in zip(blocks, columns, strict=True):
            distance = distance + ((column[left] - query[block]) ** 2).sum(axis=1)
            share = block.stop / size
            error = STRICTNESS / np.sqrt(block.stop) if share < 1 else 1e-9
            keep = distance <= limit * share * (1 + error) ** 2 + 1e-12
            left, distance = left[keep], distance[keep]
        if len(left) > neighbours + 1:
            reach = np.partition(distance, neighbours)[neighbours] + 1e-9
            left = left[distance <= reach]
        yield left


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    out = []
    if len(vectors) and len(queries):
        own, asked = (np.stack(side.to_numpy()).astype(float) for side in (vectors["embedding"], queries["asked"]))
        rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(own.shape[1], own.shape[1])))[0]
        ids, lengths = vectors["vec_id"].to_numpy(), np.linalg.norm(own, axis=1)
        for query_id, query, left in zip(queries["query_id"], asked, scan_list(asked, own, rotation, neighbours), strict=True):
            left = left[ids[left] != query_id]
            scores = own[left] @ query / (lengths[left] * np.linalg.norm(query))
            best = np.lexsort((ids[left], -scores))[:neighbours]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 5) -> DataFrame:
    """The nearest ``neighbours`` of every row for which ``is_query`` holds, among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part, nor do rows without an id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (cosine in double precision), ties to the smaller id. The search is
    approximate in which vectors it looks at, never in their scores.
    """
    embedding = F.col("embedding").cast("array<double>")
    fit = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")).where(
        F.col("vec_id").isNotNull() & fit & F.exists("embedding", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    centres, probes = fit_lists(np.stack(sample["embedding"].to_numpy()), neighbours)

    @F.pandas_udf("array<int>")
    def nearest_lists(embeddings: pd.Series) -> pd.Series:
        order = np.argsort(-(_unit(np.stack(embeddings.to_numpy())) @ centres.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :probes].astype(np.int32)))

    dealt = stored_copy(rows.withColumn("lists", nearest_lists("embedding")).withColumn("asks", is_query), "vectors")
    # At most 64 rows: how often each list must be split, on either side.
    blocks = (
        dealt.select("asks", F.posexplode("lists").alias("place", "list"))
        .groupBy("list")
        .agg(
            F.greatest(F.ceil(F.count_if(F.col("place") == 0) / BLOCK_VECTORS), F.lit(1)).cast("int").alias("vector_blocks"),
            F.greatest(F.ceil(F.count_if("asks") / BLOCK_QUERIES), F.lit(1)).cast("int").alias("query_blocks"),
        )
    )
    cell = ["list", "vector_block", "query_block"]

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        return (
            side.join(F.broadcast(blocks), "list")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
            .select(*(F.col(c).alias(f"{own}_{c}") for c in cell), "vec_id", "embedding")
        )

    stored = spread(dealt.select("vec_id", "embedding", F.col("lists")[0].alias("list")), "vector", "query")
    asked = spread(dealt.where("asks").select("vec_id", "embedding", F.explode("lists").alias("list")), "query", "vector")
    found = (
        stored.groupBy(*(f"vector_{c}" for c in cell))
        .cogroup(asked.toDF(*(f"query_{c}" for c in cell), "query_id", "asked").groupBy(*(f"query_{c}" for c in cell)))
        .applyInPandas(partial(_search, neighbours=neighbours), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of each whose id is divisible by 50, in a folder of tables."""
    return nearest_vectors(read_parquet(spark, table_path(data_dir, "embeddings")), F.col("vec_id") % 50 == 0)
