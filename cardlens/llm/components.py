"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored_copy


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    return tuple(row)


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Join the neighbours of every node to the smallest node among it and them.

    With ``smaller_only`` the smaller neighbours and the node itself move, else the larger neighbours.
    """
    ends = links.select("node", F.col("root").alias("other"))
    if not smaller_only:
        ends = ends.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("other")))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    moved = ends.join(least, "node")
    if smaller_only:
        moved = moved.select(F.col("other").alias("node"), "root").unionByName(least)
    else:
        moved = moved.where("other > node").select(F.col("other").alias("node"), "root")
    return moved.where("node > root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has the integer columns ``node`` and ``root``, in either order and with repeats. Returns one row
    (``node``, ``root``) for each node that is not itself the smallest of its component. No links give no rows.
    Every round is a few equi-joins; its result is written to the shared folder, so lost executors cost one round.
    """
    links = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).where("node > root")
    links = stored_copy(links.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = stored_copy(_stars(_stars(links, smaller_only=False), smaller_only=True), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links
