"""Quantiles with linear interpolation between order statistics.

``exact_quantiles`` is exact at any size. A sketch first brackets each requested
rank. Further passes count what lies below a bracket and keep only the values
inside it, about two in a thousand, whose counts are then accumulated in value
order. All other values are neither sorted nor stored.

``approx_quantiles`` uses Spark's ``percentile_approx`` sketch; each result is a
value present in the input whose rank is within ``n / accuracy`` of the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ranking import running_totals
from cardlens.session import stored_copy

# Rank error of the approximate quantiles is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000
# Brackets reach this share of all ranks to either side of the requested one, ten times the rank error of their sketch.
BRACKET = 10 / APPROX_ACCURACY
# In smaller groups a bracket could miss a neighbouring value, so all values are accumulated there.
BRACKETED_ROWS = 3 / BRACKET


def _attach(rows: DataFrame, sizes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per group."""
    if group:
        return rows.join(F.broadcast(sizes), list(group))
    return rows.withColumns({c: sizes.select(c).scalar() for c in sizes.columns})


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """One row per group and probability: ``group..., prob, quantile, n``.

    NULL values are ignored; a group without values does not appear. With
    ``weight``, each row stands for that many copies of its value and all values
    are accumulated. Brackets are broadcast, one row per group, so groups should
    be few (columns, classes).
    """
    probs = [float(p) for p in probs]
    v = F.col(value)
    keep = [*group, value] if weight is None else [*group, value, weight]
    rows = df.where(v.isNotNull()).select(*keep)
    if weight is None:
        copies = F.count(F.lit(1))
        edges = [min(max(e, 0.0), 1.0) for p in probs for e in (p - BRACKET, p + BRACKET)]
        sketch = [F.percentile_approx(v, edges, APPROX_ACCURACY).alias("_edges")]
    else:
        copies = F.sum(F.col(weight).cast("long"))
        rows = rows.where(F.col(weight) > 0)
        sketch = []
    sizes = rows.groupBy(*group).agg(copies.alias("n"), *sketch).where(F.col("n") > 0)
    if weight is None:
        # The brackets are used twice, so their pass over the rows is kept.
        sizes = stored_copy(sizes, "brackets")
    placed, below, kept = rows, [], [F.lit(True)] * len(probs)
    if weight is None:
        placed = _attach(rows, sizes, group)
        many = F.col("n") >= BRACKETED_ROWS
        for i, p in enumerate(probs):
            under = many & (v < F.col("_edges")[2 * i]) if p > BRACKET else F.lit(False)
            over = many & (v > F.col("_edges")[2 * i + 1]) if p + BRACKET < 1 else F.lit(False)
            below.append(F.count_if(under))
            kept[i] = ~(under | over)
    # Values inside a bracket are counted one by one. Those below it are only counted, under a NULL value.
    places = [F.when(inside, F.struct(F.lit(i).alias("_i"), v.alias("_v"))) for i, inside in enumerate(kept)]
    inside = placed.where(reduce(or_, kept)).select(*keep, F.inline(F.array_compact(F.array(*places))))
    counts = inside.groupBy(*group, "_i", "_v").agg(copies.alias("_c"))
    if below:
        nothing = F.lit(None).cast(df.schema[value].dataType)
        under = placed.groupBy(*group).agg(F.array(*[F.struct(F.lit(i).alias("_i"), nothing.alias("_v"), n.alias("_c")) for i, n in enumerate(below)]).alias("_under"))
        counts = counts.unionByName(under.select(*group, F.inline("_under")))
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col("_i").asc(), F.col("_v").asc_nulls_first()]
    cum = running_totals(counts, order, {"_cum": "_c"}, group=[*group, "_i"]).where(F.col("_v").isNotNull())
    cum = _attach(cum, sizes.select(*group, "n"), group)
    prob = F.array(*[F.lit(p) for p in probs])[F.col("_i")]
    h = (F.col("n") - 1) * prob
    start = F.col("_cum") - F.col("_c")

    def at(rank):
        return F.max(F.when((start <= rank) & (rank < F.col("_cum")), F.col("_v").cast("double")))

    picked = cum.groupBy(*group, "_i", "n").agg(at(F.floor(h)).alias("_lo"), at(F.ceil(h)).alias("_hi"))
    return picked.select(
        *group, prob.alias("prob"), (F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))).alias("quantile"), "n"
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Like :func:`exact_quantiles` but from the ``percentile_approx`` sketch."""
    arr = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group)
        .agg(arr.alias("_qs"), F.count(F.lit(1)).alias("n"))
    )
    rows = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_qs").alias("quantile"))
    return agg.select(*group, F.inline(rows), "n")
