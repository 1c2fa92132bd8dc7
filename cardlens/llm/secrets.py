"""Credentials in texts: known forms, and other strings that look drawn at random.

Long strings of letters and digits are read in the narrowest usual encoding that holds them. Three tests ask whether
their symbols could come from a random source: chi-squared uniformity over the alphabet, the number of runs above and
below its middle, and the correlation of neighbours. Strings are then called ordinary while keeping the false discovery
rate among strings of like length, as long strings give the tests more power; the others are reported as random.

All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

#: Known forms by kind; a match counts if group 2 of ``assign``, or else the whole match, is long enough.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
#: Strings that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Encodings from narrow to wide: name, strings it holds, alphabet.
ENCODINGS = [
    ("hex", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    ("base32", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
]
#: Share of strings called ordinary that may be random after all.
FALSE_DISCOVERIES = 0.05
#: Bins of the p-values, per factor of ten.
BINS = 10


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right as ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, end: int, kind: string, value: string>>")
    begin = F.struct(F.lit(0).alias("end"), none.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda value, before: F.struct(value.alias("value"), before.alias("before")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, begin, step, lambda state: state["spans"])).otherwise(none)


def _tail(deviation: Column) -> Column:
    """Chance that a standard normal value exceeds ``deviation``, to about four digits."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), deviation))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """Chance that a random string of the same encoding and length looks as odd as ``value`` in any of the tests."""
    result = None
    for _, pattern, alphabet in reversed(ENCODINGS):
        size = len(alphabet)
        symbols = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), _symbol(alphabet))
        count = F.length(value).cast("double")
        parts = [F.size(F.filter(symbols, _between(size * k // 4, size * (k + 1) // 4))) for k in range(4)]
        shares = [(size * (k + 1) // 4 - size * k // 4) / size for k in range(4)]
        chi = sum(((p - count * s) * (p - count * s) / (count * s) for p, s in zip(parts, shares, strict=True)), F.lit(0.0))
        # The cube root of chi-squared over its three degrees of freedom is nearly normal.
        uniform = _tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
        pairs = F.zip_with(F.slice(symbols, F.lit(1), F.length(value) - 1), F.slice(symbols, F.lit(2), F.length(value) - 1), _pair(size))
        changes = F.size(F.filter(pairs, lambda p: p["turn"]))
        runs = 2 * _tail(F.abs(changes - (count - 1) / 2) / F.sqrt((count - 1) / 4))
        spread = (size * size - 1) / 12
        together = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["product"])
        serial = 2 * _tail(F.abs(together) / (spread * F.sqrt(count - 1)))
        chance = F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))
        result = chance if result is None else F.when(value.rlike(pattern), chance).otherwise(result)
    return result


def _symbol(alphabet: str):
    return lambda sign: F.instr(F.lit(alphabet), sign) - 1


def _between(low: int, high: int):
    return lambda symbol: (symbol >= low) & (symbol < high)


def _pair(size: int):
    middle = (size - 1) / 2

    def pair(one: Column, two: Column) -> Column:
        return F.struct(((one > middle) != (two > middle)).alias("turn"), ((one - middle) * (two - middle)).alias("product"))

    return pair


def ordinary_limits(tested: DataFrame) -> DataFrame:
    """For each class of length the least bin of evidence from which strings count as ordinary.

    ``tested`` has ``length_class`` and ``evidence``, ten times the negative decimal logarithm of the p-value. This is the
    step-up rule for false discoveries on binned p-values, so only counts per bin are brought together.
    """
    down = Window.partitionBy("length_class").orderBy(F.desc("evidence"))
    whole = Window.partitionBy("length_class")
    return (
        tested.groupBy("length_class", "evidence")
        .agg(F.count(F.lit(1)).alias("strings"))
        .withColumn("reached", F.sum("strings").over(down) / F.sum("strings").over(whole))
        .where(F.pow(F.lit(10.0), -F.col("evidence") / BINS) <= FALSE_DISCOVERIES * F.col("reached"))
        .groupBy("length_class")
        .agg(F.min("evidence").alias("ordinary_from"))
    )


def secret_spans(documents: DataFrame) -> DataFrame:
    """Find credentials in every text.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Returns one row per input row: ``doc_id`` and
    ``spans``, an array of ``start``, ``end`` (code points, end exclusive) and ``kind``: ``assign``, ``access`` and ``hex``
    for known forms, ``random`` for other strings that look random, ordered by start and kind. Null and empty texts have
    no spans; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def long_enough(kind: str) -> Column:
        pattern, least = FORMS[kind]
        counted = (lambda v: F.regexp_extract(v, pattern, 2)) if kind == "assign" else (lambda v: v)
        return F.filter(match_spans(text, pattern, kind), lambda span: F.length(counted(span["value"])) >= least)

    scanned = stored_copy(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.concat(*(long_enough(kind) for kind in FORMS)).alias("known"),
            match_spans(text, CANDIDATE, "random").alias("candidates"),
        ),
        "secrets",
    )
    apart = F.filter(
        "candidates",
        lambda c: ~F.exists("known", lambda span: (span["start"] < c["end"]) & (c["start"] < span["end"])),
    )
    evidence = F.floor(-BINS * F.log10(F.greatest(F.col("chance"), F.lit(1e-30)))).cast("int")
    tested = (
        scanned.where(F.size("candidates") > 0)
        .select("row", F.explode(apart).alias("span"))
        .withColumn("chance", randomness(F.col("span.value")))
        .select("row", "span", F.floor(F.log2(F.length("span.value"))).alias("length_class"), evidence.alias("evidence"))
    )
    random = (
        tested.join(F.broadcast(ordinary_limits(tested)), "length_class", "left")
        .where("ordinary_from is null or evidence < ordinary_from")
        .groupBy("row")
        .agg(F.collect_list("span").alias("random"))
    )
    order = [*FORMS, "random"]
    rank = F.array(*(F.lit(kind) for kind in order))
    spans = F.transform(
        F.concat("known", F.coalesce("random", F.array().cast(scanned.schema["known"].dataType))),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return scanned.join(random, "row", "left").select(
        "doc_id", F.transform(F.array_sort(spans), lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans")
    )


def secret_report(spark, data_dir: str) -> DataFrame:
    """Credentials in the ``documents`` of a folder of tables: counts and a checksum of known forms, and all spans."""
    found = secret_spans(read_parquet(spark, table_path(data_dir, "documents")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
