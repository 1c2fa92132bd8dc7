"""Allow or block web pages by their address: rules first, and a learned model where no rule fits.

The model is a logistic regression on hashed runs of three characters of host and path. It learns from a small table of
labelled addresses.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.session import stored_copy
from cardlens.sources.tables import read_parquet, table_path

#: Verdicts on hosts with all their subdomains, and the beginning of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Labelled addresses that the model learns from, at most; half of them for each label.
SAMPLE_ADDRESSES = 5_000
#: Buckets of the hashed character runs.
FEATURES = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_features(addresses: DataFrame) -> DataFrame:
    address = F.concat(F.lit("^"), "host", F.lit("|"), "path", F.lit("$"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(address) - 2, F.lit(1))), lambda at: F.substring(address, at, F.lit(3)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="runs", outputCol="features").transform(
        addresses.withColumn("runs", runs)
    )


def judge_addresses(addresses: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``blocked``, the probability that an address is to be blocked, to a table with ``host`` and ``path``.

    ``labelled`` has ``host``, ``path`` and ``label`` (1 for blocked, 0 for allowed). An address counts once, however many
    rows it has, with the label that most of them have. At most 2,500 addresses of each label are used, those whose hashes
    come first; they stand for all addresses of their label. With labels of one kind only, or none, every address gets that
    label, or 0.
    """
    distinct = stored_copy(
        labelled.where("label is not null").groupBy("host", "path").agg((F.avg("label") >= 0.5).cast("double").alias("label")), "addresses"
    )
    counts = {row["label"]: row["count"] for row in distinct.groupBy("label").count().collect()}
    if len(counts) < 2:
        return addresses.withColumn("blocked", F.lit(next(iter(counts), 0.0)))
    share = SAMPLE_ADDRESSES // 2
    allowed, blocked = (
        distinct.where(F.col("label") == kind)
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(share)
        .withColumn("stands_for", F.lit(max(1.0, counts[kind] / share)))
        for kind in (0.0, 1.0)
    )
    sample = stored_copy(allowed.union(blocked), "addresses")
    model = LogisticRegression(maxIter=30, regParam=0.01, probabilityCol="chances", weightCol="stands_for").fit(_with_features(sample))
    judged = model.transform(_with_features(addresses))
    return judged.select(*addresses.columns, vector_to_array("chances")[1].alias("blocked"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict on every row of ``pages`` of a folder of tables; the model learns from the pages that rules decide."""
    host, path = host_and_path(F.col("url"))
    pages = read_parquet(spark, table_path(data_dir, "pages")).select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), RULES))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in RULES.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    labelled = pages.where("rule is not null").withColumn("label", (by_rule == "block").cast("int"))
    by_model = F.when(F.col("blocked") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return judge_addresses(pages, labelled).select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"))
