"""Operators on vectors, links and addresses, against plain versions. All rows are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm import nearest_vectors, url_filter
from cardlens.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    chain = [(n + 1, n) for n in range(40)]
    star = [(100, n) for n in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 4)], "node long, root long")
    rows = {r.node: r.root for r in connected_components(links).collect()}
    assert rows == {**{n: 0 for n in range(1, 41)}, **{n: 100 for n in range(101, 140)}}
    assert connected_components(links.where("false")).count() == 0


def test_nearest_vectors_against_all(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32))
    vectors[200:300] = vectors[7]
    rows = [(n, v.tolist(), 1.0) for n, v in enumerate(vectors)]
    odd = [(5000, None, 1.0), (5050, [0.0] * 32, 1.0), (5100, [float("nan")] * 32, 1.0), (5150, [None] + [1.0] * 31, 1.0), (5200, [], 1.0), (None, [1.0] * 32, 1.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        scores = unit @ unit[query]
        scores[query] = -2
        true = np.lexsort((np.arange(1500), -scores.round(12)))[:5].tolist()
        hits += len(set(true) & {r.vec_id for r in own})
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own], atol=1e-12)
    assert hits >= 0.9 * 30 * 5
    assert {r.query_id for r in found} == set(range(0, 1500, 50))
    assert nearest_vectors.nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_addresses_and_rules(spark, tmp_path):
    urls = {
        None: ("", "", None),
        "no scheme": ("", "", None),
        "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None),
        "x://www.example.com/de/?a://b": ("www.example.com", "/de/", "example.com/de/"),
        "x://net": ("net", "", None),
        "x://a.org/fr/\n": ("a.org", "/fr/\n", "org/fr/"),
    }
    rows = [(n, url, "<p>") for n, url in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    for number, expected in enumerate(urls.values()):
        row = found[number]
        assert (row.host, row.path, row.rule) == expected
        assert row.verdict == url_filter.RULES.get(row.rule, row.verdict)
        assert row.verdict in ("allow", "block")


def test_model_generalises_to_unseen_addresses(spark):
    rng = np.random.default_rng(2)
    rows = [(f"{'shop' if n % 2 else 'wiki'}{rng.integers(10**6)}.example", f"/{rng.integers(10**4)}", n % 2) for n in range(600)]
    table = spark.createDataFrame(rows, "host string, path string, label int")
    judged = url_filter.judge_addresses(table.where("label is not null"), table.limit(300)).collect()
    assert sum((r.blocked >= 0.5) == bool(r.label) for r in judged) >= 0.95 * 600


def test_repeated_addresses_do_not_crowd_out_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE_ADDRESSES", 200)
    rng = np.random.default_rng(3)
    rows = [(f"{'shop' if n % 2 else 'wiki'}{rng.integers(10**6)}.example", f"/{rng.integers(10**4)}", n % 2) for n in range(300)]
    table = spark.createDataFrame(rows, "host string, path string, label int")
    first = table.orderBy(F.xxhash64("host", "path")).limit(1)
    copies = first.crossJoin(spark.range(1000)).drop("id")
    judged = url_filter.judge_addresses(table, table.union(copies)).collect()
    assert sum((r.blocked >= 0.5) == bool(r.label) for r in judged) >= 0.95 * 300
