"""All stages of the corpus pipeline, one after another, on made-up documents."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "river stone light amber winter paper garden engine silver coast night morning copper valley thunder meadow".split()


def prose(rng, count):
    return " ".join(f"{w}{n}" for w, n in zip(rng.choice(WORDS, count), rng.integers(0, 60, count), strict=True))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with known faults, and columns named like those that the operators make."""
    rng = np.random.default_rng(11)
    rows, toxic = [], []
    for number in range(400):
        text = prose(rng, 60)
        toxic.append(int(number % 8 == 0))
        rows.append((number, f"vile scoundrel {text} vile scoundrel" if toxic[-1] else text))
    item, base = prose(rng, 30), prose(rng, 200)
    more = {
        "leak": [(1000, f"{prose(rng, 40)} {item} {prose(rng, 40)}")],
        "copies": [(1010, base), (1011, base), (1012, base + " end")],
        "personal": [(1020, f"{prose(rng, 30)} write to ann.lee@example.com {prose(rng, 30)}")],
        "odd": [(1030, None), (1031, ""), (None, "a text without an id"), (1032, prose(rng, 40_000))],
        "twice": [(1040, prose(rng, 50)), (1040, prose(rng, 50))],
    }
    rows += [row for part in more.values() for row in part]
    folder = str(tmp_path_factory.mktemp("corpus"))
    names = "doc_id long, text string, rejected_id long, score double, kept boolean, spans string"
    spark.createDataFrame([(*row, 1, 0.5, False, "x") for row in rows], names).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, t) for n, t in enumerate(toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, toxic


def test_stages_drop_what_they_should_and_keep_the_rest(spark, corpus):
    folder, rows, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [row[0] for row in rows]
    gone = {
        "toxicity": {n for n, t in enumerate(toxic) if t},
        "near_duplicates": {1011, 1012},
        "benchmark_leaks": {1000},
        "personal_data": set(),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored_copy(stage(spark, docs, folder), name)
        left = [n for n in left if n not in gone[name]]
        assert docs.columns == columns
        assert sorted(r.doc_id or -1 for r in docs.collect()) == sorted(n or -1 for n in left), name
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert "ann.lee" not in texts[1020]
    assert texts[1032] == dict(rows)[1032]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(left)


def test_no_documents(spark, corpus, tmp_path):
    folder, _, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
