"""Quality votes, infilling texts and collocations against plain versions. All texts here are made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cardlens.llm import collocations, infilling, quality

WORDS = "the of and to in that river stone light amber winter paper garden engine silver coast night morning".split()
ODD = [None, "", " ", "x", "a b", "ÄÖ ß é 😀", "tab\tand\nnew  line \r\n", "a mark <S> in it", "<<S", " <P", "word " * 40_000, "y" * 200_000]


def prose(rng, count):
    return " ".join(rng.choice(WORDS, count))


def frame(spark, texts):
    rows = [(n, t, "clash", 7, ("en", None, "fr")[n % 3]) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, score int, lang string")


def plain_infilling(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * n : 8 * n + 8], 16) for n in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return text, len(units), "plain", None, None
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def test_infilling_follows_the_plain_version_and_can_be_undone(spark):
    rng = np.random.default_rng(1)
    texts = ODD + [prose(rng, int(n)) + rng.choice(["", " ", "<", "<S"]) for n in rng.integers(1, 60, 300)]
    out = infilling.infilling_texts(frame(spark, texts))
    rows = out.withColumn("restored", infilling.original_text(out["output"], out["form"])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.output, row.n, row.form, row.prefix_chars, row.middle_chars) == plain_infilling(row.doc_id, text)
        assert row.restored == text
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def plain_collocations(rows, least, reported):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in phrases.items():
        if len(words) == 2 and any(
            100 * b >= 50 * a and q[0] == lang and len(q) == 4 and words in ([*q[1:3]], [*q[2:4]]) for q, b in phrases.items()
        ):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= reported:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.mark.parametrize("reported", [5, 2000])
def test_collocations_match_plain_counts(spark, reported):
    rng = np.random.default_rng(2)
    texts = [t for t in ODD if not t or len(t) < 100] + ["again " * 3000, "EVEN so, even SO. even so; as it were\tas it  were as it were"] * 4
    for _ in range(120):
        text = prose(rng, 60).replace("river", "river stone bridge").replace("amber", "Amber, light").replace("coast", "é coast\n")
        texts.append(text)
    documents = frame(spark, texts)
    rows = collocations.collocations(documents, least=10, reported=reported).orderBy("lang", "rank").collect()
    expected = plain_collocations([(r.lang, r.text) for r in documents.collect()], 10, reported)
    assert len(expected) > 10
    assert [tuple(row) for row in rows] == expected


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 99_999_999_999_999, 99_999_999_999_999, 99_999_999_999_998
    row = spark.createDataFrame([(a, l, r), (10**13 - 1, 10**13, 10**13 + 7)], "a long, l long, r long").select(collocations.cut_score()).collect()
    assert [x[0] for x in row] == [1_000_000 * a * a // (l * r), 1_000_000 * (10**13 - 1) ** 2 // (10**13 * (10**13 + 7))]


def test_nothing_gives_nothing(spark):
    empty = frame(spark, ["x"]).where("false")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert infilling.infilling_texts(empty).count() == 0
    assert collocations.collocations(empty).count() == 0
    assert quality.quality_scores(empty, labels).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    good = [prose(rng, int(n)) for n in rng.integers(10, 200, 240)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:20]] + [" ".join(w for w in rng.choice(WORDS, 6) for _ in range(15)) for _ in range(20)]
    texts = good + bad + ODD
    truth = dict(enumerate([1] * len(good) + [0] * len(bad)))
    labels = [(n, q, "clash") for n, q in truth.items() if n % 3] + [(None, 1, "clash"), (2, None, "clash"), (10**9, 0, "clash")]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    rows = quality.quality_scores(frame(spark, texts), labels).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[n] >= 0.5) == bool(q) for n, q in truth.items() if n % 3 == 0)
    assert scores[len(truth)] == scores[len(truth) + 1] == pytest.approx(1 - sum(1 for n, q in truth.items() if n % 3 and not q) / sum(1 for n in truth if n % 3))


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.3, (90, quality.TERMS)).astype(np.float32)
    labels, stands_for = rng.integers(0, 2, 60), rng.uniform(1, 3, 60)
    electorate = quality.learn_electorate(counts[:60], labels, stands_for)
    for row, score in zip(counts, quality.vote(counts, electorate), strict=True):
        place = row * electorate.weights @ electorate.directions
        near = np.array([place @ t / np.linalg.norm(place) for t in electorate.texts]).round(4)
        voters = np.flatnonzero(near >= np.sort(near)[-quality.NEIGHBOURS])
        shares = np.maximum(near[voters], 1e-4) * stands_for[voters]
        assert score == pytest.approx(shares @ labels[voters] / shares.sum(), abs=0.05)


def test_quality_without_labels_is_undecided(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(frame(spark, ["a", "b"]), labels).collect()} == {0.5}
