"""Licence notices in texts, found by votes of word runs for diagonals.

Every run of three words of a document is joined to the places where the same run stands in a template. A match votes
for the diagonal "place in the document minus place in the template": all words of a copied notice vote for one, or,
where words were added or dropped, for neighbouring ones. A span of merged diagonals is a notice if it holds enough different
places of the template, so repeated fragments don't add up, and all words that tell the licence from similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.words import ALPHANUMERIC, find_words, gram_hashes, text_slices, word_hashes
from cardlens.sources.tables import read_parquet, table_path

RUN = 3
#: Share of a template's runs that a notice must have.
LEAST_COVER = 0.6
#: Words that a notice may have gained or lost: diagonals so far apart still belong to it.
DRIFT = 6

#: Short forms that name a licence by themselves wherever their words stand together.
PHRASES = {
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
    "mit": "under the mit license",
}

_GNU = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {} of the license"

#: Opening sentences of public licence texts and their customary notices. Runs in the last column must all be present.
TEMPLATES = [
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ["apache license version", "license version 2"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", []),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", ["attribution noncommercial 4"]),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international", ["attribution noncommercial sharealike"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public", "license version 2"]),
    ("gpl-2", _GNU.format("general public license", "2"), ["gnu general public", "version 2 of"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public", "license version 3"]),
    ("gpl-3", _GNU.format("general public license", "3"), ["gnu general public", "version 3 of"]),
    ("lgpl-2.1", _GNU.format("lesser general public license", "2 1"), ["gnu lesser general", "version 2 1"]),
    ("lgpl-3", _GNU.format("lesser general public license", "3"), ["gnu lesser general", "version 3 of"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", []),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
]


def _runs(batches: Iterator[pa.RecordBatch], runs: bool) -> Iterator[pa.RecordBatch]:
    """Per text its number of words, and the hashes of its runs of words if wanted."""
    for batch in batches:
        counts, hashes = [], []
        for _, text, offsets in text_slices(batch.column(1)):
            words = find_words(text, offsets, ALPHANUMERIC)
            counts.append(np.diff(words.first))
            if runs:
                grams, bounds = gram_hashes(word_hashes(words), words.first, RUN)
                hashes.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64))))
        columns = [batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64())]
        if runs:
            columns.append(pa.concat_arrays(hashes) if hashes else pa.array([], pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs"][: len(columns)])


def _template_runs(spark) -> DataFrame:
    """(run, template, place, label, phrase, size, needed) of all templates; a few hundred rows.

    ``size`` counts a template's runs, and ``needed`` lists the places of those that a notice must have.
    """
    templates = [(label, text, [], True) for label, text in PHRASES.items()] + [(*t, False) for t in TEMPLATES]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(templates))), "text": [t[1] for t in templates]})
    (found,) = _runs(iter([batch]), runs=True)
    rows = []
    for number, (runs, (label, text, needed, phrase)) in enumerate(zip(found.column(2).to_pylist(), templates, strict=True)):
        words = text.split()
        places = [p for p in range(len(runs)) if " ".join(words[p : p + RUN]) in needed]
        rows += [(run, number, place, label, phrase, len(runs), places) for place, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, place int, label string, phrase boolean, size int, needed array<int>")


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per notice: ``doc_id``, ``label``, ``phrase`` (a short form, word for word), ``first_word`` and ``cover``.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Words are lower-cased letters and digits, counted
    from 0. ``cover`` is the share of the template's runs found; short forms must be complete. Null and empty texts have
    no notices. Rows that share an id are reported together.
    """
    runs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_runs, runs=True), "doc_id long, n_words long, runs array<long>"
    )
    votes = (
        runs.select("doc_id", F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(_template_runs(documents.sparkSession)), "run")
        .groupBy("doc_id", "template", "label", "phrase", "size", "needed", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.collect_set("place").alias("places"))
    )
    whole = votes.where("phrase and votes >= size").select(
        "doc_id", "label", "phrase", F.col("diagonal").cast("long").alias("first_word"), F.lit(1.0).alias("cover")
    )
    # The places of a diagonal lie within one length of the template, so those of near diagonals make a span hardly longer.
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    near = F.array_distinct(F.flatten(F.collect_list("places").over(along.rangeBetween(0, DRIFT))))
    spans = (
        votes.where("not phrase")
        .withColumn("places", near)
        .withColumn("cover", F.size("places") / F.col("size"))
        .where((F.col("cover") >= LEAST_COVER) & (F.size(F.array_except("needed", "places")) == 0))
    )
    # Several diagonals of one notice can each begin such a span.
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = (
        spans.withColumn("new", apart.cast("int"))
        .withColumn("notice", F.sum("new").over(along))
        .groupBy("doc_id", "template", "notice", "label", "phrase")
        .agg(F.max("cover").alias("cover"), F.min("diagonal").alias("diagonal"))
        .select("doc_id", "label", "phrase", F.greatest(F.lit(0), "diagonal").cast("long").alias("first_word"), "cover")
    )
    return whole.unionByName(merged)


def license_report(spark, data_dir: str) -> DataFrame:
    """Licence labels of all ``documents`` of a folder of tables, and the places of short forms."""
    documents = read_parquet(spark, table_path(data_dir, "documents")).select("doc_id", "text")
    short = F.col("phrase")

    def labels(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    notices = (
        license_notices(documents)
        .groupBy("doc_id")
        .agg(
            F.count_if(short).alias("n_base"),
            F.min(F.when(short, F.col("first_word"))).alias("first_word"),
            F.max(F.when(short, F.col("first_word"))).alias("last_word"),
            labels(short).alias("base_labels"),
            labels(F.lit(True)).alias("labels"),
            F.max("cover").alias("score"),
        )
    )
    counts = documents.mapInArrow(partial(_runs, runs=False), "doc_id long, n_words long")
    return counts.join(notices, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
