"""Streaming jobs over a landing folder filled in steps, with a restart in between."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cardlens.sources.tables import read_payments
from cardlens.streaming import jobs


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """Split the small payment table into six files, keeping its stored (posting) order."""
    root = tmp_path_factory.mktemp("landing")
    stored_order = Window.orderBy(F.col("_metadata.row_index"))
    raw = read_payments(spark, sf0001).withColumn("_slot", F.ntile(6).over(stored_order))
    for slot in range(1, 7):
        raw.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(str(root / f"part{slot}"))
    return root, raw.drop("_slot")


def _fill(root, target, upto):
    os.makedirs(target, exist_ok=True)
    for slot in range(1, upto + 1):
        src = root / f"part{slot}"
        for name in os.listdir(src):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(target, f"{slot}-{name}")):
                os.link(src / name, os.path.join(target, f"{slot}-{name}"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _same(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def test_clean_stream_appends_each_row_once(spark, landing, tmp_path):
    root, raw = landing
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    _fill(root, source, 2)
    jobs.clean_payments_job(spark, source, work, max_files=1)
    jobs.clean_payments_job(spark, source, work, max_files=1)
    _fill(root, source, 6)
    got = jobs.clean_payments_job(spark, source, work, max_files=4)
    assert got.count() == raw.count()
    assert got.where(F.col("client_id_x").isNull()).count() == 0
