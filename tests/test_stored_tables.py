"""Stored tables: versions by batch, row order, and CSV without a schema."""

from cardlens.plans.clean import clean_payments
from cardlens.plans.upsert import stored_stats, upsert_batch
from cardlens.streaming.store import EpochStore


def test_newest_epoch_may_be_empty(spark, tmp_path):
    store = EpochStore(str(tmp_path / "store"))
    assert store.newest_epoch(spark) is None
    store.write(spark.range(3), 0)
    store.write(spark.range(3).where("id > 5"), 1)
    assert store.newest_epoch(spark).count() == 0
    assert store.newest_epoch(spark, before=1).count() == 3
    assert store.newest_epoch(spark, before=0) is None


def test_upserts_in_any_order_and_repeated(spark, tmp_path):
    store = EpochStore(str(tmp_path / "clients"))
    schema = "client_id_x long, amount double"
    second, first = [(1, 5.0), (2, None)], [(1, 1.0)]
    for batch, rows in ((2, second), (1, first), (2, second)):
        upsert_batch(store, spark.createDataFrame(rows, schema), batch)
    got = {tuple(row) for row in stored_stats(store, spark).collect()}
    assert got == {(1, 3.0, 1.0, 5.0, 2), (2, None, None, None, 1)}


def test_clean_payments_come_in_posting_order(spark, sf001):
    times = [row[0] for row in clean_payments(spark, sf001).select("timestamp").collect()]
    known = [time for time in times if time is not None]
    assert len(known) < len(times) and times[: len(known)] == sorted(known)
