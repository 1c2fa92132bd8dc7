"""Current payments and the jobs on them. Small payment rows here are made up for the tests."""

import datetime
import os
import random

import pytest

from cardlens.operators.versions import current_versions
from cardlens.plans import investigations as jobs
from oracle import assert_matches_sql

CASES = {
    "current_payments": (jobs.current_payments, jobs.CURRENT_PAYMENTS_SQL),
    "monthly_client_statements": (jobs.monthly_client_statements, jobs.MONTHLY_CLIENT_STATEMENTS_SQL),
    "channel_fraud_rates": (jobs.channel_fraud_rates, jobs.CHANNEL_FRAUD_RATES_SQL),
    "compromised_merchants": (jobs.compromised_merchants, jobs.COMPROMISED_MERCHANTS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_sql(spark, data_root, tables, name):
    job, sql = CASES[name]
    data = os.path.join(data_root, tables)
    assert_matches_sql(job(spark, data), sql, data)


def test_current_version_is_one_delivered_row(spark):
    rows = [(1, None, "z", 9), (1, "2020-01-02", None, 5), (1, "2020-01-02", "a", None), (1, "2020-01-01", "b", 7), (2, None, None, None)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        got = current_versions(spark.createDataFrame([*rows, rows[0]], "id_x long, timestamp string, text string, n int")).collect()
        assert {tuple(r)[:4] for r in got} == {(1, "2020-01-02", "a", None), (2, None, None, None)}
        assert sum(r.n_records for r in got) == len(rows) + 1


def test_statement_fills_months_between_payments(spark):
    rows = [(1, datetime.datetime(2020, 1, 31), 10.0), (1, datetime.datetime(2020, 4, 1), -4.0), (None, datetime.datetime(2020, 4, 1), 1.0)]
    got = jobs.statements(spark.createDataFrame(rows, "client_id_x long, date timestamp_ntz, amount double")).orderBy("month").collect()
    assert [(r.month.month, r.n_payments, r.spent, r.refunded, r.net, r.net_change) for r in got] == [
        (1, 1, 10, 0, 10, None), (2, 0, 0, 0, 0, -10), (3, 0, 0, 0, 0, 0), (4, 1, 0, 4, -4, -4),
    ]


def test_fraud_counts_up_to_thirty_days_later(spark):
    fraud = datetime.datetime(2020, 3, 1, 12)
    hours = [-1, 0, 1, 24, 719, 720, 721, 800]
    rows = [(7, h, fraud - datetime.timedelta(hours=h), None) for h in hours] + [(7, 5000, fraud, 1), (8, 1, fraud, 0)]
    got = jobs.exposed_merchants(spark.createDataFrame(rows, "card_id long, merchant_id long, date timestamp_ntz, is_fraud int")).collect()
    assert {r.merchant_id: r.n_followed for r in got} == {-1: 0, 0: 0, 1: 1, 24: 1, 719: 1, 720: 1, 721: 0, 800: 0}
    assert sum(r.lift * r.n_exposures for r in got) / sum(r.n_exposures for r in got) == pytest.approx(1)


def test_payments_delivered_once_are_neither_moved_nor_sorted(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.range(60).selectExpr("nullif(id % 50, 7) as id_x", "string(100 + id) as timestamp")
        current = current_versions(rows)
        once = current._jdf.queryExecution().executedPlan().toString().split("SortAggregate")[0]
        assert "LeftAnti" in once and "SortMergeJoin" not in once
        found = {(r.id_x, r.timestamp, r.n_records) for r in current.collect()}
        assert found == {(None if i == 7 else i, str(i + 150 if i < 10 else i + 100), 2 if i < 10 else 1) for i in range(50)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
