"""Hand-worked feature values on a small table with missing keys and bad money text."""

import statistics

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cardlens.operators.derived import zscore
from cardlens.operators.entity_stats import attach, client_spending_stats
from cardlens.plans.features import build_features, build_model_features, model_features, profile_numbers, profile_rows

# Eight made-up payments: a day boundary, a refund, a thousands comma, junk
# money text and one row each without client or merchant.
ROWS = [
    (1, "2023-12-23 23:00:00", 10, 2, "$10.00"),
    (2, "2023-12-24 01:00:00", 10, 10, "$20.00"),
    (3, "2023-12-25 09:00:00", 2, 2, "$1,000.00"),
    (4, "2023-12-26 12:00:00", 10, 2, "$-30.00"),
    (5, "2023-12-27 12:00:00", 2, 10, "oops"),
    (6, "2023-12-28 12:00:00", None, 2, "$5.00"),
    (7, "2023-12-29 12:00:00", 10, None, "$40.00"),
    (8, "2023-12-31 23:30:00", 2, 10, "$200.00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(ROWS, "id_x long, date string, client_id_x long, merchant_id long, amount string")
    return df.withColumn("date", df["date"].cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def featured(raw):
    return {r["id_x"]: r for r in build_features(raw).collect()}


def test_rows_without_keys_drop_out(featured):
    assert sorted(featured) == [1, 2, 3, 4, 5, 8]
    assert featured[5]["amount"] is None


def test_client_statistics(featured):
    c2, c10 = featured[3], featured[1]
    assert (c2["avg_spending"], c2["min_spending"], c2["max_spending"], c2["transaction_count"]) == (600, 200, 1000, 3)
    assert (c10["avg_spending"], c10["min_spending"], c10["max_spending"], c10["transaction_count"]) == (10, -30, 40, 4)
    assert (c2["client_id_encoded"], c10["client_id_encoded"]) == (0, 1)


def test_merchant_statistics(featured):
    m2, m10 = featured[1], featured[2]
    assert m2["avg_merchant_spending"] == pytest.approx(326.666667, abs=1e-6)
    assert (m2["min_merchant_spending"], m2["max_merchant_spending"], m2["merchant_transaction_count"]) == (-30, 1000, 3)
    assert (m10["avg_merchant_spending"], m10["min_merchant_spending"], m10["max_merchant_spending"]) == (110, 20, 200)
    assert m10["merchant_transaction_count"] == 3
    assert (m2["merchant_id_encoded"], m10["merchant_id_encoded"]) == (0, 1)


def test_zscore_uses_surviving_rows(featured):
    # Mean 240 and sample deviation 433.993088 over the five parsed amounts.
    assert featured[3]["amount_normalized"] == pytest.approx((1000 - 240) / 433.993088, rel=1e-7)


def test_calendar_fields(featured):
    assert (featured[1]["day_of_week"], featured[1]["hour_of_day"], featured[1]["month"]) == (5, 23, 12)
    assert featured[3]["day_of_week"] == 0


def test_model_features(raw):
    rows = {r["id_x"]: r for r in build_model_features(build_features(raw)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 8]
    expected = {
        1: (5, 0, 10, 3, True, 0),
        2: (6, 0, 15, 3, True, 0),
        3: (0, 1, 1000, 2, False, 1),
        4: (1, 2, 0, 3, False, 0),
        8: (6, 8, 600, 2, True, 1),
    }
    for key, (dow, days, weekly, freq, weekend, holiday) in expected.items():
        r = rows[key]
        assert r["day_of_week"] == dow
        assert r["days_since_start"] == days
        assert r["weekly_avg"] == pytest.approx(weekly)
        assert r["transaction_frequency"] == freq
        assert r["is_weekend"] is weekend
        assert r["holiday_indicator"] == holiday


def test_missing_required_column_is_named(raw):
    with pytest.raises(KeyError, match="merchant_id"):
        build_features(raw.drop("merchant_id"))


def test_row_type_is_plain(featured):
    assert isinstance(featured[1], Row)


@pytest.mark.parametrize("values", [[0.0001, 0.0002, 0.0003], [1.2e23, 5.0, None, -7.0], [1e9, 1e9 + 1e-3, 1e9 + 2e-3], [4.0, 4.0], [4.0]])
def test_zscore_of_amounts_of_any_size(spark, values):
    got = [row[1] for row in zscore(spark.createDataFrame([(v,) for v in values], "amount double")).collect()]
    known = [v for v in values if v is not None]
    deviation = statistics.stdev(known) if len(known) > 1 else 0
    want = [(v - statistics.mean(known)) / deviation if v is not None and deviation else None for v in values]
    assert got == [w if w is None else pytest.approx(w, rel=1e-6, abs=1e-6) for w in want]


def test_small_statistics_do_not_move_the_rows(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.range(50).selectExpr("id % 5 as client_id_x", "id * 1.0D as amount")
        told = attach(rows, client_spending_stats(rows), "client_id_x")
        plan = told._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert told.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_profile_numbers_parse_the_payments_once(spark, sf0001):
    numbers = profile_numbers(spark, sf0001)
    assert not [name for name in numbers.inputFiles() if "card_payments" in name]
    # Means may differ in their last bits, as the order of sums is not fixed.
    columns = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in numbers.dtypes]
    expected = profile_rows(spark, sf0001).select(*columns)
    assert numbers.select(*columns).exceptAll(expected).count() == 0 == expected.exceptAll(numbers.select(*columns)).count()


def test_zscore_sums_without_decimals(spark):
    """Decimals of this size are summed one object at a time, several times slower than whole numbers."""
    plan = zscore(spark.createDataFrame([(1.0,), (2.0,)], "amount double"))._jdf.queryExecution().optimizedPlan().toString()
    assert "floor" in plan.lower() and "decimal" not in plan.lower()


def test_profile_numbers_are_joined_to_labels_before_the_features(spark, sf0001):
    numbers = profile_numbers(spark, sf0001)
    assert numbers.columns[-1] == "target" and 0 < numbers.where("target is not null").count() < numbers.count()
    assert not any("fraud_labels" in file for file in numbers.inputFiles())
