"""Single-operator cases on small tables built here, including edge rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlens.functions.money import parse_money
from cardlens.operators import  spending
from cardlens.operators.cleaning import fill_missing, parse_timestamps, sort_by_time
from cardlens.operators.quantiles import approx_quantiles, exact_quantiles
from cardlens.operators.windows import rolling_mean


def values(spark, xs, name="x", kind="double"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in xs], f"{name} {kind}")


def test_money_rule(spark):
    # Made-up money texts, some deliberately corrupted, for the test.
    texts = ["$1,234.50", "$-77.00", "-$5", "(12.00)", "12d", "", "$12.3O", "N/A", "USD 45.00", "--", None, "+7", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = [r[0] for r in df.select(parse_money("amount")).collect()]
    assert got == [1234.5, -77.0, -5.0, None, None, None, None, None, None, None, None, 7.0, 0.5]


def test_fill_missing_by_type(spark):
    df = spark.createDataFrame([(None, None, None, None)], "a long, b string, date string, z double")
    row = fill_missing(parse_timestamps(df)).first()
    assert (row["a"], row["b"], row["date"], row["z"]) == (0, "0", None, 0.0)


def test_sort_by_time_puts_null_last(spark):
    df = spark.createDataFrame([(1, None), (2, "2020-01-02 00:00:00"), (3, "2020-01-01 00:00:00")], "id_x long, timestamp string")
    got = [r["id_x"] for r in sort_by_time(parse_timestamps(df)).collect()]
    assert got == [3, 2, 1]


def test_rolling_mean_short_windows(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 10)], "c long, t long, amount double")
    got = [r["weekly_avg"] for r in rolling_mean(df, "c", "amount", ["t"]).orderBy("t").collect()]
    assert got == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6]


def test_rolling_mean_across_blocks_matches_window(spark):
    # Three clients, one much larger than the others, and tiny blocks so that
    # the large client spans many blocks.
    rows = [(1 if i % 5 else (2 + i % 2), i, float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "c long, t long, amount double")
    got = rolling_mean(df, "c", "amount", ["t"], block_rows=10).orderBy("t").collect()
    from pyspark.sql import Window

    w = Window.partitionBy("c").orderBy("t").rowsBetween(-6, 0)
    want = df.withColumn("weekly_avg", F.avg("amount").over(w)).orderBy("t").collect()
    assert [r["weekly_avg"] for r in got] == pytest.approx([r["weekly_avg"] for r in want])


def test_threshold_and_anomalies(spark):
    df = values(spark, range(1, 101), "amount")
    t = spending.quantile_threshold(df, "amount", 0.99).first()
    assert t["threshold"] == pytest.approx(99.01) and t["n"] == 100 and t["n_above"] == 1
    assert spending.amount_anomalies(df, "amount").count() == 1


def test_threshold_without_amounts(spark):
    t = spending.quantile_threshold(values(spark, [None, None], "amount"), "amount", 0.99).first()
    assert (t["threshold"], t["n"], t["n_above"]) == (None, 0, 0)


def test_exact_quantiles_with_repeats_and_groups(spark):
    rows = [("a", float(v)) for v in [1, 2, 2, 2, 3, 10]] + [("b", float(v)) for v in range(1, 101)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.99], ["g"]).collect()}
    assert got[("a", 0.5)] == 2.0 and got[("a", 0.99)] == pytest.approx(9.65)
    assert got[("b", 0.25)] == pytest.approx(25.75) and got[("b", 0.99)] == pytest.approx(99.01)


def test_exact_quantiles_beyond_the_size_of_a_sketch(spark):
    x = np.random.default_rng(4).lognormal(0, 3, 120_000)
    x[:50_000] = np.round(x[:50_000])
    probs = [0.0, 0.0005, 0.25, 0.5, 0.98, 0.9995, 1.0]
    df = spark.createDataFrame(pd.DataFrame({"v": np.sort(x), "g": np.arange(len(x)) % 3 == 0})).repartition(7)
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(df, "v", probs).collect()}
    assert [got[p] for p in probs] == pytest.approx(list(np.quantile(x, probs)), rel=1e-12)
    x = np.sort(x)[::3]
    got = {r["prob"]: (r["quantile"], r["n"]) for r in exact_quantiles(df, "v", probs, ["g"]).where("g").collect()}
    assert [got[p][0] for p in probs] == pytest.approx(list(np.quantile(x, probs)), rel=1e-12)
    assert got[0.5][1] == len(x)


def test_approx_quantile_rank_error(spark):
    df = values(spark, range(10000))
    q = approx_quantiles(df, "x", [0.5]).first()["quantile"]
    assert abs(q - 4999.5) <= 0.001 * 10000


def test_top_clients_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None), (3, None), (4, -1.0)], "client_id_x long, amount double")
    got = [(r["rank"], r["client_id_x"], r["total_amount"]) for r in spending.top_clients(df, k=3).collect()]
    assert got == [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 0.0)]


def test_derived_operators(spark):
    from cardlens.operators.derived import calendar_features, days_since_start, encode_category, holiday_flag, weekend_flag

    df = spark.createDataFrame(
        [(1, "2023-12-23 23:00:00", 30), (2, "2023-12-25 09:00:00", 10), (3, "2023-12-31 23:30:00", None)],
        "id_x long, transaction_date string, client_id_x long",
    ).withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    out = {
        r["id_x"]: r
        for r in encode_category(days_since_start(holiday_flag(weekend_flag(calendar_features(df)))), "client_id_x").collect()
    }
    assert (out[1]["day_of_week"], out[1]["hour_of_day"], out[1]["month"], out[1]["is_weekend"]) == (5, 23, 12, True)
    assert (out[2]["holiday_indicator"], out[3]["holiday_indicator"], out[1]["holiday_indicator"]) == (1, 1, 0)
    assert (out[1]["days_since_start"], out[2]["days_since_start"], out[3]["days_since_start"]) == (0, 1, 8)
    assert (out[2]["client_id_x_encoded"], out[1]["client_id_x_encoded"], out[3]["client_id_x_encoded"]) == (0, 1, -1)


def test_invalid_amounts_report(spark):
    from cardlens.operators.cleaning import invalid_amounts

    df = spark.createDataFrame([(3, "oops"), (1, "$1.00"), (2, None), (4, "$12.3O")], "id_x long, amount string")
    assert [r["id_x"] for r in invalid_amounts(df).orderBy("id_x").collect()] == [2, 3, 4]
    assert [r["amount_text"] for r in invalid_amounts(df, n=2).collect()] == [None, "oops"]
