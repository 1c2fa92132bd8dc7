"""Global positions and running totals against plain Python on skewed keys."""

import random

from pyspark.sql import functions as F

from cardlens.operators.ranking import global_positions, running_totals


def test_positions_total_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.random(), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, v double, id long")
    got = {r["id"]: r["position"] for r in global_positions(df, [F.col("v"), F.col("id")]).collect()}
    want = {row[2]: i for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == want


def test_grouped_positions_with_hot_group(spark):
    rows = [(0 if i % 3 else i % 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, id long").repartition(5)
    got = {r["id"]: r["p"] for r in global_positions(df, [F.col("g"), F.col("id")], out="p", group=["g"], partitions=6).collect()}
    seen = {}
    for g, i in sorted(rows):
        assert got[i] == seen.get(g, 0)
        seen[g] = seen.get(g, 0) + 1


def test_running_totals_restart_per_group(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "b"]), i, rnd.randint(0, 9)) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, k long, w long")
    out = running_totals(df, [F.col("g"), F.col("k")], {"cum": "w"}, group=["g"], partitions=7).collect()
    got = {(r["g"], r["k"]): r["cum"] for r in out}
    acc = {}
    for g, k, w in sorted(rows):
        acc[g] = acc.get(g, 0) + w
        assert got[(g, k)] == acc[g]


def test_positions_do_not_depend_on_input_partitioning(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(500)], "v long, id long")
    a = {r["id"]: r["position"] for r in global_positions(df.repartition(3), [F.col("v"), F.col("id")]).collect()}
    b = {r["id"]: r["position"] for r in global_positions(df.repartition(11), [F.col("v"), F.col("id")], partitions=4).collect()}
    assert a == b


def test_grouped_positions_leave_the_rows_of_large_groups_spread_out(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.range(400).selectExpr("id % 2 as g", "id")
        ranked = global_positions(df, [F.col("g"), F.col("id")], out="p", group=["g"], partitions=8)
        assert "hashpartitioning(g" not in ranked._jdf.queryExecution().executedPlan().toString()
        assert {(r["id"], r["p"]) for r in ranked.collect()} == {(i, i // 2) for i in range(400)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_few_rows_are_stored_in_one_file(spark):
    ranked = global_positions(spark.range(100).repartition(5), [F.col("id")])
    assert [row["position"] for row in ranked.orderBy("id").collect()] == list(range(100))
    assert len(ranked.inputFiles()) == 1
