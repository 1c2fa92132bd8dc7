"""Payments and labels delivered as files, and tables that later runs replace. All rows here are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cardlens import schemas
from cardlens.functions.money import parse_money
from cardlens.plans.clean import import_labels
from cardlens.sources.labels import read_label_lookups

COLUMNS = schemas.RAW_PAYMENTS.fieldNames()


def deliver(folder, rows, columns=COLUMNS):
    """Write rows (dicts) as one headed CSV file with the given order of columns."""
    os.makedirs(folder, exist_ok=True)
    lines = [",".join(columns), *(",".join(row.get(c, "") for c in columns) for row in rows)]
    with open(os.path.join(folder, f"{len(os.listdir(folder))}.csv"), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    return str(folder)


def test_money_with_a_line_break_is_no_number(spark):
    texts = ["$5", "$5\n", "$5\r\n", "\n5", "5\n6", "-1,000.5", "5.", ".", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "amount string").select(parse_money("amount")).collect()
    assert [row[0] for row in rows] == [5.0, None, None, None, None, -1000.5, 5.0, None, None]


@pytest.mark.parametrize("split", [1, 20])
def test_label_lookups_in_any_layout(spark, tmp_path, split):
    objects = ['{"7000012": 0, "7000015": 1}', '{\n  "3" : 1,\n  "4":0\n}\n', "{}", " { } \n", "", '{"5":1}']
    large = "{" + ", ".join(f'"{n}": {n % 2}' for n in range(100, 5000)) + "}"
    for n, text in enumerate([*objects, large]):
        (tmp_path / f"{n}.json").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024 // split**4))
    try:
        labels = read_label_lookups(spark, str(tmp_path))
        assert split == 1 or labels.where("id_x >= 100").select(F.spark_partition_id()).distinct().count() > 10
        got = sorted(map(tuple, labels.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(3, 1), (4, 0), (5, 1), *((n, n % 2) for n in range(100, 5000)), (7000012, 0), (7000015, 1)]


def test_other_json_is_refused(spark, tmp_path):
    (tmp_path / "x.json").write_text('{"1": 0, "2": {"nested": 1}}')
    with pytest.raises(Exception, match="not a member of a flat label lookup"):
        read_label_lookups(spark, str(tmp_path)).collect()


def test_label_import_replaces_the_table(spark, tmp_path):
    for n in (1, 2):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "labels.json").write_text(f'{{"{n}": 1}}')
        assert [tuple(r) for r in import_labels(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()] == [(n, 1)]
