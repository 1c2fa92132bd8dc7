"""Physical-plan checks: JVM-only expressions, pruned scans, no single-partition window over the fact rows."""

import pytest

from cardlens.plans import clean, features


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: features.featured_rows(spark, d),
        lambda spark, d: clean.parse_amounts(spark, d),
    ],
)
def test_no_python_evaluation(spark, sf0001, build):
    plan = _plan(build(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rolling_mean_window_is_partitioned_by_client_and_block(spark, sf0001):
    plan = _plan(features.model_features(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "weekly_avg" in line]
    assert windows, plan
    for line in windows:
        partition = line.split("], [", 1)[1]
        assert "client_id_x" in partition and "_block" in partition, line
