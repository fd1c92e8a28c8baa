"""Physical plans: no Python in the hot path, two ledger scans, pushed filters, bounded windows."""

from __future__ import annotations

import os
import re

import pytest

from shelfwise import operators as ops
from shelfwise.params import ReportParams
from shelfwise.sources import read_tables


def formatted(df) -> str:
    """The text ``explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    df = ops.adu_dii(t, ReportParams(end_date="2024-06-30 12:00:00", period_days=90))
    return formatted(df) + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_udf(plan):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_two_ledger_scans(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    df = ops.adu_dii(t, ReportParams(end_date="2024-06-30 12:00:00", period_days=90))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    scans = re.findall(r"Relation \[[^\]]*\] parquet", text)
    ledger_scans = [s for s in scans if "qty_done" in s]
    assert len(ledger_scans) == 2


def test_trend_reads_the_ledger_twice(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    df = ops.adu_trend(t, ReportParams(end_date="2024-06-30 12:00:00", period_days=30))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    scans = [s for s in re.findall(r"Relation \[[^\]]*\] parquet", text) if "qty_done" in s]
    assert len(scans) == 2


def test_filters_reach_the_ledger_scan(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    df = ops.daily_moves(t, ReportParams(end_date="2024-06-30 12:00:00", period_days=90))
    text = formatted(df)
    assert "EqualTo(state,done)" in text and "LessThanOrEqual(date," in text
    ledger_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "qty_done" in line]
    assert ledger_schema and all("create_date" not in line and "picking_id" not in line for line in ledger_schema)


def test_windows_are_partitioned(plan):
    specs = [line for line in plan.splitlines() if line.strip().startswith("Arguments:") and "windowspecdefinition" in line]
    assert specs and all("product_id" in line for line in specs)


def test_ledger_check_does_not_shuffle_the_ledger(spark, data_dir):
    from shelfwise.operators import quality

    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    text = formatted(quality.ledger_validation(t))
    assert "Exchange" not in text.replace("BroadcastExchange", "")
    joins = [line for line in text.splitlines() if line.startswith("(") and "BroadcastHashJoin" in line]
    assert len(joins) == 4


def test_daily_grid_is_neither_shuffled_nor_sorted(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    df = ops.daily_balance(t, ReportParams(end_date="2024-06-30 12:00:00", period_days=90))
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, grid, below = plan.partition("Generate explode(sequence")
    assert grid and "Exchange" not in above and "Sort" not in above
    assert below.count("qty_done") and below.count("stock_move_line.parquet") == 1


def test_backtest_shuffles_no_row_per_period(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    text = formatted(ops.usage_backtest(t, ReportParams(end_date="2024-12-31"), [7, 30]))
    dealt_by = {key for keys in re.findall(r"hashpartitioning\(([^)]*)\)", text) for key in re.findall(r"(\w+)#", keys)}
    # The grouping expression is the day.
    assert "product_id" in dealt_by and dealt_by <= {"product_id", "day", "_groupingexpression", "picking_id", "period_days"}


def test_statement_months_are_dealt_to_many_tasks(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as with a large catalogue
    try:
        plan = ops.stock_statement(t, ReportParams(end_date="2024-12-31"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"Exchange hashpartitioning\(product_id#\d+L, {tasks}\), REPARTITION_BY_NUM", plan)
