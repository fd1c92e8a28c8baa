"""The stored balance history against one daily balance over the whole span."""

from __future__ import annotations

import dataclasses
import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.operators.availability import expand_daily
from shelfwise.params import ReportParams
from shelfwise.plans import history
from shelfwise.plans.history import merge_balance_history
from shelfwise.sources import read_tables
from tests import golden

FIRST, MIDDLE, LAST = date(2024, 3, 3), date(2024, 3, 6), date(2024, 3, 10)


def _once(t):
    return sorted(ops.daily_balance(t, ReportParams.for_days(FIRST, LAST)).collect())


def test_merges_equal_one_computation(spark, scratch):
    t = golden.build_tables(spark)
    table = os.path.join(scratch, "history")
    merge_balance_history(t, golden.PARAMS, table, FIRST, MIDDLE)
    merged = merge_balance_history(t, golden.PARAMS, table, MIDDLE + timedelta(days=1), LAST)
    assert sorted(merged.collect()) == _once(t)
    again = merge_balance_history(t, golden.PARAMS, table, MIDDLE + timedelta(days=1), LAST)
    assert sorted(again.collect()) == _once(t)


def test_late_line_restates_stored_days(spark, scratch):
    rows = golden.move_line_rows()
    # A made-up receipt for product 3 dated on 2024-03-04 but recorded on 2024-03-09.
    late = (len(rows) + 1, 3, 4, 4, 5, "done", datetime(2024, 3, 4, 10, 0), golden._dec("7"),
            datetime(2024, 3, 9, 8, 0))
    full = golden.build_tables(spark, move_lines=rows + [late])
    early = dataclasses.replace(full, move_lines=full.move_lines.where(F.col("create_date") <= "2024-03-06 23:59:59"))
    table = os.path.join(scratch, "history")
    merge_balance_history(early, golden.PARAMS, table, FIRST, MIDDLE)
    merged = merge_balance_history(full, golden.PARAMS, table, MIDDLE + timedelta(days=1), LAST)
    assert sorted(merged.collect()) == _once(full)
    running = {r.day: r.running_qty for r in merged.where(F.col("product_id") == 3).collect()}
    assert running[date(2024, 3, 5)] == 37


def test_earlier_window_rebuilds(spark, scratch):
    t = golden.build_tables(spark)
    table = os.path.join(scratch, "history")
    merge_balance_history(t, golden.PARAMS, table, MIDDLE, LAST)
    merged = merge_balance_history(t, golden.PARAMS, table, FIRST, MIDDLE)
    assert sorted(merged.collect()) == _once(t)


def test_days_are_built_without_reading_the_tables_again(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    window = ReportParams.for_days(date(2024, 6, 1), date(2024, 6, 7))
    days = expand_daily(*history._flows(t, window), window)
    assert "parquet" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_products_that_come_back_refill_the_table(spark, scratch):
    t = golden.build_tables(spark)
    without_products = dataclasses.replace(t, products=t.products.withColumn("active", F.lit(False)))
    table = os.path.join(scratch, "history")
    merge_balance_history(t, golden.PARAMS, table, FIRST, LAST)
    merge_balance_history(without_products, golden.PARAMS, table, FIRST, LAST)
    assert sorted(merge_balance_history(t, golden.PARAMS, table, MIDDLE, LAST).collect()) == _once(t)


def test_repeated_products_and_missing_quantities(spark, scratch):
    rows = golden.move_line_rows()
    # Made-up lines: a receipt of product 6 without a quantity, one of product 13 entered twice.
    odd = [(len(rows) + k, product, 4, 4, 5, "done", datetime(2024, 3, 5, 9, 0), quantity, datetime(2024, 3, 5, 9, 0))
           for k, product, quantity in ((1, 6, None), (2, 13, golden._dec("2")), (3, 13, golden._dec("2")))]
    t = golden.build_tables(spark, move_lines=rows + odd)
    repeated = dataclasses.replace(t, products=t.products.union(t.products.where("id = 13")))
    table = os.path.join(scratch, "history")
    merge_balance_history(repeated, golden.PARAMS, table, FIRST, MIDDLE)
    merged = merge_balance_history(repeated, golden.PARAMS, table, FIRST, LAST)
    assert sorted(merged.collect()) == _once(t)
    assert {r.running_qty for r in merged.where("product_id = 13 AND day >= '2024-03-05'").collect()} == {4}
