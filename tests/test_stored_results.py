"""Stored results keep all text, and a rerun leaves nothing of the run before."""

from __future__ import annotations

import dataclasses
import os
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise import operators as ops
from shelfwise.plans import backfill
from shelfwise.plans.history import merge_balance_history, read_balance_history
from shelfwise.plans.report import export_result, run_report
from shelfwise.sources import read_tables
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.build_tables(spark)


@pytest.fixture(scope="module")
def without_products(tables):
    """The same tables after every product was switched off."""
    return dataclasses.replace(tables, products=tables.products.withColumn("active", F.lit(False)))


def test_delimited_text_survives(spark, scratch):
    # Made-up names with all that delimited text could lose.
    names = [" Bolt ", "two\nlines", "\\N", 'say "hi", twice', "", None, "back\\slash"]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    back = export_result(df, os.path.join(scratch, "names"), "csv")
    assert [r.NAME for r in back.orderBy("ID").collect()] == names


def test_failed_result_replaces_an_earlier_one(spark, tables, scratch, monkeypatch):
    run_report(spark, tables, golden.PARAMS, scratch, "2024-03-10", results=("adu_dii",))

    def fail(*args, **kwargs):
        raise ValueError("first line\nsecond line " + "x" * 600)

    monkeypatch.setattr(ops, "adu_dii", fail)
    status = run_report(spark, tables, golden.PARAMS, scratch, "2024-03-10", results=("adu_dii",)).first()["status"]
    assert status == "ERROR: first line\nsecond line " + "x" * 600
    assert spark.read.parquet(os.path.join(scratch, "adu_dii")).count() == 0


def test_backfill_replaces_slices_that_become_empty(spark, tables, without_products, scratch):
    day, at = date(2024, 3, 10), time(12, 0)
    assert backfill.adu_dii_backfill(tables, golden.PARAMS, day, day, at, scratch).count() == 11
    again = backfill.adu_dii_backfill(without_products, golden.PARAMS, day, day, at, scratch, replace=True)
    assert again.count() == 0


def test_backfill_tells_parameters_and_end_times_apart(spark, tables, scratch):
    day, at = date(2024, 3, 10), time(12, 0)
    backfill.adu_dii_backfill(tables, golden.PARAMS, day, day, at, scratch)
    short = backfill.adu_dii_backfill(tables, golden.PARAMS.replace(period_days=2), day, day, at, scratch)
    assert {r.calculation_period for r in short.collect()} == {2}
    end = datetime(2024, 3, 10, 12, 0, 0)
    assert backfill.slice_name(end) != backfill.slice_name(end.replace(microsecond=500_000))


def test_history_loses_products_that_are_gone(spark, tables, without_products, scratch):
    table = os.path.join(scratch, "history")
    first, last = date(2024, 3, 7), date(2024, 3, 10)
    assert merge_balance_history(tables, golden.PARAMS, table, first, last).count() > 0
    merge_balance_history(without_products, golden.PARAMS, table, first, last)
    assert read_balance_history(spark, table).count() == 0


def test_stock_needs_no_moves(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(folder):
        if name.startswith(("stock_", "product_")) and name != "stock_location.parquet":
            df = spark.read.parquet(os.path.join(folder, name))
            df = df.limit(0) if name == "stock_move_line.parquet" else df
            df.write.parquet(f"file://{scratch}/{name.removesuffix('.parquet')}")
    # A folder given as a URL, with plain table folders and without the optional table.
    assert jobs.stock_data(spark, f"file://{scratch}").count() > 0
    assert read_tables(spark, f"file://{scratch}").locations is None


def test_daily_moves_read_the_period_only(tables):
    plan = ops.daily_moves(tables, golden.PARAMS)._jdf.queryExecution().optimizedPlan().toString()
    assert "date" in plan and ">= 2024-03-04 12:00:00" in plan
