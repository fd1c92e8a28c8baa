"""The measures agree with each other on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.params import ReportParams
from shelfwise.sources import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, request.param))
    latest = t.move_lines.where(F.col("state") == "done").agg(F.max("date")).first()[0]
    p = ReportParams(end_date=latest, period_days=21)
    grid = ops.daily_balance(t, p).cache()
    yield t, p, grid
    grid.unpersist()


def _pairs(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_last_balance_is_the_closing_stock(run):
    t, p, grid = run
    last = grid.where(F.col("day") == F.lit(p.last_day)).select("product_id", "running_qty")
    closing = ops.closing_stock(t, p).select("product_id", "closing_qty")
    assert _pairs(last, "product_id", "running_qty") == _pairs(closing, "product_id", "closing_qty")


def test_active_and_stockout_days_fill_the_period(run):
    t, p, _ = run
    active = ops.active_days(t, p).select("product_id", "active_days")
    out = ops.stockout_days(t, p).select("product_id", "stockout_days")
    joined = active.join(out, "product_id", "full")
    assert joined.where(F.col("active_days").isNull() | F.col("stockout_days").isNull()).count() == 0
    assert joined.where(F.col("active_days") + F.col("stockout_days") != p.period_days).count() == 0
    assert active.where((F.col("active_days") < 0) | (F.col("active_days") > p.period_days)).count() == 0


def test_gridless_active_days_equal_the_grid_count(run):
    t, p, grid = run
    opened = F.col("running_qty") - F.col("daily_net_qty")
    counted = grid.groupBy("product_id").agg(
        F.count_if((opened > 0) | (F.col("daily_in_qty") > 0)).alias("active_days")
    )
    active = ops.active_days(t, p).select("product_id", "active_days")
    # active_days keeps products with a template; the grid has every eligible product.
    kept = counted.join(active.select("product_id"), "product_id", "left_semi")
    assert _pairs(kept, "product_id", "active_days") == _pairs(active, "product_id", "active_days")


def test_negative_days_are_the_grid_days_below_zero(run):
    t, p, grid = run
    below = grid.where(F.col("running_qty") < 0)
    negative = ops.negative_balance_days(t, p)
    assert _pairs(below, "product_id", "day", "running_qty") == _pairs(negative, "product_id", "day", "running_qty")
    assert negative.count() == below.count()
