"""The hand-worked ledger of :mod:`tests.golden`, compared in output order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.functions.ratios import average_daily_usage, days_in_inventory
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.build_tables(spark)


def _d(v):
    return None if v is None else Decimal(v)


def test_sales_data(tables):
    rows = ops.sales_data(tables, golden.PARAMS).collect()
    assert [(r.product_id, r.total_sold) for r in rows] == [(p, _d(q)) for p, q in golden.SALES]
    names = {r.product_id: r.product_name for r in rows}
    assert names[1] == "Bolt" and names[4] == "Feder" and names[5] == "" and names[9] is None
    assert {r.product_id: r.internal_ref for r in rows}[2] == "A2"


def test_stock_data(tables):
    rows = ops.stock_data(tables, golden.PARAMS).collect()
    got = [(r.product_id, r.on_hand_qty, r.reserved_qty, r.available_qty) for r in rows]
    assert got == [(p, _d(a), _d(b), _d(c)) for p, a, b, c in golden.STOCK]


def test_calendar(spark):
    days = [r.day for r in ops.calendar(spark, golden.PARAMS).collect()]
    assert days == [date(2024, 3, d) for d in range(4, 11)]


def test_daily_moves(tables):
    rows = ops.daily_moves(tables, golden.PARAMS).collect()
    got = [(r.product_id, r.day.isoformat(), r.net_qty, r.in_qty) for r in rows]
    assert got == [(p, d, _d(n), _d(i)) for p, d, n, i in golden.DAILY_MOVES]


def test_opening_stock(tables):
    rows = ops.opening_stock(tables, golden.PARAMS).collect()
    assert [(r.product_id, r.opening_qty) for r in rows] == [(p, _d(q)) for p, q in golden.OPENING]


def test_daily_balance(tables):
    rows = ops.daily_balance(tables, golden.PARAMS).orderBy("product_id", "day").collect()
    assert len(rows) == 13 * 7
    running = [r.running_qty for r in rows if r.product_id == 2]
    assert running == [Decimal(v) for v in golden.PRODUCT2_RUNNING]


def test_active_days(tables):
    rows = ops.active_days(tables, golden.PARAMS).collect()
    assert [(r.product_id, r.active_days) for r in rows] == golden.ACTIVE


def test_active_days_match_the_grid(tables):
    """The gridless count equals a per-day count over the dense balance."""
    grid = ops.daily_balance(tables, golden.PARAMS)
    by_grid = grid.groupBy("product_id").agg(
        F.count_if(((F.col("running_qty") - F.col("daily_net_qty")) > 0) | (F.col("daily_in_qty") > 0))
        .alias("n")
    )
    fast = ops.active_days(tables, golden.PARAMS).select("product_id", "active_days")
    got = {r.product_id: r.active_days for r in fast.collect()}
    want = {r.product_id: r.n for r in by_grid.collect()}
    assert all(want[p] == n for p, n in got.items())


def test_adu_dii(tables):
    rows = ops.adu_dii(tables, golden.PARAMS).collect()
    got = [(r.product_id, r.current_stock_qty, r.total_sold, r.active_days, r.adu_value, r.dii_value)
           for r in rows]
    want = [(p, _d(c), _d(s), a, _d(u), _d(d)) for p, c, s, a, u, d in golden.ADU_DII]
    assert got == want
    assert {r.location_id for r in rows} == {5}
    assert {r.calculation_period for r in rows} == {7}
    names = {r.product_id: r.product_name for r in rows}
    assert names[15] is None and names[1] == "Bolt"


def test_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal(a), Decimal(s), n) for a, s, n, _, _ in golden.ROUNDING],
        "available decimal(18,4), sold decimal(18,4), days bigint",
    )
    out = df.select(
        average_daily_usage(F.col("sold"), F.col("days")).alias("adu"),
        days_in_inventory(F.col("available"), F.col("sold"), F.col("days")).alias("dii"),
    ).collect()
    assert [(r.adu, r.dii) for r in out] == [(Decimal(u), Decimal(d)) for _, _, _, u, d in golden.ROUNDING]
