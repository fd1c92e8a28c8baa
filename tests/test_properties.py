"""Properties on random small ledgers built by the test."""

from __future__ import annotations

import dataclasses
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.params import ReportParams
from shelfwise.schemas import MOVE_LINE
from tests import golden

END = datetime(2024, 3, 10, 12, 0)
LOCATIONS = [4, 5, 6, 8]

line = st.tuples(
    st.integers(1, 4),                                   # product
    st.sampled_from(LOCATIONS),                          # from
    st.sampled_from(LOCATIONS),                          # to
    st.sampled_from(["done", "done", "done", "draft"]),  # state
    st.integers(-20 * 24, 2 * 24),                       # hours from the end
    st.one_of(st.none(), st.integers(-5, 40)),           # quantity
)


def _tables(spark, lines):
    rows = [
        (i + 1, p, 1, src, dst, state, END + timedelta(hours=h), None if q is None else Decimal(q),
         END + timedelta(hours=h))
        for i, (p, src, dst, state, h, q) in enumerate(lines)
    ]
    base = golden.build_tables(spark)
    return dataclasses.replace(base, move_lines=spark.createDataFrame(rows, MOVE_LINE))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=0, max_size=25), days=st.integers(1, 9))
def test_gridless_active_days_equal_the_grid(spark, lines, days):
    t = _tables(spark, lines)
    p = ReportParams(end_date=END, period_days=days)
    grid = ops.daily_balance(t, p)
    by_grid = {
        r.product_id: r.n
        for r in grid.groupBy("product_id").agg(
            F.count_if(((F.col("running_qty") - F.col("daily_net_qty")) > 0) | (F.col("daily_in_qty") > 0)).alias("n")
        ).collect()
    }
    fast = {r.product_id: r.active_days for r in ops.active_days(t, p).collect()}
    assert all(by_grid[k] == v for k, v in fast.items())
    assert all(0 <= v <= days for v in fast.values())
    stockout = {r.product_id: r.stockout_days for r in ops.stockout_days(t, p).collect()}
    assert all(stockout[k] == days - v for k, v in fast.items())

    closing = {r.product_id: r.closing_qty for r in ops.closing_stock(t, p).collect()}
    last = {r.product_id: r.running_qty for r in grid.where(F.col("day") == p.last_day).collect()}
    assert closing == last

    negative = sorted((r.product_id, r.day, r.running_qty) for r in ops.negative_balance_days(t, p).collect())
    want = sorted((r.product_id, r.day, r.running_qty) for r in grid.where(F.col("running_qty") < 0).collect())
    assert negative == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=25), split=st.integers(2, 4))
def test_adjacent_id_ranges_add_up(spark, lines, split):
    t = _tables(spark, lines)
    whole = ReportParams(end_date=END, period_days=5)
    low = whole.replace(max_product_id=split)
    high = whole.replace(min_product_id=split)

    def rows(p):
        return sorted(ops.adu_dii(t, p).collect())

    assert rows(whole) == sorted(rows(low) + rows(high))


def test_partitioning_does_not_change_results(spark):
    t = golden.build_tables(spark)
    one = sorted(ops.adu_dii(t, golden.PARAMS).collect())
    spread = dataclasses.replace(t, move_lines=t.move_lines.repartition(7), quants=t.quants.repartition(3))
    assert sorted(ops.adu_dii(spread, golden.PARAMS).collect()) == one


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    lines=st.lists(line, min_size=0, max_size=25),
    days=st.integers(1, 5),
    shifts=st.lists(st.integers(0, 8 * 24), min_size=1, max_size=4),
)
def test_several_periods_equal_one_at_a_time(spark, lines, days, shifts):
    from shelfwise.operators.ledger import period_flows, pool_flows
    from shelfwise.operators.sales import period_sales, pool_sales

    t = _tables(spark, lines)
    # Periods ending a whole number of hours before END, so moves fall on their bounds.
    periods = [ReportParams(end_date=END - timedelta(hours=h), period_days=days) for h in shifts]
    flows = period_flows(t, periods).collect()
    sales = period_sales(t, periods).collect()
    cols = ("pool_id", "product_id", "day", "net_qty", "in_qty")
    for k, q in enumerate(periods):
        mine = sorted((tuple(r[c] for c in cols) for r in flows if r.period_id == k), key=repr)
        alone = sorted((tuple(r[c] for c in cols) for r in pool_flows(t, q).collect()), key=repr)
        assert mine == alone
        assert all((r.first_day, r.last_day) == (q.first_day, q.last_day) for r in flows if r.period_id == k)
        sold = sorted((r.pool_id, r.product_id, r.total_sold) for r in sales if r.period_id == k)
        assert sold == sorted(tuple(r) for r in pool_sales(t, q).collect())
