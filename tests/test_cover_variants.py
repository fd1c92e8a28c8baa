"""Flagship variants checked against plain runs of the flagship (brute force)."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.params import ReportParams
from shelfwise.sources import read_tables
from tests import golden


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def small_params(small):
    latest = small.move_lines.where(F.col("state") == "done").agg(F.max("date")).first()[0]
    return ReportParams(end_date=latest, period_days=30)


COLS = ["product_id", "product_name", "internal_ref", "current_stock_qty", "total_sold",
        "active_days", "adu_value", "dii_value", "calculation_period"]


@pytest.mark.parametrize("locations", [(5, 6), (5, 6, 17)])
def test_by_location_equals_single_location_runs(small, small_params, locations):
    combined = ops.adu_dii_by_location(small, small_params, locations)
    for loc in locations:
        single = ops.adu_dii(small, small_params.replace(location_ids=(loc,), label_location_id=loc))
        part = combined.where(F.col("location_id") == loc)
        assert _rows(part, COLS) == _rows(single, COLS)
        assert {r.location_id for r in single.collect()} <= {loc}


def test_by_location_on_golden(spark):
    t = golden.build_tables(spark)
    combined = ops.adu_dii_by_location(t, golden.PARAMS, (5, 6))
    for loc in (5, 6):
        single = ops.adu_dii(t, golden.PARAMS.replace(location_ids=(loc,), label_location_id=loc))
        assert _rows(combined.where(F.col("location_id") == loc), COLS) == _rows(single, COLS)


def test_trend_equals_two_runs(small, small_params):
    trend = {r.product_id: r for r in ops.adu_trend(small, small_params).collect()}
    before_p = small_params.replace(end_date=small_params.end_date - timedelta(days=small_params.period_days))
    now = {r.product_id: r for r in ops.adu_dii(small, small_params).collect()}
    before = {r.product_id: r for r in ops.adu_dii(small, before_p).collect()}
    assert set(trend) == set(now) | set(before)
    for pid, row in trend.items():
        a = now[pid].adu_value if pid in now else None
        b = before[pid].adu_value if pid in before else None
        assert row.adu_now == a and row.adu_before == b
        assert row.adu_change == (a - b if a is not None and b is not None else None)
        assert row.dii_now == (now[pid].dii_value if pid in now else None)


def test_dead_stock_and_low_cover_filter_the_flagship(small, small_params):
    flagship = ops.adu_dii(small, small_params).collect()
    dead = {r.product_id for r in ops.dead_stock(small, small_params).collect()}
    assert dead == {r.product_id for r in flagship if r.current_stock_qty > 0 and r.total_sold == 0}
    low = [r.product_id for r in ops.low_cover_products(small, small_params, 5).collect()]
    want = sorted((r for r in flagship if r.dii_value is not None and r.dii_value < 5),
                  key=lambda r: (r.dii_value, r.product_id))
    assert low == [r.product_id for r in want]


def test_pools_reject_overlap():
    from shelfwise.params import Pools

    with pytest.raises(ValueError):
        Pools(((1, (5, 6)), (2, (6,))))


def test_period_flows_equal_one_period_at_a_time(spark, data_dir):
    from datetime import datetime

    from shelfwise.operators.ledger import period_flows, pool_flows

    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    base = ReportParams(end_date="2024-06-30 12:00:00", period_days=10)
    # Overlapping, adjacent and disjoint periods, one ending at midnight.
    ends = [base.end_date, base.end_date - timedelta(days=1), base.end_date - timedelta(days=4),
            base.end_date - timedelta(days=25), datetime(2024, 6, 20, 0, 0)]
    periods = [base.replace(end_date=e) for e in ends]
    together = period_flows(t, periods)
    cols = ["pool_id", "product_id", "day", "net_qty", "in_qty"]
    for k, q in enumerate(periods):
        mine = together.where(F.col("period_id") == k)
        assert {(r.first_day, r.last_day) for r in mine.select("first_day", "last_day").distinct().collect()} == {
            (q.first_day, q.last_day)}
        alone = pool_flows(t, q).select(*cols)
        assert mine.select(*cols).exceptAll(alone).count() == 0, k
        assert alone.exceptAll(mine.select(*cols)).count() == 0, k
