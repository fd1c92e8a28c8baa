"""Results worked out by hand from the small ledger of :mod:`tests.golden`."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.build_tables(spark)


def test_sale_lines(tables):
    got = Counter((r.product_id, str(r.date)[:10], r.qty_done) for r in ops.sale_lines(tables, golden.PARAMS).collect())
    assert got == Counter([
        (1, "2024-03-05", D(10)), (1, "2024-03-08", D("5.5")), (1, "2024-03-08", D("5.5")),
        (2, "2024-03-05", D(10)), (2, "2024-03-10", D(4)), (4, "2024-03-06", D(5)), (5, "2024-03-07", D(8)),
        (9, "2024-03-04", D(1)), (10, "2024-03-05", D(6)), (14, "2024-03-06", D(-2)),
    ])


def test_daily_sales(tables):
    got = {(r.product_id, r.day.day): (r.sold_qty, r.line_count) for r in ops.daily_sales(tables, golden.PARAMS).collect()}
    assert got == {(1, 5): (D(10), 1), (1, 8): (D(11), 2), (2, 5): (D(10), 1), (2, 10): (D(4), 1), (4, 6): (D(5), 1),
                   (5, 7): (D(8), 1), (9, 4): (D(1), 1), (10, 5): (D(6), 1), (14, 6): (D(-2), 1)}


def test_returns(tables):
    assert [tuple(r) for r in ops.returns_data(tables, golden.PARAMS).collect()] == [(10, D(2), 1)]


def test_movement_legs(tables):
    got = Counter((r.product_id, r.day.day, r.qty) for r in ops.movement_legs(tables, golden.PARAMS).collect())
    assert got[(5, 7, D(8))] == got[(5, 7, D(-8))] == got[(8, 6, D(6))] == got[(8, 6, D(-6))] == 1
    assert got[(1, 8, D("-5.5"))] == 2 and got[(2, 9, D(20))] == 1 and got[(14, 6, D(2))] == 1
    assert got.total() == 18


def test_stock_by_location(tables):
    got = {(r.product_id, r.location_id): (r.on_hand_qty, r.reserved_qty, r.available_qty)
           for r in ops.stock_by_location(tables, golden.PARAMS).collect()}
    assert got[(1, 5)] == (79, 4, 75) and got[(1, 6)] == (500, 0, 500) and got[(10, 5)] == (11, None, None)
    assert len(got) == 9


def test_stock_reconciliation(tables):
    rows = ops.stock_reconciliation(tables, golden.PARAMS, golden.END).collect()
    got = {r.product_id: (r.ledger_qty, r.snapshot_qty, r.difference) for r in rows}
    assert got[1] == (79, 79, 0) and got[2] == (16, 15, -1) and got[6] == (0, 12, 12) and got[7] == (0, 0, 0)


def test_backdated_moves(tables):
    """Every line is recorded four days after its date, so the report misses those after noon of the 6th."""
    late = tables.move_lines.withColumn("create_date", F.col("date") + F.expr("INTERVAL 4 DAYS"))
    rows = ops.backdated_moves(replace(tables, move_lines=late), golden.PARAMS, golden.END).collect()
    assert {r.product_id: (r.late_lines, r.late_net_qty, r.first_day.day) for r in rows} == {
        1: (2, D(-11), 8), 2: (2, D(16), 9), 5: (2, D(0), 7), 10: (3, D(-5), 7),
    }


def test_product_labels(tables):
    got = {r.product_id: (r.product_name, r.internal_ref) for r in ops.product_labels(tables).collect()}
    assert got[1] == ("Bolt", "A1") and got[3] == ("Mutter", None) and got[5] == ("", "A5") and got[9] == (None, "A9")
    assert 15 not in got and len(got) == 16


def test_usage_and_cover(tables):
    adu = {r.product_id: (r.total_sold, r.active_days, r.adu_value) for r in ops.adu(tables, golden.PARAMS).collect()}
    dii = {r.product_id: r.dii_value for r in ops.dii(tables, golden.PARAMS).collect()}
    assert adu[2] == (14, 4, D("3.500")) and adu[4] == (5, 0, D(0)) and adu[3] == (0, 7, None)
    assert dii[2] == D("4.29") and dii[9] == D(-14) and dii[4] is None and len(adu) == len(dii) == 11


def test_usage_does_not_read_templates(tables):
    for result in (ops.adu, ops.dii):
        assert result(replace(tables, templates=None), golden.PARAMS).count() == 11
