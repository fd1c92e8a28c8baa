"""Forecast, backtest, balancing and the other planning results, against plain loops and by hand.

All locations, quantities and transfers built here are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.operators.forecast import ledger_span
from shelfwise.operators.replenishment import rounded, store_shares
from shelfwise.params import ReportParams
from shelfwise.plans.closing import close_ledger
from shelfwise.schemas import LOCATION, MOVE_LINE, QUANT
from shelfwise.sources.files import read_tables
from tests import golden


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def hand_made(spark):
    return golden.build_tables(spark)


def with_rows(spark, tables, **rows):
    """``tables`` with some frames replaced; missing trailing columns are NULL."""
    schemas = {"move_lines": MOVE_LINE, "quants": QUANT, "locations": LOCATION}
    return dataclasses.replace(tables, **{
        name: spark.createDataFrame([(*r, *[None] * (len(schemas[name]) - len(r))) for r in data], schemas[name])
        for name, data in rows.items()
    })


def test_demand_forecast_equals_a_loop_over_all_days(small):
    first, last = ledger_span(small)
    p = ReportParams(end_date=last)
    whole = p.replace(period_days=(last.date() - first.date()).days + 1, whole_days=True)
    sold = {(r.product_id, r.day): float(r.sold_qty) for r in ops.daily_sales(small, whole).collect() if (r.sold_qty or 0) > 0}
    days = defaultdict(list)
    for r in ops.daily_balance(small, whole).collect():
        days[r.product_id].append((r.day, r.running_qty - r.daily_net_qty > 0 or r.daily_in_qty > 0))
    want = {}
    for product, balance in days.items():
        levels, gap, n = None, 0, 0
        for day, active in sorted(balance):
            size = sold.get((product, day))
            gap += active or size is not None
            if size is not None:
                levels = (size, gap) if levels is None else (0.2 * size + 0.8 * levels[0], 0.2 * gap + 0.8 * levels[1])
                gap, n = 0, n + 1
        if levels:
            want[product] = (n, *levels, levels[0] / levels[1])
    got = {r.product_id: tuple(r)[1:] for r in ops.demand_forecast(small, p).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for product, values in want.items():
        assert got[product] == pytest.approx(values), product


def test_usage_backtest_equals_single_reports(small):
    part = dataclasses.replace(small, move_lines=small.move_lines.where("date < '2023-03-12'"))
    p = ReportParams(end_date="2023-03-11")

    def usage(first: date, last: date):
        rows = ops.adu(part, ReportParams.for_days(first, last)).collect()
        return {r.product_id: float(r.total_sold) / r.active_days if r.active_days else 0.0 for r in rows}

    errors = defaultdict(list)
    for test in (date(2023, 2, 1), date(2023, 3, 1)):
        week = (test, test + timedelta(days=6))
        after = usage(*week)
        active = [r.product_id for r in ops.closing_stock(part, ReportParams.for_days(*week)).collect()]
        stockouts = {r.product_id: 7 - r.active_days for r in ops.active_days(part, ReportParams.for_days(*week)).collect()}
        no_template = set(active) - stockouts.keys()
        for n in (7, 30):
            before = usage(test - timedelta(days=n), test - timedelta(days=1))
            errors[n] += [
                before.get(x, 0.0) - after.get(x, 0.0) for x in active if x not in no_template and stockouts[x] < 7
            ]
    templated = dataclasses.replace(part, products=part.products.join(
        part.templates.selectExpr("id AS product_tmpl_id"), "product_tmpl_id", "left_semi"))
    got = {r.period_days: (r.comparisons, r.rms_error) for r in ops.usage_backtest(templated, p, [30, 7, 7]).collect()}
    assert got == {
        n: (len(e), pytest.approx((sum(x * x for x in e) / len(e)) ** 0.5)) for n, e in errors.items()
    }
    assert got[7][0] > 50


def test_usage_backtest_without_enough_history(hand_made):
    assert [tuple(r) for r in ops.usage_backtest(hand_made, golden.PARAMS, [90]).collect()] == [(90, 0, None)]


def test_stock_ageing_by_hand(spark, hand_made):
    day = datetime(2024, 3, 1, 9)
    lines = [
        (1, 1, None, 4, 5, "done", day, D(10)),
        (2, 1, None, 4, 5, "done", day + timedelta(days=1), D(6)),
        (3, 1, None, 4, 5, "done", day + timedelta(days=1), D(3)),  # same time: newer by its id
        (4, 1, None, 5, 8, "done", day + timedelta(days=2), D(-2)),  # a correction brings stock back
        (5, 1, None, 5, 8, "done", day + timedelta(days=3), D(12)),
        (6, 1, None, 5, 5, "done", day + timedelta(days=3), D(50)),  # never leaves the pool
        (7, 2, None, 5, 8, "done", day, D(1)),  # balance below 0
        (8, 4, None, 4, 5, "done", day, None),
    ]
    tables = with_rows(spark, hand_made, move_lines=lines)
    rows = ops.stock_ageing(tables, golden.PARAMS, golden.END).collect()
    assert sorted((r.line_id, r.age_days, r.remaining_qty) for r in rows) == [(2, 8, 4), (3, 8, 3), (4, 7, 2)]


def test_stock_ageing_adds_up_to_the_balance(small):
    p = ReportParams(end_date=ledger_span(small)[1])
    held = defaultdict(D)
    for r in ops.stock_ageing(small, p, p.end_date).collect():
        held[r.product_id] += r.remaining_qty
    assert held == {r.product_id: r.balance_qty for r in ops.stock_as_of(small, p, p.end_date).collect() if r.balance_qty > 0}


def test_stock_statement_postings_add_up(small):
    rows = ops.stock_statement(small, ReportParams(end_date="2024-12-31")).collect()
    inside, last = defaultdict(D), {}
    for r in sorted(rows, key=lambda r: r.month):
        inside[r.product_id, r.month] += r.internal_qty
        assert r.opening_qty == last.get((r.product_id, r.location_id), 0)
        assert r.closing_qty == r.opening_qty + r.supplier_qty + r.customer_qty + r.inventory_qty + r.internal_qty + r.other_qty
        last[r.product_id, r.location_id] = r.closing_qty
    assert not any(inside.values()) and len(rows) > 100


def test_stock_by_location_tree_with_loop_and_missing_parent(spark, hand_made):
    place = ("x", "x", "internal")
    tables = with_rows(
        spark, hand_made,
        locations=[(1, *place, None, True), (2, *place, 1, True), (3, *place, 2, False), (4, *place, 5, True),
                   (5, *place, 4, True), (6, *place, 4, True), (7, *place, 99, True), (8, *place, 8, True)],
        quants=[(1, 1, 3, D(5), D(1)), (2, 1, 2, D(7), None), (3, 1, 6, D(1), D(0)), (4, 1, 5, D(2), D(0)),
                (5, 1, 7, D(4), None), (6, 1, 8, D(3), D(3))],
    )
    got = {r.location_id: (r.on_hand_qty, r.reserved_qty, r.available_qty)
           for r in ops.stock_by_location_tree(tables, golden.PARAMS).collect()}
    assert got == {
        3: (5, 1, 4), 2: (12, 1, 11), 1: (12, 1, 11),  # a shelf, its store, the warehouse
        6: (1, 0, 1), 4: (3, 0, 3), 5: (3, 0, 3),  # 4 and 5 hold each other
        7: (4, None, None), 99: (4, None, None), 8: (3, 3, 0),
    }


def test_abc_classes_have_gapless_ranks(small):
    p = ReportParams(end_date=ledger_span(small)[1], period_days=365)
    rows = sorted(ops.abc_classes(small, p).collect(), key=lambda r: r.sales_rank)
    assert [r.sales_rank for r in rows] == list(range(1, len(rows) + 1)) and rows[-1].cumulative_share == 1
    assert [(-r.total_sold, r.product_id) for r in rows] == sorted((-r.total_sold, r.product_id) for r in rows)
    assert {r.abc_class for r in rows} == {"A", "B", "C"}


def test_store_shares_are_exact():
    def store(n, stock, sold, active):
        return {"pool_id": n, "stock": D(stock), "sold": D(sold), "active": active}

    # 10 a day and 5 a day share 30; the third has stock but no sales, the fourth has nothing.
    stores = [store(1, 6, 70, 7), store(2, 4, 35, 7), store(3, 20, 0, 7)]
    assert store_shares(stores, [1, 2, 3, 4]) == [(1, 6, 20), (2, 4, 10), (3, 20, 0), (4, 0, 0)]
    assert store_shares([store(1, 0, 70, 7)], [1]) is None and store_shares([store(1, 5, 7, 0)], [1]) is None
    # Denominators whose product has far more than 38 digits.
    many = [store(n, "0.3333", n, 2 * n + 1) for n in range(1, 400)]
    assert abs(sum(target for _, _, target in store_shares(many, list(range(1, 400)))) - D("0.3333") * 399) < D("0.02")
    assert [rounded(Fraction(n, 2), 0) for n in (1, -5, 4)] == [1, -3, 2]


def test_store_balancing_by_hand(hand_made):
    rows = ops.store_balancing(hand_made, golden.PARAMS, [5, 6, 6]).collect()
    by_product = defaultdict(dict)
    for r in rows:
        by_product[r.product_id][r.location_id] = (r.current_stock_qty, r.target_qty, r.transfer_qty)
    # Store 6 sold product 1 without any stock of its own in the ledger, so it has no active day and gives all it has.
    assert by_product[1] == {5: (75, 575, 500), 6: (500, 0, -500)}
    assert by_product[2] == {5: (15, 15, 0), 6: (0, 0, 0)}


def test_replenishment_plan_by_hand(spark, hand_made):
    lines = golden.build_tables(spark).move_lines.union(spark.createDataFrame([
        (901, 2, None, 4, 5, "assigned", golden.END, D(10), None), (902, 2, None, 4, 5, "partially_available", golden.END, None, None),
        (903, 2, None, 6, 5, "draft", golden.END, D(99), None),
    ], MOVE_LINE).select(hand_made.move_lines.columns))
    plan = {r.product_id: (r.incoming_qty, r.needed_qty, r.order_qty)
            for r in ops.replenishment_plan(dataclasses.replace(hand_made, move_lines=lines), golden.PARAMS, 30).collect()}
    assert plan[2] == (10, 105, 80)  # 14 sold on 4 days, 15 in stock
    assert plan[1] == (0, 90, 15)  # 21 sold on 7 days, 75 in stock
    assert 4 not in plan


def test_sold_together_for_any_block_size(small):
    p = ReportParams(end_date="2024-12-31")
    default, tiny = ({tuple(r) for r in ops.sold_together(small, p, 2, n).collect()} for n in (500, 1))
    assert default == tiny and default


def test_stock_tracing_by_hand(spark, hand_made):
    day = datetime(2024, 3, 1, 9)
    moves = [(4, 5, 0, 5), (4, 5, 1, 5), (5, 8, 2, 3), (5, 8, 2, 4), (5, 8, 4, 6), (4, 5, 6, 1), (5, 5, 6, 9)]
    lines = [(n, 1, None, a, b, "done", day + timedelta(days=d), D(q)) for n, (a, b, d, q) in enumerate(moves, 1)]
    rows = ops.stock_tracing(with_rows(spark, hand_made, move_lines=lines), golden.PARAMS, golden.END).collect()
    assert sorted((r.departure_id, r.arrival_id or 0, r.traced_qty, r.days_held) for r in rows) == [
        (3, 1, 3, 2), (4, 1, 2, 2), (4, 2, 2, 1),
        (5, 0, 2, None), (5, 2, 3, 3), (5, 6, 1, -2),  # two never arrived, one came later
    ]


def test_closed_ledger_gives_the_same_reports(small, scratch):
    cutoff = "2024-07-01"
    closed = close_ledger(small, cutoff, f"{scratch}/archive", f"{scratch}/ledger")
    assert closed.agg(F.sum("line_count")).first()[0] == small.move_lines.count() and closed.count() < small.move_lines.count()
    tables = dataclasses.replace(small, move_lines=closed)
    p = ReportParams(end_date="2024-07-30", period_days=30)
    assert p.start_date == datetime(2024, 7, 1)
    for report in (ops.opening_stock, ops.daily_balance, ops.adu_dii):
        assert sorted(map(str, report(tables, p).collect())) == sorted(map(str, report(small, p).collect()))


def test_cover_simulation_equals_a_loop(small):
    first, last = (moment.date() for moment in ledger_span(small))
    whole = ReportParams.for_days(first, last)
    sold = {(r.product_id, r.day): max(r.sold_qty or D(0), D(0)) for r in ops.daily_sales(small, whole).collect()}
    days = defaultdict(list)
    for r in ops.daily_balance(small, whole).collect():
        days[r.product_id].append((r.day, r.running_qty - r.daily_net_qty > 0 or r.daily_in_qty > 0))
    p = ReportParams(end_date=last, period_days=5)
    got = {(r.product_id, r.cover_days): tuple(r)[2:] for r in ops.cover_simulation(small, p, [7, 30], 3).collect()}
    want = {}
    for product in {x for (x, _), q in sold.items() if q > 0} & days.keys():
        past = sorted(days[product])
        demand = [sold.get((product, day), D(0)) for day, _ in past]
        for cover in (7, 30):
            stock, lost, held, orders = D(0), D(0), D(0), defaultdict(D)
            for k, wanted in enumerate(demand):
                stock += orders.pop(k, 0)
                served = min(stock, wanted)
                stock, lost = stock - served, lost + wanted - served
                held += stock
                active = sum(a for _, a in past[max(k - 4, 0) : k + 1])
                target = -(-cover * Fraction(sum(demand[max(k - 4, 0) : k + 1])) // active) if active else 0
                orders[k + 3] += max(target - stock - sum(orders.values()), D(0))
            want[product, cover] = (sum(demand), lost, rounded(Fraction(held) / len(past), 4))
    assert got == want and len(got) > 100
