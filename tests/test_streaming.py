"""Streaming jobs on the hand-made ledger: restart without loss or double counting."""

from __future__ import annotations

import os
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.schemas import MOVE_LINE
from shelfwise.streaming import ledger_stream
from tests import golden


def _land(spark, rows, source):
    spark.createDataFrame(rows, MOVE_LINE).coalesce(1).write.mode("append").parquet(source)


def _paths(scratch):
    return (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))


def test_balance_stream_restarts(spark, scratch):
    t = golden.build_tables(spark)
    rows = golden.move_line_rows()
    source, table, checkpoint = _paths(scratch)
    _land(spark, rows[:12], source)
    first = ledger_stream.run_stock_balance_stream(spark, t, golden.PARAMS, source, table, checkpoint)
    assert first.count() > 0
    _land(spark, rows[12:], source)
    final = ledger_stream.run_stock_balance_stream(spark, t, golden.PARAMS, source, table, checkpoint)
    # A run with nothing new changes nothing.
    again = ledger_stream.run_stock_balance_stream(spark, t, golden.PARAMS, source, table, checkpoint)
    want = ops.stock_as_of(t, golden.PARAMS, None).select("product_id", "balance_qty")
    got = {r.product_id: (r.balance_qty, r.line_count) for r in final.collect()}
    assert {k: v[0] for k, v in got.items()} == {r.product_id: r.balance_qty for r in want.collect()}
    assert sorted(again.collect()) == sorted(final.collect())
    # Product 1 has four done lines touching the pool: one receipt and three departures.
    assert got[1] == (Decimal("79.0000"), 4)


def test_daily_moves_stream_matches_batch_legs(spark, scratch):
    t = golden.build_tables(spark)
    rows = golden.move_line_rows()
    source, table, checkpoint = _paths(scratch)
    for chunk in (rows[:10], rows[10:20], rows[20:]):
        _land(spark, chunk, source)
        out = ledger_stream.run_daily_moves_stream(spark, t, golden.PARAMS, source, table, checkpoint,
                                                   files_per_batch=1)
    # Over all dates, the daily flows are the period flows of a period covering the whole ledger.
    wide = golden.PARAMS.replace(end_date=golden.END + timedelta(days=1), period_days=400)
    want = ops.pool_flows(t, wide).where(F.col("day").isNotNull()).drop("pool_id")
    want = want.join(ops.eligible_products(t, wide).select("product_id"), "product_id", "left_semi")
    assert sorted(out.collect()) == sorted(want.select("product_id", "day", "net_qty", "in_qty").collect())


def test_sales_stream_counts_late_lines_in_their_day(spark, scratch):
    t = golden.build_tables(spark)
    rows = golden.move_line_rows()
    source, table, checkpoint = _paths(scratch)
    _land(spark, rows[len(rows) // 2:], source)
    ledger_stream.run_sales_stream(spark, t, golden.PARAMS, source, table, checkpoint)
    _land(spark, rows[: len(rows) // 2], source)
    out = ledger_stream.run_sales_stream(spark, t, golden.PARAMS, source, table, checkpoint)
    sold = {}
    for r in out.collect():
        sold[r.product_id] = sold.get(r.product_id, 0) + r.sold_qty
    # The stream has no period: product 9's line just before the start and product 2's
    # line just after the end count too.
    batch = {r.product_id: r.total_sold for r in ops.sales_data(t, golden.PARAMS).collect()}
    batch[9] += Decimal(3)
    batch[2] += Decimal(1)
    assert sold == batch
