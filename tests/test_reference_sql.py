"""Each query that SQL can state, against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.operators import (
    ageing,
    baskets,
    ledger,
    locations,
    products,
    quality,
    ranking,
    sales,
    statement,
    stock,
)
from shelfwise.plans import closing
from shelfwise.sources import files
from shelfwise.sqlcheck import LATEST_MOVE, reference_sql

CASES = [
    ("sales_data", sales, {}),
    ("sale_lines", sales, {}),
    ("daily_sales", sales, {}),
    ("returns_data", sales, {}),
    ("stock_data", stock, {}),
    ("stock_by_location", stock, {}),
    ("stock_reconciliation", stock, {"moment": LATEST_MOVE}),
    ("calendar", ledger, {}),
    ("stock_as_of", ledger, {"moment": LATEST_MOVE}),
    ("backdated_moves", ledger, {"report_time": LATEST_MOVE}),
    ("eligible_products", products, {}),
    ("product_labels", products, {}),
    ("template_display_name", products, {}),
    ("template_translations", products, {}),
    ("repeated_move_lines", quality, {}),
    ("catalog_validation", quality, {}),
    ("ledger_scan", files, {}),
    ("stock_ageing", ageing, {"moment": LATEST_MOVE}),
    ("stock_tracing", ageing, {"moment": LATEST_MOVE}),
    ("ledger_closing", closing, {"moment": LATEST_MOVE}),
    ("stock_statement", statement, {}),
    ("stock_by_location_tree", locations, {}),
    ("abc_classes", ranking, {}),
    ("sold_together", baskets, {"least": 5}),
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return c


@pytest.mark.parametrize("name,module,extra", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf_dir, con, name, module, extra):
    df = getattr(jobs, name)(spark, sf_dir)
    sql = reference_sql(module.__file__, name, **extra)
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want, f"spark-only {list((got - want).elements())[:3]}, sql-only {list((want - got).elements())[:3]}"
    assert [d[0] for d in con.execute(sql).description] == df.columns


def test_sorted_results_keep_their_order(spark, sf_dir, con):
    """Ordered results come out in the reference order (ties broken by product)."""
    for name, module in (("sales_data", sales), ("stock_data", stock)):
        got = [r.product_id for r in getattr(jobs, name)(spark, sf_dir).collect()]
        sql = reference_sql(module.__file__, name)
        want = [r[0] for r in con.execute(sql).fetchall()]
        assert got == want, name
