"""Data checks against plain Python over invented rows."""

from __future__ import annotations

import dataclasses
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from shelfwise.operators import quality
from shelfwise.schemas import MOVE_LINE, PRODUCT, QUANT
from tests import golden


def test_repeated_move_lines(spark):
    t = golden.build_tables(spark)
    rows = golden.move_line_rows()
    got = {(r.product_id, r.date, r.copies, r.first_id) for r in quality.repeated_move_lines(t).collect()}
    groups = Counter(r[1:8] for r in rows)
    want = {(k[0], k[5], n, min(r[0] for r in rows if r[1:8] == k)) for k, n in groups.items() if n >= 2}
    assert got == want == {(1, datetime(2024, 3, 8, 9, 0), 2, 3)}


def test_repeated_lines_match_null_to_null(spark):
    # Made-up lines: two alike with NULL header and NULL quantity, one differing in state case.
    rows = [
        (1, 7, None, 5, 8, "done", datetime(2024, 1, 1), None, None),
        (2, 7, None, 5, 8, "done", datetime(2024, 1, 1), None, None),
        (3, 7, None, 5, 8, "Done", datetime(2024, 1, 1), None, None),
    ]
    t = dataclasses.replace(golden.build_tables(spark), move_lines=spark.createDataFrame(rows, MOVE_LINE))
    got = [(r.copies, r.first_id, r.state) for r in quality.repeated_move_lines(t).collect()]
    assert got == [(2, 1, "done")]


def test_catalog_validation(spark):
    products = [
        (1, 101, "A1", True, False),      # passes
        (2, 999, "B2", True, False),      # missing template
        (3, 101, "C3", None, False),      # null active
        (4, 101, " \t ", True, False),    # blank code
        (5, 101, None, True, False),      # NULL code
        (6, 101, " dup ", True, False),   # shared with 7 after trimming and case
        (7, 101, "DUP", False, False),
        (8, 999, "DUP", None, False),     # missing template wins over the rest
    ]
    t = golden.build_tables(spark, products=products)
    got = dict((r.product_id, r.reason) for r in quality.catalog_validation(t).collect())
    assert got == {2: "missing_template", 3: "null_active", 4: "missing_code", 5: "missing_code",
                   6: "shared_code", 7: "shared_code", 8: "missing_template"}


@pytest.fixture(params=["broadcast", "shuffle"])
def key_lookup(request, monkeypatch):
    """Run a check with the unknown keys broadcast, and again joined by shuffle."""
    if request.param == "shuffle":
        monkeypatch.setattr(quality, "BROADCAST_KEY_LIMIT", -1)
    return request.param


def test_snapshot_validation(spark, scratch, key_lookup):
    quants = [
        (1, 1, 5, Decimal("3"), Decimal("1")),      # passes
        (2, 777, 5, Decimal("3"), Decimal("1")),    # unknown product
        (3, 1, 5, Decimal("-1"), None),             # negative first
        (4, 1, 5, Decimal("2"), None),              # missing reserved
        (5, 1, 5, Decimal("2"), Decimal("3")),      # over reserved
        (6, 1, 5, Decimal("0"), Decimal("0")),      # zero passes
    ]
    t = golden.build_tables(spark, quants=quants)
    want = {2: "unknown_product", 3: "negative_quantity", 4: "missing_reserved", 5: "over_reserved"}
    assert dict(quality.snapshot_validation(t).collect()) == want
    stored = quality.write_snapshot_validation(t, os.path.join(scratch, "quarantine"))
    assert dict(stored.collect()) == want


def test_ledger_validation(spark, scratch, key_lookup):
    base = golden.build_tables(spark)
    rows = golden.move_line_rows()[:3] + [
        (101, 777, 1, 5, 8, "done", datetime(2024, 3, 5), Decimal("1"), None),   # unknown product
        (102, 1, 1, 5, 99, "done", datetime(2024, 3, 5), Decimal("1"), None),    # unknown location
        (103, 1, 55, 5, 8, "done", datetime(2024, 3, 5), Decimal("1"), None),    # unknown picking
        (104, 1, None, 5, 8, None, datetime(2024, 3, 5), Decimal("1"), None),    # missing state
        (105, 1, None, 5, 8, "draft", datetime(2024, 3, 5), None, None),         # missing quantity
        (106, 1, None, 5, 8, "cancel", datetime(2024, 3, 5), Decimal("-4"), None),  # passes
    ]
    t = dataclasses.replace(base, move_lines=spark.createDataFrame(rows, MOVE_LINE))
    want = {101: "unknown_product", 102: "unknown_location", 103: "unknown_picking",
            104: "missing_state", 105: "missing_quantity"}
    assert dict(quality.ledger_validation(t).collect()) == want
    failed = quality.write_ledger_validation(t, os.path.join(scratch, "checked"))
    assert dict(failed.collect()) == want
    clean = spark.read.parquet(os.path.join(scratch, "checked", "outcome=clean"))
    assert sorted(r.id for r in clean.collect()) == [1, 2, 3, 106]


def test_schemas_are_declared():
    assert [f.name for f in PRODUCT.fields][:2] == ["id", "product_tmpl_id"]
    assert QUANT["quantity"].dataType.scale == 4


def test_ledger_validation_without_broadcast_agrees(spark, data_dir, monkeypatch):
    from shelfwise.sources import read_tables

    t = read_tables(spark, os.path.join(data_dir, "odd"))
    hinted = quality.ledger_validation(t)
    assert "strategy=broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    broadcast = sorted(hinted.collect())
    snapshot_broadcast = sorted(quality.snapshot_validation(t).collect())
    # Past the bound the unknown keys are joined by shuffle instead of broadcast.
    monkeypatch.setattr(quality, "BROADCAST_KEY_LIMIT", -1)
    shuffled = quality.ledger_validation(t)
    assert "strategy=broadcast" not in shuffled._jdf.queryExecution().analyzed().toString()
    assert sorted(shuffled.collect()) == broadcast
    assert sorted(quality.snapshot_validation(t).collect()) == snapshot_broadcast
    assert broadcast, "the odd tables carry lines that fail a check"
