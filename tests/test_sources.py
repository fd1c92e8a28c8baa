"""Loading the inputs: declared types, missing columns, connection options."""

from __future__ import annotations

import os

import pytest

from shelfwise.sources import JdbcConnection, MissingColumnError, ledger_scan, read_tables, tables_from_frames
from tests import golden


def test_read_tables_declares_types(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    types = dict(t.move_lines.dtypes)
    assert types["date"] == "timestamp_ntz" and types["qty_done"] == "decimal(18,4)" and types["id"] == "bigint"
    assert ledger_scan(t).columns == ["id", "product_id", "picking_id", "location_id", "location_dest_id",
                                      "state", "date", "qty_done"]
    assert ledger_scan(t).count() == t.move_lines.count()


def test_missing_column_fails_clearly(spark):
    frames = {
        "stock_move_line": spark.createDataFrame([(1, 2)], "id bigint, product_id bigint"),
        "stock_picking": spark.createDataFrame([(1, 3, 8)], "id bigint, picking_type_id bigint, location_dest_id bigint"),
        "stock_quant": golden.build_tables(spark).quants,
        "product_product": golden.build_tables(spark).products,
        "product_template": golden.build_tables(spark).templates,
    }
    with pytest.raises(MissingColumnError, match="stock_move_line lacks required column"):
        tables_from_frames(frames)


def test_missing_table_fails_clearly(spark):
    with pytest.raises(MissingColumnError, match="missing input table"):
        tables_from_frames({"stock_move_line": golden.build_tables(spark).move_lines})


def test_jdbc_options_are_read_only():
    # Made-up connection details; nothing connects.
    conn = JdbcConnection(host="db.example", port=5433, database="erp", user="report", password="not-a-secret")
    opts = conn.options()
    assert opts["url"] == "jdbc:postgresql://db.example:5433/erp"
    assert "READ ONLY" in opts["sessionInitStatement"]
    other = JdbcConnection(url="jdbc:derby:memory:x", user="u", password="p", driver="org.apache.derby.jdbc.EmbeddedDriver")
    assert other.options()["url"] == "jdbc:derby:memory:x" and "sessionInitStatement" not in other.options()
