"""Declared schemas of the input tables.

Every table is cast to these types on load, so quantities are exact decimals
(a balance tested against 0 must not carry a binary-float residue) and move
times are zoneless timestamps compared with zoneless literals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 4)
SUM_QTY = DecimalType(38, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVE_LINE = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("picking_id", LongType()),
    ("location_id", LongType()),
    ("location_dest_id", LongType()),
    ("state", StringType()),
    ("date", TimestampNTZType()),
    ("qty_done", QTY),
    ("create_date", TimestampNTZType()),
)

PICKING = _schema(
    ("id", LongType()),
    ("picking_type_id", LongType()),
    ("location_id", LongType()),
    ("location_dest_id", LongType()),
)

QUANT = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("location_id", LongType()),
    ("quantity", QTY),
    ("reserved_quantity", QTY),
)

PRODUCT = _schema(
    ("id", LongType()),
    ("product_tmpl_id", LongType()),
    ("default_code", StringType()),
    ("active", BooleanType()),
    ("is_ondemand_product", BooleanType()),
)

TEMPLATE = _schema(
    ("id", LongType()),
    ("name", StringType()),
)

LOCATION = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("complete_name", StringType()),
    ("usage", StringType()),
    ("location_id", LongType()),
    ("active", BooleanType()),
)

# Table name -> (declared schema, columns the report cannot do without).
# Columns outside the required set are loaded when present and left out
# otherwise; only the jobs that need them fail, with a clear message.
TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "stock_move_line": (
        MOVE_LINE,
        ("id", "product_id", "picking_id", "location_id", "location_dest_id", "state", "date", "qty_done"),
    ),
    "stock_picking": (PICKING, ("id", "picking_type_id", "location_dest_id")),
    "stock_quant": (QUANT, ("product_id", "location_id", "quantity", "reserved_quantity")),
    "product_product": (PRODUCT, ("id", "product_tmpl_id", "default_code", "active", "is_ondemand_product")),
    "product_template": (TEMPLATE, ("id", "name")),
    "stock_location": (LOCATION, ("id",)),
}

REPORT_TABLES = ("stock_move_line", "stock_picking", "stock_quant", "product_product", "product_template")
