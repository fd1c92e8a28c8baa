"""A small hand-made ledger whose results are worked out by hand.

Locations: 4 a supplier, 5 the pool, 6 another store, 8 customers, 9 another
destination. The period ends 2024-03-10 12:00:00 and has 7 dates, so it
starts 2024-03-04 12:00:00. Every row is invented for the tests.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from shelfwise.params import ReportParams
from shelfwise.schemas import LOCATION, MOVE_LINE, PICKING, PRODUCT, QUANT, TEMPLATE
from shelfwise.sources.files import InventoryTables, tables_from_frames

END = datetime(2024, 3, 10, 12, 0, 0)
PARAMS = ReportParams(end_date=END)

TEMPLATES = [
    (101, '{"en_US":"Bolt","fr_FR":"Boulon"}'),
    (102, '{"fr_FR":"Ecrou","de_DE":"Mutter"}'),
    (103, '{"de_DE":"Feder","en_US":""}'),
    (104, "{}"),
    (105, "Plain"),
    (106, '{"en_US":"","fr_FR":"Vis"}'),
    (107, '{"es_419":"Perno","fr_FR":"Goujon"}'),
    (108, '{"en_US":null}'),
    (109, None),
]

DISPLAY = {101: "Bolt", 102: "Mutter", 103: "Feder", 104: "", 105: "Plain", 106: "",
           107: "Goujon", 108: None, 109: None}

PRODUCTS = """id,product_tmpl_id,default_code,active,is_ondemand_product
1,101,A1,true,false
2,101,A2,true,
3,102,,true,false
4,103,A4,true,false
5,104,A5,true,false
6,105,A6,true,false
7,106,A7,true,false
8,107,A8,true,false
9,108,A9,true,false
10,109,A10,true,false
11,105,A11,false,false
12,105,A12,true,true
13,105,A13,true,false
14,105,A14,true,false
15,999,A15,true,false
16,105,A16,,false
9999999,105,AMAX,true,false
"""

PICKINGS = """id,picking_type_id,location_dest_id
1,3,8
2,2,8
3,3,9
4,1,5
"""

MOVE_LINES = """product_id,picking_id,location_id,location_dest_id,state,date,qty_done
1,4,4,5,done,2024-03-01 09:00:00,100
1,1,5,8,done,2024-03-05 09:00:00,10
1,1,5,8,done,2024-03-08 09:00:00,5.5
1,1,5,8,done,2024-03-08 09:00:00,5.5
1,1,6,8,done,2024-03-08 10:00:00,50
2,4,4,5,done,2024-03-01 09:00:00,10
2,1,5,8,done,2024-03-05 09:00:00,10
2,4,4,5,done,2024-03-09 09:00:00,20
2,1,5,8,done,2024-03-10 12:00:00,4
2,1,5,8,done,2024-03-10 12:00:01,1
3,4,4,5,done,2024-03-01 09:00:00,30
3,1,5,8,assigned,2024-03-06 09:00:00,9
4,1,5,8,done,2024-03-06 09:00:00,5
5,4,4,5,done,2024-03-07 09:00:00,8
5,1,5,8,done,2024-03-07 15:00:00,8
7,,5,5,done,2024-03-02 09:00:00,6
8,,5,5,done,2024-03-06 09:00:00,6
9,4,4,5,done,2024-03-01 09:00:00,10
9,1,5,8,done,2024-03-04 11:59:59,3
9,1,5,8,done,2024-03-04 12:00:00,1
10,4,4,5,done,2024-03-01 09:00:00,20
10,1,5,8,done,2024-03-05 09:00:00,6
10,4,8,5,done,2024-03-06 09:00:00,2
10,2,5,8,done,2024-03-07 09:00:00,3
10,,5,8,done,2024-03-07 10:00:00,1
10,3,5,8,done,2024-03-08 09:00:00,1
11,1,5,8,done,2024-03-05 09:00:00,1
12,1,5,8,done,2024-03-05 09:00:00,1
14,1,5,8,done,2024-03-06 09:00:00,-2
16,1,5,8,done,2024-03-05 09:00:00,1
9999999,1,5,8,done,2024-03-05 09:00:00,1
"""

QUANTS = """product_id,location_id,quantity,reserved_quantity
1,5,50,4
1,5,29,
1,6,500,0
2,5,15,0
3,5,30,0
6,5,12,0
7,5,0,0
9,5,6,8
10,5,11,
11,5,3,0
15,5,5,0
"""

LOCATIONS = [
    (4, "Vendors", "Partners/Vendors", "supplier", None, True),
    (5, "Stock", "WH/Stock", "internal", None, True),
    (6, "Stock", "WH2/Stock", "internal", None, True),
    (8, "Customers", "Partners/Customers", "customer", None, True),
    (9, "Other", "Partners/Other", "customer", None, True),
    (14, "Scrap", "Virtual/Scrap", "inventory", None, True),
]


def _rows(text: str, converters):
    reader = csv.DictReader(io.StringIO(text))
    out = []
    for rec in reader:
        out.append(tuple(conv(rec.get(name, "")) for name, conv in converters))
    return out


def _int(v):
    return None if v in ("", None) else int(v)


def _str(v):
    return None if v in ("", None) else v


def _bool(v):
    return None if v in ("", None) else v == "true"


def _dec(v):
    return None if v in ("", None) else Decimal(v)


def _ts(v):
    return None if v in ("", None) else datetime.fromisoformat(v)


def move_line_rows(text: str = MOVE_LINES):
    rows = _rows(text, [("product_id", _int), ("picking_id", _int), ("location_id", _int),
                        ("location_dest_id", _int), ("state", _str), ("date", _ts), ("qty_done", _dec)])
    # ids in file order; each line recorded at the time of its move
    return [(i + 1, *r, r[5]) for i, r in enumerate(rows)]


def build_tables(spark: SparkSession, move_lines=None, quants=None, products=None) -> InventoryTables:
    ml = move_lines if move_lines is not None else move_line_rows()
    q = quants if quants is not None else [
        (i + 1, *r) for i, r in enumerate(
            _rows(QUANTS, [("product_id", _int), ("location_id", _int), ("quantity", _dec),
                           ("reserved_quantity", _dec)]))
    ]
    pr = products if products is not None else _rows(
        PRODUCTS, [("id", _int), ("product_tmpl_id", _int), ("default_code", _str), ("active", _bool),
                   ("is_ondemand_product", _bool)])
    pk = [(r[0], r[1], None, r[2]) for r in _rows(
        PICKINGS, [("id", _int), ("picking_type_id", _int), ("location_dest_id", _int)])]
    frames = {
        "stock_move_line": spark.createDataFrame(ml, MOVE_LINE),
        "stock_picking": spark.createDataFrame(pk, PICKING),
        "stock_quant": spark.createDataFrame(q, QUANT),
        "product_product": spark.createDataFrame(pr, PRODUCT),
        "product_template": spark.createDataFrame(TEMPLATES, TEMPLATE),
        "stock_location": spark.createDataFrame(LOCATIONS, LOCATION),
    }
    return tables_from_frames(frames)


# Expected results, in output order (ties broken by product_id).
SALES = [(1, "21"), (2, "14"), (5, "8"), (10, "6"), (4, "5"), (9, "1"), (14, "-2")]
STOCK = [(1, "79", "4", "75"), (3, "30", "0", "30"), (2, "15", "0", "15"), (6, "12", "0", "12"),
         (10, "11", None, None), (9, "6", "8", "-2"), (7, "0", "0", "0")]
DAILY_MOVES = [
    (1, "2024-03-05", "-10", "0"), (1, "2024-03-08", "-11", "0"),
    (2, "2024-03-05", "-10", "0"), (2, "2024-03-09", "20", "20"), (2, "2024-03-10", "-4", "0"),
    (4, "2024-03-06", "-5", "0"), (5, "2024-03-07", "0", "8"), (8, "2024-03-06", "0", "6"),
    (9, "2024-03-04", "-1", "0"), (10, "2024-03-05", "-6", "0"), (10, "2024-03-06", "2", "2"),
    (10, "2024-03-07", "-4", "0"), (10, "2024-03-08", "-1", "0"), (14, "2024-03-06", "2", "2"),
]
OPENING = [(1, "100"), (3, "30"), (10, "20"), (2, "10"), (9, "7"), (7, "6")]
ACTIVE = [(1, 7), (3, 7), (7, 7), (9, 7), (10, 7), (14, 5), (2, 4), (5, 1), (8, 1), (4, 0), (6, 0), (13, 0)]
ADU_DII = [
    (5, "0", "8", 1, "8.000", "0.00"),
    (2, "15", "14", 4, "3.500", "4.29"),
    (1, "75", "21", 7, "3.000", "25.00"),
    (10, "0", "6", 7, "0.857", "0.00"),
    (9, "-2", "1", 7, "0.143", "-14.00"),
    (4, "0", "5", 0, "0.000", None),
    (6, "12", "0", 0, "0.000", None),
    (15, "5", "0", 0, "0.000", None),
    (14, "0", "-2", 5, "-0.400", None),
    (3, "30", "0", 7, None, None),
    (7, "0", "0", 7, None, None),
]
PRODUCT2_RUNNING = ["10", "0", "0", "0", "0", "20", "16"]
ROUNDING = [
    ("23", "40", 1, "40.000", "0.58"),
    ("1", "8", 3, "2.667", "0.38"),
    ("-1", "8", 3, "2.667", "-0.38"),
    ("49.9996", "70000", 7, "10000.000", "0.00"),
    ("1", "1", 16, "0.063", "16.00"),
]
