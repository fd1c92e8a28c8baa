"""shelfwise: inventory usage and cover analytics on Spark.

From a stock-movement ledger, a stock snapshot and a product catalogue it
computes per product the period's sales, available stock, opening and daily
pool balances, the days in stock, the average daily usage over those days
(ADU) and the days the stock will last at that rate (DII).
"""

from shelfwise.params import Pools, ReportParams
from shelfwise.sources import InventoryTables, read_tables, tables_from_frames

__all__ = ["InventoryTables", "Pools", "ReportParams", "read_tables", "tables_from_frames"]
