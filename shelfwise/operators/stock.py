"""The stock snapshot: on hand, reserved and available stock.

The snapshot has no time and is not reconciled with the ledger; a report for
a past period still uses current stock. Available stock is a difference of
sums, NULL when every reserved quantity is NULL, and may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ledger import stock_as_of
from shelfwise.operators.products import in_product_range, keep_eligible, label_products
from shelfwise.params import Pools, ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def _stock_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("quantity").cast(SUM_QTY).alias("on_hand_qty"),
        F.sum("reserved_quantity").cast(SUM_QTY).alias("reserved_qty"),
    ).withColumn("available_qty", (F.col("on_hand_qty") - F.col("reserved_qty")).cast(SUM_QTY))


def pool_stock(t: InventoryTables, p: ReportParams, pools: Pools | None = None) -> DataFrame:
    """``pool_id, product_id, on_hand_qty, reserved_qty, available_qty``; eligibility not applied."""
    pools = pools or p.pools()
    quants = t.quants.where(
        F.col("location_id").isin(pools.all_locations) & in_product_range(F.col("product_id"), p)
    ).withColumn("pool_id", pools.pool_of(F.col("location_id")))
    return _stock_sums(quants, "pool_id", "product_id")


def stock_data(t: InventoryTables, p: ReportParams, stock: DataFrame | None = None,
               labels: DataFrame | None = None) -> DataFrame:
    """Current stock per eligible product with a template, pooled over the pool locations.

    ``stock`` is :func:`pool_stock` and ``labels`` the product label stage,
    computed (and stored) beforehand.
    """
    stock = (stock if stock is not None else pool_stock(t, p)).drop("pool_id")
    labelled = label_products(stock, t, p, require_template=True, labels=labels)
    return labelled.select(
        "product_id", "product_name", "internal_ref", "on_hand_qty", "reserved_qty", "available_qty"
    ).orderBy(F.desc_nulls_first("on_hand_qty"), "product_id")


def stock_by_location(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Current stock per eligible product and location, every location on its own."""
    quants = t.quants.where(in_product_range(F.col("product_id"), p))
    sums = _stock_sums(quants, "product_id", "location_id")
    return keep_eligible(sums, t, p).select(
        "product_id", "location_id", "on_hand_qty", "reserved_qty", "available_qty"
    )


def stock_reconciliation(t: InventoryTables, p: ReportParams, moment=None) -> DataFrame:
    """Pool stock rebuilt from the ledger at ``moment`` against the snapshot's stock on hand.

    Without ``moment`` every ledger line counts, which matches a snapshot
    taken after the latest move.
    """
    ledger = stock_as_of(t, p, moment).select("product_id", F.col("balance_qty").alias("ledger_qty"))
    snapshot = keep_eligible(pool_stock(t, p).drop("pool_id"), t, p).select(
        "product_id", F.col("on_hand_qty").alias("snapshot_qty")
    )
    joined = ledger.join(snapshot, "product_id", "full")
    ledger_qty = F.coalesce(F.col("ledger_qty"), F.lit(0)).cast(SUM_QTY)
    snapshot_qty = F.coalesce(F.col("snapshot_qty"), F.lit(0)).cast(SUM_QTY)
    return joined.select(
        "product_id",
        ledger_qty.alias("ledger_qty"),
        snapshot_qty.alias("snapshot_qty"),
        (snapshot_qty - ledger_qty).cast(SUM_QTY).alias("difference"),
    )
