"""How much stock to bring in, and how to share it among stores."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratios import round_ratio
from shelfwise.operators.availability import POOL_KEYS, product_availability
from shelfwise.operators.cover import pool_cover
from shelfwise.operators.products import in_product_range, keep_eligible
from shelfwise.operators.sales import pool_sales
from shelfwise.operators.stock import pool_stock
from shelfwise.params import Pools, ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

#: States of lines that are still to arrive.
OPEN_STATES = ("assigned", "partially_available")

_SHARES = "array<struct<location_id:bigint,current_stock_qty:decimal(38,4),target_qty:decimal(38,4)>>"


def replenishment_plan(t: InventoryTables, p: ReportParams, cover_days: int) -> DataFrame:
    """What to order of each selling product so that it lasts ``cover_days`` at its average daily usage.

    Available stock and open lines into the pool are taken off. Products that
    need nothing stay with an order of 0; negative stock raises the order.
    """
    pool = list(p.location_ids)
    incoming = t.move_lines.where(
        F.col("state").isin(list(OPEN_STATES))
        & in_product_range(F.col("product_id"), p)
        & F.col("location_dest_id").isin(pool)
        & ~F.col("location_id").isin(pool)
    ).groupBy("product_id").agg(F.sum("qty_done").alias("incoming"))
    selling = pool_cover(t, p).where("total_sold > 0 AND active_days > 0").join(incoming, "product_id", "left")
    needed = round_ratio(F.col("total_sold") * F.lit(cover_days), F.col("active_days"), 4).cast(SUM_QTY)
    coming = F.coalesce("incoming", F.lit(0)).cast(SUM_QTY)
    return selling.select(
        "product_id", "product_name", "internal_ref", "current_stock_qty",
        coming.alias("incoming_qty"),
        needed.alias("needed_qty"),
        F.greatest(needed - F.col("current_stock_qty") - coming, F.lit(0)).cast(SUM_QTY).alias("order_qty"),
    )


def rounded(value: Fraction, places: int) -> Decimal:
    """``value`` rounded half away from zero."""
    scaled = abs(value) * 10**places
    whole = (2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(whole if value >= 0 else -whole).scaleb(-places)


def store_shares(stores: list, location_ids: list[int]) -> list[tuple[int, Decimal, Decimal]] | None:
    """Location, stock and target of each store for one product; None without stock or usage.

    Usages are fractions whose common denominator can pass 38 digits with many
    stores, so they are added as whole numbers of any length.
    """
    stock = {s["pool_id"]: s["stock"] for s in stores}
    usage = {s["pool_id"]: Fraction(s["sold"]) / s["active"] for s in stores if s["sold"] > 0 and s["active"] > 0}
    all_stock, all_usage = Fraction(sum(stock.values())), sum(usage.values())
    if all_stock <= 0 or all_usage <= 0:
        return None
    return [
        (n, stock.get(n, Decimal(0)), rounded(all_stock * usage.get(n, 0) / all_usage, 4)) for n in location_ids
    ]


def store_balancing(t: InventoryTables, p: ReportParams, location_ids: Iterable[int]) -> DataFrame:
    """What each listed store must get (positive) or give so that a product lasts equally long in all of them.

    A store's usage is its sales per active day in the period; one without usage
    gives all it has. Products without stock or without usage in the listed
    stores have no rows.
    """
    listed = sorted(set(location_ids))
    pools, keys = Pools.each_location(listed), list(POOL_KEYS)
    measured = (
        pool_sales(t, p, pools)
        .join(pool_stock(t, p, pools).select(*keys, "available_qty"), keys, "full")
        .join(product_availability(t, p, pools).select(*keys, "active_days"), keys, "left")
    )
    store = F.struct(
        "pool_id",
        F.coalesce("available_qty", F.lit(0)).cast(SUM_QTY).alias("stock"),
        F.coalesce("total_sold", F.lit(0)).cast(SUM_QTY).alias("sold"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active"),
    )
    # At most one entry per listed store.
    products = keep_eligible(measured, t, p).groupBy("product_id").agg(F.collect_list(store).alias("stores"))
    shares = F.udf(lambda stores: store_shares(stores, listed), _SHARES, useArrow=True)
    return products.select("product_id", F.inline(shares("stores"))).select(
        "product_id", "location_id", "current_stock_qty", "target_qty",
        (F.col("target_qty") - F.col("current_stock_qty")).cast(SUM_QTY).alias("transfer_qty"),
    )
