"""Gross sales and returns.

A sale line is a completed move dated in the period that leaves the pool for
a sale destination outside the pool, and whose transfer header has an
outgoing picking type and a sale destination. Lines without a header are
never sales; returns are not deducted from sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ledger import DONE, period_structs
from shelfwise.operators.products import in_product_range, keep_eligible, label_products
from shelfwise.params import Pools, ReportParams, moment_lit
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def sale_pickings(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Ids of transfer headers that qualify a line as a sale."""
    return t.pickings.where(
        F.col("picking_type_id").isin(list(p.picking_type_ids))
        & F.col("location_dest_id").isin(list(p.dest_location_ids))
    ).select(F.col("id").alias("picking_id"))


def pool_sale_lines(
    t: InventoryTables, p: ReportParams, pools: Pools | None = None,
    since: Column | None = None, until: Column | None = None, period: bool = True,
) -> DataFrame:
    """Sale lines with the pool they left, ``pool_id``; eligibility not applied.

    With ``period`` the period bounds apply (or ``since``/``until`` when
    given); without it, every date counts.
    """
    pools = pools or p.pools()
    src_pool = pools.pool_of(F.col("location_id"))
    dest_pool = pools.pool_of(F.col("location_dest_id"))
    cond = (
        (F.col("state") == F.lit(DONE))
        & in_product_range(F.col("product_id"), p)
        & F.col("location_id").isin(pools.all_locations)
        & F.col("location_dest_id").isin(list(p.dest_location_ids))
        & F.col("picking_id").isNotNull()
    )
    if period:
        cond = cond & (F.col("date") >= (since if since is not None else p.start_lit()))
        cond = cond & (F.col("date") <= (until if until is not None else p.end_lit()))
    lines = t.move_lines.where(cond).withColumn("pool_id", src_pool)
    lines = lines.where(dest_pool.isNull() | (dest_pool != F.col("pool_id")))
    return lines.join(sale_pickings(t, p), "picking_id", "left_semi")


def period_sales(t: InventoryTables, periods, pools: Pools | None = None) -> DataFrame:
    """``period_id, pool_id, product_id, total_sold`` for several periods from one scan.

    A sale line counts in every period whose bounds contain its date.
    """
    p = periods[0]
    since = moment_lit(min(q.start_date for q in periods))
    until = moment_lit(max(q.end_date for q in periods))
    lines = pool_sale_lines(t, p, pools, since=since, until=until)
    tagged = lines.select(
        "pool_id", "product_id", "qty_done",
        F.explode(F.filter(
            period_structs(periods),
            lambda q: (F.col("date") >= q["start"]) & (F.col("date") <= q["end"]),
        )).alias("period"),
    )
    return tagged.groupBy(F.col("period.period_id").alias("period_id"), "pool_id", "product_id").agg(
        F.sum("qty_done").cast(SUM_QTY).alias("total_sold")
    )


def sale_lines(t: InventoryTables, p: ReportParams) -> DataFrame:
    """The ledger lines that count as sales in the period, one row per line."""
    lines = keep_eligible(pool_sale_lines(t, p), t, p)
    return lines.select("id", "product_id", "picking_id", "date", "qty_done")


def pool_sales(t: InventoryTables, p: ReportParams, pools: Pools | None = None) -> DataFrame:
    """``pool_id, product_id, total_sold``; NULL when every quantity is NULL."""
    return pool_sale_lines(t, p, pools).groupBy("pool_id", "product_id").agg(
        F.sum("qty_done").cast(SUM_QTY).alias("total_sold")
    )


def sales_data(t: InventoryTables, p: ReportParams, sales: DataFrame | None = None,
               labels: DataFrame | None = None) -> DataFrame:
    """Gross quantity each eligible product with a template sold in the period.

    ``sales`` is :func:`pool_sales` and ``labels`` the product label stage,
    computed (and stored) beforehand.
    """
    sales = (sales if sales is not None else pool_sales(t, p)).drop("pool_id")
    labelled = label_products(sales, t, p, require_template=True, labels=labels)
    return labelled.select("product_id", "product_name", "internal_ref", "total_sold").orderBy(
        F.desc_nulls_first("total_sold"), "product_id"
    )


def daily_sold(lines: DataFrame) -> DataFrame:
    """Sum and count of sale lines per product and day."""
    return lines.groupBy("product_id", F.to_date("date").alias("day")).agg(
        F.sum("qty_done").cast(SUM_QTY).alias("sold_qty"),
        F.count(F.lit(1)).alias("line_count"),
    )


def daily_sales(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Gross quantity sold per eligible product and day of the period."""
    return keep_eligible(daily_sold(pool_sale_lines(t, p)), t, p)


def returns_data(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Quantity customers returned into the pool in the period; the header plays no part."""
    cond = (
        (F.col("state") == F.lit(DONE))
        & in_product_range(F.col("product_id"), p)
        & (F.col("date") >= p.start_lit())
        & (F.col("date") <= p.end_lit())
        & F.col("location_id").isin(list(p.dest_location_ids))
        & F.col("location_dest_id").isin(list(p.location_ids))
    )
    by_product = t.move_lines.where(cond).groupBy("product_id").agg(
        F.sum("qty_done").cast(SUM_QTY).alias("returned_qty"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return keep_eligible(by_product, t, p)
