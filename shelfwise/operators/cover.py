"""Average daily usage (ADU) and days in inventory (DII): the flagship report.

For every eligible product with a sale line or a pool stock row:

* ``active_days``: period days the product was available (see
  :mod:`shelfwise.operators.availability`);
* ``adu_value``: sales per active day, so stock-out days do not dilute
  demand; 0 with no active days, NULL with active days but no sales;
* ``dii_value``: available stock divided by the *unrounded* ADU, i.e.
  ``available * active_days / total_sold``; NULL unless both are positive.

The stages are computed without labels and joined at product level, so the
ledger is scanned twice (flows and sales) and every join sees at most one row
per product and pool.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratios import ADU_TYPE, DII_TYPE, average_daily_usage, days_in_inventory
from shelfwise.operators.availability import pool_availability, product_availability
from shelfwise.operators.ledger import period_flows
from shelfwise.operators.products import eligible_products, label_products
from shelfwise.operators.sales import period_sales, pool_sales
from shelfwise.operators.stock import pool_stock
from shelfwise.params import Pools, ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

COVER_COLUMNS = (
    "location_id", "product_id", "product_name", "internal_ref", "current_stock_qty",
    "total_sold", "active_days", "adu_value", "dii_value", "calculation_period",
)


def _cover(sales: DataFrame, stock: DataFrame, active: DataFrame, keys, t: InventoryTables,
           p: ReportParams, labels: DataFrame | None = None, named: bool = True) -> DataFrame:
    """Join the unlabelled stages on ``keys``, attach labels if ``named`` and compute the measures."""
    reported = sales.join(stock, keys, "full").join(active, keys, "left")
    if named:
        labelled = label_products(reported, t, p, require_template=False, labels=labels)
    else:
        labelled = reported.join(eligible_products(t, p).select("product_id"), "product_id")
    sold = F.coalesce(F.col("total_sold"), F.lit(0)).cast(SUM_QTY)
    current = F.coalesce(F.col("available_qty"), F.lit(0)).cast(SUM_QTY)
    days = F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint")
    extra = [c for c in keys if c not in ("pool_id", "product_id")]
    return labelled.select(
        *extra,
        F.col("pool_id").cast("bigint").alias("location_id"),
        "product_id",
        *(["product_name", "internal_ref"] if named else []),
        current.alias("current_stock_qty"),
        sold.alias("total_sold"),
        days.alias("active_days"),
        average_daily_usage(F.col("total_sold"), days).alias("adu_value"),
        days_in_inventory(current, sold, days).alias("dii_value"),
        F.lit(p.period_days).cast("bigint").alias("calculation_period"),
    )


def pool_cover(t: InventoryTables, p: ReportParams, pools: Pools | None = None,
               flows: DataFrame | None = None, sales: DataFrame | None = None,
               stock: DataFrame | None = None, labels: DataFrame | None = None,
               named: bool = True) -> DataFrame:
    """ADU and DII per pool and product; ``location_id`` is the pool id.

    Results that are not ``named`` have no labels and do not read the templates.

    ``flows``, ``sales``, ``stock`` and ``labels`` are the stages
    (:func:`pool_flows`, :func:`pool_sales`, :func:`pool_stock`,
    :func:`label_stage`) of the same pools computed beforehand; without them
    the ledger, the snapshot and the catalogue are read here.
    """
    pools = pools or p.pools()
    keys = ["pool_id", "product_id"]
    sales = sales if sales is not None else pool_sales(t, p, pools)
    stock = (stock if stock is not None else pool_stock(t, p, pools)).select(*keys, "available_qty")
    active = product_availability(t, p, pools, flows).select(*keys, "active_days")
    return _cover(sales, stock, active, keys, t, p, labels, named)


def period_cover(t: InventoryTables, periods) -> DataFrame:
    """The flagship for several periods of the same length, tagged with ``period_id``.

    The ledger is read once for the flows and once for the sales of all
    periods together; the snapshot (which has no time) serves every period.
    """
    p = periods[0]
    if any(q.period_days != p.period_days for q in periods):
        raise ValueError("the periods must have the same number of days")
    keys = ["period_id", "pool_id", "product_id"]
    sales = period_sales(t, periods)
    ids = F.array(*[F.lit(k).cast("int") for k in range(len(periods))])
    stock = pool_stock(t, p).select(F.explode(ids).alias("period_id"), "pool_id", "product_id", "available_qty")
    active = pool_availability(period_flows(t, periods), p, keys).select(*keys, "active_days")
    return _cover(sales, stock, active, keys, t, p)


def adu_dii(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None,
            sales: DataFrame | None = None, stock: DataFrame | None = None,
            labels: DataFrame | None = None) -> DataFrame:
    """The flagship result, ordered by ADU descending (NULL last), then product."""
    return pool_cover(t, p, flows=flows, sales=sales, stock=stock, labels=labels).orderBy(F.desc_nulls_last("adu_value"), "product_id")


def adu_dii_by_location(t: InventoryTables, p: ReportParams, location_ids) -> DataFrame:
    """The flagship with every listed location as its own pool, in one pass over the ledger."""
    pools = Pools.each_location(location_ids)
    return pool_cover(t, p, pools).orderBy("location_id", F.desc_nulls_last("adu_value"), "product_id")


def adu(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Average daily usage per reported product."""
    return pool_cover(t, p, named=False).select("product_id", "total_sold", "active_days", "adu_value")


def dii(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Days in inventory per reported product."""
    return pool_cover(t, p, named=False).select("product_id", "current_stock_qty", "total_sold", "active_days", "dii_value")


def dead_stock(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Reported products holding positive available stock that sold nothing in the period."""
    return pool_cover(t, p).where((F.col("current_stock_qty") > 0) & (F.col("total_sold") == 0)).select(
        "product_id", "product_name", "internal_ref", "current_stock_qty", "active_days"
    )


def low_cover_products(t: InventoryTables, p: ReportParams, threshold_days) -> DataFrame:
    """Reported products whose stock covers strictly fewer than ``threshold_days`` days."""
    return (
        pool_cover(t, p)
        .where(F.col("dii_value").isNotNull() & (F.col("dii_value") < F.lit(threshold_days)))
        .select("product_id", "product_name", "internal_ref", "current_stock_qty", "adu_value", "dii_value")
        .orderBy("dii_value", "product_id")
    )


def adu_trend(t: InventoryTables, p: ReportParams) -> DataFrame:
    """ADU and DII of the period against the period just before it (same length, same snapshot).

    Both periods come from one pass over the ledger; each product's two rows
    are folded into one with conditional aggregates, so no self-join is needed.
    """
    before = p.replace(end_date=p.end_date - timedelta(days=p.period_days))
    rows = period_cover(t, [p, before])

    def of(period: int, column: str):
        return F.max(F.when(F.col("period_id") == period, F.col(column)))

    folded = rows.groupBy("product_id").agg(
        of(0, "adu_value").alias("adu_now"),
        of(1, "adu_value").alias("adu_before"),
        of(0, "dii_value").alias("dii_now"),
        of(1, "dii_value").alias("dii_before"),
    )
    return folded.select(
        "product_id",
        F.col("adu_now").cast(ADU_TYPE),
        F.col("adu_before").cast(ADU_TYPE),
        (F.col("adu_now") - F.col("adu_before")).cast("decimal(21,3)").alias("adu_change"),
        F.col("dii_now").cast(DII_TYPE),
        F.col("dii_before").cast(DII_TYPE),
    )
