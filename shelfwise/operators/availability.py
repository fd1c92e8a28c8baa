"""Daily pool balance, active days and stock-outs.

A day is *active* when the balance it opened with is above 0 or it had an
inflow: the day stock runs out still counts, a sale alone does not.

The balance only changes on days with moves, so the measures are computed
from the sparse daily flows rather than from a dense product x date grid:
each move day contributes itself plus the quiet days up to the next move day,
during which the balance stays at that day's close. The window runs over at
most ``period_days + 1`` rows per product, whatever the size of the ledger.
Only :func:`daily_balance`, whose output *is* the grid, expands every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ledger import pool_flows
from shelfwise.operators.products import _eligible, eligible_with_labels
from shelfwise.params import Pools, ReportParams, date_lit
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def _zero():
    return F.lit(0).cast(SUM_QTY)


POOL_KEYS = ("pool_id", "product_id")


def balance_steps(flows: DataFrame, p: ReportParams, keys=POOL_KEYS) -> DataFrame:
    """Each flow row with the balance it opened and closed with.

    ``step_day`` is the move day, or the day before the period for the
    opening row; ``next_day`` the next move day (the day after the period for
    the last one); ``quiet_days`` the days in between. Flows of several
    periods at once carry their own ``first_day`` and ``last_day`` columns and
    a ``period_id`` among ``keys``.
    """
    if "first_day" in flows.columns:
        first, last = F.col("first_day"), F.col("last_day")
    else:
        first, last = date_lit(p.first_day), date_lit(p.last_day)
    w = Window.partitionBy(*keys).orderBy("step_day")
    steps = flows.select(
        *keys,
        F.col("day").isNull().alias("is_opening"),
        F.coalesce(F.col("day"), F.date_sub(first, 1)).alias("step_day"),
        F.coalesce(F.col("net_qty"), _zero()).alias("net"),
        F.coalesce(F.col("in_qty"), _zero()).alias("inflow"),
        F.col("net_qty"),
        first.alias("period_first"),
        last.alias("period_last"),
    )
    closing = F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(SUM_QTY)
    next_day = F.coalesce(F.lead("step_day").over(w), F.date_add(F.col("period_last"), 1))
    # One projection for all window columns: each extra DataFrame step would re-analyse the plan.
    return steps.select(
        "*",
        closing.alias("closing"),
        (closing - F.col("net")).cast(SUM_QTY).alias("opened"),
        next_day.alias("next_day"),
        (F.datediff(next_day, F.col("step_day")) - 1).alias("quiet_days"),
    )


def pool_availability(flows: DataFrame, p: ReportParams, keys=POOL_KEYS) -> DataFrame:
    """Per pool and product with flows: ``active_days``, ``first_stockout_day``,
    ``opening_qty`` (NULL if none) and the period's ``net_qty``."""
    steps = balance_steps(flows, p, keys)
    self_active = ~F.col("is_opening") & ((F.col("opened") > 0) | (F.col("inflow") > 0))
    stocked_quiet = F.col("closing") > 0
    counted = F.when(self_active, 1).otherwise(0) + F.when(stocked_quiet, F.col("quiet_days")).otherwise(0)
    inactive_day = F.least(
        F.when(~F.col("is_opening") & ~self_active, F.col("step_day")),
        F.when(~stocked_quiet & (F.col("quiet_days") > 0), F.date_add("step_day", 1)),
    )
    by_product = steps.groupBy(*keys).agg(
        F.sum(counted).cast("bigint").alias("active_days"),
        F.min(inactive_day).alias("first_inactive"),
        F.max(F.col("is_opening").cast("int")).alias("has_opening"),
        F.min("step_day").alias("first_step"),
        F.min("period_first").alias("period_first"),
        F.sum(F.when(F.col("is_opening"), F.col("net_qty"))).cast(SUM_QTY).alias("opening_qty"),
        F.sum(F.when(~F.col("is_opening"), F.col("net"))).cast(SUM_QTY).alias("period_net"),
    )
    # Without an opening row the balance is 0 until the first move day.
    first = F.col("period_first")
    leading_gap = F.when((F.col("has_opening") == 0) & (F.col("first_step") > first), first)
    return by_product.select(
        *keys,
        "active_days",
        F.least(F.col("first_inactive"), leading_gap).alias("first_stockout_day"),
        "opening_qty",
        F.coalesce(F.col("period_net"), _zero()).alias("net_qty"),
    )


def product_availability(t: InventoryTables, p: ReportParams, pools: Pools | None = None,
                         flows: DataFrame | None = None) -> DataFrame:
    """:func:`pool_availability` of the ledger's flows, or of ``flows`` computed beforehand."""
    return pool_availability(flows if flows is not None else pool_flows(t, p, pools), p)


def _single_pool(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None) -> DataFrame:
    return product_availability(t, p, flows=flows).drop("pool_id")


def active_days(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None,
                labels: DataFrame | None = None) -> DataFrame:
    """Days each eligible product with a template was available; 0 without moves."""
    products = eligible_with_labels(t, p, require_template=True, labels=labels)
    joined = products.join(_single_pool(t, p, flows).select("product_id", "active_days"), "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "internal_ref",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
    ).orderBy(F.desc_nulls_first("active_days"), "product_id")


def stockout_days(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Period days each eligible product with a template was unavailable, and the first one."""
    products = eligible_with_labels(t, p, require_template=True).select("product_id")
    joined = products.join(_single_pool(t, p), "product_id", "left")
    return joined.select(
        "product_id",
        (F.lit(p.period_days) - F.coalesce(F.col("active_days"), F.lit(0))).cast("bigint").alias("stockout_days"),
        F.when(F.col("active_days").isNull(), date_lit(p.first_day))
        .otherwise(F.col("first_stockout_day"))
        .alias("first_stockout_day"),
    )


def closing_stock(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Opening, period net flow and closing pool balance of every eligible product."""
    products = _eligible(t, p).select("product_id")
    joined = products.join(_single_pool(t, p), "product_id", "left")
    opening = F.coalesce(F.col("opening_qty"), _zero())
    net = F.coalesce(F.col("net_qty"), _zero())
    return joined.select(
        "product_id",
        opening.cast(SUM_QTY).alias("opening_qty"),
        net.cast(SUM_QTY).alias("net_qty"),
        (opening + net).cast(SUM_QTY).alias("closing_qty"),
    )


def negative_balance_days(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Product days whose rebuilt pool balance is below zero.

    A balance below zero holds from its move day to the day before the next
    one, so only those spans are expanded into days.
    """
    first = date_lit(p.first_day)
    steps = balance_steps(pool_flows(t, p), p).where(F.col("closing") < 0)
    steps = steps.join(_eligible(t, p).select("product_id"), "product_id", "left_semi")
    span = F.sequence(F.greatest(F.col("step_day"), first), F.date_sub("next_day", 1))
    spans = steps.where(F.col("next_day") > first)
    return spans.select(
        "product_id",
        F.explode(span).alias("day"),
        F.col("closing").alias("running_qty"),
    )


def expand_steps(rows: DataFrame, p: ReportParams) -> DataFrame:
    """Dense ``product_id, day, daily_net_qty, daily_in_qty, running_qty`` over the period.

    ``rows`` holds openings (NULL ``day``) and move days. The balance stays the
    same from one move day to the next, so only these few rows per product are
    shuffled and ordered; each is then spread over its days.
    """
    steps = balance_steps(rows, p, keys=("product_id",))
    first = F.greatest(F.col("step_day"), date_lit(p.first_day))
    days = steps.where(F.col("next_day") > first).select(
        "product_id", "step_day", "is_opening", "net", "inflow", "closing",
        F.explode(F.sequence(first, F.date_sub("next_day", 1))).alias("day"),
    )
    moved = ~F.col("is_opening") & (F.col("day") == F.col("step_day"))
    return days.select(
        "product_id",
        "day",
        F.when(moved, F.col("net")).otherwise(_zero()).cast(SUM_QTY).alias("daily_net_qty"),
        F.when(moved, F.col("inflow")).otherwise(_zero()).cast(SUM_QTY).alias("daily_in_qty"),
        F.col("closing").alias("running_qty"),
    )


def _opening_row(quantity) -> list:
    return [
        "product_id",
        F.lit(None).cast("date").alias("day"),
        quantity.cast(SUM_QTY).alias("net_qty"),
        _zero().alias("in_qty"),
    ]


def expand_daily(openings: DataFrame, flows: DataFrame, p: ReportParams) -> DataFrame:
    """:func:`expand_steps` for one opening per product (``product_id``, ``opening_qty``)
    and the move days (``product_id, day, net_qty, in_qty``) of those products."""
    moves = flows.join(openings.select("product_id"), "product_id", "left_semi")
    opened = openings.select(*_opening_row(F.col("opening_qty")))
    return expand_steps(opened.unionByName(moves.select(*opened.columns)), p)


def daily_balance(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Gap-filled closing balance for every eligible product and period date.

    One ledger scan gives the openings and the move days; every eligible
    product gets an opening of zero besides, so none is missing.
    """
    eligible = _eligible(t, p).select("product_id")
    zero = eligible.select(*_opening_row(_zero()))
    flows = pool_flows(t, p).join(eligible, "product_id", "left_semi")
    return expand_steps(zero.unionByName(flows.select(*zero.columns)), p)
