"""Movements of the ledger: legs, daily flows and opening stock.

All balance measures come from one scan of the completed moves that touch a
pool up to the period end, aggregated to ``(pool_id, product_id, day)`` before
anything is joined; ``day`` is NULL for moves before the period, which make up
the opening stock. Partial aggregation runs before the shuffle, so a product
that carries a large share of the ledger sends at most one row per map task
and day, and every later stage sees at most ``period_days + 1`` rows per
product and pool.

Two sign rules apply, on purpose:

* inside the period a move gives a positive leg for the pool it arrives in and
  a negative leg for the pool it leaves; a move within one pool gives both
  (net 0, inflow q);
* before the period the arrival wins: a move that arrives in a pool counts +q
  for it, even when it left the same pool, so internal moves before the
  period add to the opening stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.products import in_product_range, keep_eligible, label_products
from shelfwise.params import Pools, ReportParams, date_lit, moment_lit, parse_moment
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

DONE = "done"

_LEG = "array<struct<pool_id:bigint,qty:decimal(18,4)>>"

_PERIOD = "struct<period_id:int,start:timestamp_ntz,end:timestamp_ntz,first_day:date,last_day:date>"


def done_moves(t: InventoryTables, p: ReportParams, pools: Pools,
               since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Completed moves of products in the id range with an end in some pool."""
    ml = t.move_lines
    cond = (
        (F.col("state") == F.lit(DONE))
        & in_product_range(F.col("product_id"), p)
        & pools.touches(F.col("location_id"), F.col("location_dest_id"))
    )
    if since is not None:
        cond = cond & (F.col("date") >= since)
    if until is not None:
        cond = cond & (F.col("date") <= until)
    return ml.where(cond)


def _leg(pool: Column, qty: Column) -> Column:
    return F.struct(pool.alias("pool_id"), qty.alias("qty"))


def period_legs(pools: Pools) -> Column:
    """Legs of a move inside the period: + for the pool it enters, - for the one it leaves."""
    arrive = pools.pool_of(F.col("location_dest_id"))
    depart = pools.pool_of(F.col("location_id"))
    legs = F.array(_leg(arrive, F.col("qty_done")), _leg(depart, -F.col("qty_done")))
    return F.filter(legs, lambda leg: leg["pool_id"].isNotNull()).cast(_LEG)


def opening_legs(pools: Pools) -> Column:
    """Legs of a move before the period: the arrival branch wins within a pool."""
    arrive = pools.pool_of(F.col("location_dest_id"))
    depart = pools.pool_of(F.col("location_id"))
    depart_counts = depart.isNotNull() & (arrive.isNull() | (depart != arrive))
    legs = F.array(
        _leg(arrive, F.col("qty_done")),
        _leg(F.when(depart_counts, depart), -F.col("qty_done")),
    )
    return F.filter(legs, lambda leg: leg["pool_id"].isNotNull()).cast(_LEG)


def pool_flows(t: InventoryTables, p: ReportParams, pools: Pools | None = None,
               period_only: bool = False) -> DataFrame:
    """``pool_id, product_id, day, net_qty, in_qty`` from one ledger scan.

    Rows with a NULL ``day`` hold the opening stock (``net_qty``); the others
    are period days with at least one leg. ``net_qty`` is NULL when every
    leg's quantity is NULL; ``in_qty`` sums the positive legs (0 if none).
    Eligibility is not applied: callers join at product level. With
    ``period_only`` the history before the period is not read and there is no
    opening stock.
    """
    pools = pools or p.pools()
    start = p.start_lit()
    moves = done_moves(t, p, pools, since=start if period_only else None, until=p.end_lit())
    in_period = F.col("date") >= start
    legs = F.when(in_period, period_legs(pools)).otherwise(opening_legs(pools))
    exploded = moves.select(
        "product_id",
        F.when(in_period, F.to_date("date")).alias("day"),
        F.inline(legs),
    )
    return exploded.groupBy("pool_id", "product_id", "day").agg(
        F.sum("qty").cast(SUM_QTY).alias("net_qty"),
        F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))).cast(SUM_QTY).alias("in_qty"),
    )


def period_structs(periods) -> Column:
    """The periods as an array literal of (period_id, start, end, first_day, last_day)."""
    return F.array(*[
        F.struct(
            F.lit(k).cast("int").alias("period_id"),
            q.start_lit().alias("start"),
            q.end_lit().alias("end"),
            date_lit(q.first_day).alias("first_day"),
            date_lit(q.last_day).alias("last_day"),
        )
        for k, q in enumerate(periods)
    ])


def period_flows(t: InventoryTables, periods, pools: Pools | None = None) -> DataFrame:
    """:func:`pool_flows` of several periods from one ledger scan.

    Each completed move is tagged with the periods it belongs to (its date is
    not after their end) before the legs are built, so ``k`` periods read the
    ledger once instead of ``k`` times; the rows carry ``period_id``,
    ``first_day`` and ``last_day``. The periods share the pool and product
    range of the first one.

    Moves before the earliest start are opening stock of every period alike,
    so they are tagged once and aggregated; only their per-product totals are
    then copied to each period. Only moves inside the periods' span are copied
    per period, so the history passes through the scan once whatever ``k``.
    """
    p = periods[0]
    pools = pools or p.pools()
    latest_end = max(q.end_date for q in periods)
    shared = F.col("date") < moment_lit(min(q.start_date for q in periods))
    all_periods = period_structs(periods)
    moves = done_moves(t, p, pools, until=moment_lit(latest_end))
    own = F.filter(all_periods, lambda q: F.col("date") <= q["end"])
    tagged = moves.select(
        "product_id", "location_id", "location_dest_id", "qty_done", "date",
        F.explode(F.when(shared, F.array(F.lit(None).cast(_PERIOD)))
                  .otherwise(own)).alias("period"),
    )
    in_period = F.col("date") >= F.col("period.start")
    legs = F.when(in_period, period_legs(pools)).otherwise(opening_legs(pools))
    exploded = tagged.select(
        F.col("period.period_id").alias("period_id"),
        "product_id",
        F.when(in_period, F.to_date("date")).alias("day"),
        F.inline(legs),
    )
    keys = ["period_id", "pool_id", "product_id", "day"]
    sums = exploded.groupBy(*keys).agg(
        F.sum("qty").cast(SUM_QTY).alias("net_qty"),
        F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))).cast(SUM_QTY).alias("in_qty"),
    )
    # The shared opening totals (period_id NULL) go to every period and are added to its own.
    spread = sums.select(
        F.explode(F.when(F.col("period_id").isNull(), F.array(*[F.lit(k).cast("int") for k in range(len(periods))]))
                  .otherwise(F.array(F.col("period_id")))).alias("period_id"),
        "pool_id", "product_id", "day", "net_qty", "in_qty",
    )
    combined = spread.groupBy(*keys).agg(
        F.sum("net_qty").cast(SUM_QTY).alias("net_qty"),
        F.sum("in_qty").cast(SUM_QTY).alias("in_qty"),
    )
    bounds = F.element_at(all_periods, F.col("period_id") + 1)
    return combined.select(
        "period_id",
        bounds["first_day"].alias("first_day"),
        bounds["last_day"].alias("last_day"),
        "pool_id", "product_id", "day", "net_qty", "in_qty",
    )


def single_pool_flows(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None) -> DataFrame:
    """:func:`pool_flows` of the report's one pool, without the pool column.

    ``flows`` is that result computed (and stored) beforehand, so several
    results of one run share a single ledger scan.
    """
    return (flows if flows is not None else pool_flows(t, p)).drop("pool_id")


def calendar(spark: SparkSession, p: ReportParams) -> DataFrame:
    """Every date of the period, both ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(p.first_day), date_lit(p.last_day))).alias("day")
    )


def movement_legs(t: InventoryTables, p: ReportParams) -> DataFrame:
    """One signed leg per arrival in and departure from the pool, per completed
    period move of an eligible product; a bag, so repeated lines repeat."""
    pools = p.pools()
    moves = done_moves(t, p, pools, since=p.start_lit(), until=p.end_lit())
    moves = keep_eligible(moves, t, p)
    return moves.select("product_id", F.to_date("date").alias("day"), F.inline(period_legs(pools))).select(
        "product_id", "day", F.col("qty").cast("decimal(18,4)").alias("qty")
    )


def daily_moves(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None,
                labels: DataFrame | None = None) -> DataFrame:
    """Net flow and gross inflow per eligible product (with template) and day with moves."""
    flows = flows if flows is not None else pool_flows(t, p, period_only=True)
    flows = flows.drop("pool_id").where(F.col("day").isNotNull())
    labelled = label_products(flows, t, p, require_template=True, labels=labels)
    return labelled.select(
        "product_id", "product_name", "internal_ref", "day", "net_qty", "in_qty"
    ).orderBy("product_id", "day")


def opening_rows(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None) -> DataFrame:
    """``product_id, opening_qty`` for products with a completed pool move before the period."""
    return (
        single_pool_flows(t, p, flows)
        .where(F.col("day").isNull())
        .select("product_id", F.col("net_qty").alias("opening_qty"))
    )


def opening_stock(t: InventoryTables, p: ReportParams, flows: DataFrame | None = None,
                  labels: DataFrame | None = None) -> DataFrame:
    """Pool balance rebuilt from all completed moves before the period start."""
    labelled = label_products(opening_rows(t, p, flows), t, p, require_template=True, labels=labels)
    return labelled.select("product_id", "product_name", "internal_ref", "opening_qty").orderBy(
        F.desc_nulls_first("opening_qty"), "product_id"
    )


def stock_as_of(t: InventoryTables, p: ReportParams, moment=None) -> DataFrame:
    """Pool balance of each eligible product at ``moment`` (all moves if None).

    Arrivals from outside the pool add, departures to outside subtract, moves
    within the pool add nothing. ``last_move`` is the latest move time.
    """
    pools = p.pools()
    until = None if moment is None else moment_lit(parse_moment(moment))
    moves = done_moves(t, p, pools, until=until)
    inside = F.col("location_dest_id").isin(list(p.location_ids))
    outside_src = ~F.col("location_id").isin(list(p.location_ids))
    contribution = (
        F.when(inside & outside_src, F.col("qty_done"))
        .when(~inside & ~outside_src, -F.col("qty_done"))
        .otherwise(F.lit(0))
    )
    by_product = moves.groupBy("product_id").agg(
        F.coalesce(F.sum(contribution), F.lit(0)).cast(SUM_QTY).alias("balance_qty"),
        F.max("date").alias("last_move"),
    )
    return keep_eligible(by_product, t, p)


def backdated_moves(t: InventoryTables, p: ReportParams, report_time) -> DataFrame:
    """Products whose period figures changed after a report ran at ``report_time``:
    completed pool moves dated in the period but recorded (``create_date``) later."""
    t.require("move_lines", "create_date")
    pools = p.pools()
    moves = done_moves(t, p, pools, since=p.start_lit(), until=p.end_lit()).where(
        F.col("create_date") > moment_lit(parse_moment(report_time))
    )
    pool = list(p.location_ids)
    line_net = (
        F.when(F.col("location_dest_id").isin(pool), F.col("qty_done")).otherwise(F.lit(0))
        - F.when(F.col("location_id").isin(pool), F.col("qty_done")).otherwise(F.lit(0))
    )
    by_product = moves.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum(line_net).cast(SUM_QTY).alias("late_net_qty"),
        F.min(F.to_date("date")).alias("first_day"),
    )
    return keep_eligible(by_product, t, p)
