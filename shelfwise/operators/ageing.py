"""Age of the stock in the pool, if the oldest stock always leaves first.

What is left of a product then came with its latest arrivals. They are found
from sums per day; single lines are put in order only on the one day whose
arrivals count in part, so no task ever orders all lines of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ledger import done_moves
from shelfwise.operators.products import keep_eligible
from shelfwise.params import ReportParams, date_lit, moment_lit, parse_moment
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def pool_effects(t: InventoryTables, p: ReportParams, moment) -> DataFrame:
    """``id, product_id, date, day, effect`` of each completed line up to ``moment`` with exactly one end in the pool.

    ``effect`` is what the line adds to the pool's stock; lines without a quantity add none.
    """
    entered = F.col("location_dest_id").isin(list(p.location_ids))
    left = F.col("location_id").isin(list(p.location_ids))
    moves = done_moves(t, p, p.pools(), until=moment_lit(parse_moment(moment)))
    return moves.where((entered != left) & F.col("qty_done").isNotNull()).select(
        "id", "product_id", "date", F.to_date("date").alias("day"),
        F.when(entered, F.col("qty_done")).otherwise(-F.col("qty_done")).cast(SUM_QTY).alias("effect"),
    )


def stock_ageing(t: InventoryTables, p: ReportParams, moment) -> DataFrame:
    """The arrivals that the pool's stock at ``moment`` consists of, and how much is left of each.

    Arrivals of the same time count as newer with a higher line id. A departure
    with a negative quantity is an arrival. Products without positive stock have
    no rows.
    """
    effects = pool_effects(t, p, moment)
    days = effects.groupBy("product_id", "day").agg(
        F.sum("effect").alias("net"),
        F.sum(F.when(F.col("effect") > 0, F.col("effect"))).alias("arrived"),
    )
    product = Window.partitionBy("product_id")
    newer = F.sum("arrived").over(product.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))
    days = keep_eligible(days, t, p).select(
        "product_id", "day", "arrived",
        (F.sum("net").over(product) - F.coalesce(newer, F.lit(0))).cast(SUM_QTY).alias("missing"),
    ).where("arrived > 0 AND missing > 0")

    lines = effects.where("effect > 0").join(days, ["product_id", "day"])
    # Lines of days that count in full need no order: each is a group of its own.
    whole = F.when(F.col("arrived") <= F.col("missing"), F.col("id"))
    newest_first = Window.partitionBy("product_id", "day", whole).orderBy(F.desc("date"), F.desc("id"))
    newer = F.sum("effect").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    remaining = F.least(F.col("effect"), F.col("missing") - F.coalesce(newer, F.lit(0)))
    return lines.select(
        F.col("id").alias("line_id"),
        "product_id",
        F.col("date").alias("arrived_at"),
        F.datediff(date_lit(parse_moment(moment).date()), "day").cast("bigint").alias("age_days"),
        remaining.cast(SUM_QTY).alias("remaining_qty"),
    ).where("remaining_qty > 0")


def _overlaps(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Where arrivals and departures meet: ``keys, arrival, departure, start, stop``.

    ``rows`` lie end to end on a line, once for arrivals and once for departures
    (the other column is NULL). A new stretch begins wherever one of them starts.
    """
    along = Window.partitionBy(*keys).orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *keys,
        F.last("arrival", ignorenulls=True).over(so_far).alias("arrival"),
        F.last("departure", ignorenulls=True).over(so_far).alias("departure"),
        "start",
        F.coalesce(F.lead("start").over(along), F.col("stop")).alias("stop"),
    ).where("start < stop")


def stock_tracing(t: InventoryTables, p: ReportParams, moment) -> DataFrame:
    """The arrivals that each departure up to ``moment`` came from, if the oldest stock always leaves first.

    All arrivals of a product, and all its departures, are laid end to end by time
    and line id, each as long as its quantity; where they overlap, stock went from one
    to the other. What left beyond all arrivals has a NULL ``arrival_id``.

    Days are laid out and matched first. Single lines are put in order only within
    a day, and matched only between two days that overlap.
    """
    effects = pool_effects(t, p, moment).where("effect <> 0").select(
        "id", "product_id", "date", "day", (F.col("effect") > 0).alias("arrives"), F.abs("effect").alias("qty")
    )
    side = ["product_id", "arrives"]
    reached = F.sum("qty").over(Window.partitionBy(*side).orderBy("day"))
    days = keep_eligible(effects.groupBy(*side, "day").agg(F.sum("qty").alias("qty")), t, p).select(
        *side, "day", (reached - F.col("qty")).cast(SUM_QTY).alias("start"), reached.cast(SUM_QTY).alias("stop")
    )
    within = Window.partitionBy(*side, "day").orderBy("date", "id")
    reached = F.col("start") + F.sum("qty").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lines = effects.join(days.drop("stop"), [*side, "day"]).select(
        "id", *side, "day", (reached - F.col("qty")).cast(SUM_QTY).alias("first"), reached.cast(SUM_QTY).alias("last")
    )

    def sides(rows: DataFrame, value, *columns) -> DataFrame:
        return rows.select(
            *columns, F.when(F.col("arrives"), value).alias("arrival"), F.when(~F.col("arrives"), value).alias("departure"),
            "start", "stop",
        )

    # After the last arrival, and after the last departure, comes a day that never was.
    never = F.lit("9999-12-31").cast("date")
    totals = days.groupBy("product_id").agg(*[
        F.coalesce(F.max(F.when(F.col("arrives") == a, F.col("stop"))), F.lit(0)).cast(SUM_QTY).alias(name)
        for a, name in ((True, "arrived"), (False, "departed"))
    ])
    ends = totals.select("product_id", F.inline(F.array(*[
        F.struct(F.lit(a).alias("arrives"), never.alias("day"), F.col(name).alias("start"), F.greatest("arrived", "departed").alias("stop"))
        for a, name in ((True, "arrived"), (False, "departed"))
    ])))
    matched = _overlaps(sides(days.unionByName(ends), F.col("day"), "product_id"), ["product_id"]).where(
        F.col("departure") != never
    )
    pair = ["product_id", "arrival_day", "departure_day"]
    matched = matched.withColumnsRenamed({"arrival": "arrival_day", "departure": "departure_day"})
    both = matched.select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("arrives"), F.col("arrival_day").alias("day")),
        F.struct(F.lit(False).alias("arrives"), F.col("departure_day").alias("day")),
    )))
    met = both.join(lines, [*side, "day"]).where("first < stop AND last > start").withColumn("start", F.greatest("start", "first"))
    traced = _overlaps(sides(met, F.col("id"), *pair), pair)
    came = F.col("arrival_day") != never
    return traced.select(
        F.col("departure").alias("departure_id"), F.col("arrival").alias("arrival_id"), "product_id",
        (F.col("stop") - F.col("start")).cast(SUM_QTY).alias("traced_qty"),
        F.when(came, F.datediff("departure_day", "arrival_day")).cast("bigint").alias("days_held"),
    )
