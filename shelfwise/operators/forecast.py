"""Expected daily sales, and how well average daily usage predicts them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.availability import POOL_KEYS, balance_steps
from shelfwise.operators.ledger import DONE, done_moves, pool_flows
from shelfwise.operators.products import deal_by_product, keep_eligible
from shelfwise.operators.sales import daily_sold, pool_sale_lines
from shelfwise.params import ReportParams, date_lit
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

#: Weight of the latest sale in the forecast's averages.
SMOOTHING = 0.2
#: Days after a test date whose usage is to be predicted.
NEXT_DAYS = 7


def ledger_span(t: InventoryTables) -> tuple[datetime, datetime]:
    """Times of the earliest and the latest completed move."""
    span = t.move_lines.where(F.col("state") == F.lit(DONE)).agg(F.min("date"), F.max("date")).first()
    if span[0] is None:
        raise ValueError("the ledger has no completed move")
    return span[0], span[1]


def demand_forecast(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Expected daily sales of every eligible product ever sold, up to the end of the period.

    Both the size of a sale day and the gap since the one before are averaged,
    the latest counting most; the forecast is their ratio. A gap counts open days
    only: sale days and days with stock, so stock-outs do not look like low demand.

    The averages are defined one sale after another, which is the same as a sum
    with weights by place. Open days are counted between move days, as the balance
    only changes on those; no row is made for a day without moves.
    """
    first = ledger_span(t)[0].date()
    whole = p.replace(period_days=max((p.end_date.date() - first).days + 1, 1), whole_days=True)
    sold = daily_sold(pool_sale_lines(t, whole)).where("sold_qty > 0").select(
        "product_id", F.col("day").alias("step_day"), "sold_qty"
    )
    steps = balance_steps(pool_flows(t, whole), whole).join(sold, ["product_id", "step_day"], "left")
    by_day = Window.partitionBy(*POOL_KEYS).orderBy("step_day")
    is_open = F.col("sold_qty").isNotNull() | (F.col("opened") > 0) | (F.col("inflow") > 0)
    quiet = F.when(F.col("closing") > 0, F.col("quiet_days")).otherwise(0)
    open_days = F.sum(is_open.cast("int") + quiet).over(by_day) - quiet
    sales = steps.select("product_id", "step_day", "sold_qty", open_days.alias("open_days")).where("sold_qty IS NOT NULL")

    by_sale = Window.partitionBy("product_id").orderBy("step_day")
    later = F.count("*").over(Window.partitionBy("product_id")) - F.row_number().over(by_sale)
    weighed = sales.select(
        "product_id",
        F.col("sold_qty").cast("double").alias("size"),
        (F.col("open_days") - F.coalesce(F.lag("open_days").over(by_sale), F.lit(0))).alias("gap"),
        (F.pow(F.lit(1 - SMOOTHING), later) * F.when(F.row_number().over(by_sale) == 1, 1.0).otherwise(SMOOTHING)).alias("w"),
    )
    levels = weighed.groupBy("product_id").agg(
        F.count("*").alias("sale_days"),
        F.sum(F.col("w") * F.col("size")).alias("size_level"),
        F.sum(F.col("w") * F.col("gap")).alias("gap_level"),
    )
    return keep_eligible(levels, t, p).withColumn("daily_forecast", F.col("size_level") / F.col("gap_level"))


def month_starts(first: date, last: date, longest: int) -> list[date]:
    """First days of months with ``longest`` ledger dates before them and a week from them on."""
    days = (first + timedelta(days=n) for n in range(longest, (last - first).days + 2 - NEXT_DAYS))
    return [d for d in days if d.day == 1]


def usage_backtest(t: InventoryTables, p: ReportParams, lengths: Iterable[int]) -> DataFrame:
    """How far usage over the days before a date is off the usage of the week after it.

    For each period length: the number of comparisons, one per month of the
    ledger and product available in the week, and their root mean square error.

    Moves and sales are summed per product and day, and only these sums are
    shuffled. All periods of a product are then measured on the list of its move
    days, so there is no row per product and period. Moves inside the pool add to the
    stock that a period opens with, but not to the balance inside it, so each period
    gets its own shift.
    """
    lengths = sorted(set(lengths))
    first, last = (moment.date() for moment in ledger_span(t))
    tests = month_starts(first, last, lengths[-1])
    all_lengths = F.array(*[F.lit(n).cast("bigint") for n in lengths])
    wanted = t.move_lines.sparkSession.range(1).select(F.explode(all_lengths).alias("period_days"))
    if not tests:
        return wanted.select("period_days", F.lit(0).cast("bigint").alias("comparisons"), F.lit(None).cast("double").alias("rms_error"))
    pool, qty = list(p.location_ids), F.coalesce(F.col("qty_done"), F.lit(0))
    entered, left = F.col("location_dest_id").isin(pool), F.col("location_id").isin(pool)

    def total(*parts):
        return F.sum(sum((F.when(c, x).otherwise(0) for c, x in parts), F.lit(0))).cast(SUM_QTY)

    moved = done_moves(t, p, p.pools()).groupBy("product_id", F.to_date("date").alias("day")).agg(
        total((entered, qty), (left, -qty)).alias("net"),
        total((entered & (qty > 0), qty), (left & (qty < 0), -qty)).alias("inflow"),
        total((entered & left, qty)).alias("inside"),
    )
    sold = daily_sold(pool_sale_lines(t, p, period=False)).select("product_id", "day", "sold_qty")
    # Every sale is a move out of the pool, so sales add no days.
    both = deal_by_product(keep_eligible(moved.unionByName(sold, allowMissingColumns=True), t, p))
    days = both.groupBy("product_id", "day").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(SUM_QTY).alias(c) for c in ("net", "inflow", "inside", "sold_qty")
    ])
    by_day = Window.partitionBy("product_id").orderBy("day")
    balance, all_inside = (F.sum(c).over(by_day).cast(SUM_QTY) for c in ("net", "inside"))
    steps = days.select(
        "product_id", "day",
        F.coalesce(F.lead("day").over(by_day), date_lit(last + timedelta(days=1))).alias("next_day"),
        (F.col("inflow") > 0).alias("refilled"), "sold_qty",
        (balance - F.col("net")).cast(SUM_QTY).alias("opened"), balance.alias("closed"),
        (F.col("inside") - all_inside).cast(SUM_QTY).alias("empty_from_day"), (-all_inside).cast(SUM_QTY).alias("empty_after_day"),
    )
    products = steps.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(*steps.columns[1:]))).alias("steps")
    )
    near = F.transform(F.array(*[date_lit(test) for test in tests]), lambda test: F.struct(
        test.alias("test"),
        _steps_in(F.col("steps"), F.date_sub(test, lengths[-1]), F.date_add(test, NEXT_DAYS)).alias("steps"),
    ))
    weeks = F.transform(near, lambda x: F.struct(
        x["test"].alias("test"), x["steps"].alias("steps"),
        _usage(x["steps"], x["test"], F.date_add(x["test"], NEXT_DAYS)).alias("after"),
    ))
    errors = F.transform(F.filter(weeks, lambda week: week["after"]["active"] > 0), lambda week: F.transform(
        all_lengths, lambda n: F.struct(
            n.alias("period_days"),
            (_usage(week["steps"], F.date_sub(week["test"], n.cast("int")), week["test"])["usage"] - week["after"]["usage"]).alias("error"),
        ),
    ))
    measured = products.select(F.inline(F.flatten(errors))).groupBy("period_days").agg(
        F.count("*").alias("comparisons"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error")
    )
    return wanted.join(measured, "period_days", "left").select(
        "period_days", F.coalesce("comparisons", F.lit(0)).cast("bigint").alias("comparisons"), "rms_error"
    )


def _steps_in(steps: Column, start: Column, end: Column) -> Column:
    """The move days whose own date or following quiet days fall in a period; ``end`` is the day after it."""
    return F.filter(steps, lambda s: (s["next_day"] > start) & (s["day"] < end))


def _usage(steps: Column, start: Column, end: Column) -> Column:
    """``active`` days of a period and ``usage``, the quantity sold per active day, from a product's move days in order."""
    def add(sums: Column, s: Column) -> Column:
        in_period = s["day"] >= start
        # The balance that means no stock: minus all moves inside the pool before the period, known from its first step.
        empty = F.coalesce(sums["empty"], F.when(in_period, s["empty_from_day"]).otherwise(s["empty_after_day"]))
        quiet = F.datediff(F.least(s["next_day"], end), F.greatest(F.date_add(s["day"], 1), start))
        active = (
            F.when(in_period & (s["refilled"] | (s["opened"] > empty)), 1).otherwise(0)
            + F.when(s["closed"] > empty, F.greatest(quiet, F.lit(0))).otherwise(0)
        )
        sold = F.when(in_period & (s["sold_qty"] != 0), (sums["sold"] + s["sold_qty"]).cast(SUM_QTY)).otherwise(sums["sold"])
        return F.struct(empty.alias("empty"), (sums["active"] + active).alias("active"), sold.alias("sold"))

    none = F.struct(F.lit(None).cast(SUM_QTY).alias("empty"), F.lit(0).alias("active"), F.lit(0).cast(SUM_QTY).alias("sold"))
    return F.aggregate(_steps_in(steps, start, end), none, add, lambda sums: F.struct(
        sums["active"].alias("active"),
        F.when(sums["active"] > 0, sums["sold"].cast("double") / sums["active"]).otherwise(0.0).alias("usage"),
    ))
