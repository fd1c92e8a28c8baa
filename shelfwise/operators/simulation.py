"""Replay of past sales with stock ordered by average daily usage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.availability import balance_steps
from shelfwise.operators.forecast import ledger_span
from shelfwise.operators.ledger import pool_flows
from shelfwise.operators.products import keep_eligible
from shelfwise.operators.sales import daily_sold, pool_sale_lines
from shelfwise.params import ReportParams, date_lit
from shelfwise.sources.files import InventoryTables

#: Quantities are replayed as whole numbers of this part.
PART = 10_000
#: Products replayed side by side.
PRODUCTS_AT_ONCE = 500


def replay(demand: np.ndarray, active: np.ndarray, covers: np.ndarray, usage_days: int, delivery_days: int):
    """Lost demand and stock after each date, summed over all dates, per product and cover.

    ``demand`` (in parts) and ``active`` have a row per product and a column per
    date. All products and covers go through the dates together.
    """
    shape = (len(demand), len(covers))
    stock, lost, held, ordered = (np.zeros(shape, dtype=np.int64) for _ in range(4))
    arriving = np.zeros((delivery_days, *shape), dtype=np.int64)
    sold = np.pad(np.cumsum(demand, axis=1), ((0, 0), (usage_days, 0)))
    available = np.pad(np.cumsum(active, axis=1), ((0, 0), (usage_days, 0)))
    sold, available = sold[:, usage_days:] - sold[:, :-usage_days], available[:, usage_days:] - available[:, :-usage_days]
    for day in range(demand.shape[1]):
        due = arriving[day % delivery_days]
        stock += due
        ordered -= due
        served = np.minimum(stock, demand[:, day, None])
        stock -= served
        lost += demand[:, day, None] - served
        held += stock
        days = available[:, day, None]
        wanted = np.where(days > 0, -(-covers * sold[:, day, None] // (np.maximum(days, 1) * PART)) * PART, 0)
        due[:] = np.maximum(wanted - stock - ordered, 0)
        ordered += due
    return lost, held


def cover_simulation(t: InventoryTables, p: ReportParams, covers: Iterable[int], delivery_days: int) -> DataFrame:
    """Sales lost and stock tied up if each product were kept at so many days of cover.

    Every date of the ledger is replayed for each eligible product ever sold,
    starting without stock. Each evening, stock and open orders are filled up to
    the cover times average daily usage over the report's number of days, rounded up;
    orders arrive ``delivery_days`` later. Usage counts only days on which the product
    was available in the pool.

    A product's past is one row of its move days, so no task holds more than the
    dates of some hundred products.
    """
    if delivery_days < 1:
        raise ValueError("orders take at least one day to arrive")
    covers = np.array(sorted(set(covers)), dtype=np.int64)
    first, last = (moment.date() for moment in ledger_span(t))
    whole = ReportParams.for_days(first, last, location_ids=p.location_ids, label_location_id=p.label_location_id,
                                  dest_location_ids=p.dest_location_ids, picking_type_ids=p.picking_type_ids,
                                  min_product_id=p.min_product_id, max_product_id=p.max_product_id)
    n_days, usage_days = whole.period_days, p.period_days
    sold = daily_sold(pool_sale_lines(t, whole)).where("sold_qty > 0").select(
        "product_id", F.col("day").alias("step_day"), (F.col("sold_qty") * PART).cast("bigint").alias("sold")
    )
    step = F.struct(
        F.datediff("step_day", date_lit(first)).alias("day"),
        F.coalesce("sold", F.lit(0)).alias("sold"),
        ((F.col("opened") > 0) | (F.col("inflow") > 0)).alias("active"),
        F.when(F.col("closing") > 0, F.col("quiet_days")).otherwise(0).alias("then_active"),
    )
    steps = balance_steps(pool_flows(t, whole), whole).join(sold, ["product_id", "step_day"], "left")
    past = keep_eligible(steps.groupBy("product_id").agg(F.collect_list(step).alias("steps"), F.sum("sold").alias("sold")), t, p)

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), PRODUCTS_AT_ONCE):
                some = batch.slice(row, PRODUCTS_AT_ONCE)
                steps = some.column("steps")
                product = np.repeat(np.arange(len(some)), steps.value_lengths().to_numpy())
                day, quantity, active, then = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in steps.flatten().flatten())
                demand = np.zeros((len(some), n_days), dtype=np.int64)
                demand[product, day] = quantity
                changes = np.zeros((len(some), n_days + 1), dtype=np.int64)
                for start, length in ((day, active), (day + 1, then)):
                    np.add.at(changes, (product, start), np.minimum(length, 1))
                    np.add.at(changes, (product, start + length), -np.minimum(length, 1))
                lost, held = replay(demand, np.cumsum(changes[:, :-1], axis=1), covers, usage_days, delivery_days)
                yield pa.RecordBatch.from_pydict({
                    "product_id": np.repeat(some.column("product_id").to_numpy(), len(covers)),
                    "cover_days": np.tile(covers, len(some)),
                    "demand": np.repeat(demand.sum(axis=1), len(covers)),
                    "lost": lost.ravel(),
                    "stock": (2 * held.ravel() + n_days) // (2 * n_days),
                })

    replayed = past.where("sold > 0").select("product_id", "steps").mapInArrow(
        simulate, "product_id long, cover_days long, demand long, lost long, stock long"
    )
    part = F.lit(Decimal(1) / PART)
    return replayed.select("product_id", "cover_days", *[
        (F.col(c) * part).cast("decimal(38,4)").alias(name)
        for c, name in (("demand", "demand_qty"), ("lost", "lost_qty"), ("stock", "mean_stock"))
    ])
