"""A stored daily pool balance, kept up to date by merging windows of days into it.

The table holds one row per eligible product and date (``product_id, day,
daily_net_qty, daily_in_qty, running_qty``), partitioned by ``day``. After any
sequence of merges that together cover the dates F..G it equals the daily
balance computed once from F 00:00 to the end of G.

A merge of the window a..b:

1. computes the openings and the daily flows from F to the new end in one
   ledger scan, stored under ``spark.checkpoint.dir`` so the check and the
   restatement share them, and compares them with the stored days; the earliest
   day that differs, because a line arrived late and dated in an already stored
   day, is the restatement point r. A window that starts after the stored end
   also fills the gap;
2. restates every day from min(r, a) to max(b, stored end): the running
   balance continues from the stored balance of the day before, so unchanged
   history is read once and not recomputed day by day;
3. writes only those day partitions (dynamic partition overwrite).

Merging the same window twice finds no difference and rewrites identical
rows. A window that starts before the stored first day rebuilds the table,
since the opening stock moves with F.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.availability import expand_daily
from shelfwise.operators.ledger import pool_flows
from shelfwise.operators.products import _eligible
from shelfwise.params import ReportParams, _as_date, date_lit
from shelfwise.plans.storage import partition_values, path_exists
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

BALANCE_COLUMNS = ("product_id", "day", "daily_net_qty", "daily_in_qty", "running_qty")


def _flows(t: InventoryTables, p: ReportParams) -> tuple[DataFrame, DataFrame]:
    """(openings of every eligible product, sparse daily flows of all products) for a whole-day period.

    Both are stored under ``spark.checkpoint.dir``: a merge uses them several
    times, and would read the ledger and the catalogue again each time.
    """
    flows = pool_flows(t, p).drop("pool_id").checkpoint(eager=True)
    openings = _eligible(t, p).select("product_id").join(
        flows.where(F.col("day").isNull()).select("product_id", F.col("net_qty").alias("opening_qty")),
        "product_id",
        "left",
    ).select("product_id", F.coalesce(F.col("opening_qty"), F.lit(0)).cast(SUM_QTY).alias("opening_qty"))
    return openings.checkpoint(eager=True), flows.where(F.col("day").isNotNull())


def _write_days(df: DataFrame, table_path: str) -> None:
    (
        df.select(*BALANCE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def _empty_days(nothing: DataFrame, table_path: str, p: ReportParams) -> None:
    """Replace the stored days of a period in which no product is left."""
    for n in range((p.last_day - p.first_day).days + 1):
        day = p.first_day + timedelta(days=n)
        nothing.drop("day").write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/day={day.isoformat()}")


def _stored_days(spark, table_path: str) -> list[date]:
    """The days in the stored table, oldest first; none if there is no table yet."""
    if not path_exists(spark, table_path):
        return []
    return sorted(date.fromisoformat(day) for day in partition_values(spark, table_path, "day"))


def read_balance_history(spark, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*BALANCE_COLUMNS)


def _nonzero(df: DataFrame, net: str, inflow: str) -> DataFrame:
    net_c = F.coalesce(F.col(net), F.lit(0))
    in_c = F.coalesce(F.col(inflow), F.lit(0))
    return df.where((net_c != 0) | (in_c != 0)).select(
        "product_id", "day", net_c.cast(SUM_QTY).alias("net"), in_c.cast(SUM_QTY).alias("inflow")
    )


def _first_difference(openings: DataFrame, flows: DataFrame, stored: DataFrame,
                      first: date, stored_last: date):
    """The earliest stored day whose figures the ledger now contradicts, or None.

    ``openings`` and ``flows`` are :func:`_flows` of a period starting on ``first``.
    """
    flows = flows.where(F.col("day") <= date_lit(stored_last)).join(
        openings.select("product_id"), "product_id", "left_semi"
    )
    stored_span = stored.where(F.col("day") <= date_lit(stored_last))
    now = _nonzero(flows, "net_qty", "in_qty")
    then = _nonzero(stored_span, "daily_net_qty", "daily_in_qty")
    changed_days = (
        now.alias("a").join(then.alias("b"), ["product_id", "day"], "full")
        .where(~F.col("a.net").eqNullSafe(F.col("b.net")) | ~F.col("a.inflow").eqNullSafe(F.col("b.inflow")))
        .agg(F.min("day").alias("d"))
    )
    stored_opening = stored_span.where(F.col("day") == date_lit(first)).select(
        "product_id", (F.col("running_qty") - F.col("daily_net_qty")).cast(SUM_QTY).alias("stored_opening")
    )
    changed_opening = (
        openings.join(stored_opening, "product_id", "full")
        .where(~F.col("opening_qty").eqNullSafe(F.col("stored_opening")))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if changed_opening.first()["n"] > 0:
        return first
    return changed_days.first()["d"]


def _pool_args(p: ReportParams) -> dict:
    return {
        "location_ids": p.location_ids,
        "label_location_id": p.label_location_id,
        "dest_location_ids": p.dest_location_ids,
        "picking_type_ids": p.picking_type_ids,
        "min_product_id": p.min_product_id,
        "max_product_id": p.max_product_id,
    }


def merge_balance_history(t: InventoryTables, base: ReportParams, table_path: str,
                          first_day, last_day) -> DataFrame:
    """Merge the dates ``first_day``..``last_day`` into the stored balance table.

    ``base`` supplies the pool and product range; its dates are not used.
    Returns the stored table as it stands after the merge.
    """
    spark = t.move_lines.sparkSession
    a, b = _as_date(first_day), _as_date(last_day)
    if b < a:
        raise ValueError("the last day is before the first")
    pool = _pool_args(base)

    days = _stored_days(spark, table_path)
    end = max([b, *days])
    if not days or a < days[0]:
        window = ReportParams.for_days(a, end, **pool)
        openings, flows = _flows(t, window)
        _write_days(expand_daily(openings, flows, window), table_path)
        return read_balance_history(spark, table_path)

    # The flows from the first stored day to the new end cover the stored span, so they
    # serve both the check for restated days and the restatement.
    first, stored_last = days[0], days[-1]
    stored = read_balance_history(spark, table_path)
    openings, flows = _flows(t, ReportParams.for_days(first, end, **pool))
    changed = _first_difference(openings, flows, stored, first, stored_last)
    start = min(a, stored_last + timedelta(days=1))
    if changed is not None:
        start = min(start, changed)

    window = ReportParams.for_days(start, end, **pool)
    if start > first:
        before = stored.where(F.col("day") == date_lit(start - timedelta(days=1))).select(
            "product_id", F.col("running_qty").alias("opening_qty")
        )
        # Only the openings are read from the stored days, which the same table now replaces.
        openings = openings.select("product_id").join(before, "product_id", "left").checkpoint(eager=True)
        flows = flows.where(F.col("day") >= date_lit(start))
    restated = expand_daily(openings, flows, window)
    if openings.isEmpty():
        _empty_days(restated, table_path, window)
    else:
        _write_days(restated, table_path)
    return read_balance_history(spark, table_path)
