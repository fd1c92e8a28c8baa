"""Ready-to-run jobs: each reads the input tables under a folder and returns a result.

Every job takes ``(spark, path)``. Report parameters come from the session's
configuration, so a scheduler sets them with ``--conf``:

========================================  ==========================================
``shelfwise.end_date``                    end of the period (zoneless ISO time); by
                                          default the time of the latest completed move
``shelfwise.period_days``                 dates in the period, default 7
``shelfwise.location_ids``                pool locations, comma-separated, default 5
``shelfwise.label_location_id``           location echoed in the flagship, default 5
``shelfwise.dest_location_ids``           sale destinations, default 8
``shelfwise.picking_type_ids``            outgoing picking types, default 3
``shelfwise.min_product_id`` / ``max``    half-open product id range, default [1, 9999999)
``shelfwise.output_dir``                  where storing jobs write; by default a new
                                          folder under ``spark.checkpoint.dir``
========================================  ==========================================

Jobs that need one more value read it the same way (``shelfwise.cover_days``,
``shelfwise.report_time``, ``shelfwise.moment``, ``shelfwise.backfill_days``,
``shelfwise.by_location_ids``, ``shelfwise.format``, ``shelfwise.wanted_days``,
``shelfwise.store_location_ids``, ``shelfwise.store_picking_type_ids``,
``shelfwise.backtest_days``, ``shelfwise.simulated_covers``, ``shelfwise.delivery_days``, ``shelfwise.closing_date``, ``shelfwise.least_transfers``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.operators import quality
from shelfwise.operators.ledger import DONE
from shelfwise.params import (
    DEFAULT_DEST_LOCATION_IDS,
    DEFAULT_LABEL_LOCATION_ID,
    DEFAULT_LOCATION_IDS,
    DEFAULT_MAX_PRODUCT_ID,
    DEFAULT_MIN_PRODUCT_ID,
    DEFAULT_PERIOD_DAYS,
    DEFAULT_PICKING_TYPE_IDS,
    ReportParams,
    parse_moment,
)
from shelfwise.plans import backfill as backfill_plan
from shelfwise.plans import report as report_plan
from shelfwise.plans.closing import close_ledger
from shelfwise.plans.storage import new_run_folder
from shelfwise.sources.files import InventoryTables, ledger_scan as _ledger_scan, read_tables
from shelfwise.sources.jdbc import JdbcConnection, read_jdbc_tables

PREFIX = "shelfwise."


def setting(spark: SparkSession, key: str, default=None):
    value = spark.conf.get(PREFIX + key, None)
    return default if value in (None, "") else value


def _ids(spark, key, default):
    value = setting(spark, key)
    if value is None:
        return default
    return tuple(int(v) for v in str(value).split(",") if v.strip())


def latest_move(t: InventoryTables):
    """Time of the latest completed move: the ledger's own 'now'."""
    row = t.move_lines.where(F.col("state") == F.lit(DONE)).agg(F.max("date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the ledger has no completed move; set shelfwise.end_date")
    return row["d"]


def job_params(spark: SparkSession, t: InventoryTables, dated: bool = True) -> ReportParams:
    """Report parameters from the session configuration (see the module docstring).

    Every setting is validated before the ledger is touched; only then, when
    no end time is set, is the latest completed move looked up. Jobs whose
    result has no period are not ``dated`` and need no move at all.
    """
    end = setting(spark, "end_date")
    settings = dict(
        period_days=int(setting(spark, "period_days", DEFAULT_PERIOD_DAYS)),
        location_ids=_ids(spark, "location_ids", DEFAULT_LOCATION_IDS),
        label_location_id=int(setting(spark, "label_location_id", DEFAULT_LABEL_LOCATION_ID)),
        dest_location_ids=_ids(spark, "dest_location_ids", DEFAULT_DEST_LOCATION_IDS),
        picking_type_ids=_ids(spark, "picking_type_ids", DEFAULT_PICKING_TYPE_IDS),
        min_product_id=int(setting(spark, "min_product_id", DEFAULT_MIN_PRODUCT_ID)),
        max_product_id=int(setting(spark, "max_product_id", DEFAULT_MAX_PRODUCT_ID)),
    )
    checked = ReportParams(end_date=parse_moment(end) if end else datetime(2000, 1, 1), **settings)
    return checked if end or not dated else checked.replace(end_date=latest_move(t))


def output_dir(spark: SparkSession, name: str) -> str:
    base = setting(spark, "output_dir")
    return f"{base.rstrip('/')}/{name}" if base else new_run_folder(spark, name)


def _run(spark, path, fn, dated=True):
    t = read_tables(spark, path)
    return fn(t, job_params(spark, t, dated))


# -- catalogue --------------------------------------------------------------
def eligible_products(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.eligible_products, dated=False)


def product_labels(spark: SparkSession, path: str) -> DataFrame:
    return ops.product_labels(read_tables(spark, path))


def template_display_name(spark: SparkSession, path: str) -> DataFrame:
    return ops.template_display_names(read_tables(spark, path))


def template_translations(spark: SparkSession, path: str) -> DataFrame:
    return ops.template_translations(read_tables(spark, path))


# -- report stages ----------------------------------------------------------
def sale_lines(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.sale_lines)


def sales_data(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.sales_data)


def daily_sales(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.daily_sales)


def returns_data(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.returns_data)


def stock_data(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.stock_data, dated=False)


def stock_by_location(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.stock_by_location, dated=False)


def calendar(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return ops.calendar(spark, job_params(spark, t))


def movement_legs(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.movement_legs)


def daily_moves(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.daily_moves)


def opening_stock(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.opening_stock)


def daily_balance(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.daily_balance)


def active_days(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.active_days)


def stockout_days(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.stockout_days)


def closing_stock(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.closing_stock)


def negative_balance_days(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.negative_balance_days)


def stock_as_of(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    p = job_params(spark, t)
    return ops.stock_as_of(t, p, setting(spark, "moment", p.end_date))


def stock_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Ledger against snapshot; by default at the latest move, which the snapshot follows."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    moment = setting(spark, "moment")
    if moment is None:
        # Without a set end time the period already ends at the latest move.
        moment = latest_move(t) if setting(spark, "end_date") else p.end_date
    return ops.stock_reconciliation(t, p, moment)


def backdated_moves(spark: SparkSession, path: str) -> DataFrame:
    """Moves of the period recorded after a report ran at the period end (or ``report_time``)."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    return ops.backdated_moves(t, p, setting(spark, "report_time", p.end_date))


def stock_ageing(spark: SparkSession, path: str) -> DataFrame:
    """What the stock at ``moment`` consists of; by default at the latest move."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    return ops.stock_ageing(t, p, setting(spark, "moment", p.end_date))


def stock_tracing(spark: SparkSession, path: str) -> DataFrame:
    """Which arrivals all stock that left up to ``moment`` came from; by default up to the latest move."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    return ops.stock_tracing(t, p, setting(spark, "moment", p.end_date))


def stock_statement(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.stock_statement, dated=False)


def stock_by_location_tree(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.stock_by_location_tree, dated=False)


# -- planning -------------------------------------------------------------------
def abc_classes(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.abc_classes)


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.demand_forecast)


def usage_backtest(spark: SparkSession, path: str) -> DataFrame:
    """The error of average daily usage for each period length in ``backtest_days``."""
    t = read_tables(spark, path)
    return ops.usage_backtest(t, job_params(spark, t, dated=False), _ids(spark, "backtest_days", (7, 14, 30, 60, 90)))


def cover_simulation(spark: SparkSession, path: str) -> DataFrame:
    """Lost sales and mean stock for each of ``simulated_covers``, with orders that take ``delivery_days``."""
    t = read_tables(spark, path)
    covers = _ids(spark, "simulated_covers", (7, 14, 30, 60, 90))
    return ops.cover_simulation(t, job_params(spark, t, dated=False), covers, int(setting(spark, "delivery_days", 7)))


def replenishment_plan(spark: SparkSession, path: str) -> DataFrame:
    """What to order so that stock lasts ``wanted_days``, default 30."""
    t = read_tables(spark, path)
    return ops.replenishment_plan(t, job_params(spark, t), int(setting(spark, "wanted_days", 30)))


def store_balancing(spark: SparkSession, path: str) -> DataFrame:
    """Shares of the stores ``store_location_ids``, which deliver by ``store_picking_type_ids``."""
    t = read_tables(spark, path)
    p = job_params(spark, t).replace(picking_type_ids=_ids(spark, "store_picking_type_ids", (3, 5)))
    return ops.store_balancing(t, p, _ids(spark, "store_location_ids", (5, 6)))


def sold_together(spark: SparkSession, path: str) -> DataFrame:
    """Product pairs that at least ``least_transfers`` transfers contain, default 5."""
    t = read_tables(spark, path)
    return ops.sold_together(t, job_params(spark, t, dated=False), int(setting(spark, "least_transfers", 5)))


# -- flagship and its views ---------------------------------------------------
def adu_dii(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.adu_dii)


def adu(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.adu)


def dii(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.dii)


def dead_stock(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.dead_stock)


def low_cover_products(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return ops.low_cover_products(t, job_params(spark, t), float(setting(spark, "cover_days", 14)))


def adu_trend(spark: SparkSession, path: str) -> DataFrame:
    return _run(spark, path, ops.adu_trend)


def adu_dii_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return ops.adu_dii_by_location(t, job_params(spark, t), _ids(spark, "by_location_ids", (5, 6, 17)))


def adu_dii_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The flagship for each of the last ``backfill_days`` end dates (default 7), one slice each."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    days = int(setting(spark, "backfill_days", 7))
    first = (p.end_date - timedelta(days=days - 1)).date()
    return backfill_plan.adu_dii_backfill(
        t, p, first, p.end_date.date(), p.end_date.time(), output_dir(spark, "adu_dii_backfill")
    )


# -- runs and exports -----------------------------------------------------------
def adu_dii_report(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    p = job_params(spark, t)
    generated = setting(spark, "generated_at", p.end_date)
    return report_plan.run_report(spark, t, p, output_dir(spark, "adu_dii_report"), generated,
                                  fmt=setting(spark, "format", "parquet"))


def report_export(spark: SparkSession, path: str) -> DataFrame:
    """Store every report result for business users; returns the stored flagship read back."""
    t = read_tables(spark, path)
    p = job_params(spark, t)
    fmt = setting(spark, "format", "parquet")
    target = output_dir(spark, "report_export")
    generated = setting(spark, "generated_at", p.end_date)
    manifest = report_plan.run_report(spark, t, p, target, generated, fmt=fmt, for_business=True)
    status = manifest.where(F.col("name") == "adu_dii").first()["status"]
    if status != "OK":
        raise RuntimeError(f"the report's adu_dii was not stored: {status}")
    schema = report_plan.export_frame(ops.adu_dii(t, p)).schema
    return report_plan.read_result(spark, f"{target}/adu_dii", schema, fmt, name="adu_dii")


# -- sources ----------------------------------------------------------------------
def ledger_scan(spark: SparkSession, path: str) -> DataFrame:
    return _ledger_scan(read_tables(spark, path))


def jdbc_ledger(spark: SparkSession, url: str, user: str = "", password: str = "",
                driver: str | None = None, num_partitions: int = 8) -> DataFrame:
    """The move ledger read from a database at a JDBC ``url``."""
    conn = JdbcConnection(url=url, user=user, password=password, driver=driver)
    return _ledger_scan(read_jdbc_tables(spark, conn, num_partitions=num_partitions))


def ledger_closing(spark: SparkSession, path: str) -> DataFrame:
    """Close all lines before ``closing_date``, by default the first day of the latest move's year."""
    t = read_tables(spark, path)
    cutoff = setting(spark, "closing_date") or datetime(latest_move(t).year, 1, 1)
    out = output_dir(spark, "ledger_closing")
    return close_ledger(t, cutoff, f"{out}/archive", f"{out}/stock_move_line")


# -- data checks ------------------------------------------------------------------
def repeated_move_lines(spark: SparkSession, path: str) -> DataFrame:
    return quality.repeated_move_lines(read_tables(spark, path))


def catalog_validation(spark: SparkSession, path: str) -> DataFrame:
    return quality.catalog_validation(read_tables(spark, path))


def snapshot_validation(spark: SparkSession, path: str) -> DataFrame:
    out = output_dir(spark, "snapshot_validation")
    return quality.write_snapshot_validation(read_tables(spark, path), f"{out}/quarantine")


def ledger_validation(spark: SparkSession, path: str) -> DataFrame:
    return quality.write_ledger_validation(read_tables(spark, path), output_dir(spark, "ledger_validation"))
