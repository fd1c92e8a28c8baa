"""A whole report run: the seven results, stored as datasets, with a manifest.

:func:`run_report` computes each result for one parameter set and writes it
as a dataset named after it, replacing an earlier run. A failing result is
recorded as ``ERROR: <message>`` with 0 rows and the remaining results still
run. Only the row counts come back to the driver, through an observation on
each write. The manifest and a table of the parameters are stored with the
results.

The ledger is read twice per run, not once per result, and the snapshot and
the catalogue once: the daily pool flows, the pool sales and the pool stock,
each aggregated to products before anything else, and the labels of the
eligible products are stored under ``_stages`` in the run folder first, and
every result that needs them reads the stored copy.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise import operators as ops
from shelfwise.functions.names import DEFAULT_LOCALE, display_name
from shelfwise.operators.products import label_stage
from shelfwise.operators.sales import pool_sales
from shelfwise.operators.stock import pool_stock
from shelfwise.params import ReportParams, parse_moment
from shelfwise.sources.files import InventoryTables

REPORT_RESULTS = (
    "sales_data", "stock_data", "calendar", "daily_moves", "opening_stock", "active_days", "adu_dii",
)

MANIFEST_SCHEMA = StructType([
    StructField("name", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("status", StringType(), False),
])

# Output order of each result, restored when a stored result is read back:
# files are not read in the order they were written.
RESULT_ORDER = {
    "sales_data": (("total_sold", "desc_nulls_first"), ("product_id", "asc")),
    "stock_data": (("on_hand_qty", "desc_nulls_first"), ("product_id", "asc")),
    "calendar": (("day", "asc"),),
    "daily_moves": (("product_id", "asc"), ("day", "asc")),
    "opening_stock": (("opening_qty", "desc_nulls_first"), ("product_id", "asc")),
    "active_days": (("active_days", "desc_nulls_first"), ("product_id", "asc")),
    "adu_dii": (("adu_value", "desc_nulls_last"), ("product_id", "asc")),
}

# Results built from the ledger's daily pool flows, and from its pool sales.
USES_FLOWS = ("daily_moves", "opening_stock", "active_days", "adu_dii")
USES_SALES = ("sales_data", "adu_dii")
USES_STOCK = ("stock_data", "adu_dii")
USES_LABELS = ("sales_data", "stock_data", "daily_moves", "opening_stock", "active_days", "adu_dii")

FORMATS = ("parquet", "csv", "orc", "json")
# In delimited text, NULL is this marker; real text that starts with a backslash gets one more.
CSV_NULL = "\\N"
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def store_shared_stages(t: InventoryTables, p: ReportParams, folder: str,
                        results: tuple[str, ...] = REPORT_RESULTS,
                        locale: str = DEFAULT_LOCALE) -> dict[str, DataFrame]:
    """Compute once the stages that several results share, store them under
    ``folder`` and return them read back, as ``flows``, ``sales``, ``stock`` and
    ``labels``.

    Each stage is one scan of the ledger (or the snapshot) aggregated to pool
    and product (and day), or the eligible products with their labels, so it
    is small next to its input; stored, it is neither rescanned by every
    result nor recomputed when an executor is lost. A stage that fails is left
    out with a warning.
    """
    spark = t.move_lines.sparkSession
    stages = {}
    if any(r in USES_FLOWS for r in results):
        stages["flows"] = lambda: ops.pool_flows(t, p)
    if any(r in USES_SALES for r in results):
        stages["sales"] = lambda: pool_sales(t, p)
    if any(r in USES_STOCK for r in results):
        stages["stock"] = lambda: pool_stock(t, p)
    if any(r in USES_LABELS for r in results):
        stages["labels"] = lambda: label_stage(t, p, locale)
    stored = {}
    for name, build in stages.items():
        path = f"{folder.rstrip('/')}/{name}"
        try:
            df = build()
            df.write.mode("overwrite").parquet(path)
            stored[name] = spark.read.schema(df.schema).parquet(path)
        except Exception as exc:
            warnings.warn(f"stage {name} was not stored, results compute it themselves: {exc}", stacklevel=2)
    return stored


def report_results(spark: SparkSession, t: InventoryTables, p: ReportParams,
                   stages: dict[str, DataFrame] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The report's results by name, as builders so a failure stays with its result.

    ``stages`` are those of :func:`store_shared_stages`; results whose stage is
    missing scan the ledger themselves.
    """
    flows = (stages or {}).get("flows")
    sales = (stages or {}).get("sales")
    stock = (stages or {}).get("stock")
    labels = (stages or {}).get("labels")
    return {
        "sales_data": lambda: ops.sales_data(t, p, sales, labels),
        "stock_data": lambda: ops.stock_data(t, p, stock, labels),
        "calendar": lambda: ops.calendar(spark, p),
        "daily_moves": lambda: ops.daily_moves(t, p, flows, labels),
        "opening_stock": lambda: ops.opening_stock(t, p, flows, labels),
        "active_days": lambda: ops.active_days(t, p, flows, labels),
        "adu_dii": lambda: ops.adu_dii(t, p, flows, sales, stock, labels),
    }


def export_frame(df: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Upper-case column headers; any text cell holding a translation object is
    resolved to its display text, other cells pass unchanged."""
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            col = display_name(col, locale)
        cols.append(col.alias(field.name.upper()))
    return df.select(*cols)


def _writer(df: DataFrame, fmt: str):
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {', '.join(FORMATS)}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        marked = [F.concat(F.when(F.col(c).startswith("\\"), "\\").otherwise(""), c).alias(c) if kind == "string" else F.col(c)
                  for c, kind in df.dtypes]
        writer = df.select(marked).write.mode("overwrite").format(fmt).options(**CSV_OPTIONS, emptyValue='""')
    return writer


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                name: str | None = None) -> DataFrame:
    """A stored result read back with its schema, in its output order when ``name`` is a report result."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=True, emptyValue="")
    df = reader.load(path)
    if fmt == "csv":
        df = df.select([F.regexp_replace(c, r"\A\\", "").alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])
    if name not in RESULT_ORDER:
        return df
    columns = {c.lower(): c for c in df.columns}
    return df.orderBy(*[getattr(F.col(columns[c]), how)() for c, how in RESULT_ORDER[name]])


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Store ``df`` at ``path`` (replacing it); returns the rows written."""
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    _writer(out, fmt).save(path)
    return int(obs.get["rows"])


def export_result(df: DataFrame, path: str, fmt: str = "parquet", locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Write ``df`` as an exported dataset and return it read back."""
    exported = export_frame(df, locale)
    write_result(exported, path, fmt)
    return read_result(df.sparkSession, path, exported.schema, fmt)


def _store_nothing(spark: SparkSession, build, path: str, fmt: str) -> None:
    """Replace a failed result by an empty dataset, so no earlier run's rows stay."""
    try:
        schema = build().schema
    except Exception:
        schema = StructType([StructField("product_id", LongType())])
    _writer(spark.createDataFrame([], schema), fmt).save(path)


def report_parameters(spark: SparkSession, p: ReportParams, generated_at) -> DataFrame:
    """The parameters of a run as ``parameter, value`` text rows, with the generation time."""
    generated = parse_moment(generated_at)
    values = [
        ("period_days", str(p.period_days)),
        ("start_date", p.first_day.isoformat()),
        ("end_date", p.last_day.isoformat()),
        ("location_ids", ",".join(str(i) for i in p.location_ids)),
        ("dest_location_ids", ",".join(str(i) for i in p.dest_location_ids)),
        ("picking_type_ids", ",".join(str(i) for i in p.picking_type_ids)),
        ("min_product_id", str(p.min_product_id)),
        ("max_product_id", str(p.max_product_id)),
        ("generated_at", generated.isoformat(sep=" ", timespec="seconds")),
    ]
    wide = spark.range(1).select(*[F.lit(v).alias(k) for k, v in values])
    return wide.unpivot([], [k for k, _ in values], "parameter", "value")


def run_report(
    spark: SparkSession,
    t: InventoryTables,
    p: ReportParams | dict,
    out_dir: str,
    generated_at: datetime | str,
    fmt: str = "parquet",
    results: tuple[str, ...] = REPORT_RESULTS,
    locale: str = DEFAULT_LOCALE,
    for_business: bool = False,
) -> DataFrame:
    """Run the report and return its manifest ``name, row_count, status``.

    Results are stored as they are, or, ``for_business``, with upper-case headers
    and resolved names (:func:`export_frame`).

    Parameters given as a dict are validated before any work is done.
    """
    if isinstance(p, dict):
        p = ReportParams(**p)
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {', '.join(FORMATS)}")
    generated_at = parse_moment(generated_at)
    base = out_dir.rstrip("/")
    stages = store_shared_stages(t, p, f"{base}/_stages", results)
    builders = report_results(spark, t, p, stages)
    if for_business:
        builders = {name: lambda build=build: export_frame(build(), locale) for name, build in builders.items()}
    rows = []
    for name in results:
        try:
            if name not in builders:
                raise KeyError(f"unknown result {name}")
            count = write_result(builders[name](), f"{base}/{name}", fmt)
            rows.append((name, count, "OK"))
        except Exception as exc:
            rows.append((name, 0, f"ERROR: {_message(exc)}"))
            _store_nothing(spark, builders.get(name), f"{base}/{name}", fmt)
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{base}/_manifest")
    report_parameters(spark, p, generated_at).coalesce(1).write.mode("overwrite").parquet(
        f"{base}/report_parameters"
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/_manifest")


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__
