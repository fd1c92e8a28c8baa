"""Load the input tables from files into their declared types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.storage import path_exists
from shelfwise.schemas import REPORT_TABLES, TABLES


class MissingColumnError(ValueError):
    """An input table lacks a column the report needs."""


@dataclass(frozen=True)
class InventoryTables:
    """The report's inputs, each conformed to its declared schema."""

    move_lines: DataFrame
    pickings: DataFrame
    quants: DataFrame
    products: DataFrame
    templates: DataFrame
    locations: DataFrame | None = None

    def require(self, frame: str, *columns: str) -> DataFrame:
        """The frame, after checking it carries the optional columns a job needs."""
        df = getattr(self, frame)
        if df is None:
            raise MissingColumnError(f"the job needs the {frame} table, which was not loaded")
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise MissingColumnError(f"the job needs column(s) {', '.join(missing)} of {frame}")
        return df


_FRAME_OF = {
    "stock_move_line": "move_lines",
    "stock_picking": "pickings",
    "stock_quant": "quants",
    "product_product": "products",
    "product_template": "templates",
    "stock_location": "locations",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them.

    Required columns must exist; optional ones are kept when present. The
    casts are no-ops on well-typed files, so column pruning and filter
    pushdown still reach the scan.
    """
    schema, required = TABLES[table]
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(
            f"table {table} lacks required column(s) {', '.join(missing)}; "
            f"it has {', '.join(df.columns)}"
        )
    cols = [
        F.col(present[f.name]).cast(f.dataType).alias(f.name)
        for f in schema.fields
        if f.name in present
    ]
    return df.select(*cols)


def tables_from_frames(frames: dict[str, DataFrame]) -> InventoryTables:
    """Conform already loaded DataFrames, keyed by table name."""
    missing = [t for t in REPORT_TABLES if t not in frames]
    if missing:
        raise MissingColumnError(f"missing input table(s): {', '.join(missing)}")
    kwargs = {_FRAME_OF[name]: conform(df, name) for name, df in frames.items() if name in _FRAME_OF}
    return InventoryTables(**kwargs)


def read_tables(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    with_locations: bool = True,
) -> InventoryTables:
    """Read the five report tables (and stock_location when present) from ``path``.

    Each table is a dataset ``<path>/<table>.<fmt>`` or ``<path>/<table>``.
    """
    frames = {}
    names = list(REPORT_TABLES) + (["stock_location"] if with_locations else [])
    for name in names:
        location = _table_path(spark, path, name, fmt)
        if location is None:
            if name == "stock_location":
                continue
            raise FileNotFoundError(f"no {name} table under {path}")
        reader = spark.read.format(fmt).options(**(options or {}))
        frames[name] = reader.load(location)
    return tables_from_frames(frames)


def _table_path(spark: SparkSession, path: str, name: str, fmt: str) -> str | None:
    for candidate in (f"{path.rstrip('/')}/{name}.{fmt}", f"{path.rstrip('/')}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def ledger_scan(tables: InventoryTables) -> DataFrame:
    """The move ledger as loaded: every line once, in its declared types."""
    cols = [c for c in ("id", "product_id", "picking_id", "location_id", "location_dest_id",
                        "state", "date", "qty_done")]
    return tables.require("move_lines", *cols).select(*cols)
