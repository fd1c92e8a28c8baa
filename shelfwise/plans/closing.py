"""Close past years: balances stand in for their ledger lines, which move to an archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ledger import DONE
from shelfwise.params import moment_lit, parse_moment
from shelfwise.schemas import MOVE_LINE, SUM_QTY
from shelfwise.sources.files import InventoryTables


def closed_ledger(lines: DataFrame, is_closed: Column) -> DataFrame:
    """One line per product and pair of locations for all closed lines, and every other line unchanged.

    A merged line has the smallest id, no transfer, the latest times and the summed
    quantity; ``line_count`` is how many lines it stands for.
    """
    merged = lines.where(is_closed).groupBy("product_id", "location_id", "location_dest_id").agg(
        F.min("id").alias("id"), F.max("date").alias("date"), F.max("create_date").alias("create_date"),
        F.sum("qty_done").cast(SUM_QTY).alias("qty_done"), F.count("*").alias("line_count"),
    )
    others = lines.where(~is_closed).withColumns({"qty_done": F.col("qty_done").cast(SUM_QTY), "line_count": F.lit(1).cast("bigint")})
    columns = ["id", "product_id", "picking_id", "location_id", "location_dest_id", "state", "date", "qty_done", "create_date", "line_count"]
    merged = merged.withColumns({"picking_id": F.lit(None).cast("bigint"), "state": F.lit(DONE)})
    return merged.select(columns).union(others.select(columns))


def close_ledger(t: InventoryTables, cutoff, archive_path: str, ledger_path: str) -> DataFrame:
    """Write the completed lines before ``cutoff`` to an archive and the closed ledger to ``ledger_path``.

    Returns the closed ledger read back. Stock reports of periods from ``cutoff`` on
    show the same figures from it as from the full ledger.
    """
    lines = t.require("move_lines", "create_date").select([f.name for f in MOVE_LINE.fields])
    is_closed = F.coalesce((F.col("state") == DONE) & (F.col("date") < moment_lit(parse_moment(cutoff))), F.lit(False))
    lines.where(is_closed).write.mode("overwrite").parquet(archive_path)
    closed = closed_ledger(lines, is_closed)
    closed.write.mode("overwrite").parquet(ledger_path)
    return lines.sparkSession.read.schema(closed.schema).parquet(ledger_path)
