"""Running inventory figures kept current while ledger lines arrive as a stream.

The ledger is read with Structured Streaming from a folder that receives new
files of lines (in the order they were recorded). Each job keeps a running
aggregate in Spark's state store and, per micro-batch, upserts the changed keys
into a stored table:

* the aggregation runs in *update* mode, so a batch emits the new totals of
  exactly the keys it touched; no watermark is set, because a line counts
  however late it arrives (a back-dated line updates its own day);
* the stored table is merge-on-read: every batch writes its changed rows to
  its own partition ``batch_id=<n>`` with dynamic partition overwrite, and
  :func:`read_upserted` keeps the newest row per key. Totals, not deltas, are
  written, so replaying a batch after a failure rewrites the same partition
  with the same rows;
* progress (offsets and state) lives in the checkpoint folder, so a restart
  resumes after the last committed batch, neither losing nor double counting
  lines.

State grows with the number of keys (products, or product days), never with
the number of lines.

The picking and product tables joined to the stream are static: their files
are listed when the job starts. The default trigger (available-now) processes
what has landed and stops, so each scheduled run sees the tables as they are
then; a query left running on a processing-time trigger keeps the listing of
its start, and headers or products added later count only after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfwise.operators.ledger import DONE, period_legs
from shelfwise.operators.products import _eligible, in_product_range
from shelfwise.operators.sales import sale_pickings
from shelfwise.params import ReportParams
from shelfwise.plans.storage import path_exists
from shelfwise.schemas import MOVE_LINE, SUM_QTY
from shelfwise.sources.files import InventoryTables


def read_ledger_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """The move ledger as a stream of the files landing in ``folder``, oldest first."""
    reader = spark.readStream.format(fmt).schema(MOVE_LINE).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def _done_in_range(lines: DataFrame, p: ReportParams) -> DataFrame:
    return lines.where((F.col("state") == F.lit(DONE)) & in_product_range(F.col("product_id"), p))


def balance_updates(lines: DataFrame, p: ReportParams) -> DataFrame:
    """Running pool balance and line count per product (all products in range)."""
    pool = list(p.location_ids)
    touches = F.col("location_id").isin(pool) | F.col("location_dest_id").isin(pool)
    inside = F.col("location_dest_id").isin(pool)
    from_inside = F.col("location_id").isin(pool)
    contribution = (
        F.when(inside & ~from_inside, F.col("qty_done"))
        .when(from_inside & ~inside, -F.col("qty_done"))
        .otherwise(F.lit(0))
    )
    return _done_in_range(lines, p).where(touches).groupBy("product_id").agg(
        F.coalesce(F.sum(contribution), F.lit(0)).cast(SUM_QTY).alias("balance_qty"),
        F.count(F.lit(1)).alias("line_count"),
    )


def daily_move_updates(lines: DataFrame, p: ReportParams) -> DataFrame:
    """Running net flow and inflow per product and day, over every date."""
    pools = p.pools()
    moves = _done_in_range(lines, p).where(pools.touches(F.col("location_id"), F.col("location_dest_id")))
    legs = moves.select("product_id", F.to_date("date").alias("day"), F.inline(period_legs(pools)))
    return legs.groupBy("product_id", "day").agg(
        F.sum("qty").cast(SUM_QTY).alias("net_qty"),
        F.sum(F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))).cast(SUM_QTY).alias("in_qty"),
    )


def sales_updates(lines: DataFrame, t: InventoryTables, p: ReportParams) -> DataFrame:
    """Running gross sales per product and day; headers come from the static picking table."""
    pool = list(p.location_ids)
    sale = (
        F.col("location_id").isin(pool)
        & F.col("location_dest_id").isin(list(p.dest_location_ids))
        & ~F.col("location_dest_id").isin(pool)
        & F.col("picking_id").isNotNull()
    )
    candidates = _done_in_range(lines, p).where(sale)
    sold = candidates.join(sale_pickings(t, p), "picking_id", "left_semi")
    return sold.groupBy("product_id", F.to_date("date").alias("day")).agg(
        F.sum("qty_done").cast(SUM_QTY).alias("sold_qty"),
        F.count(F.lit(1)).alias("line_count"),
    )


def upsert_batches(table_path: str, eligible: DataFrame | None = None):
    """A ``foreachBatch`` function that stores a batch's changed rows in its own partition.

    With ``eligible`` (a ``product_id`` frame), only those products are kept;
    the semi join runs on the batch's product-level rows, not on lines.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if eligible is None else batch.join(eligible, "product_id", "left_semi")
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    return write


def start_upsert_stream(updates: DataFrame, table_path: str, checkpoint: str,
                        eligible: DataFrame | None = None, available_now: bool = True,
                        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``updates`` in update mode, upserting each batch into ``table_path``.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise the query keeps running on ``processing_time``.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(table_path, eligible))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_upserted(spark: SparkSession, table_path: str, keys: Sequence[str],
                  schema: StructType | None = None) -> DataFrame:
    """The stored table as of now: the newest row of every key.

    ``schema`` (of the upserted rows) gives an empty result before any batch
    has been stored.
    """
    if not path_exists(spark, table_path):
        if schema is None:
            raise FileNotFoundError(f"no stored table at {table_path}")
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(table_path)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return latest.select(*keys, *[F.col("row")[c].alias(c) for c in values])


def eligible_ids(t: InventoryTables, p: ReportParams) -> DataFrame:
    return _eligible(t, p).select("product_id")


def run_stock_balance_stream(spark: SparkSession, t: InventoryTables, p: ReportParams, source: str,
                             table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Catch up the stored pool balance with every ledger file landed so far."""
    lines = read_ledger_stream(spark, source, files_per_batch=files_per_batch)
    updates = balance_updates(lines, p)
    query = start_upsert_stream(updates, table_path, checkpoint, eligible_ids(t, p))
    query.awaitTermination()
    return read_upserted(spark, table_path, ["product_id"], updates.schema)


def run_daily_moves_stream(spark: SparkSession, t: InventoryTables, p: ReportParams, source: str,
                           table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Catch up the stored daily pool flows with every ledger file landed so far."""
    lines = read_ledger_stream(spark, source, files_per_batch=files_per_batch)
    updates = daily_move_updates(lines, p)
    query = start_upsert_stream(updates, table_path, checkpoint, eligible_ids(t, p))
    query.awaitTermination()
    return read_upserted(spark, table_path, ["product_id", "day"], updates.schema)


def run_sales_stream(spark: SparkSession, t: InventoryTables, p: ReportParams, source: str,
                     table_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Catch up the stored daily sales with every ledger file landed so far."""
    lines = read_ledger_stream(spark, source, files_per_batch=files_per_batch)
    updates = sales_updates(lines, t, p)
    query = start_upsert_stream(updates, table_path, checkpoint, eligible_ids(t, p))
    query.awaitTermination()
    return read_upserted(spark, table_path, ["product_id", "day"], updates.schema)
