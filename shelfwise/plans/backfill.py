"""The flagship for a series of end times, one stored slice per end time.

Each slice is the dataset ``<out>/end=<yyyymmddTHHMMSS>``. Missing slices are
computed in batches: one job per batch reads the ledger once for all its end
times (each line tagged with the periods it belongs to) and writes the
batch's slices with dynamic partition overwrite, so only those slices are
replaced. After the job commits, every slice of the batch gets a completion
marker; a restart skips marked slices and recomputes the rest, so no slice is
missing or doubled whatever the point of failure. Rerunning one end time
replaces only its slice. The snapshot is the same for every end time.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cover import COVER_COLUMNS, period_cover
from shelfwise.params import ReportParams, moment_lit
from shelfwise.plans.storage import path_exists
from shelfwise.sources.files import InventoryTables

BACKFILL_COLUMNS = ("end_date",) + COVER_COLUMNS
SLICE_KEY = "end"
COMPLETE_MARKER = "_SLICE_COMPLETE"
DEFAULT_BATCH = 7


def end_times(first_day: date, last_day: date, at: time) -> list[datetime]:
    if last_day < first_day:
        raise ValueError("the last date is before the first")
    n = (last_day - first_day).days + 1
    return [datetime.combine(first_day + timedelta(days=i), at) for i in range(n)]


def slice_name(end: datetime) -> str:
    return f"{end:%Y%m%dT%H%M%S}" + (f".{end.microsecond:06d}" if end.microsecond else "")


def slice_path(out_dir: str, end: datetime) -> str:
    return f"{out_dir.rstrip('/')}/{SLICE_KEY}={slice_name(end)}"


def _marker(out_dir: str, p: ReportParams, end: datetime) -> str:
    """The completion marker names the parameters, so a slice of other parameters is not taken for this one."""
    parameters = hashlib.sha256(repr(p.replace(end_date=end)).encode()).hexdigest()[:16]
    return f"{slice_path(out_dir, end)}/{COMPLETE_MARKER}-{parameters}"


def is_complete(spark: SparkSession, out_dir: str, p: ReportParams, end: datetime) -> bool:
    return path_exists(spark, _marker(out_dir, p, end))


def _mark_complete(spark: SparkSession, out_dir: str, p: ReportParams, end: datetime) -> None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(_marker(out_dir, p, end))
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, True).close()


def cover_slices(t: InventoryTables, p: ReportParams, ends: list[datetime]) -> DataFrame:
    """The flagship for each end time, tagged with ``end_date`` and the slice key."""
    rows = period_cover(t, [p.replace(end_date=e) for e in ends])
    end_of = F.element_at(F.array(*[moment_lit(e) for e in ends]), F.col("period_id") + 1)
    name_of = F.element_at(F.array(*[F.lit(slice_name(e)) for e in ends]), F.col("period_id") + 1)
    return rows.select(end_of.alias("end_date"), *COVER_COLUMNS, name_of.alias(SLICE_KEY))


def write_slices(t: InventoryTables, p: ReportParams, ends: list[datetime], out_dir: str) -> None:
    """Compute and store the slices of ``ends`` in one job, replacing those slices only."""
    spark = t.move_lines.sparkSession
    slices = cover_slices(t, p, ends)
    # The job below replaces only slices that have rows, so all are emptied first.
    nothing = spark.createDataFrame([], slices.drop(SLICE_KEY).schema)
    for end in ends:
        nothing.write.mode("overwrite").parquet(slice_path(out_dir, end))
    (
        slices
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SLICE_KEY)
        .parquet(out_dir)
    )
    for end in ends:
        _mark_complete(spark, out_dir, p, end)


def write_slice(t: InventoryTables, p: ReportParams, end: datetime, out_dir: str) -> str:
    """Compute and store one slice, replacing that slice only."""
    write_slices(t, p, [end], out_dir)
    return slice_path(out_dir, end)


def adu_dii_backfill(
    t: InventoryTables,
    p: ReportParams,
    first_day: date,
    last_day: date,
    at: time,
    out_dir: str,
    replace: bool = False,
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """Store one slice per end time and return the union of all slices.

    Finished slices are skipped unless ``replace`` is set. ``batch_size`` end
    times share one pass over the ledger; each line of the history is tagged
    once per end time of its batch, so the batch size trades ledger reads
    against that fan-out.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = t.move_lines.sparkSession
    ends = end_times(first_day, last_day, at)
    todo = [e for e in ends if replace or not is_complete(spark, out_dir, p, e)]
    for i in range(0, len(todo), batch_size):
        write_slices(t, p, todo[i:i + batch_size], out_dir)
    schema = cover_slices(t, p, ends[:1]).drop(SLICE_KEY).schema
    return spark.read.schema(schema).parquet(*[slice_path(out_dir, e) for e in ends])
