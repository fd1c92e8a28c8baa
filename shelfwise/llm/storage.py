"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.plans.storage import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of this run and read it back.

    Later steps start from the files, so a lost executor repeats no earlier
    work, and the planner knows the table's true size when it picks a join.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
