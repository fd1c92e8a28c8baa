"""Read the input tables read-only from the ERP's relational database.

Spark's JDBC source splits a read into ``num_partitions`` ranges of a numeric
column. The bounds only shape the ranges (the first and last range are open),
so every row is read exactly once whatever the bounds are. The ranges are
separate queries with separate snapshots; point the reader at a static copy or
a replica that is not being written if the results must agree with each other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import REPORT_TABLES
from shelfwise.sources.files import InventoryTables, tables_from_frames


@dataclass(frozen=True)
class JdbcConnection:
    """Where the database is and who reads it. ``url`` overrides host/port/database."""

    host: str = "localhost"
    port: int = 5432
    database: str = "erp"
    user: str = "report"
    password: str = ""
    url: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def jdbc_url(self) -> str:
        if self.url:
            return self.url
        return f"jdbc:postgresql://{self.host}:{self.port}/{self.database}"

    def options(self) -> dict[str, str]:
        opts = {"url": self.jdbc_url(), "user": self.user, "password": self.password}
        if self.driver:
            opts["driver"] = self.driver
        if self.jdbc_url().startswith("jdbc:postgresql:"):
            # Open every connection read-only, so the reader can never write.
            opts.setdefault("sessionInitStatement", "SET SESSION CHARACTERISTICS AS TRANSACTION READ ONLY")
        opts.update(self.properties)
        return opts


def read_jdbc_table(
    spark: SparkSession,
    connection: JdbcConnection,
    table: str,
    partition_column: str | None = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10000,
) -> DataFrame:
    """One table, read in ``num_partitions`` parallel id ranges.

    When bounds are not given they are taken from the table's own min and
    max of the partition column with one small query.
    """
    reader = spark.read.format("jdbc").options(**connection.options())
    reader = reader.option("dbtable", table).option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true")
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lo, hi = _bounds(spark, connection, table, partition_column)
            lower_bound = lo if lower_bound is None else lower_bound
            upper_bound = hi if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None and upper_bound > lower_bound:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


def _bounds(spark, connection, table, column):
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (
        spark.read.format("jdbc").options(**connection.options()).option("dbtable", query).load()
        .select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint")).first()
    )
    return (row[0], row[1]) if row is not None else (None, None)


def read_jdbc_tables(
    spark: SparkSession,
    connection: JdbcConnection,
    num_partitions: int = 8,
    schema_prefix: str = "",
) -> InventoryTables:
    """The five report tables (and stock_location) read from the database."""
    frames = {}
    for name in list(REPORT_TABLES) + ["stock_location"]:
        frames[name] = read_jdbc_table(spark, connection, f"{schema_prefix}{name}",
                                       num_partitions=num_partitions)
    return tables_from_frames(frames)
