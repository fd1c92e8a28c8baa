"""Products ranked by their share of all quantity sold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ratios import round_ratio
from shelfwise.operators.products import keep_eligible
from shelfwise.operators.sales import pool_sales
from shelfwise.params import ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def abc_classes(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Rank and class of every eligible product with sales above 0 in the period.

    ``abc_class`` goes by the exact share of the products ranked before: A below
    80%, B below 95%, else C. Equal totals rank by product id.

    Products are dealt to ranges of totals, which are ranked side by side. What
    comes before a range follows from one total per range. The ranges are stored
    under ``spark.checkpoint.dir`` first, so a repeated task cannot deal them anew.
    """
    order = [F.desc("total_sold"), F.asc("product_id")]
    totals = keep_eligible(pool_sales(t, p).drop("pool_id"), t, p).where("total_sold > 0")
    ranged = (
        totals.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint(eager=True)
    )
    offsets, products, quantity = [], 0, Decimal(0)
    for r in ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("total_sold").alias("qty")).orderBy("range").collect():
        offsets.append((r["range"], products, quantity))
        products, quantity = products + r.n, quantity + r.qty
    before = ranged.sparkSession.createDataFrame(offsets, "range int, products long, quantity decimal(38,4)")

    in_range = Window.partitionBy("range").orderBy(*order)
    up_to = (F.col("quantity") + F.sum("total_sold").over(in_range)).cast(SUM_QTY)
    ranked = ranged.join(before, "range").select(
        "product_id", "total_sold",
        (F.col("products") + F.row_number().over(in_range)).cast("bigint").alias("sales_rank"),
        up_to.alias("up_to"),
    )
    total = F.lit(quantity).cast(SUM_QTY)
    earlier = F.col("up_to") - F.col("total_sold")
    return ranked.select(
        "product_id", "total_sold", "sales_rank",
        round_ratio(F.col("up_to"), total, 4).cast("decimal(20,4)").alias("cumulative_share"),
        F.when(earlier * 5 < total * 4, "A").when(earlier * 20 < total * 19, "B").otherwise("C").alias("abc_class"),
    )
