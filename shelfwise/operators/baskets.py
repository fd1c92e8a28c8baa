"""Products that customers often get in the same transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.products import keep_eligible
from shelfwise.operators.sales import pool_sale_lines
from shelfwise.params import ReportParams
from shelfwise.sources.files import InventoryTables

#: Products of one transfer that one task pairs with each other.
BLOCK_PRODUCTS = 500


def sold_together(t: InventoryTables, p: ReportParams, least_transfers: int, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that at least ``least_transfers`` sale transfers of any date both contain.

    ``lift`` compares that number with what chance would give; above 1 means
    together more often. Lines without a quantity above 0 do not count, and
    repeated lines change nothing.

    Products in fewer transfers than the minimum cannot be in such a pair and go
    before products are paired. The products of a large transfer are cut into
    blocks, and each two blocks are paired by a task of their own.
    """
    lines = pool_sale_lines(t, p, period=False).where("qty_done > 0").select("picking_id", "product_id")
    contents = keep_eligible(lines.distinct(), t, p).checkpoint()
    transfers = contents.select("picking_id").distinct().count()
    often = contents.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least_transfers)

    kept = contents.join(often.select("product_id"), "product_id", "left_semi")
    blocks = kept.groupBy("picking_id").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"), F.count("*").alias("size"))
    placed = kept.join(blocks.where("size > 1"), "picking_id").select(
        "picking_id", "product_id", "blocks", F.pmod(F.hash("product_id"), "blocks").alias("block")
    )
    one = placed.select("picking_id", F.col("product_id").alias("one"), F.col("block").alias("low"),
                        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    two = placed.select("picking_id", F.col("product_id").alias("two"), F.explode(F.sequence(F.lit(0), "block")).alias("low"),
                        F.col("block").alias("high"))
    pairs = (
        one.join(two, ["picking_id", "low", "high"])
        .where("low < high OR one < two")
        .groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b"))
        .agg(F.count("*").alias("pair_transfers"))
        .where(F.col("pair_transfers") >= least_transfers)
    )
    counted = pairs.join(often.toDF("product_a", "a_transfers"), "product_a").join(often.toDF("product_b", "b_transfers"), "product_b")
    lift = F.col("pair_transfers").cast("double") * transfers / (F.col("a_transfers").cast("double") * F.col("b_transfers"))
    return counted.select("product_a", "product_b", "pair_transfers", "a_transfers", "b_transfers", lift.alias("lift"))
