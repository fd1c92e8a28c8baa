"""Stock statement: every move posted to the accounts of both its locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ledger import DONE
from shelfwise.operators.products import deal_by_product, in_product_range, keep_eligible
from shelfwise.params import ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables

#: Causes with a column of their own, by the usage of the location at the other end.
CAUSES = ("supplier", "customer", "inventory", "internal")


def stock_statement(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Opening stock, movements by cause and closing stock per product, internal location and month.

    Covers the whole ledger; months without a move have no row. Moves to or from
    a location that is not listed, or has another usage, go to ``other_qty``.
    Postings are summed per pair of locations before the locations are looked up.
    """
    locations = t.require("locations", "id", "usage").select("id", "usage")
    moves = t.move_lines.where(
        (F.col("state") == F.lit(DONE))
        & in_product_range(F.col("product_id"), p)
        & (F.col("location_id") != F.col("location_dest_id"))
    )

    def posting(account: str, other: str, qty):
        return F.struct(F.col(account).alias("account"), F.col(other).alias("other"), qty.cast(SUM_QTY).alias("qty"))

    postings = moves.select(
        "product_id", F.to_date(F.date_trunc("month", "date")).alias("month"),
        F.inline(F.array(
            posting("location_dest_id", "location_id", F.col("qty_done")),
            posting("location_id", "location_dest_id", -F.col("qty_done")),
        )),
    ).groupBy("product_id", "month", "account", "other").agg(F.sum("qty").alias("qty"))
    internal = locations.where(F.col("usage") == "internal").select(F.col("id").alias("account"))
    caused = deal_by_product(keep_eligible(postings.join(internal, "account", "left_semi"), t, p)).join(
        locations.select(F.col("id").alias("other"), "usage"), "other", "left"
    )
    cause = F.when(F.col("usage").isin(list(CAUSES)), F.col("usage")).otherwise("other")
    columns = [f"{c}_qty" for c in (*CAUSES, "other")]
    months = caused.withColumn("cause", F.concat(cause, F.lit("_qty"))).groupBy("product_id", "account", "month").agg(*[
        F.coalesce(F.sum(F.when(F.col("cause") == c, F.col("qty"))), F.lit(0)).cast(SUM_QTY).alias(c) for c in columns
    ])
    change = sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    closing = F.sum(change).over(Window.partitionBy("product_id", "account").orderBy("month"))
    return months.select(
        "product_id", F.col("account").alias("location_id"), "month",
        (closing - change).cast(SUM_QTY).alias("opening_qty"), *columns, closing.cast(SUM_QTY).alias("closing_qty"),
    )
