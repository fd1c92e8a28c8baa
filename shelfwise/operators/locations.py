"""Stock per location with everything below it in the tree of locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.stock import stock_by_location
from shelfwise.params import ReportParams
from shelfwise.schemas import SUM_QTY
from shelfwise.sources.files import InventoryTables


def held_by(locations: DataFrame) -> DataFrame:
    """Each location with every other that holds it, at any height: ``location_id, holder_id``.

    Every round doubles the height covered, so few are needed. Locations whose
    parents form a loop hold each other. Each round is stored under
    ``spark.checkpoint.dir``.
    """
    found = locations.where("id <> location_id").select("id", "location_id").distinct().toDF("location_id", "holder_id")
    found = found.checkpoint()
    known = -1
    while (n := found.count()) != known:
        known = n
        upper = found.toDF("holder_id", "above_id")
        further = found.join(upper, "holder_id").where("location_id <> above_id").select("location_id", "above_id")
        found = found.union(further).distinct().checkpoint()
    return found


def stock_by_location_tree(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Current stock per eligible product and location, with all stock of the locations below it.

    A parent that is not listed itself is a location without a parent. Stock is
    summed per location before it is passed up, and counts once for each holder.
    """
    own = stock_by_location(t, p).drop("available_qty")
    parents = t.require("locations", "id", "location_id")
    above = own.join(held_by(parents), "location_id").select("product_id", F.col("holder_id").alias("location_id"), "on_hand_qty", "reserved_qty")
    sums = own.union(above.select(own.columns)).groupBy("product_id", "location_id").agg(
        F.sum("on_hand_qty").cast(SUM_QTY).alias("on_hand_qty"), F.sum("reserved_qty").cast(SUM_QTY).alias("reserved_qty")
    )
    return sums.withColumn("available_qty", (F.col("on_hand_qty") - F.col("reserved_qty")).cast(SUM_QTY))
