"""Data checks on the inputs: repeated lines, doubtful catalogue and snapshot rows,
ledger lines that cannot be used.

Each check names the first rule a row fails; rows passing every rule do not
appear. The ``write_*`` functions also store the failing rows (and, for the
ledger, the passing ones) so a load can continue on clean data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.files import InventoryTables

LINE_BUSINESS_COLUMNS = (
    "product_id", "picking_id", "location_id", "location_dest_id", "state", "date", "qty_done",
)


def _trim_space(col):
    """Strip leading and trailing white space of any kind, not only blanks."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def repeated_move_lines(t: InventoryTables) -> DataFrame:
    """Groups of two or more ledger lines equal in every business column (NULL matches NULL).

    ``copies`` counts the lines, ``first_id`` is the smallest id. Counting and
    the minimum are combined map-side, so even a group holding a large share
    of the ledger moves only one partial row per task.
    """
    return (
        t.move_lines.groupBy(*LINE_BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") >= 2)
    )


def catalog_validation(t: InventoryTables) -> DataFrame:
    """Catalogue products whose labels or eligibility are doubtful, with the first reason.

    Reasons in order: ``missing_template``, ``null_active``, ``missing_code``
    (NULL or blank after trimming), ``shared_code`` (another product has the
    same code after trimming and ignoring case).
    """
    code = _trim_space(F.col("default_code"))
    products = t.products.select(
        "id", "product_tmpl_id", "active", "default_code",
        F.when(F.length(code) > 0, F.lower(code)).alias("code_key"),
    )
    shared = (
        products.where(F.col("code_key").isNotNull())
        .groupBy(F.col("code_key").alias("shared_key"))
        .agg(F.count(F.lit(1)).alias("code_uses"))
        .where(F.col("code_uses") > 1)
    )
    templates = t.templates.select(F.col("id").alias("template_id"), F.lit(True).alias("has_template"))
    # Products without a code get a key each, so they spread over all tasks; no trimmed code starts with a space.
    own_key = F.concat(F.lit(" "), F.col("id").cast("string"))
    checked = products.join(
        templates, F.col("product_tmpl_id") == F.col("template_id"), "left"
    ).join(shared, F.coalesce("code_key", own_key) == F.col("shared_key"), "left")
    reason = (
        F.when(F.col("has_template").isNull(), F.lit("missing_template"))
        .when(F.col("active").isNull(), F.lit("null_active"))
        .when(F.col("code_key").isNull(), F.lit("missing_code"))
        .when(F.col("code_uses").isNotNull(), F.lit("shared_code"))
    )
    return checked.select(F.col("id").alias("product_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Unknown references are broadcast to the rows that carry them only up to this many
# keys (a few tens of bytes each in the hash table); a longer list is joined by shuffle.
BROADCAST_KEY_LIMIT = 1_000_000


def _unknown_references(rows: DataFrame, refs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``kind, key``: the distinct non-NULL references of ``rows`` that their table lacks.

    ``refs`` maps a column of ``rows`` to ``(kind, table)``; columns of one kind
    share a table (both ends of a move name locations). One scan of ``rows``
    yields every used key, de-duplicated map-side, so a key held by a large
    share of the rows moves one partial row per task.
    """
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key"))
        for column, (kind, _) in refs.items()
    ])
    used = rows.select(F.inline(pairs)).where(F.col("key").isNotNull()).distinct()
    tables = {kind: table for kind, table in refs.values()}
    known = reduce(DataFrame.unionByName, [
        table.select(F.lit(kind).alias("kind"), F.col("id").alias("key")) for kind, table in tables.items()
    ])
    return used.join(known, ["kind", "key"], "left_anti")


def _flag_unknown(rows: DataFrame, refs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``rows`` with a column ``unknown_<column>`` per reference, TRUE where its key is missing.

    The unknown references are stored once under ``spark.checkpoint.dir`` and
    counted. Normally a handful, they are then broadcast, so the rows are
    neither shuffled nor scanned again to look them up; past
    :data:`BROADCAST_KEY_LIMIT` keys the lookups are ordinary joins that
    adaptive execution may split where one key is hot.
    """
    unknown = _unknown_references(rows, refs).checkpoint(eager=True)
    small = unknown.count() <= BROADCAST_KEY_LIMIT
    flagged = rows
    for column, (kind, _) in refs.items():
        side = unknown.where(F.col("kind") == F.lit(kind)).select(
            F.col("key").alias(column), F.lit(True).alias(f"unknown_{column}")
        )
        flagged = flagged.join(F.broadcast(side) if small else side, column, "left")
    return flagged


def _snapshot_checked(t: InventoryTables) -> DataFrame:
    quants = t.require("quants", "id")
    checked = _flag_unknown(quants, {"product_id": ("product", t.products)})
    reason = (
        F.when(F.col("product_id").isNull() | F.col("unknown_product_id").isNotNull(), F.lit("unknown_product"))
        .when(F.col("quantity") < 0, F.lit("negative_quantity"))
        .when(F.col("reserved_quantity").isNull(), F.lit("missing_reserved"))
        .when(F.col("reserved_quantity") > F.col("quantity"), F.lit("over_reserved"))
    )
    return checked.withColumn("reason", reason).select(*quants.columns, "reason")


def snapshot_validation(t: InventoryTables) -> DataFrame:
    """Snapshot rows whose quantities cannot be taken at face value, with the first reason.

    Reasons in order: ``unknown_product``, ``negative_quantity``,
    ``missing_reserved``, ``over_reserved``. Zero quantities pass.
    """
    return _snapshot_checked(t).where(F.col("reason").isNotNull()).select("id", "reason")


def _ledger_checked(t: InventoryTables) -> DataFrame:
    lines = t.move_lines
    locations = t.require("locations", "id")
    checked = _flag_unknown(lines, {
        "product_id": ("product", t.products),
        "location_id": ("location", locations),
        "location_dest_id": ("location", locations),
        "picking_id": ("picking", t.pickings),
    })
    reason = (
        F.when(F.col("product_id").isNull() | F.col("unknown_product_id").isNotNull(), F.lit("unknown_product"))
        .when(
            F.col("location_id").isNull() | F.col("location_dest_id").isNull()
            | F.col("unknown_location_id").isNotNull() | F.col("unknown_location_dest_id").isNotNull(),
            F.lit("unknown_location"),
        )
        .when(F.col("unknown_picking_id").isNotNull(), F.lit("unknown_picking"))
        .when(F.col("state").isNull(), F.lit("missing_state"))
        .when(F.col("qty_done").isNull(), F.lit("missing_quantity"))
    )
    return checked.withColumn("reason", reason).select(*lines.columns, "reason")


def ledger_validation(t: InventoryTables) -> DataFrame:
    """Ledger lines that fail a check, with the first reason.

    Reasons in order: ``unknown_product``, ``unknown_location`` (either end),
    ``unknown_picking`` (a header id that does not exist), ``missing_state``,
    ``missing_quantity``. Zero or negative quantities, repeated lines and
    states other than done are not failures.
    """
    return _ledger_checked(t).where(F.col("reason").isNotNull()).select("id", "reason")


def write_ledger_validation(t: InventoryTables, path: str, fmt: str = "parquet") -> DataFrame:
    """Store passing lines in the table ``outcome=clean`` under ``path`` and failing ones,
    with their reason, in ``outcome=quarantine``; returns the failures read back as ``id, reason``.

    Both tables come from one pass over the ledger and replace those of an earlier run.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked = _ledger_checked(t).withColumn("outcome", outcome)
    checked.write.mode("overwrite").partitionBy("outcome").format(fmt).save(path)
    stored = t.move_lines.sparkSession.read.format(fmt).schema(checked.schema).load(path)
    return stored.where("outcome = 'quarantine'").select("id", "reason")


def write_snapshot_validation(t: InventoryTables, quarantine_path: str, fmt: str = "parquet") -> DataFrame:
    """Store failing snapshot rows with their reason; returns ``id, reason`` read back."""
    _snapshot_checked(t).where(F.col("reason").isNotNull()).write.mode("overwrite").format(fmt).save(
        quarantine_path
    )
    spark = t.quants.sparkSession
    return spark.read.format(fmt).load(quarantine_path).select("id", "reason")
