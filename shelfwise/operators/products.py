"""The product catalogue: eligibility, labels and template names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.names import DEFAULT_LOCALE, display_name, translation_rows
from shelfwise.params import ReportParams
from shelfwise.sources.files import InventoryTables


def in_product_range(product_id, p: ReportParams):
    """The half-open id range ``lo <= id < hi``; pushed down to every scan."""
    return (product_id >= F.lit(p.min_product_id)) & (product_id < F.lit(p.max_product_id))


def _eligible(t: InventoryTables, p: ReportParams) -> DataFrame:
    products = t.products
    ok = (
        (F.col("active") == F.lit(True))
        & (F.coalesce(F.col("is_ondemand_product"), F.lit(False)) == F.lit(False))
        & in_product_range(F.col("id"), p)
    )
    return products.where(ok).select(
        F.col("id").alias("product_id"),
        F.col("product_tmpl_id"),
        F.col("default_code").alias("internal_ref"),
    )


def eligible_products(t: InventoryTables, p: ReportParams) -> DataFrame:
    """Products the report may count: ``active`` true (NULL excludes),
    not made on demand (NULL counts as not), id inside ``[lo, hi)``.
    A product needs no template."""
    return _eligible(t, p).select("product_id", "internal_ref")


def template_display_names(t: InventoryTables, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Each template's display text, resolved from plain text or a translation object."""
    return t.templates.select(
        F.col("id").alias("template_id"),
        display_name(F.col("name"), locale).alias("display_name"),
    )


def template_translations(t: InventoryTables) -> DataFrame:
    """Every stored translation: one row per template and locale key.

    Plain-text names give one row with a NULL locale; NULL names and empty
    objects give none.
    """
    return t.templates.select(
        F.col("id").alias("template_id"),
        F.inline(translation_rows(F.col("name"))),
    ).select("template_id", "locale", "text")


def product_labels(t: InventoryTables, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Display name and internal reference of every product whose template exists."""
    names = template_display_names(t, locale)
    return (
        t.products.select(
            F.col("id").alias("product_id"),
            F.col("product_tmpl_id"),
            F.col("default_code").alias("internal_ref"),
        )
        .join(names, F.col("product_tmpl_id") == names["template_id"], "inner")
        .select("product_id", F.col("display_name").alias("product_name"), "internal_ref")
    )


def label_stage(t: InventoryTables, p: ReportParams, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Every eligible product with ``internal_ref``, ``product_name`` and ``has_template``.

    Computed once, it can stand in for the catalogue in :func:`label_products`
    and :func:`eligible_with_labels`, so several results of one run read the
    products and parse the template names once.
    """
    names = template_display_names(t, locale)
    return _eligible(t, p).join(names, F.col("product_tmpl_id") == names["template_id"], "left").select(
        "product_id", "internal_ref", F.col("display_name").alias("product_name"),
        F.col("template_id").isNotNull().alias("has_template"),
    )


def _from_stage(labels: DataFrame, require_template: bool) -> DataFrame:
    kept = labels.where(F.col("has_template")) if require_template else labels
    return kept.select("product_id", "product_name", "internal_ref")


def eligible_with_labels(
    t: InventoryTables, p: ReportParams, require_template: bool, locale: str = DEFAULT_LOCALE,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Eligible products with ``product_name`` and ``internal_ref``.

    With ``require_template`` a product whose template is missing is dropped;
    otherwise it stays with a NULL name. ``labels`` is :func:`label_stage`
    computed beforehand.
    """
    if labels is not None:
        return _from_stage(labels, require_template)
    names = template_display_names(t, locale)
    how = "inner" if require_template else "left"
    return (
        _eligible(t, p)
        .join(names, F.col("product_tmpl_id") == names["template_id"], how)
        .select("product_id", F.col("display_name").alias("product_name"), "internal_ref")
    )


def label_products(
    df: DataFrame, t: InventoryTables, p: ReportParams, require_template: bool,
    locale: str = DEFAULT_LOCALE, labels: DataFrame | None = None,
) -> DataFrame:
    """Keep the eligible products of a product-level ``df`` and attach labels.

    ``df`` must already be aggregated to products (one row per product, or per
    product and day), so this join is balanced even when one product carries
    a large share of the ledger. Eligibility is applied first, then the
    template lookup, so only the result's products reach the template join.
    ``labels`` is :func:`label_stage` computed beforehand, joined instead.
    """
    if labels is not None:
        joined = df.join(_from_stage(labels, require_template), "product_id", "inner")
        return joined.select(*[F.col(c) for c in df.columns], "internal_ref", "product_name")
    products = _eligible(t, p)
    names = template_display_names(t, locale)
    how = "inner" if require_template else "left"
    joined = df.join(products, "product_id", "inner")
    labelled = joined.join(names, F.col("product_tmpl_id") == names["template_id"], how)
    kept = [c for c in df.columns] + ["internal_ref"]
    return labelled.select(*[F.col(c) for c in kept], F.col("display_name").alias("product_name"))


def keep_eligible(df: DataFrame, t: InventoryTables, p: ReportParams) -> DataFrame:
    """Keep rows of eligible products (template not needed); a semi join."""
    return df.join(_eligible(t, p).select("product_id"), "product_id", "left_semi")


def deal_by_product(df: DataFrame) -> DataFrame:
    """All rows of a product to one task, in twice ``spark.sql.shuffle.partitions`` tasks.

    For steps that sort or sum the same rows several times over. Adaptive execution
    merges other partitions by their compressed size, and such a task then needs many
    times that size in memory. With the usual number of tasks, Spark would take a join
    on the product for the same partitioning and leave this one out.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "product_id")
