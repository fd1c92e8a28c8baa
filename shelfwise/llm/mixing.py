"""Mixing: choose documents so that sources reach target weights in a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.lengths import token_counts
from shelfwise.llm.storage import stored

#: A leaf's documents are placed in buckets of about this many, in random order.
BUCKET_DOCS = 1024


def order_key(seed: int, epoch: Column, doc_id: Column) -> Column:
    """The place of a document in a leaf's random order of one epoch, from 0 to 2**63 - 1."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), doc_id).bitwiseAND(F.lit((1 << 63) - 1))


def weighted_shares(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split ``budget`` of each parent among its children by ``weight``, up to the ``capacity`` of each.

    What a child cannot supply goes to its siblings by their weights. Children
    are taken in order of capacity for their weight: those that run short come
    first and give all they have; the others share the rest.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    per_weight = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        children.withColumn("_level", per_weight)
        .withColumn("_short", F.col("capacity") <= F.col("_level") * F.col("weight"))
        .withColumn("_level", F.first(F.when(~F.col("_short"), F.col("_level")), True).over(order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("share", F.when(F.col("_short"), F.col("capacity")).otherwise(F.col("_level") * F.col("weight")))
        .drop("_level", "_short")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: int | None, max_epochs: int
) -> DataFrame:
    """Token budgets of the leaves of a tree, given each leaf's ``supply``.

    Weights hold between siblings and are keyed by path, such as ``web`` or
    ``web/en``; others weigh 1. A node's capacity is what its leaves can supply
    in ``max_epochs``. Budgets are dealt from the root down, so a shortage stays
    among siblings as long as they can fill it, and only then reaches the next
    level up.
    """
    # A node is known by the values of its levels: joined to one text, different ones could read the same.
    paths = [F.struct(*levels[: n + 1]) for n in range(len(levels))]
    nodes = leaves.select(*levels, "supply", *[p.alias(f"_path{n}") for n, p in enumerate(paths)])
    nodes = nodes.withColumn("capacity", F.col("supply").cast("double") * max_epochs)
    total = F.lit(budget).cast("double") if budget is not None else F.sum("supply").over(Window.partitionBy()).cast("double")
    tree = nodes.withColumn("share", total)
    weight_of = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    for n in range(len(levels)):
        parent = [f"_path{k}" for k in range(n)]
        level = tree.groupBy(*parent, F.col(f"_path{n}").alias("node")).agg(
            F.sum("capacity").alias("capacity"), F.first("share").alias("budget")
        )
        name = F.concat_ws("/", *[F.coalesce(F.col("node")[c], F.lit("")) for c in levels[: n + 1]])
        weight = F.coalesce(F.try_element_at(weight_of, name), F.lit(1.0)) if weights else F.lit(1.0)
        dealt = weighted_shares(level.withColumn("weight", weight.cast("double")), parent)
        dealt = dealt.select(F.col("node").alias(f"_path{n}"), F.col("share"))
        tree = tree.drop("share").join(dealt, f"_path{n}")
    return tree.select(*levels, "supply", F.floor("share").cast("long").alias("tokens"))


def mix(
    docs: DataFrame,
    tokenizer_file: str,
    levels: Sequence[Column],
    weights: Mapping[str, float],
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, with all their columns and an ``epoch``.

    ``levels`` are the columns of a tree of sources, widest first, such as
    domain, language and source; see :func:`leaf_budgets` for ``weights``.
    ``budget`` is in tokens; by default the mixture is as large as ``docs``.

    A leaf's budget is filled by whole epochs of its documents and then by a
    prefix of one more, in a random order drawn from ``seed`` for each epoch.
    The prefix ends with the document that fills the budget. Rows of a later
    epoch repeat documents and have a higher ``epoch``.

    The texts are only scanned: prefixes are found from token counts alone and
    reduced to one bound per leaf. A leaf of any size is summed in small random
    buckets first, and only the bucket in which its prefix ends is ordered.

    NULL in a level is a value of its own. Rows that share a doc_id are taken
    together. Texts without tokens come with the whole epochs and the prefix.
    An ``epoch`` column in ``docs`` is replaced. No rows give no rows.
    """
    names = [f"_level{n}" for n in range(len(levels))]
    named = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "epoch"]).alias("_doc"), *[
        c.cast("string").alias(n) for c, n in zip(levels, names)])
    counted = stored(
        token_counts(
            named.select(*names, F.col("_doc.doc_id").alias("doc_id"), F.col("_doc.text").alias("text")),
            tokenizer_file, names, ["doc_id"],
        ),
        "mixing-counts",
    )
    leaves = counted.groupBy(*names).agg(F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs"))
    leaves = stored(leaves, "mixing-leaves")

    def same_leaf(prefix: str) -> Column:
        out = F.lit(True)
        for n in names:
            out = out & F.col(n).eqNullSafe(F.col(prefix + n))
        return out

    def keyed(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({n: prefix + n for n in names})

    plan = leaf_budgets(leaves, names, weights, budget, max_epochs)
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.col("n_docs"), F.lit(1)) / BUCKET_DOCS))).cast("int")
    plan = (
        keyed(plan.drop("supply"), "p")
        .join(leaves, same_leaf("p"))
        .select(
            *names,
            F.when(F.col("supply") > 0, F.expr("tokens div supply")).otherwise(F.lit(1)).cast("int").alias("epochs"),
            F.when(F.col("supply") > 0, F.expr("tokens % supply")).otherwise(F.lit(0)).alias("rest"),
            bits.alias("bits"),
        )
    )
    plan = stored(plan, "mixing-plan")

    placed = (
        counted.join(keyed(plan, "p"), same_leaf("p"))
        .select(*names, "n_tokens", "rest", order_key(seed, F.col("epochs"), F.col("doc_id")).alias("key"), "bits")
        .withColumn("bucket", F.expr("shiftright(key, 63 - bits)"))
        .where("rest > 0")
    )
    up_to = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.groupBy(*names, "bucket", "rest")
        .agg(F.sum("n_tokens").alias("tokens"))
        .withColumn("before", F.coalesce(F.sum("tokens").over(up_to), F.lit(0)))
        .where("before < rest AND before + tokens >= rest")
        .select(*names, "bucket", "before")
    )
    in_bucket = Window.partitionBy(*names).orderBy("key")
    bounds = (
        placed.join(keyed(ends, "e").withColumnRenamed("bucket", "end_bucket"),
                    same_leaf("e") & (F.col("bucket") == F.col("end_bucket")))
        .select(*names, "key", "rest", (F.col("before") + F.sum("n_tokens").over(in_bucket)).alias("reached"))
        .where("reached >= rest")
        .groupBy(*names)
        .agg(F.min("key").alias("last_key"))
    )
    plan = stored(
        keyed(bounds, "b").join(plan, same_leaf("b"), "right").select(*names, "epochs", "last_key"), "mixing-bounds"
    )
    partial = order_key(seed, F.col("epochs"), F.col("_doc.doc_id")) <= F.col("last_key")
    copies = F.col("epochs") + F.coalesce(partial, F.lit(False)).cast("int")
    return (
        named.join(keyed(plan, "p"), same_leaf("p"))
        .where(copies > 0)
        .select("_doc.*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
    )
