"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before kept, and is stored before the next one starts, so a run that has a name
can go on from its last stored stage. All but the last return the columns of
``documents``. Columns with other names pass through the stages unchanged.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import neardup, packing, queries, repeats, toxicity
from shelfwise.llm.storage import stored
from shelfwise.plans.storage import is_complete, new_run_folder, path_exists, shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from the labels in ``folder``, rejects.

    Texts without a known term, NULL ones among them, stay unless most labels are toxic.
    """
    model = toxicity.train(docs, queries.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, a NULL id last.

    Rows are told apart by a stored key of their own, as ids may be missing or repeat.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    linked = neardup.link_near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"]
    kept = (
        linked.select(F.col("doc_id").alias("key"), "component_id")
        .join(rows.select("key", F.col("row.doc_id").alias("id")), "key")
        .groupBy("component_id")
        .agg(first.alias("key"))
        .select("key")
    )
    return rows.join(stored(kept, "near-duplicates"), "key", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur before out of the texts; characters cut in half go as well."""
    left = repeats.remove_repeats(docs, whole_characters=True)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    columns |= {"text": text, "n_chars": F.char_length(text).cast("long")}
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; rare ones may occur several times.

    A NULL language or source is a value of its own.
    """
    return queries.mixture(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences ready for training; a NULL or empty text is only its end mark."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixture", mixed),
    ("packing", packed),
]


def stage_folder(spark: SparkSession, run_folder: str, stage: str) -> str:
    """Where the result of a stage is, or else is to go: attempts that broke off are left alone."""
    attempts = (f"{run_folder}/{stage}-{n}" for n in count())
    return next(path for path in attempts if is_complete(spark, path) or not path_exists(spark, path))


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``.

    Results are stored under ``name`` in the cluster's shared folder. A run with
    the name of one that broke off starts at the first stage that is not stored;
    a run without a name starts afresh.
    """
    run_folder = f"{shared_folder(spark)}/{name}" if name else new_run_folder(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for stage, function in STAGES:
        path = stage_folder(spark, run_folder, stage)
        if not is_complete(spark, path):
            function(spark, docs, folder).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs
