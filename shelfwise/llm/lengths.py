"""Token counts: an exact histogram of document lengths that answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.tokens import text_encoder

#: Lengths are summed in ranges of this many before the ranges are summed.
RANGE = 1024


def token_counts(docs: DataFrame, tokenizer_file: str, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """``n_tokens`` of every text, beside the columns ``by`` and ``keep``; a NULL text has none."""
    columns = [*by, *keep]
    schema = docs.select(*columns).schema.add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_encoder(tokenizer_file)
        for batch in batches:
            sizes = pa.array([len(ids_of(text.as_py())) for text in batch.column(len(columns))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sizes], names=[*columns, "n_tokens"])

    return docs.select(*columns, "text").mapInArrow(count, schema)


def length_histogram(docs: DataFrame, tokenizer_file: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and token length that occurs, with sums over all longer texts.

    ``n_docs`` texts have exactly ``n_tokens`` tokens; ``docs_at_most`` and
    ``docs_at_least`` count the shorter and longer ones with them;
    ``tokens_at_least`` totals the tokens of the latter; ``tokens_within`` is
    the corpus size if every text were cut to ``n_tokens``. ``share_at_most`` is
    the quantile that ``n_tokens`` stands for.

    Documents are counted by length before anything is shuffled, and the counts
    are stored, so that each text is encoded once. The sums run
    over ranges of lengths first and then inside each range, so no task sees
    more rows than there are ranges or lengths in one range.

    A NULL or empty text has length 0. NULL in ``by`` is a group of its own.
    Repeated rows count each time. No rows give no rows. Columns other than
    ``text`` and ``by`` are ignored.
    """
    by = list(by)
    counted = (
        token_counts(docs, tokenizer_file, by)
        .groupBy(*by, "n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("_range", F.expr(f"n_tokens div {RANGE}"))
    )
    counted = stored(counted, "length-counts")
    tokens = F.col("n_docs") * F.col("n_tokens")
    group = Window.partitionBy(*by)
    longer = group.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        counted.groupBy(*by, "_range")
        .agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
        .select(
            *[F.col(c).alias(f"_by{n}") for n, c in enumerate(by)],
            F.col("_range").alias("_of"),
            F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_above"),
            F.coalesce(F.sum("_tokens").over(longer), F.lit(0)).alias("_tokens_above"),
            F.sum("_docs").over(group).alias("_all_docs"),
            F.sum("_tokens").over(group).alias("_all_tokens"),
        )
    )
    same = F.col("_range") == F.col("_of")
    for n, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{n}"))
    from_here = Window.partitionBy(*by, "_range").orderBy(F.desc("n_tokens"))
    at_most = F.col("_all_docs") - F.col("docs_at_least") + F.col("n_docs")
    return (
        counted.join(ranges, same)
        .withColumn("docs_at_least", F.col("_docs_above") + F.sum("n_docs").over(from_here))
        .withColumn("tokens_at_least", F.col("_tokens_above") + F.sum(tokens).over(from_here))
        .select(
            *by,
            "n_tokens",
            "n_docs",
            at_most.alias("docs_at_most"),
            "docs_at_least",
            "tokens_at_least",
            (F.col("_all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias(
                "tokens_within"
            ),
            (at_most / F.col("_all_docs")).alias("share_at_most"),
        )
    )
