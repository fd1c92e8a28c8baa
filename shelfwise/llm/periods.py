"""Periodic runs: stretches of text that repeat the same words over and over.

Periods are searched octave by octave: from P up to, but not including, 2P words.
For each octave a document is covered by overlapping tiles as long as its periods
need, and each tile is solved on its own. Its fragments of runs are then shuffled
by document and period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.storage import stored
from shelfwise.llm.textblocks import Block, blocks, combine, span_hashes, word_spans

#: A run has at least this many words and repeats its period this often.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Tiles are this many times as long as the shortest period of their octave.
TILE = 64

RUN = "struct<start:bigint,period:bigint,length:bigint>"
FRAGMENTS = "array<struct<period:bigint,start:bigint,end:bigint>>"
_FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def prime_factors(n: int) -> list[int]:
    found, divisor = [], 2
    while divisor * divisor <= n:
        if n % divisor == 0:
            found.append(divisor)
            while n % divisor == 0:
                n //= divisor
        divisor += 1
    return found + [n] if n > 1 else found


def agreeing(words: np.ndarray, at: np.ndarray, step: int, shift: np.ndarray, low: np.ndarray, high: np.ndarray,
             limit: int) -> np.ndarray:
    """How many words from ``at`` on agree with those ``shift`` later, up to ``limit``.

    This is the Z-function at a tile's boundary, forwards (``step`` 1) or
    backwards (-1). Words outside ``low`` to ``high`` agree with nothing.
    """
    place = at[:, None] + step * np.arange(limit)
    later = place + shift[:, None]
    inside = (place >= low[:, None]) & (later < high[:, None])
    last = len(words) - 1
    same = inside & (words[np.clip(place, 0, last)] == words[np.clip(later, 0, last)])
    return np.where(same.all(axis=1), limit, same.argmin(axis=1))


def octave_fragments(words: np.ndarray, grams: np.ndarray, shortest: int, low: np.ndarray, high: np.ndarray):
    """Period, start and end of the fragments of one octave; word i agrees with word i + period from start to end.

    ``grams`` hashes every ``2 * shortest`` words; ``low`` and ``high`` bound each
    word's text. A run is so long that such a gram, starting at some multiple of
    ``shortest``, agrees with the gram one period later. If one gram agrees at two
    periods of the octave, both are multiples of a shorter one, which is found in
    its own octave.
    """
    width = 2 * shortest
    n = -(-len(grams) // shortest)
    later = np.concatenate((grams[shortest:], np.zeros(width, dtype=np.uint64)))[: n * shortest].reshape(n, shortest)
    hit = np.flatnonzero(later == grams[::shortest, None])
    at, period = hit // shortest * shortest, shortest + hit % shortest
    inside = at + width + period <= high[at]
    at, period = at[inside], period[inside]
    _, first, count = np.unique(at, return_index=True, return_counts=True)
    at, period = at[first[count == 1]], period[first[count == 1]]

    shorter = np.zeros(len(at), dtype=bool)
    for p in np.unique(period).tolist():
        same = np.flatnonzero(period == p)
        for factor in prime_factors(p):
            shorter[same] |= grams[at[same]] == grams[at[same] + p // factor]
    at, period = at[~shorter], period[~shorter]
    if not len(at):
        return at, at, at

    follows = np.zeros(len(at), dtype=bool)
    follows[1:] = (at[1:] == at[:-1] + shortest) & (period[1:] == period[:-1])
    leads = np.append(follows[1:], False)
    start, end = at.copy(), at + width
    head, tail = np.flatnonzero(~follows), np.flatnonzero(~leads)
    start[head] -= agreeing(words, at[head] - 1, -1, period[head], low[at[head]], high[at[head]], shortest)
    end[tail] += agreeing(words, end[tail], 1, period[tail], low[at[tail]], high[at[tail]], shortest)

    # One fragment for the agreeing grams of a tile.
    tile = at // (TILE * shortest)
    opens = ~follows | np.append(True, tile[1:] != tile[:-1])
    closes = np.append(opens[1:], True)
    whole = ~follows[opens] & ~leads[closes]
    period, start, end = period[opens], start[opens], end[closes]
    length = end - start + period
    kept = ~whole | (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
    return period[kept], start[kept], end[kept]


def fragments(block: Block) -> pa.ListArray:
    """The fragments of runs in each text, in words from its start."""
    begin, end = word_spans(block)
    words = span_hashes(block.data, begin, end)
    first = np.searchsorted(begin, block.offsets)
    sizes = np.diff(first)
    low, high = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    shortest, grams = 1, words
    while LEAST_REPEATS * shortest <= sizes.max(initial=0):
        grams = combine(grams[:-shortest], grams[shortest:])
        found.append(octave_fragments(words, grams, shortest, low, high))
        shortest *= 2
    period, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start, kind="stable")
    period, start, end = period[order], start[order], end[order]
    offsets = np.searchsorted(start, first).astype(np.int32)
    shift = low[start] if len(start) else start
    items = pa.StructArray.from_arrays([pa.array(x) for x in (period, start - shift, end - shift)], fields=list(_FRAGMENT))
    return pa.ListArray.from_arrays(offsets, items)


def stitched(found: DataFrame) -> DataFrame:
    """The ``runs`` of each ``_row``, from the fragments (``period``, ``start``, ``end``) of its tiles."""
    order = Window.partitionBy("_row", "period").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
    return (
        found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("_row", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("_row", run.alias("run"))
        .where(F.col("run.length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("run.period")))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def collapsed(text: str | None, runs: list[dict] | None) -> str:
    """The words of a text, one space between them, without those that only repeat a run's first period."""
    words = (text or "").encode().split()
    if runs:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            dropped[run["start"] + run["period"]] += 1
            dropped[run["start"] + run["length"]] -= 1
        words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the periodic ``runs`` of each text and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0. A run is as
    long as its smallest period holds, at least :data:`LEAST_WORDS` words and
    :data:`LEAST_REPEATS` periods; runs come in order of start, then period.

    NULL and empty texts have no runs and collapse to an empty text. Rows are
    told apart by a key of their own, so repeated rows and ids stay. Columns named
    ``runs`` or ``collapsed`` are replaced. No rows give no rows.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    packed = docs.select(F.struct(*[docs[c] for c in kept]).alias("_doc"), docs["text"].alias("_text"))
    none = F.array().cast(f"array<{RUN}>")
    tiled = packed.select("_doc", F.array().cast(FRAGMENTS).alias("fragments")).schema

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = batch.column(0).slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([rows, fragments(block)], names=["_doc", "fragments"])

    solved = stored(
        packed.mapInArrow(solve, tiled).withColumn("_row", F.monotonically_increasing_id()), "run-fragments"
    )
    periodic = F.size("fragments") > 0
    runs = stitched(solved.where(periodic).select("_row", F.inline("fragments")))
    rows = (
        solved.where(~periodic).select("_doc", none.alias("runs"))
        .union(solved.where(periodic).join(runs, "_row", "left").select("_doc", F.coalesce("runs", none)))
        .select("_doc", "runs", F.col("_doc.text").alias("_text"))
    )
    schema = rows.select("_doc", "runs").schema.add("collapsed", StringType())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [collapsed(t.as_py(), r.as_py()) for t, r in zip(batch.column(2), batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(collapse, schema).select("_doc.*", "runs", "collapsed")
