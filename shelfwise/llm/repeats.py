"""Repeated passages: find every long string that occurs before, by a radix sort of suffixes to a fixed depth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textblocks import Block, blocks, combine, gram_hashes

#: Small blocks: every byte position takes several 64-bit values.
_BLOCK = 1 << 17
#: Runs of one text are looked through for repeats before they are shuffled, this many at a time.
_LOCAL_RUNS = 1 << 20
#: Texts that share an id are told apart above the position in a text.
_COPY = 1 << 40
_RUN = "key long, digits long, doc long, at long, n long, again boolean, inner boolean"


def compressed(texts: pa.Array) -> pa.Array:
    """Each text on its own; a third less to shuffle than Spark's own compression leaves."""
    pack = zstandard.ZstdCompressor().compress
    return pa.array([pack(text.as_buffer()) for text in texts], pa.binary())


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def periodic_places(short: np.ndarray, depth: int, gram: int) -> np.ndarray:
    """Places around which a suffix repeats within ``depth`` bytes, as in "ha ha ha".

    Such text has a period, so every place in it does; looking at one place for
    each suffix length beyond ``gram`` finds all of it.
    """
    at = np.arange(0, len(short), depth - gram + 1)
    found = np.zeros(len(at), dtype=bool)
    for period in range(1, depth):
        there = at[: np.searchsorted(at, len(short) - period)]
        found[: len(there)] |= short[there] == short[there + period]
    return at[found]


def suffix_runs(block: Block, depth: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes that share a first digit: text, start, length, digit, all digits, inner repeats.

    A suffix counts to ``depth`` bytes only. Its first digit is the least hash
    of the ``gram``-byte strings in it, which its neighbours mostly share, so a
    run stands for dozens of suffixes. The other digits are hashed from the
    bytes of the whole run. With ``gram`` equal to ``depth`` each suffix is a
    run of its own.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(block.data) < depth:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    exact = gram == depth
    short, whole = gram_hashes(block.data, *((depth - 1, depth) if exact else (gram, depth)))
    digit = whole if exact else sliding_minimum(short, depth - gram + 1)

    first, last = block.offsets[:-1], block.offsets[1:] - depth + 1
    long_enough = last > first
    edges = np.zeros(len(digit) + 1, dtype=np.int8)
    np.add.at(edges, first[long_enough], 1)
    np.add.at(edges, last[long_enough], -1)
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    if exact:
        start = np.flatnonzero(inside)
        text, one = block.text_of(start), np.ones_like(start)
        return text, start - first[text], one, whole[start], short[start], one == 0
    turns = np.ones(len(digit) + 1, dtype=bool)
    np.not_equal(digit[1:], digit[:-1], out=turns[1:-1])
    turns[:-1] |= edges[:-1] != 0
    start = np.flatnonzero(turns[:-1])
    n = np.diff(np.append(start, len(digit)))
    start, n = start[inside[start]], n[inside[start]]
    # Text with a short period has long runs; cut them so that two hashes cover each.
    parts = -(-n // depth)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(start, parts) + nth * depth
    n = np.minimum(np.repeat(n, parts) - nth * depth, depth)
    digits = combine(combine(whole[start], whole[start + n - 1]), n.astype(np.uint64))
    text = block.text_of(start)
    periodic = periodic_places(short, depth, gram)
    inner = np.searchsorted(periodic, start) < np.searchsorted(periodic, start + n + depth - gram)
    return text, start - first[text], n, digit[start], digits, inner


def settled_here(runs: list[np.ndarray]) -> list[np.ndarray]:
    """Mark runs that occur earlier among the same rows, and join those that follow each other.

    They need no more comparison, so they get keys of their own. A passage that
    very many documents share thus sends one run for each batch of them to the
    task that compares its runs.
    """
    key, digits, doc, at, n, again, inner = runs
    pair = combine(key, digits)
    order = np.argsort(pair, kind="stable")
    same = pair[order][1:] == pair[order][:-1]
    shared = np.zeros(len(pair), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    rows = np.flatnonzero(shared & ~again)
    rows = rows[np.lexsort((at[rows], doc[rows], pair[rows]))]
    again = again.copy()
    again[rows[1:][pair[rows][1:] == pair[rows][:-1]]] = True

    rows = np.flatnonzero(again)
    rows = rows[np.lexsort((at[rows], doc[rows]))]
    follows = np.zeros(len(rows), dtype=bool)
    follows[1:] = (doc[rows][1:] == doc[rows][:-1]) & (at[rows][1:] == (at + n)[rows][:-1])
    heads = rows[~follows]
    total = np.add.reduceat(n[rows], np.flatnonzero(~follows)) if len(rows) else n[:0]
    own = combine(doc[heads].astype(np.uint64), at[heads].astype(np.uint64))
    rest = ~again
    return [
        np.concatenate((key[rest], own)),
        np.concatenate((digits[rest], own)),
        np.concatenate((doc[rest], doc[heads])),
        np.concatenate((at[rest], at[heads])),
        np.concatenate((n[rest], total)),
        np.concatenate((again[rest], again[heads])),
        np.concatenate((inner[rest], inner[heads])),
    ]


def _batch(runs: list[np.ndarray]) -> pa.RecordBatch:
    key, digits, *rest = settled_here(runs)
    columns = [key.view(np.int64), digits.view(np.int64), *rest]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _RUN.split(", ")])


def find_runs(depth: int, gram: int):
    """Runs of all suffixes of the texts (doc, copy, text) in a stream of batches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            copies = batch.column("copy").to_numpy().astype(np.int64) * _COPY
            for block in blocks(batch.column("text"), _BLOCK):
                text, start, n, key, digits, inner = suffix_runs(block, depth, gram)
                row = text + block.first
                found.append([key, digits, docs[row], start + copies[row], n, np.zeros(len(n), dtype=bool), inner])
                size += len(n)
                if size >= _LOCAL_RUNS:
                    yield _batch([np.concatenate(c) for c in zip(*found)])
                    found, size = [], 0
        if found:
            yield _batch([np.concatenate(c) for c in zip(*found)])

    return find


def refine_runs(depth: int, gram: int):
    """Runs by the next digit, for the ``spans`` of each text that are still open."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            spans = batch.column("spans")
            row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
            doc = batch.column("doc").to_numpy()[row]
            fields = spans.flatten()
            at, n = fields.field("at").to_numpy(), fields.field("n").to_numpy()
            again = fields.field("again").to_numpy(zero_copy_only=False)
            done = [doc[again].astype(np.uint64), at[again].astype(np.uint64), doc[again], at[again], n[again]]
            done += [again[again], again[again]]
            found, size = [done], len(done[0])
            opened = np.flatnonzero(~again)
            texts, texts_row = batch.column("text"), None
            for first in range(0, len(opened), 512):
                some = opened[first : first + 512]
                pieces = []
                for k in some:
                    if texts_row != row[k]:
                        texts_row = row[k]
                        data = np.frombuffer(unpack(texts[int(texts_row)].as_buffer()), dtype=np.uint8)
                    begin = at[k] % _COPY
                    pieces.append(data[begin : begin + n[k] + depth - 1])
                offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
                context = Block(0, np.concatenate(pieces), offsets)
                text, start, length, key, digits, inner = suffix_runs(context, depth, gram)
                source, new = some[text], np.zeros(len(text), dtype=bool)
                found.append([key, digits, doc[source], at[source] + start, length, new, inner])
                size += len(text)
                if size >= _LOCAL_RUNS:
                    yield _batch([np.concatenate(c) for c in zip(*found)])
                    found, size = [], 0
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found)])

    return refine


def compared(runs: DataFrame) -> DataFrame:
    """Per text, the runs that occur earlier and those that the next digit must tell apart.

    Runs that agree in all digits repeat the first of them. If runs share the
    first digit alone, or one repeats within itself, some suffixes may still be
    equal: the first run of each kind stays open. All other runs are unique and
    are dropped.
    """
    by_digit = Window.partitionBy("key")
    by_place = Window.partitionBy("key", "digits").orderBy("doc", "at")
    return (
        runs.withColumn("open", F.col("inner") | (F.min("digits").over(by_digit) < F.max("digits").over(by_digit)))
        .withColumn("again", F.col("again") | (F.row_number().over(by_place) > 1))
        .where("again OR open")
        .groupBy("doc", F.expr(f"at div {_COPY}").cast("int").alias("copy"))
        .agg(F.collect_list(F.struct("at", "n", "again")).alias("spans"))
    )


def whole(piece: bytes, cut_before: bool, cut_after: bool) -> bytes:
    """UTF-8 bytes without the parts of characters that were cut in half at either end."""
    begin, end = 0, len(piece)
    while cut_before and begin < min(end, 3) and piece[begin] & 0xC0 == 0x80:
        begin += 1
    if cut_after:
        for at in range(end - 1, max(begin, end - 3) - 1, -1):
            if piece[at] & 0xC0 != 0x80:
                size = 1 + (piece[at] >= 0xC0) + (piece[at] >= 0xE0) + (piece[at] >= 0xF0)
                end = at if at + size > end else end
                break
    return piece[begin:end]


def cut_repeats(depth: int, names: Sequence[str], whole_characters: bool):
    """Take the repeated spans out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                out = []
                for text, spans in zip(rows.column("text"), rows.column("spans").to_pylist()):
                    data = unpack(text.as_buffer())
                    spans = sorted((s["at"] % _COPY, s["n"] + depth - 1) for s in spans or () if s["again"])
                    kept, end, removed, gaps = [], 0, 0, 0
                    reached = -1
                    for at, length in spans:
                        if at > reached:
                            kept.append(data[end:at] if at > end else b"")
                            gaps += 1
                            removed += length
                            end = reached = at + length
                        elif at + length > reached:
                            removed += at + length - reached
                            end = reached = at + length
                    kept.append(data[end:] if end < len(data) else b"")
                    if whole_characters and gaps:
                        kept = [whole(piece, k > 0, k < gaps) for k, piece in enumerate(kept)]
                    out.append((len(data), removed, gaps, b"".join(kept)))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), *columns], names=names)

    return cut


def remove_repeats(
    docs: DataFrame, depth: int = 100, grams: Sequence[int] = (32, 88), whole_characters: bool = False
) -> DataFrame:
    """Remove from every text the bytes of each ``depth``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id or before in the same one.
    Texts are judged as they come, as UTF-8 bytes; matches may overlap but never
    cross from one text into the next. Returns the columns of ``docs`` as struct
    ``row``, ``n_bytes``, ``n_removed``, the number of removed runs ``n_spans``
    and the bytes that are left as ``kept``; with ``whole_characters``, what a cut
    leaves of a character goes as well.

    All suffixes are sorted by their first ``depth`` bytes, most significant
    digit first; groups of equal ones are the repeated strings. Each pass sorts
    by one digit and drops suffixes that no other one matches. Digits are
    hashes of ever longer strings, ``grams`` bytes and in the end ``depth``
    (see :func:`suffix_runs`), so most text needs one row for several dozen
    suffixes, in the first pass only. Texts are shuffled once.

    A NULL text is empty. Rows that share a doc_id follow each other in order
    of their texts, so a row that repeats wholly is removed. A NULL doc_id comes
    first. No rows give no rows. Other columns are passed on in ``row``.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rest = [c for c in docs.columns if c != "text"]
    texts = docs.select(
        place.alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.struct(*[docs[c] for c in rest]).alias("row"),
    )
    repeated_ids = texts.groupBy("doc").count().where("count > 1").limit(1).count() > 0
    copy = F.row_number().over(Window.partitionBy("doc").orderBy("text")) - 1 if repeated_ids else F.lit(0)
    texts = texts.withColumn("copy", copy.cast("int"))

    runs = texts.select("doc", "copy", "text").mapInArrow(find_runs(depth, grams[0]), _RUN)
    texts = texts.withColumn("text", F.arrow_udf(compressed, "binary")("text"))
    for gram in (*grams[1:], depth):
        opened = texts.join(compared(runs), ["doc", "copy"])
        # With the columns of the last join, Spark shuffles the texts once for all joins.
        runs = opened.select("doc", "row", "text", "spans").mapInArrow(refine_runs(depth, gram), _RUN)
    names = ["row", "n_bytes", "n_removed", "n_spans", "kept"]
    schema = texts.select("row").schema
    for name in names[1:4]:
        schema = schema.add(name, "long")
    return (
        texts.join(compared(runs), ["doc", "copy"], "left")
        .select("row", "text", "spans")
        .mapInArrow(cut_repeats(depth, names, whole_characters), schema.add("kept", "binary"))
    )
