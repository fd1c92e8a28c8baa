"""Packing: concatenate tokenized documents and cut them into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.tokens import text_encoder

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row per document: its ids with ``end_id`` at the end, and its place in its partition.

    ``part`` numbers the partition that tokenized the row and ``before`` counts
    the ids in front of it there, so no shuffle is needed to place documents.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, before = text_encoder(tokenizer_file), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = []
                for text in rows.column("text").to_pylist():
                    tokens = ids_of(text)
                    tokens.append(end_id)
                    ids.append(tokens)
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                places = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("part").cast(pa.int64()),
                        rows.column("doc_id"),
                        pa.array(places),
                        pa.array(sizes),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    names=["part", "doc_id", "before", "n_tokens", "ids"],
                )

    rows = docs.select(F.spark_partition_id().alias("part"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "part long, doc_id long, before long, n_tokens long, ids binary")


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Where the sequences after the last full one start, and where the last of them ends.

    Only sequences whose length is a power of two need no padding, so the
    remainder is cut into such lengths, longest first: 1300 = 1024 + 256 + 16 + 4.
    """
    left, at, starts = total % length, total - total % length, []
    while left:
        size = 1 << (left.bit_length() - 1)
        starts.append(at)
        at, left = at + size, left - size
    return np.array([*starts, total], dtype=np.int64)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    All documents form one stream of tokens, each closed by ``end_id``, which is
    cut every ``length`` tokens. The place of a document in the stream is the
    total of the partitions before its own plus the tokens before it in its
    partition; only one total per partition passes through the driver.

    Returns one row per piece of a document: where the piece starts in the
    document, its length, the document's length, the sequence and the offset
    there, and the ids as little-endian unsigned 32-bit integers.

    A NULL or empty text is the closing token alone. Rows that share a doc_id,
    or repeat wholly, are packed each on their own. No rows give no pieces.
    Columns other than doc_id and text are ignored.
    """
    tokens = stored(tokenized(docs, tokenizer_file, end_id), "tokens")
    totals = (
        tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("total")).orderBy("part").collect()
    )
    parts = np.array([r["part"] for r in totals], dtype=np.int64)
    ends = np.cumsum(np.array([r["total"] for r in totals], dtype=np.int64))
    total = int(ends[-1]) if len(ends) else 0
    full, tail = total // length, sequence_starts(total, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(parts, batch.column("part").to_numpy())
            base = np.where(part > 0, ends[part - 1], 0) + batch.column("before").to_numpy()
            rows = []
            for doc_id, at, ids in zip(batch.column("doc_id").to_pylist(), base.tolist(), batch.column("ids")):
                ids = ids.as_buffer()
                size = ids.size // 4
                inner = np.arange(at // length + 1, min(full, (at + size - 1) // length) + 1) * length
                cuts = [at, *inner.tolist(), *(x for x in tail[1:].tolist() if at < x < at + size), at + size]
                for begin, end in zip(cuts[:-1], cuts[1:]):
                    if begin < full * length:
                        sequence, offset = divmod(begin, length)
                    else:
                        k = int(np.searchsorted(tail, begin, side="right")) - 1
                        sequence, offset = full + k, begin - int(tail[k])
                    piece = ids.slice((begin - at) * 4, (end - begin) * 4).to_pybytes()
                    rows.append((doc_id, begin - at, end - begin, size, sequence, offset, piece))
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*rows)) or [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return tokens.mapInArrow(cut, PIECES)


def packed_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """:func:`pack` with a checksum in place of the ids."""
    return pack(docs, tokenizer_file, length).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
