"""Near duplicates: MinHash tables keyed by pairs of small hash groups, with exact verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import stored
from shelfwise.llm.textblocks import Block, blocks, combine, joined_grams, lower_ascii, mix, span_hashes, word_spans


@dataclass(frozen=True)
class Tables:
    """``left`` groups of ``left_size`` minima and ``right`` groups of ``right_size``; each pair keys a table.

    The minima needed are the sum over both collections, while the tables are
    their product. A pair of texts with similarity s meets in some table unless
    no left group or no right group agrees: at 0.75 that is 3 in 1000, and
    texts with more than one near copy get more than one chance.
    """

    left: int = 8
    left_size: int = 2
    right: int = 12
    right_size: int = 3

    @property
    def minima(self) -> int:
        return self.left * self.left_size + self.right * self.right_size


#: Bits that tell a minimum's value roughly; two sets agree in (1 + similarity) / 2 of them.
SKETCH_BITS = 128
#: 64-bit words of a set's parity: each shingle flips one bit, so two sets differ in at least as many
#: shingles as their parities do in bits.
PARITY_WORDS = 16
#: The busiest documents of a crowded table fall into this many classes; each table offers one of them.
HUB_CLASSES = 4


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, shingle hash) pairs of a block, in order.

    Texts with fewer words than a shingle have all their words as one shingle.
    """
    start, end = word_spans(block)
    text = block.text_of(start)
    word = span_hashes(lower_ascii(block.data), start, end)
    n = np.bincount(text, minlength=len(block))
    owner, shingle = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(word) >= words:
        whole = text[words - 1 :] == text[: len(text) - words + 1]
        owner, shingle = text[: len(whole)][whole], joined_grams(word, words)[whole]
    first = np.concatenate(([0], np.cumsum(n)))
    short = np.flatnonzero((n > 0) & (n < words))
    if len(short):
        joined = np.array([_chain(word[first[t] : first[t] + n[t]]) for t in short], dtype=np.uint64)
        owner, shingle = np.concatenate((owner, short)), np.concatenate((shingle, joined))
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def _chain(words: np.ndarray) -> np.uint64:
    total = np.array([len(words)], dtype=np.uint64)
    for word in words:
        total = combine(total, word)
    return total[0]


def signatures(docs: DataFrame, words: int, tables: Tables) -> DataFrame:
    """Per document: shingles, an identity of the whole set, the table key parts, a sketch and the parity."""
    seeds = mix(np.arange(1, max(tables.minima, SKETCH_BITS) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def sign(texts: pa.Array) -> pa.Array:
        columns = []
        for block in blocks(texts):
            owner, shingle = shingle_sets(block, words)
            size = np.bincount(owner, minlength=len(block))
            filled = np.flatnonzero(size)
            at = np.searchsorted(owner, filled)

            def per_text(values: np.ndarray, function=np.minimum) -> np.ndarray:
                out = np.zeros(len(block), dtype=np.uint64)
                if len(filled):
                    out[filled] = function.reduceat(values, at)
                return out

            minima = [per_text(mix(shingle * seeds[k])) for k in range(max(tables.minima, SKETCH_BITS // 2))]
            sketch = [np.zeros(len(block), dtype=np.uint64) for _ in range(2)]
            for bit in range(SKETCH_BITS):
                value = minima[bit // 2] >> np.uint64(7 + 20 * (bit % 2))
                sketch[bit // 64] |= (value & np.uint64(1)) << np.uint64(bit % 64)
            groups, k = [], 0
            for count, length in ((tables.left, tables.left_size), (tables.right, tables.right_size)):
                part = []
                for _ in range(count):
                    key = minima[k]
                    for other in minima[k + 1 : k + length]:
                        key = combine(key, other)
                    part.append(key)
                    k += length
                groups.append(np.stack(part, axis=1).view(np.int64))
            identity = [per_text(mix(shingle * seeds[k]), np.add) for k in (0, 1)]
            bit = np.uint64(1) << (shingle & np.uint64(63))
            word = (shingle >> np.uint64(6)) % np.uint64(PARITY_WORDS)
            parity = [per_text(np.where(word == k, bit, np.uint64(0)), np.bitwise_xor) for k in range(PARITY_WORDS)]
            groups.append(np.stack(parity, axis=1).view(np.int64))
            columns.append((size, *identity, *sketch, *groups))
        n = len(texts)
        size, id1, id2, s1, s2, left, right, parity = (
            [np.concatenate(c) for c in zip(*columns)] if columns else [np.zeros(0, np.int64)] * 8
        )
        longs = [pa.array(c.astype(np.int64, copy=False) if c.dtype != np.uint64 else c.view(np.int64)) for c in (size, id1, id2, s1, s2)]
        lists = [
            pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * m), pa.array(keys.ravel()))
            for keys, m in ((left, tables.left), (right, tables.right), (parity, PARITY_WORDS))
        ]
        names = ["n_shingles", "id1", "id2", "s1", "s2", "left", "right", "parity"]
        return pa.StructArray.from_arrays([*longs, *lists], names=names)

    kind = (
        "struct<n_shingles:long,id1:long,id2:long,s1:long,s2:long,left:array<long>,right:array<long>,parity:array<long>>"
    )
    return docs.select("doc_id", F.arrow_udf(sign, kind)("text").alias("s")).select("doc_id", "s.*")


def table_rows(signed: DataFrame) -> DataFrame:
    """One row per document and table: the table's key and place (i, j), and the id."""
    left = F.posexplode("left").alias("i", "l")
    right = F.posexplode("right").alias("j", "r")
    return signed.select("doc_id", "right", left).select("doc_id", "i", "l", right).select(
        F.xxhash64("i", "j", "l", "r").alias("key"), F.col("i").cast("byte"), F.col("j").cast("byte"), "doc_id"
    )


def differing_bits(pairs: Iterable[tuple[Column, Column]]) -> Column:
    return reduce(add, [F.bit_count(a.bitwiseXOR(b)) for a, b in pairs])


def may_be_linked(x: str, y: str, percent: int) -> Column:
    """Whether two documents can be similar enough, by their sketches and parities.

    Sketches may differ by about five standard deviations more than those of
    linked texts do. Parities never rule out a link: they differ in no more bits
    than the sets do in shingles, and linked sets differ in few for their sizes.
    They tell most for texts of up to about a thousand words, sketches for others.
    """
    agreeing = (1 + percent / 100) / 2
    slack = 6 * (SKETCH_BITS * agreeing * (1 - agreeing)) ** 0.5
    sketches = differing_bits((F.col(f"{x}.{s}"), F.col(f"{y}.{s}")) for s in ("s1", "s2"))
    parities = differing_bits((F.col(f"{x}.parity")[k], F.col(f"{y}.parity")[k]) for k in range(PARITY_WORDS))
    sizes = F.col(f"{x}.n_shingles") + F.col(f"{y}.n_shingles")
    return (sketches <= int(SKETCH_BITS * (1 - agreeing) + slack)) & (
        parities * (100 + percent) <= sizes * (100 - percent)
    )


def first_in_common(x: str, y: str, side: str) -> Column:
    """The first place at which both documents have the same key part."""
    return F.array_position(F.zip_with(f"{x}.{side}", f"{y}.{side}", lambda a, b: a == b), True) - 1


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    with_texts = (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                hashed = []
                for column in rows.columns[2:]:
                    sets = []
                    for block in blocks(column):
                        owner, shingle = shingle_sets(block, words)
                        sets += np.split(shingle, np.searchsorted(owner, np.arange(1, len(block))))
                    hashed.append(sets)
                linked = []
                for one, other in zip(*hashed):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    union = len(one) + len(other) - common
                    linked.append(common > 0 and 100 * common >= percent * union)
                yield pa.RecordBatch.from_arrays(rows.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_texts.mapInArrow(check, "a long, b long")


def open_tables(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of tables whose documents are not all in one group yet, with the group of each."""
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "i", "j", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return placed.join(split.select("key"), "key")


def hub_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of a document and a hub of its tables that are still apart, at most HUB_CLASSES for each document.

    The hub of a table is the document that meets most others in all its tables,
    which makes it the likeliest to be linked to many. Tables look for it in
    different classes of documents, so that one hub without links does no harm.
    """
    crowds = placed.groupBy("key").agg(F.count("*").alias("n"))
    busy = placed.join(crowds, "key").groupBy("doc_id").agg(F.sum("n").alias("met"))
    own, wanted = (F.pmod(F.xxhash64(c), F.lit(HUB_CLASSES)) for c in ("doc_id", "key"))
    hubs = (
        placed.join(busy, "doc_id")
        .groupBy("key")
        .agg(F.max_by(F.struct("doc_id", "component"), F.struct(own == wanted, "met", -F.col("doc_id"))).alias("hub"))
    )
    return (
        placed.join(hubs, "key")
        .where("component <> hub.component")
        .groupBy("doc_id", F.col("hub.doc_id").alias("hub"))
        .agg(F.count("*").alias("tables"))
        .groupBy("doc_id", F.pmod(F.xxhash64("hub"), F.lit(HUB_CLASSES)))
        .agg(F.max_by("hub", F.struct("tables", -F.col("hub"))).alias("hub"))
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .distinct()
    )


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, tables: Tables = Tables()) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets are alike.

    Two documents are linked if the sets of their distinct ``words``-word
    shingles, with A-Z in lower case, have at least ``percent`` in 100 members
    in common. Returns ``n_shingles``, the smallest doc_id that a document is
    connected to, and ``kept`` for the one document of each group with that id.

    Equal sets are joined first, so copies cost one row each, and only the
    first document of each set goes on. Those that share a table are then
    linked in three steps. First each is checked against the smallest document
    of its tables, which settles most groups with one check per member. Where
    that one has few links, a few hubs (see :func:`hub_pairs`) settle the rest
    of a large group. Then all pairs of a table that are still apart are
    checked, each in the first table that both share, unless
    :func:`may_be_linked` rules them out.
    Every link is confirmed on the whole sets of both texts.

    A text without words has no shingles and is linked with nothing; one with
    fewer words than a shingle has them all as one. A row that repeats wholly is
    the same document; rows with one doc_id and several texts may take each
    other's links. A row without a doc_id joins the group of an equal text and
    stands alone otherwise. No rows give no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(signatures(texts, words, tables), "signatures")
    first = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "id1", "id2")
        .agg(F.min_by(F.struct("doc_id", "s1", "s2", "left", "right", "parity"), "doc_id").alias("d"), F.count("*").alias("copies"))
    )
    classes = stored(first.select("n_shingles", "id1", "id2", "d.*", "copies"), "classes")

    rows = table_rows(classes)
    crowded = rows.groupBy("key").agg(F.min("doc_id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(rows.join(crowded, "key"), "table-members")
    nearest = (
        members.where("doc_id <> center")
        .groupBy("doc_id", "center")
        .agg(F.count("*").alias("tables"))
        .groupBy("doc_id")
        .agg(F.max_by("center", F.struct("tables", -F.col("center"))).alias("center"))
    )
    links = stored(verified(nearest.toDF("a", "b"), texts, words, percent), "links")
    groups = connected_components(links)

    placed = stored(open_tables(members, groups), "open-tables")
    links = links.union(stored(verified(hub_pairs(placed), texts, words, percent), "links"))
    groups = connected_components(links)

    details = classes.select("doc_id", "n_shingles", "s1", "s2", "left", "right", "parity")
    placed = stored(open_tables(placed.drop("component"), groups).join(details, "doc_id"), "open-tables")
    apart = (
        placed.alias("x")
        .join(
            placed.alias("y"),
            (F.col("x.key") == F.col("y.key"))
            & (F.col("x.component") < F.col("y.component"))
            & may_be_linked("x", "y", percent)
            & (F.col("x.i") == first_in_common("x", "y", "left"))
            & (F.col("x.j") == first_in_common("x", "y", "right")),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    more = stored(verified(apart, texts, words, percent), "links")
    groups = connected_components(links.union(more))

    final = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "n_shingles", "id1", "id2", F.coalesce("component", "doc_id").alias("component")
    )
    return (
        signed.select("doc_id", "n_shingles", "id1", "id2")
        .join(final, ["n_shingles", "id1", "id2"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
