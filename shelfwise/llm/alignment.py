"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Tokens of a byte-level vocabulary (A) and of a SentencePiece vocabulary (B) are
cut into groups wherever both end at the same byte. Every A token of a group is
linked to every B token of it.

Links are counted over the corpus in two passes. The first finds the distinct
id pairs. They get a minimal perfect hash: distinct pairs go to the numbers from
0 to their count, so that counts are dense vectors without keys, which are summed
in a tree. The second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shelfwise.llm.pieces import (
    SPACE,
    PieceVocabulary,
    expand,
    flat,
    pair_lookup,
    portions,
    spaced_texts,
    split_words,
    text_bytes,
    vocabulary,
)
from shelfwise.llm.storage import stored
from shelfwise.llm.textblocks import mix, span_totals
from shelfwise.llm.tokens import _LONG_SPACE, _WORDS, _bytes_of_letters

#: Texts are aligned in blocks of about this many bytes, which share their distinct words.
BLOCK_BYTES = 1 << 22
#: Pairs are dealt to this many hashes of their own.
SHARDS = 256
#: So many vectors are summed for each shard before the last sum.
BRANCHES = 16
#: A pass over the documents looks up at most this many pairs, which take about 16 bytes each.
PAIRS_AT_ONCE = 1 << 23

_SET_BITS = np.array([n.bit_count() for n in range(256)], dtype=np.int64)
_STEP = 0x9E3779B97F4A7C15


class ByteVocabulary:
    """A byte-level vocabulary; special tokens written out in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte_of = _bytes_of_letters()
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in self.tokenizer.get_vocab().items()
            if token not in special
        }
        self.encode = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.n_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat([
            self.encode(w) if len(w) < _LONG_SPACE else self.tokenizer.encode(w, add_special_tokens=False).ids
            for w in words
        ])


def _word_ends() -> np.ndarray:
    """True at [x, y] if A always starts a new token between byte x and the byte y after it.

    Letters and digits end before any other ASCII character, and punctuation ends
    before white space and letters. An apostrophe may belong to the letters after it.
    Words may also end before a space if a character beyond ASCII comes first.
    """
    kind = np.zeros(256, dtype=np.uint8)  # beyond ASCII
    kind[:128] = 1  # punctuation and control characters
    kind[[9, 10, 11, 12, 13, 32]] = 2
    kind[ord("0") : ord("9") + 1] = 3
    kind[[c for c in range(128) if chr(c).isalpha()]] = 4
    x, y = kind[:, None], kind[None, :]
    ends = ((x >= 3) & (y > 0) & (x != y)) | ((x == 1) & ((y == 2) | (y == 4)))
    ends[ord("'"), kind == 4] = False
    ends[kind == 0, ord(" ")] = True
    return ends


_WORD_ENDS = _word_ends()
#: White space beyond ASCII, in UTF-8.
_WIDE_SPACES = [
    chr(c).encode()
    for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def word_cuts(data: np.ndarray, pieces: PieceVocabulary) -> np.ndarray:
    """Where both vocabularies start a new token, whatever stands around."""
    cut = pair_lookup(_WORD_ENDS & ~pieces.joinable, data)
    wide = np.flatnonzero(cut & (data[:-1] >= 0x80))
    for space in _WIDE_SPACES:
        same = np.ones(len(wide), dtype=bool)
        for back, byte in enumerate(reversed(space)):
            same &= data[np.maximum(wide - back, 0)] == byte
        cut[wide[same]] = False
    return cut


@dataclass
class Alignment:
    """The groups and links of the distinct words of some texts."""

    word: np.ndarray  # the distinct word at each place of the texts
    first: np.ndarray  # where each text starts in ``word``
    a: tuple[np.ndarray, np.ndarray]  # ids and offsets per distinct word
    b: tuple[np.ndarray, np.ndarray]
    a_group: np.ndarray
    b_group: np.ndarray
    n_groups: np.ndarray  # per distinct word
    pairs: np.ndarray  # distinct id pairs, a << 32 | b
    link: np.ndarray  # pair of each link, as a place in ``pairs``
    weight: np.ndarray  # how often the word has the link
    links: np.ndarray  # where the links of each distinct word start

    def per_text(self, per_word: np.ndarray) -> np.ndarray:
        return span_totals(per_word[self.word], self.first[:-1], self.first[1:])

    def per_word(self, per_link: np.ndarray) -> np.ndarray:
        return span_totals(per_link, self.links[:-1], self.links[1:])

    def texts_of_pairs(self) -> np.ndarray:
        """How many of the texts have each pair."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        seen = np.unique(text << 32 | self.word)
        link, offsets = expand(self.link, self.links, seen & 0xFFFFFFFF)
        held = np.unique(np.repeat(seen >> 32, np.diff(offsets)) * len(self.pairs) + link)
        return np.bincount(held % max(len(self.pairs), 1), minlength=len(self.pairs))

    def spelled_groups(self) -> list[str]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
        sides = []
        for (ids, _), group in ((self.a, self.a_group), (self.b, self.b_group)):
            text = list(map(str, ids.tolist()))
            starts = np.searchsorted(group, np.arange(int(self.n_groups.sum()) + 1)).tolist()
            sides.append([text[i] if j == i + 1 else ",".join(text[i:j]) for i, j in zip(starts, starts[1:])])
        groups = [f"{a}|{b}" for a, b in zip(*sides)]
        ends = np.cumsum(self.n_groups).tolist()
        words = [";".join(groups[i:j]) for i, j in zip([0, *ends], ends)]
        at, first = self.word.tolist(), self.first.tolist()
        return [";".join([words[w] for w in at[i:j]]) for i, j in zip(first, first[1:])]


def counted_unique(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, count = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, count


def align(data: np.ndarray, offsets: np.ndarray, a_words: ByteVocabulary, b_words: PieceVocabulary) -> Alignment:
    """Align all texts of a block; each distinct word is encoded and aligned once."""
    found, first = split_words(data, offsets, word_cuts(data, b_words))
    words = found.dictionary.to_pylist()
    a, b = a_words.encode_words(words), b_words.encode_words(words)
    a_end, b_end = np.cumsum(a_words.n_bytes[a[0]]), np.cumsum(b_words.n_bytes[b[0]])
    word_end = np.cumsum(np.fromiter((len(w.encode()) for w in words), dtype=np.int64, count=len(words)))
    if len(words) and not (
        np.array_equal(a_end[a[1][1:] - 1], word_end) and np.array_equal(b_end[b[1][1:] - 1], word_end)
    ):
        raise RuntimeError("the tokens of a text do not spell it")
    common = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
    ends = np.searchsorted(common, word_end, side="right")

    ga, ia, ca = counted_unique(a_group, a[0])
    gb, ib, cb = counted_unique(b_group, b[0])
    in_group = np.searchsorted(gb, np.arange(len(common) + 1))
    other, spread = expand(np.arange(len(gb)), in_group, ga)
    sizes = np.diff(spread)
    pairs, link = np.unique(np.repeat(ia, sizes) << 32 | ib[other], return_inverse=True)
    links = np.searchsorted(np.repeat(ga, sizes), np.append(0, ends))
    return Alignment(
        found.indices.to_numpy(), first, a, b, a_group, b_group, np.diff(ends, prepend=0), pairs, link,
        np.repeat(ca, sizes) * cb[other], links,
    )


@lru_cache(maxsize=2)
def byte_vocabulary(tokenizer_file: str) -> ByteVocabulary:
    return ByteVocabulary(tokenizer_file)


def alignments(texts: pa.Array, a_file: str, b_file: str) -> Iterator[tuple[int, int, Alignment]]:
    """First row, number of rows and alignment of each block of texts.

    A text that B cannot spell, because it holds the sign that stands for a
    space, has no tokens.
    """
    for row, end in portions(pc.binary_length(texts), BLOCK_BYTES):
        spaced = spaced_texts(texts[row:end])
        spaced = pc.if_else(pc.match_substring(spaced, SPACE), pa.scalar("", spaced.type), spaced)
        yield row, end - row, align(*text_bytes(spaced), byte_vocabulary(a_file), vocabulary(b_file))


def shard_of(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int32)


class PairHash:
    """A minimal perfect hash of distinct numbers.

    On each level, numbers are dealt to twice as many slots. Those alone in
    their slot keep it; the others go on to the next level. A number's value is
    how many kept slots come before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.levels = []
        n = 0
        for level in levels:
            bits = np.frombuffer(level, dtype=np.uint8)
            before = np.cumsum(_SET_BITS[bits])
            self.levels.append((bits, np.append(0, before[:-1]).astype(np.uint32) + np.uint32(n)))
            n += int(before[-1])

    @staticmethod
    def slots(keys: np.ndarray, level: int, n_bytes: int) -> np.ndarray:
        seed = np.uint64(_STEP * (level + 1) % (1 << 64))
        return (mix(keys.astype(np.uint64) + seed) % np.uint64(8 * n_bytes)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> list[bytes]:
        levels = []
        while len(keys):
            n_bytes = len(keys) // 4 + 1
            slot = cls.slots(keys, len(levels), n_bytes)
            taken = np.bincount(slot, minlength=8 * n_bytes)
            levels.append(np.packbits(taken == 1, bitorder="little").tobytes())
            keys = keys[taken[slot] > 1]
        return levels

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; any value, or -1, for a number that is not among the keys."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for n, (bits, before) in enumerate(self.levels):
            slot = self.slots(keys[left], n, len(bits))
            byte, bit = bits[slot >> 3], slot & 7
            kept = (byte >> bit) & 1 == 1
            lower = _SET_BITS[byte & ((1 << bit) - 1)]
            out[left[kept]] = (before[slot >> 3] + lower)[kept]
            left = left[~kept]
        return out


def hashed_pairs(found: DataFrame) -> DataFrame:
    """For each ``shard`` of the distinct pairs: their number, the ``levels`` of a hash, and the pairs in its order."""

    def build(key: tuple, pairs: pa.Table) -> pa.Table:
        keys = pairs["pair"].to_numpy()
        levels = PairHash.build(keys)
        ordered = np.empty_like(keys)
        ordered[PairHash(levels)(keys)] = keys
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "n_pairs": [len(keys)], "levels": [levels], "pairs": [ordered.tobytes()]})

    return found.select("shard", "pair").distinct().groupBy("shard").applyInArrow(
        build, "shard int, n_pairs long, levels array<binary>, pairs binary"
    )


def pair_counts(found: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hashes`` with ``counts``: per pair, the sum of its ``n_docs`` in ``found``.

    Each branch of a shard first sums its rows in a dense vector, which the
    hash indexes; then the vectors of a shard are summed.
    """

    def fill(key: tuple, rows: pa.Table, shard: pa.Table) -> pa.Table:
        places = PairHash(shard["levels"][0].as_py())(rows["pair"].to_numpy())
        counts = np.zeros(shard["n_pairs"][0].as_py(), dtype=np.int64)
        np.add.at(counts, places, rows["n_docs"].to_numpy())
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "counts": [counts.tobytes()]})

    def total(key: tuple, vectors: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(np.frombuffer(v.as_py(), dtype=np.int64) for batch in vectors for v in batch.column("counts"))
        yield pa.RecordBatch.from_pydict({"shard": pa.array([key[0].as_py()], pa.int32()), "counts": [counts.tobytes()]})

    branches = hashes.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch"), "n_pairs", "levels"
    )
    vectors = found.groupBy("shard", "branch").cogroup(branches.groupBy("shard", "branch")).applyInArrow(
        fill, "shard int, counts binary"
    )
    return hashes.join(vectors.groupBy("shard").applyInArrow(total, "shard int, counts binary"), "shard")


def highest_counts(counted: DataFrame) -> DataFrame:
    """Per A id ``a``, the highest count ``n_docs`` of its pairs."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                a = np.frombuffer(pairs.as_py(), dtype=np.int64) >> 32
                counts = np.frombuffer(counts.as_py(), dtype=np.int64)
                order = np.lexsort((counts, a))
                last = np.flatnonzero(np.diff(a[order], append=-1))
                yield pa.RecordBatch.from_pydict({"a": a[order][last], "n_docs": counts[order][last]})

    tops = counted.select("pairs", "counts").mapInArrow(highest, "a long, n_docs long")
    return tops.groupBy("a").agg(F.max("n_docs").alias("n_docs"))


def look_up(pairs: np.ndarray, shards: dict[int, tuple]) -> np.ndarray:
    """The count of each pair, verified against the stored pairs; 0 for those in other shards."""
    out = np.zeros(len(pairs), dtype=np.int64)
    shard = shard_of(pairs)
    order = np.argsort(shard, kind="stable")
    starts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
    for n, (levels, keys, counts) in shards.items():
        mine = order[starts[n] : starts[n + 1]]
        place = PairHash(levels)(pairs[mine]) if len(mine) else mine
        known = (place >= 0) & (keys[place] == pairs[mine]) if len(mine) else mine
        out[mine] = np.where(known, counts[place], 0) if len(mine) else 0
    return out


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """``docs`` with the alignment of each text and how common its links are.

    * ``groups``: ``a1,a2|b1;a3|b2,b3``, the A ids and B ids of each group in order;
    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: their numbers; a link joins two token occurrences;
    * ``count_sum``: the sum, over all links, of how many documents of the corpus have this pair of ids linked;
    * ``n_best``: links whose pair is the most common one of its A id, ties included.

    Both vocabularies see the text with a space before it. A text that is NULL,
    empty or holds U+2581 has no tokens: zeros and an empty ``groups``. Repeated
    rows are documents of their own. Columns of ``docs`` with one of these names
    are replaced. No rows give no rows.

    The counts looked up at a time are bounded by :data:`PAIRS_AT_ONCE`; with
    more distinct pairs, further passes over the documents add what is missing.
    """
    spark = docs.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, block in alignments(batch.column(0), tokenizer_file, model_file):
                pairs = block.pairs
                branch = np.full(len(pairs), (first + len(pairs)) % BRANCHES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard_of(pairs)), pa.array(branch), pa.array(pairs), pa.array(block.texts_of_pairs())],
                    names=["shard", "branch", "pair", "n_docs"],
                )

    found = stored(docs.select("text").mapInArrow(find, "shard int, branch int, pair long, n_docs long"), "token-pairs")
    counted = stored(pair_counts(found, stored(hashed_pairs(found), "token-pair-hashes")), "token-pair-counts")
    # At most one row per id of A.
    tops = highest_counts(counted).toPandas()
    best = np.zeros(int(tops["a"].max()) + 1 if len(tops) else 1, dtype=np.int64)
    best[tops["a"]] = tops["n_docs"]

    added = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = [c for c in docs.columns if c not in (*added, "groups")]
    schema = docs.select(*kept).schema
    for name in added:
        schema = schema.add(name, LongType())
    schema = schema.add("groups", StringType())

    def measure(broadcast, again: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards, best = broadcast.value
            for batch in batches:
                texts = batch.column(kept.index("text"))
                for first, size, block in alignments(texts, tokenizer_file, model_file):
                    rows = batch.slice(first, size).columns
                    counts = look_up(block.pairs, shards)
                    is_best = (counts > 0) & (counts == best[block.pairs >> 32])
                    sums = [
                        block.per_text(block.per_word(block.weight * per_pair[block.link]))
                        for per_pair in (is_best.astype(np.int64), counts)
                    ]
                    if again:
                        n = len(kept) + added.index("n_best")
                        sums = [pc.add(old, pa.array(new)) for old, new in zip(rows[n : n + 2], sums)]
                        columns = [*rows[:n], *sums, rows[-1]]
                    else:
                        per_word = (np.diff(block.a[1]), np.diff(block.b[1]), block.n_groups, block.per_word(block.weight))
                        sums = [pa.array(x) for x in (*map(block.per_text, per_word), *sums)]
                        columns = [*rows, *sums, pa.array(block.spelled_groups(), pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return add

    portions, size = [[]], 0
    for row in counted.select("shard", "n_pairs").orderBy("shard").collect():
        if portions[-1] and size + row.n_pairs > PAIRS_AT_ONCE:
            portions.append([])
            size = 0
        portions[-1].append(row.shard)
        size += row.n_pairs
    out = docs.select(*kept)
    for n, portion in enumerate(portions):
        rows = counted.where(F.col("shard").isin(portion)).select("shard", "levels", "pairs", "counts").collect()
        shards = {
            r.shard: (r.levels, np.frombuffer(r.pairs, dtype=np.int64), np.frombuffer(r.counts, dtype=np.int64))
            for r in rows
        }
        out = out.mapInArrow(measure(spark.sparkContext.broadcast((shards, best)), n > 0), schema)
    return out
