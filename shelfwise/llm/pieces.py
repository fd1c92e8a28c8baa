"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut wherever no piece of the vocabulary could join the bytes on both
sides, so each distinct word of an Arrow batch is encoded only once. A word is
merged from its characters by an agenda of adjacent pairs, best score first.
The words of each batch are then checked against the ``sentencepiece`` library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from shelfwise.llm.textblocks import blocks

#: Texts are encoded in blocks of about this many bytes, which share their distinct words.
BLOCK_BYTES = 1 << 22
#: Longer words are merged one by one.
LONG = 64
#: Texts are decoded from about this many ids at a time.
DECODED_IDS = 1 << 19
#: Stands for a space inside pieces.
SPACE = "▁"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and their offsets."""
    block = next(blocks(texts, sys.maxsize), None)
    return (block.data, block.offsets) if block else (np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))


def joinable(tokens: Iterable[bytes]) -> np.ndarray:
    """True at [x, y] if some token has byte y right after byte x, or if y continues a character."""
    table = np.zeros((256, 256), dtype=bool)
    for token in tokens:
        for x, y in zip(token, token[1:]):
            table[x, y] = True
    table[:, 0x80:0xC0] = True
    return table


def pair_lookup(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[x, y]`` for every byte x of ``data`` and the byte y after it."""
    pairs = data[:-1].astype(np.uint16)
    pairs <<= 8
    pairs |= data[1:]
    return table.ravel()[pairs]


def split_words(data: np.ndarray, text_offsets: np.ndarray, cut: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between cuts, and where each text starts among them.

    ``cut[i]`` is true where byte i + 1 starts a new word. Words never cross texts.
    """
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = cut
    starts[text_offsets] = True
    edges = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(
        max(len(edges) - 1, 0), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return words.dictionary_encode(), np.searchsorted(edges, text_offsets)


def expand(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[offsets[i]:offsets[i + 1]]`` for every i of ``index``, end to end, and the offsets of the result."""
    taken = np.diff(offsets)[index]
    out = np.zeros(len(index) + 1, dtype=np.int64)
    np.cumsum(taken, out=out[1:])
    return values[np.repeat(offsets[index] - out[:-1], taken) + np.arange(out[-1])], out


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists end to end, and their offsets."""
    offsets = np.zeros(len(lists) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, lists), dtype=np.int64, count=len(lists)), out=offsets[1:])
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(offsets[-1])), offsets


class PieceVocabulary:
    """The pieces of a model file with their scores.

    Models must leave characters as they are and put one space before a text,
    as those with byte fallback usually do; others are refused.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        sp = self.library
        probe = " ﬁ  ½\t"
        if sp.normalize(probe) != (" " + probe).replace(" ", SPACE):
            raise ValueError(f"{model_file} rewrites characters or spaces before encoding")
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(len(sp))]
        pieces = [sp.id_to_piece(i).replace(SPACE, " ") for i in range(len(sp))]
        self.size = len(sp)
        self.id_of = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.cost = np.array([-sp.get_score(i) for i in range(len(sp))])
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.n_bytes = np.array([1 if sp.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.joinable = joinable(p.encode() for p in self.id_of)
        if self.joinable[:0x80, 0x0A].any() or self.joinable[0x0A, :0x80].any():
            raise ValueError(f"{model_file} has pieces that hold line ends")
        # Symbols are ids of pieces; a character without a piece counts from the end of the vocabulary on.
        self.symbol_of = self.size + np.arange(sys.maxunicode + 1, dtype=np.int64)
        for p, i in self.id_of.items():
            if len(p) == 1:
                self.symbol_of[ord(p)] = i
        halves = (
            (self.symbol(p[:n]), self.symbol(p[n:]), i) for p, i in self.id_of.items() for n in range(1, len(p))
        )
        pairs = sorted((left << 32 | right, i) for left, right, i in halves if left is not None and right is not None)
        self.pairs, self.joined = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()
        self.piece_of = dict(pairs)

    def symbol(self, text: str) -> int | None:
        return int(self.symbol_of[ord(text)]) if len(text) == 1 else self.id_of.get(text)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of neighbours forms, and its cost, infinite if there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        joined = self.joined[at]
        return joined, np.where(self.pairs[at] == pair, self.cost[joined], np.inf)

    def merge_words(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the ``symbols`` of many words, given the word of each.

        The agenda holds every pair of neighbours with its cost. Each step takes
        the best pair of every word, the leftmost of equals, and puts the pairs
        that its piece forms on the agenda. Words leave when no pair is left.
        """
        done = []
        last = np.ones(len(symbols), dtype=bool)
        last[:-1] = word[1:] != word[:-1]
        joined, cost = self.join(symbols, np.append(symbols[1:], 0))
        cost[last] = np.inf
        while len(symbols):
            first = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(cost, first)
            going = np.repeat(best < np.inf, sizes)
            done.append((symbols[~going], word[~going]))
            at = np.flatnonzero(going & (cost == np.repeat(best, sizes)))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at
            symbols[at] = joined[at]
            last[at] = last[at + 1]
            going[at + 1] = False
            moved = np.cumsum(going) - 1
            at = moved[at]
            symbols, word, last, joined, cost = (x[going] for x in (symbols, word, last, joined, cost))
            left = at[at > 0] - 1
            for new in (left[~last[left]], at[~last[at]]):
                joined[new], cost[new] = self.join(symbols[new], symbols[new + 1])
            cost[at[last[at]]] = np.inf
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """:meth:`merge_words` for a single word of any length; its agenda is a heap, from which outdated pairs are skipped."""
        end = len(symbols)
        joined, cost = self.join(symbols[:-1], symbols[1:])
        found = np.flatnonzero(cost < np.inf)
        agenda = list(zip(cost[found].tolist(), found.tolist(), symbols[found].tolist(), symbols[found + 1].tolist(),
                          joined[found].tolist()))
        heapify(agenda)
        symbols = symbols.tolist()
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, i, left, right, piece = heappop(agenda)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = piece, -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (made := self.piece_of.get(symbols[a] << 32 | symbols[b])) is not None:
                    heappush(agenda, (self.cost[made], a, symbols[a], symbols[b], made))
        return np.array([s for s in symbols if s >= 0], dtype=np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words end to end, and their offsets; spaces belong to the words."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        long = np.flatnonzero(sizes > LONG)
        if len(long):
            ends = np.cumsum(sizes)
            parts = [self.merge_long(symbols[ends[w] - sizes[w] : ends[w]]) for w in long]
            short = np.repeat(sizes <= LONG, sizes)
            symbols, word = self.merge_words(symbols[short], word[short])
            symbols = np.concatenate((symbols, *parts))
            word = np.concatenate((word, np.repeat(long, [len(p) for p in parts])))
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        else:
            symbols, word = self.merge_words(symbols, word)
        spelled = symbols >= self.size
        if spelled.any():
            characters, which = np.unique(symbols[spelled], return_inverse=True)
            spelling, offsets = flat([[self.byte_ids[b] for b in chr(c - self.size).encode()] for c in characters])
            count = np.ones(len(symbols), dtype=np.int64)
            count[spelled] = np.diff(offsets)[which]
            symbols, word, spelled = (np.repeat(x, count) for x in (symbols, word, spelled))
            symbols[spelled] = expand(spelling, offsets, which)[0]
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def check_words(self, words: list[str], ids: np.ndarray, offsets: np.ndarray) -> None:
        """Fail unless the library gives every word the same ids.

        It puts a space before each text. Words that start with one go without
        it; the others follow a line end, which joins with nothing.
        """
        spaced = [w.startswith(" ") for w in words]
        theirs = self.library.encode(
            [w[1:] if s and len(w) > 1 else "\n" + w for w, s in zip(words, spaced)], num_threads=1
        )
        theirs, their_offsets = flat([x if s and len(w) > 1 else x[2:] for x, w, s in zip(theirs, words, spaced)])
        if not np.array_equal(their_offsets, offsets) or not np.array_equal(theirs, ids):
            raise RuntimeError("some words have other ids in the sentencepiece library; is this a merge-type model?")


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def portions(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """First and last + 1 of consecutive rows whose sizes add up to ``limit`` at most, but one row at least."""
    total = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(total):
        done = total[row - 1] if row else 0
        end = max(int(np.searchsorted(total, done + limit, side="right")), row + 1)
        yield row, end
        row = end


def spaced_texts(texts: pa.Array) -> pa.Array:
    """Texts with the space that encoding puts before them; NULL and empty ones stay empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    return pc.if_else(pc.equal(texts, ""), texts, spaced)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the ``ids`` of every text, as the ``sentencepiece`` library encodes it.

    There are no begin or end ids. NULL and empty texts have no ids. A column
    named ``ids`` is replaced; all others are kept, so repeated rows stay. No
    rows give no rows. Characters without a piece become their UTF-8 bytes.
    """
    kept = [c for c in docs.columns if c != "ids"]
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            column = batch.column(kept.index("text"))
            for row, end in portions(pc.binary_length(column), BLOCK_BYTES):
                texts = pc.replace_substring(spaced_texts(column[row:end]), SPACE, " ")
                data, text_offsets = text_bytes(texts)
                words, first = split_words(data, text_offsets, ~pair_lookup(vocab.joinable, data))
                distinct = words.dictionary.to_pylist()
                ids = vocab.encode_words(distinct)
                vocab.check_words(distinct, *ids)
                values, offsets = expand(*ids, words.indices.to_numpy())
                lists = pa.ListArray.from_arrays(offsets[first].astype(np.int32), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, lists], names=schema.names)

    return docs.select(*kept).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``ids``; no ids or NULL give an empty text.

    Decoding drops the space that encoding put first. Bytes that form no
    character become U+FFFD. A column named ``decoded`` is replaced.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept).schema.add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = vocabulary(model_file).library
        at = kept.index("ids")
        for batch in batches:
            lists = batch.column(at)
            for row, end in portions(pc.list_value_length(lists), DECODED_IDS):
                ids = [x.values.to_numpy().tolist() if x.is_valid else [] for x in lists[row:end]]
                texts = pa.array(library.decode(ids, num_threads=1), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(row, end - row).columns, texts], names=schema.names)

    return encoded.select(*kept).mapInArrow(decode, schema)
