"""Quality rules: clean texts line by line, then reject documents that lose too much."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textblocks import (
    Block,
    blocks,
    byte_set,
    combine,
    joined_grams,
    span_hashes,
    span_totals,
    word_spans,
)

SYMBOLS = byte_set("#*$%&|<>")
_BARS = byte_set("|")
_SHOUTS = byte_set("!?")
_UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = byte_set("abcdefghijklmnopqrstuvwxyz")
#: Phrases of notices that sites put on every page.
BOILERPLATE = re.compile(
    rb"(?i)all rights reserved|licensed under|terms of (?:use|service)|privacy policy"
    rb"|accept (?:all )?cookies|enable javascript|subscribe to our newsletter"
)

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "kept_chars"]
_RESULT = f"struct<{','.join(f'{name}:long' for name in _COUNTS)},text:string>"


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and how much of its lines' text a document must keep."""

    symbols_per_word: float = 0.3
    bars_per_word: float = 0.3
    shouts_per_word: float = 0.5
    stutter_share: float = 0.3
    upper_share: float = 0.7
    short_line_words: int = 8
    min_kept_share: float = 0.5


def repeated_word_counts(words: np.ndarray, text_of_word: np.ndarray, n_texts: int, window: int) -> np.ndarray:
    """Per text, how many words lie in a run of ``window`` words that occurs more than once in it."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) >= window:
        inside = text_of_word[window - 1 :] == text_of_word[: len(words) - window + 1]
        keys = combine(joined_grams(words, window), text_of_word[: len(inside)].astype(np.uint64))
        at = np.flatnonzero(inside)
        _, group, size = np.unique(keys[at], return_inverse=True, return_counts=True)
        at = at[size[group] > 1]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + window, -1)
    return np.bincount(text_of_word, weights=np.cumsum(covered)[:-1] > 0, minlength=n_texts).astype(np.int64)


def line_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line; texts are split at line feeds."""
    feeds = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate((block.offsets[:-1], feeds + 1)))
    ends = np.sort(np.concatenate((block.offsets[1:], feeds)))
    return start, ends


def without_lines(block: Block, start: np.ndarray, end: np.ndarray, failed: np.ndarray) -> list[bytes]:
    """Each text's lines that have not failed, joined by line feeds; the spans are those of all lines."""
    text = np.repeat(np.arange(len(block)), block.totals(block.data == 10) + 1)
    first = np.ones(len(text), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    # A line goes with the line feed before it; the first line that is left needs none either.
    left = np.flatnonzero(~failed)
    leads = left[np.unique(text[left], return_index=True)[1]]
    leads = leads[~first[leads]]
    edges = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.add.at(edges, np.concatenate((start[failed] - ~first[failed], start[leads] - 1)), 1)
    np.add.at(edges, np.concatenate((end[failed], start[leads])), -1)
    stays = np.cumsum(edges[:-1]) == 0
    data, size = block.data[stays].tobytes(), np.concatenate(([0], np.cumsum(block.totals(stays)))).tolist()
    return [data[a:b] for a, b in zip(size[:-1], size[1:])]


def notice_starts(block: Block) -> np.ndarray:
    """Where notices start; texts stand end to end, so a phrase that runs on into the next text is none."""
    data, found, at = block.data.tobytes(), [], 0
    while notice := BOILERPLATE.search(data, at):
        at = notice.start()
        if notice.end() <= block.offsets[block.text_of(at) + 1]:
            found.append(at)
        at += 1
    return np.array(found, dtype=np.int64)


def measure(block: Block, rules: LineRules) -> tuple[list[np.ndarray], list[bytes]]:
    """The counts for every text of a block, and what is left of it without failed lines."""
    data, texts = block.data, len(block)
    start, end = word_spans(block)
    text_of_word = block.text_of(start)
    character = (data & 0xC0) != 0x80
    word_chars = span_totals(character, start, end)
    n_words = np.bincount(text_of_word, minlength=texts)

    first, last = lines = line_spans(block)
    first_word = np.searchsorted(start, first)
    words = np.searchsorted(start, last) - first_word
    filled = words > 0
    first, last, words, first_word = first[filled], last[filled], words[filled], first_word[filled]
    text_of_line = block.text_of(first)
    key = combine(span_hashes(data, first, last), text_of_line.astype(np.uint64))
    again = np.ones(len(key), dtype=bool)
    again[np.unique(key, return_index=True)[1]] = False

    def total(table: np.ndarray) -> np.ndarray:
        return span_totals(table[data], first, last)

    upper = total(_UPPER)
    word_hashes = span_hashes(data, start, end)
    stutter = np.zeros(len(start), dtype=bool)
    stutter[1:] = word_hashes[1:] == word_hashes[:-1]
    stutters = span_totals(stutter, first_word, first_word + words)
    failed = (
        again
        | (total(SYMBOLS) > rules.symbols_per_word * words)
        | (total(_BARS) > rules.bars_per_word * words)
        | (total(_SHOUTS) > rules.shouts_per_word * words)
        | (stutters > rules.stutter_share * words)
        | ((upper > rules.upper_share * (upper + total(_LOWER))) & (words >= rules.short_line_words))
    )
    notices = notice_starts(block)
    if len(notices) and len(first):
        failed[np.maximum(np.searchsorted(first, notices, side="right") - 1, 0)] = True
    of_words = np.concatenate(([0], np.cumsum(word_chars)))
    chars = of_words[first_word + words] - of_words[first_word]
    failed_lines = np.zeros(len(filled), dtype=bool)
    failed_lines[filled] = failed
    counts = [
        n_words,
        np.bincount(text_of_word, weights=word_chars, minlength=texts),
        block.totals(SYMBOLS[data]),
        np.bincount(text_of_line, weights=again, minlength=texts),
        repeated_word_counts(word_hashes, text_of_word, texts, 8),
        np.bincount(text_of_line, weights=chars, minlength=texts),
        np.bincount(text_of_line, weights=np.where(failed, 0, chars), minlength=texts),
    ]
    return counts, without_lines(block, *lines, failed_lines)


def text_measures(rules: LineRules):
    """An Arrow function from texts to their counts and the text that is left after line rules."""

    @F.arrow_udf(_RESULT)
    def measures(texts: pa.Array) -> pa.Array:
        parts = [measure(block, rules) for block in blocks(texts)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*(counts for counts, _ in parts))]
        columns = columns or [np.zeros(0, np.int64)] * len(_COUNTS)
        left = pa.array([text for _, texts_left in parts for text in texts_left], pa.binary()).cast(pa.string(), safe=False)
        return pa.StructArray.from_arrays([*map(pa.array, columns), left], names=[*_COUNTS, "text"])

    return measures


def judge_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Counts, verdicts and the cleaned text for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space. A line fails if
    it repeats an earlier line of its text, is full of symbols, menu bars,
    exclamation marks or words said twice, is written in capitals, or holds a
    site notice. Failed lines are taken out, which leaves ``text``, and a
    document is kept only if that holds at least ``min_kept_share`` of the
    characters in its words.

    ``base_failed`` marks texts of fewer than 20 words and texts with more than
    30 of 100 words inside eight-word runs that they repeat; such texts are
    never kept.

    A NULL or empty text has no words and fails; its cleaned text is empty. Repeated rows are judged each
    on their own. Columns other than doc_id and text are ignored.
    """
    m = F.col("m")
    base_failed = (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)
    return (
        docs.select("doc_id", text_measures(rules)("text").alias("m"))
        .select(
            "doc_id",
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            base_failed.alias("base_failed"),
            (~base_failed & (m.kept_chars >= rules.min_kept_share * m.line_chars)).alias("kept"),
            m.text.alias("text"),
        )
    )
