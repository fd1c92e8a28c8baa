"""SentencePiece ids, tokenizer alignment and periodic runs against their libraries and plain loops.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import alignment, periods, pieces
from shelfwise.llm.tokens import _bytes_of_letters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = [
    None, "", " ", "  ", "a  b ", "\n\n x", "<s></s><unk><0x41><|endoftext|>", "日本語 𝔘　 x", "a" * 5000, " " * 5000 + "x",
    "it's '''s -'s don't", "🙂🙂 é", "12 345,6.7", "\x00", "ntedin" * 300, "\xa0 \x85 x  y",
]


def made_up(seed: int, letters: str, count: int, longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(longest))) for _ in range(count)]


TEXTS = ODD + ODD[-3:] + made_up(1, "ab \n\té's,.<>s/0x1🙂　thein  ", 1500, 120) + made_up(2, "thein' ab,", 500, 300)


def documents(spark, texts):
    """Texts with their place, and columns whose names the operators use themselves."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, _row string").repartition(3)


def test_pieces_equal_the_library(spark):
    library, texts = SentencePieceProcessor(model_file=PIECES), [*TEXTS, "▁a▁ b"]
    encoded = pieces.encode_texts(documents(spark, texts).selectExpr("*", "'old' AS ids"), PIECES)
    rows = sorted(pieces.decode_ids(encoded, PIECES).collect())
    assert [r.text for r in rows] == texts and {r["_row"] for r in rows} == {"kept"}
    for r in rows:
        ids = library.encode(r.text or "")
        assert r.ids == ids and r.decoded == library.decode(ids), repr(r.text)


def test_long_words_merge_like_short_ones():
    vocabulary = pieces.PieceVocabulary(PIECES)
    for word in made_up(3, "thein aab", 200, 90):
        symbols = vocabulary.symbol_of[[ord(c) for c in word]]
        together, _ = vocabulary.merge_words(symbols.copy(), np.zeros(len(word), dtype=np.int64))
        assert vocabulary.merge_long(symbols).tolist() == together.tolist()


def aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    a_side, b_side, byte_of = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), _bytes_of_letters()
    a_side.encode_special_tokens = True
    documents, common = [], Counter()
    for text in texts:
        sides, spelled = [], []
        for ids, spell in (
            (a_side.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a_side.id_to_token(i))),
            (b_side.encode(text or ""), lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
             else b_side.id_to_piece(i).replace("▁", " ").encode()),
        ):
            tokens = [spell(i) for i in ids]
            spelled.append(b"".join(tokens))
            sides.append(list(zip(np.cumsum([len(t) for t in tokens]).tolist(), ids)))
        if not text or spelled != [f" {text}".encode()] * 2:
            documents.append((0, 0, []))
            continue
        ends = sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]})
        groups = [
            tuple([i for end, i in side if low < end <= high] for side in sides) for low, high in zip([0, *ends], ends)
        ]
        documents.append((len(sides[0]), len(sides[1]), groups))
        common.update({(a, b) for group in groups for a in group[0] for b in group[1]})
    best = defaultdict(int)
    for (a, _), n in common.items():
        best[a] = max(best[a], n)
    out = []
    for n_a, n_b, groups in documents:
        links = [(a, b) for group in groups for a in group[0] for b in group[1]]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(common[x] == best[x[0]] for x in links),
                    sum(common[x] for x in links), spelled))
    return out


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 300])
def test_alignment_equals_plain_loops(spark, monkeypatch, pairs_at_once):
    """Also when the counts do not fit at once, and several passes add them up."""
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    texts = [t for t in [*TEXTS[:600], "▁a▁ b"] if len(t or "") < 2000]
    rows = sorted(alignment.align_tokenizers(documents(spark, texts), BYTES, PIECES).collect())
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]
    assert got == aligned_by_hand(texts) and {r["_row"] for r in rows} == {"kept"}


def test_pair_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 50_000))
    places = alignment.PairHash(alignment.PairHash.build(keys))(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            run = words[start : start + length]
            if length >= max(6, 4 * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((start, period, length))
            i += i == start
    return sorted(found)


def test_periodic_runs_equal_plain_loops(spark):
    rng = random.Random(5)
    texts = [None, "", "a", "a " * 5, "a " * 6, "a\x0bb\n" * 500, "x " + "a b c " * 40 + "y", "a\xa0a " * 9, "a b " * 30_000]
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 14))]
            words += (unit * rng.randrange(1, 12))[: rng.randrange(1, 150)]
        texts.append(" ".join(words))
    rows = sorted(periods.find_runs(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == texts and {r["_row"] for r in rows} == {"kept"}
    for r in rows:
        words = (r.text or "").encode().split()
        want = runs_by_hand(words) if len(words) < 5000 else [(0, 2, len(words))]
        assert [tuple(run) for run in r.runs] == want, r.text
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


@pytest.mark.parametrize("operator", [
    lambda docs: pieces.decode_ids(pieces.encode_texts(docs, PIECES), PIECES),
    lambda docs: alignment.align_tokenizers(docs, BYTES, PIECES),
    periods.find_runs,
])
def test_no_documents(spark, operator):
    assert operator(documents(spark, ["x"]).where("doc_id < 0")).collect() == []
