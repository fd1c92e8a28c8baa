"""Toxicity: a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textblocks import Block, blocks, lower_ascii, runs, span_hashes

BUCKETS = 1 << 20
#: Letters: A-Z, a-z and every byte of a character beyond ASCII.
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class Training:
    """How much is learned from, and how.

    ``pair_excess`` is how many times more than chance the labels must depend on
    a term's pairs, as estimated by ``projections``, for them to be learned.
    """

    max_documents: int = 20_000
    projections: int = 16
    pair_excess: float = 6.0
    factors: int = 8
    epochs: int = 40
    batch: int = 256
    rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Scores a set of terms by their weights and by the product of factors of every pair.

    The pairs let two terms that are harmless alone, such as an insult and the
    name of a group, weigh more together than the sum of both.
    """

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, bucket: np.ndarray, texts: int) -> np.ndarray:
        """Probabilities from distinct (text, bucket) pairs in order of text."""
        slot = np.minimum(np.searchsorted(self.buckets, bucket), max(len(self.buckets) - 1, 0))
        known = self.buckets[slot] == bucket if len(self.buckets) else np.zeros(len(bucket), dtype=bool)
        text, slot = text[known], slot[known]
        z = self.bias + np.bincount(text, weights=self.weights[slot], minlength=texts)
        for factor in self.factors.T:
            values = factor[slot]
            total = np.bincount(text, weights=values, minlength=texts)
            z += (total**2 - np.bincount(text, weights=values**2, minlength=texts)) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of a block; a term is a run of letters, whatever its case."""
    start, end = runs(block, _LETTER[block.data])
    bucket = span_hashes(lower_ascii(block.data), start, end) % np.uint64(BUCKETS)
    pairs = np.unique(block.text_of(start) * BUCKETS + bucket.astype(np.int64))
    return pairs // BUCKETS, pairs % BUCKETS


def term_buckets(texts: pa.Array) -> pa.Array:
    """Each text's distinct buckets as unsigned 32-bit integers."""
    out = []
    for block in blocks(texts):
        text, bucket = terms(block)
        cuts = np.searchsorted(text, np.arange(1, len(block)))
        out += [part.astype("<u4").tobytes() for part in np.split(bucket, cuts)]
    return pa.array(out, pa.binary())


def telling_terms(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, how: Training) -> np.ndarray:
    """Marks the terms that say more about the labels than chance, alone or in pairs.

    ``row`` and ``slot`` are the distinct (document, term) pairs. Alone, a term
    counts if its documents are toxic more or less often than chance makes any
    of this many terms. What all pairs of a term add up to is estimated without
    making them: each term gets a random sign, and the sum of a document's signs
    is correlated with its label over the documents of the term.
    """
    seen = np.bincount(slot)
    toxic = labels.mean()
    spread = toxic * (1 - toxic)
    error = (labels - toxic)[row]
    effect = np.bincount(slot, weights=error)
    alone = np.abs(effect) > np.sqrt(2 * np.log(len(seen)) * (seen * spread + 1))

    random = np.random.default_rng(how.seed)
    found, chance = np.zeros(len(seen)), how.projections * spread * len(row) / len(labels)
    rest = error - (effect / seen)[slot]
    for _ in range(how.projections):
        signs = random.choice([-1.0, 1.0], len(seen))
        sums = np.bincount(row, weights=signs[slot], minlength=len(labels))
        sums = (sums - sums.mean())[row]
        found += np.bincount(slot, weights=rest * sums) ** 2
        chance += spread * np.bincount(slot, weights=sums**2)
    return alone | (found > how.pair_excess * chance)


def learn(rows: list[tuple[bytes, int]], how: Training) -> FactorizationMachine:
    """Fit a factorization machine to (buckets, label) rows by stochastic gradient descent.

    All terms that say something about the label are used, however many (see
    :func:`telling_terms`). With one label alone, or no rows or terms, the score
    is the same for every text.
    """
    labels = np.array([label for _, label in rows], dtype=np.float32)
    toxic = labels.sum()
    if not 0 < toxic < len(labels):
        none = np.zeros(0)
        bias = 30.0 if len(labels) and toxic else -30.0
        return FactorizationMachine(none.astype(np.int64), bias, none, np.zeros((0, how.factors)))
    sets = [np.frombuffer(buckets, "<u4") for buckets, _ in rows]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    known, slot = np.unique(np.concatenate(sets).astype(np.int64), return_inverse=True)
    telling = telling_terms(row, slot, labels, how) if len(known) else np.zeros(0, dtype=bool)
    chosen = known[telling]
    used = telling[slot]
    place = (np.cumsum(telling) - 1)[slot[used]]
    present = np.split(place, np.cumsum(np.bincount(row[used], minlength=len(sets)))[:-1])

    random = np.random.default_rng(how.seed)
    weights = np.zeros(len(chosen), dtype=np.float32)
    factors = random.normal(0, 0.01, (len(chosen), how.factors)).astype(np.float32)
    bias = np.float32(np.log(toxic / (len(labels) - toxic)))
    speed_w, speed_v = np.full_like(weights, 1e-6), np.full_like(factors, 1e-6)
    for _ in range(how.epochs):
        order = random.permutation(len(sets))
        for at in range(0, len(order), how.batch):
            pick = order[at : at + how.batch]
            x = np.zeros((len(pick), len(chosen)), dtype=np.float32)
            x[np.repeat(np.arange(len(pick)), [len(present[k]) for k in pick]), np.concatenate([present[k] for k in pick])] = 1
            sums = x @ factors
            z = bias + x @ weights + (sums**2 - x @ factors**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[pick]) / len(pick)
            step_w = x.T @ error + how.penalty * weights
            step_v = x.T @ (error[:, None] * sums) - factors * (x.T @ error)[:, None] + how.penalty * factors
            speed_w += step_w**2
            speed_v += step_v**2
            weights -= how.rate * step_w / np.sqrt(speed_w)
            factors -= how.rate * step_v / np.sqrt(speed_v)
            bias -= how.rate * error.sum()
    return FactorizationMachine(chosen, float(bias), weights.astype(float), factors.astype(float))


def held_out(doc_id: Column) -> Column:
    """Marks a fifth of all documents, by the checksum of their id, that are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> FactorizationMachine:
    """Learn toxicity from the labelled documents that are not held out.

    At most ``max_documents`` of them are used, drawn by a hash of the id. Their
    ids are few enough to send to every task, and only their hashed terms reach
    the driver. A document with several labels counts as toxic if one says so;
    NULL labels and NULL ids are left out.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(how.max_documents)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select("doc_id", F.arrow_udf(term_buckets, "binary")("text").alias("buckets"), "toxic")
        .limit(how.max_documents)
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["buckets"])))
    return learn([(bytes(r["buckets"]), int(r["toxic"])) for r in rows], how)


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """The score of a text from 0 to 1, as a column; NULL and empty texts get the score of no terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(*terms(block), len(block)) for block in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model learned from ``labels`` (doc_id, toxic).

    The score uses the text alone. Rows that repeat get the same score. NULL and
    empty texts get the score of no terms. No labels give a score near 0 for all.
    Other columns are ignored.
    """
    scored = docs.select("doc_id", toxicity(train(docs, labels, how), F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
