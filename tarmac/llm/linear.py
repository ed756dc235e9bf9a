"""Logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Training takes a bounded sample of labelled texts, dealt into shards by hash.
Each shard runs FTRL-Proximal over its texts and the shards' weights are
averaged, so no task sees more than its share and the model has a fixed size.
A text's score is the sparse dot product of its n-gram counts and the weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package
from tarmac.llm.tokens import hashed_tokens, mix, text_blocks

_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class HashedText:
    """How a text becomes features, and the weights once they are fitted.

    ``bits``: log2 of the number of weights. ``pairs``: also count neighbouring
    tokens. ``stems``: also count the beginnings of longer tokens, of so many bytes each.
    ``lower``: ignore the case of A-Z. ``length_power``: counts are divided by
    the number of tokens to this power, and multiplied by ``scale``.
    """

    bits: int = 18
    pairs: bool = True
    stems: tuple[int, ...] = ()
    lower: bool = False
    length_power: float = 1.0
    scale: float = 20.0
    weights: np.ndarray | None = None
    bias: float = 0.0

    def slots(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Weight slots of every token, one array per kind of feature, and the rows' first tokens.

        Slot 0 is never trained: it stands for a feature that a token lacks. A token
        that comes again at once, or after one other, counts as a pair of its own
        kind (slots 1 and 2), whatever the token: stuttering text shares no words.
        """
        tokens, first, stems = hashed_tokens(data, offsets, self.lower, self.stems)
        shift = np.uint64(64 - self.bits)
        kinds = [(tokens >> shift).astype(np.int64)]
        if self.pairs and len(tokens):
            pair = np.zeros(len(tokens), np.int64)
            pair[:-1] = mix(tokens[:-1] * _PAIR + tokens[1:]) >> shift
            near = np.append(tokens[:-2] == tokens[2:], [False, False])[:len(tokens)]
            near[first[1:] - 2] = False
            pair[near] = 2
            pair[:-1][tokens[:-1] == tokens[1:]] = 1
            pair[first[1:][first[1:] > first[:-1]] - 1] = 0
            kinds.append(pair)
        kinds += [(stem >> shift).astype(np.int64) for stem in stems]
        return kinds, first

    def factor(self, n_tokens: np.ndarray) -> np.ndarray:
        return self.scale / np.maximum(n_tokens, 1) ** self.length_power

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; empty and null texts get the bias alone."""
        out = np.zeros(len(texts))
        for row, end, data, offsets in text_blocks(texts):
            kinds, first = self.slots(data, offsets)
            total = np.zeros(first[-1] + 1)
            np.cumsum(sum(self.weights[k] for k in kinds), out=total[1:])
            out[row:end] = (total[first[1:]] - total[first[:-1]]) * self.factor(np.diff(first))
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -35, 35)))

    def rows(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """(distinct slots, values) of every text."""
        out = []
        for _, _, data, offsets in text_blocks(texts):
            kinds, first = self.slots(data, offsets)
            for a, b, f in zip(first[:-1], first[1:], self.factor(np.diff(first)), strict=True):
                slots, counts = np.unique(np.concatenate([k[a:b] for k in kinds]), return_counts=True)
                real = slots > 0
                out.append((slots[real], counts[real] * f))
        return out


@dataclass(frozen=True)
class Ftrl:
    """Settings of the learner: step size, its offset, L1 and L2 strength, passes over the sample."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 3

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
        """Weights and bias after ``passes`` over the rows, one text at a time."""
        z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the bias, without L1
        order = np.random.default_rng(1).permutation(len(rows))
        for _ in range(self.passes):
            for i in order:
                slots, values = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
                w = self._weights(z[slots], n[slots])
                p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
                g = (p - labels[i]) * values
                z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / self.alpha * w
                n[slots] += g * g
        w = self._weights(np.append(z, 0), np.append(n, 0))[:-1]
        return w[:size], float(w[size])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Closed-form weights; the bias is the last entry."""
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the documents whose labels are kept for testing; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, shard_rows: int = 2500,
                    seed: int = 11) -> DataFrame:
    """(doc_id, text, label, shard) of at most about ``max_rows`` labelled documents outside the test fold.

    The sample is drawn by a hash of the id from the labels alone, so only
    sampled texts leave the scan. Its ids are broadcast: ``max_rows`` bounds them.
    The rows are dealt into shards of about ``shard_rows``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    n = known.count()
    share = min(1.0, max_rows / max(1, n))
    shards = max(1, round(n * share / shard_rows))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    ids = known.where(drawn).select("doc_id", F.col(label).cast("double").alias("label"),
                                    F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(shards)).alias("shard"))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")


def fit(sample: DataFrame, features: HashedText, learner: Ftrl,
        prepare: Callable[[pa.Array], pa.Array] | None = None) -> HashedText:
    """Train on (doc_id, text, label, shard) rows: one FTRL model a shard, then the mean of their weights.

    ``prepare`` maps the texts before features are taken. Without any row every
    text scores one half.
    """
    ship_package(sample.sparkSession)
    size = 1 << features.bits

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = table["text"].combine_chunks()
        rows = features.rows(prepare(texts) if prepare else texts)
        weights, bias = learner.fit(rows, table["label"].to_numpy(), size)
        slots = np.flatnonzero(weights)
        return pa.table({"slot": np.append(slots, size), "weight": np.append(weights[slots], bias)})

    fitted = sample.groupBy("shard").applyInArrow(train, "slot long, weight double")
    summed = fitted.groupBy("slot").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toArrow()
    dense = np.zeros(size + 1)  # the bias is last; every shard gives one, so its count is that of the shards
    slots, weights = summed["slot"].to_numpy(), summed["weight"].to_numpy()
    dense[slots] = weights / max([1, *summed["n"].to_pylist()])
    return replace(features, weights=dense[:size].astype(np.float32), bias=float(dense[size]))


def with_score(docs: DataFrame, model: HashedText, column: str = "score",
               prepare: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """``docs`` with every text's probability of label 1; a column of that name is replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(prepare(texts) if prepare else texts))

    return docs.withColumn(column, score("text"))
