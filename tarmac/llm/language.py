"""Language identification by prediction by partial matching (PPM).

Each language has a byte model of orders 2, 1 and 0: a symbol is coded in the
longest context that has seen it, and every shorter step costs an escape whose
chance is q / (n + q) for a context with n symbols of q kinds. The statistics
are frozen after counting, so a text's code length is a sum of table look-ups,
and the language that codes it in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.linear import held_out
from tarmac.sources.shipping import ship_package
from tarmac.llm.tokens import text_blocks

# Symbols: white space and control, digits, ASCII punctuation, a-z without case, each byte from 128 on.
_SYMBOL = np.full(256, 2, np.int64)
_SYMBOL[:33] = 0
_SYMBOL[48:58] = 1
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(3, 29)
_SYMBOL[128:] = np.arange(29, 157)
SYMBOLS = 157


def symbol_triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the number of (symbol before last, last symbol, own symbol); texts start after white space."""
    own = _SYMBOL[data]
    last, before = np.zeros_like(own), np.zeros_like(own)
    last[1:], before[2:] = own[:-1], own[:-2]
    starts = offsets[:-1][np.diff(offsets) > 0]
    last[starts] = before[starts] = 0
    second = starts + 1
    before[second[second < len(own)]] = 0
    return (before * SYMBOLS + last) * SYMBOLS + own


def triple_counts(docs: DataFrame, group: str) -> DataFrame:
    """(group, triple, n) over all texts of ``docs``: counted in the tasks, then summed."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for name in pc.unique(names):
                total = np.zeros(SYMBOLS ** 3, np.int64)
                for _, _, data, offsets in text_blocks(texts.filter(pc.equal(names, name)), 4 << 20):
                    total += np.bincount(symbol_triples(data, offsets), minlength=len(total))
                seen = np.flatnonzero(total)
                yield pa.record_batch([pa.array([name.as_py()] * len(seen), pa.string()), seen, total[seen]],
                                      ["name", "triple", "n"])

    rows = docs.where(F.col(group).isNotNull() & F.col("text").isNotNull()).select(F.col(group).cast("string"), "text")
    return rows.mapInArrow(count, "name string, triple long, n long").groupBy("name", "triple").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits, one column a language.

    ``place`` leads from a triple to its row in ``seen``, or to -1 if no language
    has it; such a symbol costs ``escape`` of its context plus ``pairs``.
    """

    languages: list[str]
    place: np.ndarray
    seen: np.ndarray
    escape: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def from_counts(names: np.ndarray, triples: np.ndarray, counts: np.ndarray) -> LanguageModel:
        languages = sorted(set(names.tolist()))
        every = np.unique(triples)
        place = np.full(SYMBOLS ** 3, -1, np.int32)
        place[every] = np.arange(len(every))
        seen, escape, pairs = [], [], []
        for language in languages:
            mine = names == language
            n = np.zeros((SYMBOLS ** 2, SYMBOLS))
            n.reshape(-1)[triples[mine]] = counts[mine]
            one = n.reshape(SYMBOLS, SYMBOLS, SYMBOLS).sum(axis=0)
            flat = np.full((1, SYMBOLS), np.log2(SYMBOLS))
            zero, _ = _coded(one.sum(axis=0, keepdims=True), flat)
            first, _ = _coded(one, np.repeat(zero, SYMBOLS, axis=0))
            second, out = _coded(n, np.tile(first, (SYMBOLS, 1)))
            seen.append(second.reshape(-1)[every])
            escape.append(out)
            pairs.append(first.reshape(-1))
        return LanguageModel(languages, place, *(np.array(x, np.float32) for x in (seen, escape, pairs)))

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of every text in every language."""
        triples = symbol_triples(data, offsets)
        place = self.place[triples]
        new = np.flatnonzero(place < 0)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        total = np.zeros(len(data) + 1)
        for k in range(len(self.languages)):
            cost = self.seen[k][place]
            cost[new] = self.escape[k][triples[new] // SYMBOLS] + self.pairs[k][triples[new] % SYMBOLS ** 2]
            np.cumsum(cost, dtype=np.float64, out=total[1:])
            out[:, k] = total[offsets[1:]] - total[offsets[:-1]]
        return out

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """The language with the shortest code (ties: the first by name) and its share of the likelihood."""
        best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for row, end, data, offsets in text_blocks(texts):
            bits = self.bits(data, offsets)
            best[row:end] = bits.argmin(axis=1)
            share[row:end] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(self.languages).take(pa.array(best)), pa.array(share)], ["lang", "share"])


def _coded(n: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code length of each symbol in each context, cost of its escape), given those in the shorter context."""
    total, kinds = n.sum(axis=1), (n > 0).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(kinds > 0, np.log2((total + kinds) / kinds), 0.0)
        own = np.log2((total + kinds)[:, None] / n)
    return np.where(n > 0, own, escape[:, None] + shorter), escape


def fit_languages(docs: DataFrame, lang: str = "lang") -> LanguageModel:
    """Count every text with a non-null ``lang``. The model holds at most 157^3 triples a language."""
    counts = triple_counts(docs, lang).toArrow()
    return LanguageModel.from_counts(np.array(counts["name"].to_pylist(), object), counts["triple"].to_numpy(), counts["n"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    if the model has no language. Columns of these names are replaced.
    """
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, share double")
    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predict("text")).withColumn("_lettered", lettered)
    return (found.withColumn("lang_pred", F.when(F.col("_lettered"), F.col("_found.lang")).otherwise("und"))
            .withColumn("score", F.when(F.col("_lettered"), F.col("_found.share")).otherwise(0.0))
            .drop("_found", "_lettered"))


def in_language_test(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``: true for the quarter of the ids that language models do not learn from."""
    return docs.withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
