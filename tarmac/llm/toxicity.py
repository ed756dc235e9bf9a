"""Toxicity score of text whose spelling may hide what it says.

Writers dodge word lists with look-alike digits and signs ("1d10t"), with
letters set apart ("s c u m") and with repeated letters ("stuuupid"). Each
suspicious stretch is read as a noisy channel: a lattice of the letters it may
stand for, decoded by Viterbi search under a letter model counted over the
whole corpus. The restored text is then scored by a model learned from labels.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.language import SYMBOLS, triple_counts
from tarmac.llm.linear import Ftrl, HashedText, fit, held_out, labelled_sample, with_score
from tarmac.llm.tokens import text_blocks

TOXIC_FROM = 0.5

#: The letters that a digit or sign is used for in place of a letter.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz",
}
#: Bits of a sign that means itself: behind a word, and standing alone (digits: ``_NUMBER_BITS``).
_BEHIND = {"!": 0.0, "*": 3.0, "|": 3.0, "+": 3.0, "@": 8.0, "$": 8.0}
_ALONE = {"!": 2.0, "*": 0.0, "|": 0.0, "+": 0.0, "@": 2.0, "$": 5.0}
_NUMBER_BITS = 4.0
_FIRST_LETTER = 3  # symbol of "a" in the triple counts

_SPACED = r"(?<!\w)(?:[^\W_]|[@$!|+*])(?:[ .\-_*](?:[^\W_]|[@$!|+*])){2,}(?!\w)"
_WORD = r"(?<![\w@$!|+*])(?=[\w@$!|+*]{2})[\w@$!|+*]*[^\W\d_][\w@$!|+*]*"
_STRETCH = re.compile(f"({_SPACED})|({_WORD})")
_SUSPECT = re.compile(r"[0-9@$!|+*]|([^\W\d_])\1\1", re.IGNORECASE)

_LETTER, _STAND_IN, _DIGIT = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = True
_STAND_IN[[ord(c) for c in LOOK_ALIKES]] = True


class Restorer:
    """Undoes disguised spelling. ``costs[a, b, c]``: bits of letter c after a and b; 0 is a word's edge."""

    def __init__(self, costs: np.ndarray, swap_bits: float = 2.0, repeat_bits: float = 1.0):
        self.costs, self.swap_bits, self.repeat_bits = costs.tolist(), swap_bits, repeat_bits
        self.decode = lru_cache(1 << 16)(self._decode)

    def __reduce__(self):
        return Restorer, (np.array(self.costs), self.swap_bits, self.repeat_bits)

    def _decode(self, word: str) -> str:
        """The likeliest letters behind one lower-case word, by Viterbi search over its lattice."""
        return self._read(word)[1]

    def _read(self, word: str) -> tuple[float, str]:
        """(bits, letters) of the likeliest reading.

        A run of one sign may stand for one letter or, at a price, for two. Signs at
        the end may also be plain punctuation.
        """
        best = {(0, 0): (0.0, "")}
        tail = len(word.rstrip("".join(_BEHIND)))
        over: tuple[float, str] | None = None  # the best reading in which the word has ended
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            sign, length = run[1], len(run[0])
            if sign in LOOK_ALIKES:
                options = [(letter, self.swap_bits) for letter in LOOK_ALIKES[sign]]
            else:
                options = [(sign, 0.0)]
            steps = []
            for letter, price in options:
                if length < 3:
                    steps.append((letter * length, price * length))
                else:
                    steps += [(letter, price), (letter * 2, price + self.repeat_bits)]
            if run.start() >= tail:
                ended = [(bits + self.costs[a][b][0], text) for (a, b), (bits, text) in best.items()]
                bits, text = min([*ended, over] if over else ended)
                over = bits + _BEHIND[sign] * min(length, 2), text + run[0]
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (bits, text) in best.items():
                for letters, price in steps:
                    x, y, total = a, b, bits + price
                    for letter in letters:
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        total += self.costs[x][y][z]
                        x, y = y, z
                    if (x, y) not in following or total < following[x, y][0]:
                        following[x, y] = total, text + letters
            best = following
        ended = [(bits + self.costs[a][b][0], text) for (a, b), (bits, text) in best.items()]
        return min([*ended, over] if over else ended)

    def _joined(self, signs: str) -> str | None:
        """The word that signs set apart spell, or None if they are likelier to stand for themselves."""
        if signs.isalpha():
            return self.decode(signs)
        if not any(sign.isalpha() for sign in signs):
            return None
        apart = 0.0
        for sign in signs:
            if sign.isalpha():
                z = ord(sign) - 96 if "a" <= sign <= "z" else 27
                apart += self.costs[0][0][z] + self.costs[0][z][0]
            else:
                apart += _ALONE.get(sign, _NUMBER_BITS)
        bits, word = self._read(signs)
        return word if bits < apart else None

    def _replace(self, found: re.Match) -> str:
        if found[1]:
            word = self._joined(found[1][::2].lower())
            return found[1] if word is None else word
        if not _SUSPECT.search(found[2]):
            return found[2]
        word = self.decode(found[2].lower())
        return found[2] if word == found[2].lower() else word

    def restore(self, text: str) -> str:
        """``text`` with every disguised stretch spelled out; all else stays."""
        return _STRETCH.sub(self._replace, text)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Restore the texts that have a disguised stretch; the others are passed on untouched."""
        rows = np.concatenate([row + suspects(data, offsets) for row, _, data, offsets in text_blocks(texts)] or [[]])
        if not len(rows):
            return texts
        out, at = [], 0
        for row in rows.astype(int).tolist():
            out += [texts.slice(at, row - at), pa.array([self.restore(texts[row].as_py())], texts.type)]
            at = row + 1
        return pa.concat_arrays([*out, texts.slice(at)])


def suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows with a stand-in sign next to a letter, a letter three times over, or three letters or signs set apart."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    letter = _LETTER[data]
    hit = np.zeros(len(data), bool)
    hit[:-1] = _STAND_IN[data[:-1]] & letter[1:]
    hit[:-1] |= letter[:-1] & _STAND_IN[data[1:]]
    same = (data[1:] | 32) == (data[:-1] | 32)
    hit[:-2] |= same[:-1] & same[1:] & letter[:-2] & (data[:-2] < 128)
    alone = letter & (data < 128) | _STAND_IN[data]
    solid = letter | _DIGIT[data]
    inner = np.ones(len(data) + 1, bool)  # whether a text goes on over this place
    inner[offsets] = False
    alone[1:] &= ~(solid[:-1] & inner[1:-1])
    alone[:-1] &= ~(solid[1:] & inner[1:-1])
    hit[:-4] |= alone[:-4] & alone[2:-2] & alone[4:]
    return np.unique(np.searchsorted(offsets, np.flatnonzero(hit), "right") - 1)


def fit_restorer(docs: DataFrame) -> Restorer:
    """Count the letter triples of every text and turn them into code lengths."""
    counts = triple_counts(docs.select("text", F.lit("all").alias("corpus")), "corpus").toArrow()
    letters = np.zeros(SYMBOLS, np.int64)
    letters[_FIRST_LETTER:_FIRST_LETTER + 26] = np.arange(1, 27)
    letters[_FIRST_LETTER + 26:] = 27
    n = np.full((28, 28, 28), 0.1)
    triple = counts["triple"].to_numpy()
    np.add.at(n, (letters[triple // SYMBOLS ** 2], letters[triple // SYMBOLS % SYMBOLS], letters[triple % SYMBOLS]),
              counts["n"].to_numpy())
    return Restorer(-np.log2(n / n.sum(axis=2, keepdims=True)))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    The letter model counts every text; ``labels.toxic`` is learned from at most
    about ``max_rows`` labelled texts outside the test fold. Null and empty texts
    get the model's base rate. Columns of these names are replaced.
    """
    restorer = fit_restorer(docs)
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    features = HashedText(pairs=False, stems=(4, 5, 6, 8), lower=True, length_power=0.5, scale=5.0)
    model = fit(sample, features, Ftrl(alpha=0.5, l1=6.0, passes=10), prepare=restorer)
    scored = with_score(docs, model, prepare=restorer)
    return (scored.withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
