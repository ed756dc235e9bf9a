"""Documents that contain a test item of a benchmark, word for word or nearly so.

A passage counts as a test item if few edits turn one into the other. An item
with a budget of k edits is cut into k + 1 pieces: k edits cannot touch them all,
so at least one piece stands in the passage unchanged. One automaton finds the
pieces of all items in a single pass over a text, and Myers' bit-parallel
algorithm counts the edits around each hit. Short items must stand in the text
unchanged, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package

EDIT_SHARE = 0.1
EDITS_FROM = 40  # shorter items count word for word only: texts come near them by chance
BLOCK_CHARS = 1_000_000
#: A letter or digit of a script that sets words apart by spaces (not Thai, Lao, Burmese, Khmer, Chinese or Japanese).
_IN_WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\uabff\uf900-\ufaff\U00020000-\U0003ffff]")
MATCHES = "array<struct<item_id:bigint,edits:int,passage:string>>"


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def fewest_edits(item: str, text: str) -> tuple[int, int]:
    """(edits, end): the fewest edits from ``item`` to any part of ``text``, and where the first such part ends.

    Each bit of ``up`` and ``down`` says whether the distance rises or falls by one
    between two neighbouring letters of the item (Myers 1999).
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = every, 0, len(item)
    best, end = edits, 0
    for at, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (every & ~(diagonal | up)), up & diagonal
        if rises & last:
            edits += 1
        elif falls & last:
            edits -= 1
        rises, falls = rises << 1, falls << 1
        vertical = same | down
        up, down = every & (falls | ~(vertical | rises)), every & rises & vertical
        if edits < best:
            best, end = edits, at
    return best, end


class ItemFinder:
    """Finds test items in texts; ``items`` are (id, plain text)."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, self.edit_share = items, edit_share

    def __reduce__(self):
        return ItemFinder, (self.items, self.edit_share)

    def budget(self, item: str) -> int:
        return int(len(item) * self.edit_share) if len(item) >= EDITS_FROM else 0

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece with the items that hold it: (index of the item, end of the piece in it)."""
        found: dict[str, list[tuple[int, int]]] = {}
        for index, (_, item) in enumerate(self.items):
            n = self.budget(item) + 1
            cuts = [len(item) * k // n for k in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(item[start:end], []).append((index, end))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """(item id, edits, passage) for each item within its budget: the passage with the fewest edits."""
        text = plain(text)
        checked: dict[int, tuple[int, int]] = {}  # item: the part of the text last held against it
        best: dict[int, tuple[int, int, str]] = {}
        for end, places in self.pieces.iter(text):
            for index, piece_end in places:
                item_id, item = self.items[index]
                if len(item) < EDITS_FROM:
                    if index not in best and self._whole_words(text, end + 1 - len(item), end + 1):
                        best[index] = item_id, 0, item
                    continue
                budget = self.budget(item)
                start = max(0, end + 1 - piece_end - budget)
                stop = end + 1 + len(item) - piece_end + budget
                before = checked.get(index, (0, 0))
                if before[0] <= start and stop <= before[1]:
                    continue
                checked[index] = start, stop
                if not self._likely(item, text[start:stop], budget):
                    continue
                edits, at = fewest_edits(item, text[start:stop])
                if edits <= budget and (index not in best or edits < best[index][1]):
                    best[index] = item_id, edits, text[max(0, start + at - len(item)):start + at]
        return [best[index] for index in sorted(best)]

    @staticmethod
    def _whole_words(text: str, start: int, end: int) -> bool:
        """Whether no word goes on over the start or the end of a passage."""
        return not any(0 < at < len(text) and _IN_WORD.match(text[at - 1]) and _IN_WORD.match(text[at]) for at in (start, end))

    @staticmethod
    def _likely(item: str, window: str, budget: int) -> bool:
        """Of the item's runs of four letters, side by side, ``budget`` at most can be missing."""
        missing = 0
        for i in range(0, len(item) - 3, 4):
            if item[i:i + 4] not in window:
                missing += 1
                if missing > budget:
                    return False
        return True


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, each of which becomes a broadcast of its own."""
    block, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        text = plain(row["text"])
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> Column:
    """A column for ``docs``: the test items that a row's text contains, with edits and passage.

    ``items`` has (item_id, text), and every text is held against all of them, block
    by block. Null and empty texts contain none, and null and empty items are never
    found. Items shorter than ``EDITS_FROM`` are found without edits only.
    """
    ship_package(docs.sparkSession)

    def search(block: list[tuple[int, str]]) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(ItemFinder(block, edit_share))

        @F.arrow_udf(MATCHES)
        def find(texts: pa.Array) -> pa.Array:
            names = ("item_id", "edits", "passage")
            rows = ([dict(zip(names, m)) for m in shared.value.find(t.as_py() or "")] for t in texts)
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())])))

        return find.asNondeterministic()("text")  # or Spark would search every text again to drop empty results

    return F.concat(F.array().cast(MATCHES), *[search(block) for block in _blocks(items, block_chars)])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, passage): one row for each test item that a document contains."""
    found = docs.select("doc_id", benchmark_matches(docs, items).alias("found"))
    return found.select("doc_id", F.inline("found"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no test item, with their own columns."""
    return docs.where(F.size(benchmark_matches(docs, items)) == 0)
