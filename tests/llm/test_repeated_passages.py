"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import repeated_passages as passages


def removed_by_hand(docs, length):
    first = {}
    texts = [(2**63 if i is None else i, i, (t or "").encode()) for i, t in docs]
    for order, _, text in texts:
        for p in range(len(text) - length + 1):
            window = text[p:p + length]
            first[window] = min(order, first.get(window, order))
    for order, i, text in texts:
        gone = [False] * len(text)
        for p in range(len(text) - length + 1):
            if first[text[p:p + length]] < order:
                gone[p:p + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield i, len(text), sum(gone), sum(g and not before for g, before in zip(gone, [False, *gone])), hashlib.sha256(kept).hexdigest()


@pytest.fixture(scope="module")
def docs():
    """Random letters with copied passages of all lengths, edited copies, repeated lines, runs of one letter and odd rows."""
    draw = random.Random(6)
    texts = []
    for i in range(120):
        text = "".join(draw.choices("abcdefgh é", k=draw.choice([0, 30, 49, 50, 51, 300, 900])))
        for _ in range(draw.randint(0, 3) if texts else 0):
            source = draw.choice(texts)
            start, size, at = draw.randint(0, len(source)), draw.choice([40, 50, 52, 60, 75, 100, 200]), draw.randint(0, len(text))
            text = text[:at] + source[start:start + size] + text[at:]
        texts.append(text)
    long = max(texts, key=len)
    texts += ["x" * 130, "x" * 49, "x" * 70 + "y" * 60, "ab" * 60, "yx" + "ab" * 40, long, long, long[:200] + "Z" + long[201:], ("one line\n" * 30)[3:], "one line\n" * 20]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    rows = [*zip(ids, texts), (500, None), (501, ""), (None, long[:300]), (None, "x" * 60)]
    return rows + [rows[60], (rows[61][0], rows[62][1])]


@pytest.mark.parametrize("core, frequent", [(16, 0), (16, 3), (7, 10_000), (26, 10_000)])
def test_repeated_passages(spark, docs, core, frequent):
    """However long the names are that pick a run, and however many runs are split by window before they meet."""
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("spot", F.lit("x")).repartition(4)
    found = passages.remove_repeated_passages(table, core=core, frequent=frequent).drop("kept_text").collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(removed_by_hand(docs, 50), key=key)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_runs_hold_every_window_once(monkeypatch, letters):
    """Also in texts of one letter and in texts read in pieces; equal names mean equal bytes."""
    monkeypatch.setattr(passages, "_PIECE", 333)
    text = np.random.default_rng(1).integers(97, 97 + letters, 5000).astype(np.uint8)
    text[3000:3600] = text[100:700]
    start, count, _, name = passages.window_runs(text, 50, 16)
    assert start[0] == 0 and (start[1:] == (start + count)[:-1]).all() and start[-1] + count[-1] == 5000 - 49
    assert count.max() <= 35
    named = {}
    for a, n, value in zip(start, count, name):
        assert named.setdefault(value, text[a:a + n + 49].tobytes()) == text[a:a + n + 49].tobytes()
    assert len(set(named.values())) == len(named) < len(start)


def test_nothing_to_remove(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
