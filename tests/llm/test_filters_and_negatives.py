"""The filter audit and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives as negatives
from tarmac.llm.filter_audit import audit_filters


def audit_by_hand(docs, labels):
    """One document and one order at a time."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    ids = {}
    for i, text, _ in docs:
        ids.setdefault(text or "", []).append(i)
    rows, removed = Counter(), Counter()
    parts = {lang or "" for _, _, lang in docs}
    for i, text, lang in docs:
        text, part = text or "", lang or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i for j in ids[text])}
        good, toxic = marks.get(i, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                at = (part, order, step)
                if fails[name]:
                    rows[at, "redundant" if gone else "removed"] += 1
                    rows[at, "unique_fails"] += sum(fails.values()) == 1
                    if not gone:
                        removed[part, name] += 1
                        rows[at, "good_lost"] += good
                        rows[at, "toxic_lost"] += toxic
                    gone = True
                rows[at, "kept"] += not gone
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(part, order, step): (*(rows[(part, order, step), n] for n in names), removed[part, order[step - 1]])
            for part in parts for order in map("".join, permutations("ABCDE")) for step in range(1, 6)}


def test_audit_of_all_filter_orders(spark):
    draw = random.Random(1)
    words = ["ash", "Elm", "OAK", "fir#", "yew", "bay"] + [f"tree{i}" for i in range(300)]
    docs = [(i, " ".join(draw.choices(words[:draw.choice([6, 306])], k=draw.randint(150, 260))), draw.choice(["en", "de", None, ""])) for i in range(60)]
    docs += [(100 + i, docs[i % 3][1], "en") for i in range(40)]
    docs += [(200, None, "en"), (201, "", None), (202, " \n", "de"), docs[5], (-1, docs[7][1], "fr")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 220, 2)]
    found = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit(9)),
                          spark.createDataFrame(labels + labels[:1], "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == audit_by_hand(docs, labels)


def test_audit_of_nothing(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"),
                         spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def negatives_by_hand(rows, anchors):
    rows = sorted({(i, tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)), label) for i, v, label in rows
                   if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)})
    for anchor, code, label in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(code, other)), i, k) for i, other, k in rows)
        for positive, p, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            yield from ((anchor, p, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fit, 1))


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_hard_negatives(spark, monkeypatch, at_once):
    """Clusters, many copies of one vector, odd rows and small blocks; also with the searches dealt into parts."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(negatives, "REQUESTS_AT_ONCE", at_once)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + draw.normal(size=8) * 0.3)], int(draw.integers(4))) for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(80)]
    rows += [(2000, None, 1), (2010, [float("nan")] * 8, 1), (2020, [None] * 8, 1), (2030, [], 2), (2040, rows[3][1][:5], 2), (2050, rows[4][1], None), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("block", F.lit("x"))
    found = negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    expected = set(negatives_by_hand([(i, v and v + [0.0] * (8 - len(v)) if v != [] else [0.0] * 8, k) for i, v, k in rows], range(0, 3000, 10)))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_hard_negatives_of_nothing(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), "vec_id % 10 = 0").isEmpty()


def test_intervals_spare_blocks():
    """Score bounds hold for every row, and a tight cluster elsewhere need not be read."""
    draw = np.random.default_rng(4)
    blocks = [centre + draw.normal(size=(50, 6)) for centre in draw.normal(size=(20, 6)) * 40]
    anchors = np.array([block[0] for block in blocks])
    least, most = negatives.score_bounds(anchors, np.array([b.min(axis=0) for b in blocks]), np.array([b.max(axis=0) for b in blocks]))
    scores = np.array([[(anchor @ block.T) for block in blocks] for anchor in anchors])
    assert (scores.min(axis=2) >= least - 1e-6).all() and (scores.max(axis=2) <= most + 1e-6).all()
    everything = np.full(20, np.inf)
    read = negatives.blocks_to_read(least, most, np.full(20, 50), -everything, everything, 5)
    best = np.sort(scores.reshape(20, -1), axis=1)[:, -5]
    assert (read | (scores.max(axis=2) < best[:, None])).all() and read.mean() < 0.3


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.lexsort(negatives.hilbert_keys(grid, 3).T[::-1])
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()
