"""What every filter of a document pipeline removes, in every order the filters could run.

A document leaves at the first filter it fails. With the failed filters of a document as one
row of a mask matrix (0 where it fails, infinite where it passes) and the places of the filters
in an order as one column of a position matrix (the inverse of the order), the step at which the
document leaves is their product with "plus" for times and "minimum" for plus. Documents count
only by what they fail, so all orders together are worked out from at most 2^filters rows a part.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package

WORD_BREAK = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_filters(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails, by letter: too short, too repetitive, shouting, markup signs."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.translate(text, _CAPITALS, ""))) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], text: Column) -> DataFrame:
    """(part, mask, rows, good, toxic): how many documents of a part fail exactly the filters of ``mask``.

    Bit k of ``mask`` stands for filter k of ``filters``, the next bit for a text that a document with
    a smaller ``doc_id`` has too. Equal texts are first counted by digest, part and labels, which leaves
    few rows of even the most repeated text; only these are compared for the smallest ``doc_id``.
    Null texts count as empty and null parts as ''. Rows without an id come after all others.
    """
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    slim = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"), mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"),
                                         F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    alike = ["digest", "part", "mask", "good", "toxic"]
    marked = slim.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    by_id = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("rows")).withColumn("place", place)
    groups = by_id.groupBy(*alike).agg(F.sum("rows").alias("rows"), F.min("place").alias("place"), F.min_by("rows", "place").alias("firsts"))
    first = groups.groupBy("digest").agg(F.min("place").alias("first"))
    groups = groups.join(first, "digest").withColumn("firsts", F.when(F.col("place") == F.col("first"), F.col("firsts")).otherwise(0))
    split = F.explode(F.array(F.struct("mask", F.col("firsts").alias("rows")),
                              F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("rows") - F.col("firsts")).alias("rows"))))
    return (groups.select("part", "good", "toxic", split.alias("of")).where("of.rows > 0")
            .groupBy("part", F.col("of.mask").alias("mask"))
            .agg(F.sum("of.rows").alias("rows"), F.sum(F.when(F.col("good"), F.col("of.rows")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("of.rows")).otherwise(0)).alias("toxic")))


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For every mask (row) and order (column) the step, from 0, at which a document leaves; infinite if it stays."""
    filters = orders.shape[1]
    fails = np.where(masks[:, None] >> np.arange(filters) & 1, 0.0, np.inf)
    position = np.argsort(orders, axis=1).T
    return (fails[:, :, None] + position[None, :, :]).min(axis=1)


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """One row for each part, order of the filters ``names`` and step, from ``failure_counts``."""
    ship_package(counts.sparkSession)
    columns = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        orders = np.array(list(permutations(range(len(names)))))
        masks = rows["mask"].to_numpy()
        leaves = removal_steps(masks, orders)
        weights = rows[["rows", "good", "toxic"]].to_numpy(np.int64)
        steps = np.arange(len(names))
        removed, good, toxic = np.einsum("mos,mw->wos", (leaves[:, :, None] == steps).astype(np.int64), weights)
        fails = (masks[:, None] >> np.arange(len(names)) & 1).astype(np.int64)  # by filter
        at_step = fails[:, orders]  # mask, order, step
        redundant = np.einsum("mos,m->os", at_step * (leaves[:, :, None] < steps), weights[:, 0])
        alone = (fails * (fails.sum(axis=1) == 1)[:, None] * weights[:, :1]).sum(axis=0)
        total = np.bincount(orders.ravel(), removed.ravel().astype(float), len(names)).astype(np.int64)
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
            "step": np.tile(steps + 1, len(orders)),
            "kept": (weights[:, 0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(), "redundant": redundant.ravel(),
            "unique_fails": alone[orders].ravel(), "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": total[orders].ravel(),
        })

    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {columns}")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the four text filters and, as filter E, texts seen before; an empty table gives no rows.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic; repeated label rows count once.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    return audit_orders(failure_counts(docs, labels, filters, text), "".join(filters) + "E")
