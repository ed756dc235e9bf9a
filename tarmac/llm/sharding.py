"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked if they have the same link key, such as equal texts. Each
linked document starts in a shard drawn by hash. In every round a join tells it
which shard holds most of the documents linked to it, and it moves there if the
shard has room: at most an even share of all rows. Rows that leave in the same
round make room too, so full shards can swap. The last round gathers what is
still apart whether there is room or not. Then every shard gets its exact number
of rows: what one has too many goes to those that have too few, documents without
links first and linked ones side by side, so few links are cut.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.ranking import with_rank
from tarmac.sources.storage import fresh_path, write_table

_DRAWS = 1 << 30


def _draw(*key: Column | str) -> Column:
    """A number from 0 to 2^30 - 1 drawn from the key."""
    return F.pmod(F.xxhash64(*key), F.lit(_DRAWS))


def _at(values: list[float], index: Column) -> Column:
    """The element of ``values`` at ``index``, from 0."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _chances(flow: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The greatest share of the moves into each shard that its free room and the rows leaving it allow.

    ``flow[a, b]`` rows want to go from shard a to b. ``free`` is below 0 for a shard that has too many rows.
    """
    wanted = np.maximum(flow.sum(axis=0), 1)
    chance = np.ones(len(free))
    for _ in range(1000):
        lower = np.minimum(chance, np.clip((free + flow @ chance) / wanted, 0, 1))
        if np.abs(chance - lower).max() < 1e-4:
            break
        chance = lower
    return chance


def _propagated(linked: DataFrame, shards: int, room: int, rounds: int) -> DataFrame:
    """``linked`` (link, draw, shard, …) after label propagation; before the last round no shard gets over ``room`` rows but by chance."""
    spark = linked.sparkSession
    group = Window.partitionBy("link")
    for turn in range(rounds):
        votes = linked.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        # Ties go to a shard drawn for each link, so that all members agree and shards fill evenly.
        rank = F.struct("votes", _draw(F.lit(turn), "link", "shard").alias("tie"), F.col("shard").alias("to"))
        moves = votes.withColumn("rank", rank).withColumn("best", F.max("rank").over(group)).select("link", "shard", "votes", "best.to")
        moves = write_table(moves, fresh_path(spark, "moves"))
        flow = np.zeros((shards, shards))
        for r in moves.groupBy("shard", "to").agg(F.sum("votes").alias("n")).collect():
            flow[r["shard"], r["to"]] = r["n"]
        free = room - flow.sum(axis=1)
        np.fill_diagonal(flow, 0)
        if not flow.any():
            break
        chance = _chances(flow, free)
        last = turn == rounds - 1 or flow.sum(axis=0) @ chance < 1
        goes = F.lit(True) if last else _draw(F.lit(-turn), "draw") < _at(chance.tolist(), F.col("to")) * _DRAWS
        moved = linked.join(moves.where("shard <> to").drop("votes"), ["link", "shard"], "left")
        moved = moved.withColumn("shard", F.when(goes, F.coalesce("to", "shard")).otherwise(F.col("shard"))).select(*linked.columns)
        linked = write_table(moved, fresh_path(spark, "shards"))
        if last:
            break
    return linked


def assign_shards(rows: DataFrame, link: Column, shards: int = 16, rounds: int = 12) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    Shards differ by one row at most. Rows of equal ``link`` share a shard where
    they fit; a null link links nothing. ``rows`` should be slim, as it is shuffled
    several times: carry a key and join the texts later. The same rows always get
    the same shards, but for rows alike in every column, which may trade places.
    Columns named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    placed = rows.select(row.alias("row"), link.alias("link")).withColumn("draw", F.xxhash64("row"))
    placed = placed.withColumn("link", F.when(F.col("link").isNull(), F.col("draw")).otherwise(F.xxhash64("link")))
    placed = write_table(placed.withColumn("shard", (_draw("draw") % shards).cast("int")), fresh_path(spark, "rows"))
    several = placed.groupBy("link").agg((F.count("*") > 1).alias("linked")).where("linked")
    several = write_table(several, fresh_path(spark, "links"))  # read back, so that Spark can split the rows of a frequent link
    placed = write_table(placed.join(several, "link", "left"), fresh_path(spark, "rows"))
    total = placed.count()
    linked = _propagated(placed.where("linked"), shards, total // shards, rounds)
    due = [total // shards + (s < total % shards) for s in range(shards)]
    linked = _evened(linked, due).select(*placed.columns)  # now no shard has to part with linked rows
    every = write_table(linked.unionByName(placed.where("linked is null")), fresh_path(spark, "shards"))
    return _evened(every, due).select("row.*", "shard", "slot")


def _evened(rows: DataFrame, due: list[int]) -> DataFrame:
    """At most ``due`` rows in each shard: the last rows of one that has too many fill up the others.

    Rows without links come last. Linked rows are in the order of their links, so that they move together.
    """
    shards = len(due)
    held = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    has = [held.get(s, 0) for s in range(shards)]
    over, under, before, filled = [], [], 0, 0
    for s in range(shards):
        over.append(before)
        before += max(0, has[s] - due[s])
        under.append(filled)
        filled += max(0, due[s] - has[s])
    shard, rank = F.col("shard"), F.col("rank")
    spare = _at(over, shard) + rank - _at(due, shard)  # number of a surplus row among all of them
    to = F.size(F.filter(F.array(*[F.lit(u) for u in under]), lambda u: u <= F.col("spare"))) - 1
    place = _draw(F.lit("place"), "draw")
    # A link can have most of the rows, so its rows are split over 64 buckets.
    bucket = F.when(F.col("linked"), _draw("link") % 1024 * 64 + place % 64).otherwise(1024 * 64 + place % 4096)
    ranked = with_rank(rows, ["shard"], bucket, ["link", "draw"])
    ranked = ranked.withColumn("spare", F.when(rank >= _at(due, shard), spare)).withColumn("to", F.when(F.col("spare").isNotNull(), to))
    slot = F.when(F.col("to").isNull(), rank).otherwise(_at([min(h, d) for h, d in zip(has, due, strict=True)], F.col("to")) + F.col("spare") - _at(under, F.col("to")))
    return ranked.withColumn("slot", slot.cast("long")).withColumn("shard", F.coalesce("to", "shard").cast("int"))
