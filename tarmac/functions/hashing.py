"""Seeded, partition-independent pseudo-random numbers per row.

Random splits and folds are drawn from a 64-bit hash of a salt, the seed and
the row's identifying columns. The same row always draws the same number,
whatever the partitioning, the executor count or the row order, so a split
can be recomputed after a lost executor and gives the same sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def uniform(salt: str, seed: int, key: Sequence[str]) -> Column:
    """A number in [0, 1) drawn from the hash of (salt, seed, key columns)."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) for k in key])
    return F.pmod(h, F.lit(_RESOLUTION)).cast("double") / F.lit(float(_RESOLUTION))


def bucket(salt: str, seed: int, key: Sequence[str], n: int) -> Column:
    """An int in [0, n) drawn from the hash of (salt, seed, key columns)."""
    return F.floor(uniform(salt, seed, key) * F.lit(n)).cast("int")
