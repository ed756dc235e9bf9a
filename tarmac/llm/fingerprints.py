"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.shipping import ship_package

_BLOCK = 1 << 14  # shingles whose bits are unpacked at a time


def _shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    """Every run of ``length`` words joined by a space, or the only run if there are fewer."""
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    return (joined[a:b] for a, b in zip(starts, ends[min(length, len(words)) - 1:].tolist()))


def simhash(text: str | None, length: int = 4) -> int:
    """The 64 majority bits of the XXH64 (seed 42) of all word shingles, as a signed number.

    Words are split at ASCII white space and A-Z count as a-z. A bit is 1 if more
    than half of the shingles, repeats included, have it. No word: 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in _shingles(words, length)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at:at + _BLOCK].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, length: int = 4, column: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of every text as a long; null reads as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(text.as_py(), length) for text in texts), pa.int64())

    return docs.withColumn(column, fingerprint("text"))
