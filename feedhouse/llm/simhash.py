"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42
# Shingles turned into bits at a time, which bounds the memory of a very long text.
_PART = 100_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased, words are split at ASCII white space, and each run of ``shingle``
    words counts as often as it occurs. A shorter text is one shingle; a text without words
    (or null) has fingerprint zero. A bit is set if over half the shingle hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    first, last = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, n, ones = xxhash.xxh64_intdigest, len(first), np.zeros(64, dtype=np.int64)
    for i in range(0, n, _PART):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first[i:i + _PART], last[i:i + _PART])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` as a column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)
