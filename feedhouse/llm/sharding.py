"""Reproducible shuffle of rows into shards.

Rows are numbered 0 to n - 1 by their key, and a Feistel network permutes those numbers:
the shuffled place of a row is a formula of its number, the row count and a seed. A place
gives the shard (place modulo the shard count) and the slot in it (place divided by the
shard count), so shards differ by at most one row, and ``row_at`` finds the row of any
shard and slot without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tokens import scramble
from feedhouse.operators.ordering import positions

ROUNDS = 6


def _feistel(x: np.ndarray, half: int, seed: int, rounds: range) -> np.ndarray:
    """One pass of the network over numbers of ``2 * half`` bits; reversed rounds undo it."""
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    left, right = x >> bits, x & mask
    for k in rounds:
        key = np.uint64((seed * 0x9E3779B97F4A7C15 + k * 0xD1B54A32D192ED03) % (1 << 64))
        left, right = right, left ^ (scramble(right + key) & mask)
    return (right << bits) | left  # halves swapped, which makes the network its own inverse


def _walk(x: np.ndarray, n: int, seed: int, rounds: range) -> np.ndarray:
    """Apply the network until every number is below ``n`` (cycle walking)."""
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    out = _feistel(x.astype(np.uint64), half, seed, rounds)
    while (outside := out >= np.uint64(n)).any():
        out[outside] = _feistel(out[outside], half, seed, rounds)
    return out.astype(np.int64)


def shuffled_place(rows: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The place of each row number in the shuffle of ``n`` rows."""
    return _walk(rows, n, seed, range(ROUNDS))


def row_at(shard: np.ndarray, slot: np.ndarray, n_shards: int, n: int, seed: int = 0) -> np.ndarray:
    """The number of the row that stands at ``slot`` of ``shard``."""
    return _walk(np.asarray(slot) * n_shards + np.asarray(shard), n, seed, range(ROUNDS - 1, -1, -1))


def assign_shards(rows: DataFrame, order_cols: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row``, ``shard`` and ``slot`` (all from 0) to narrow ``rows``.

    ``order_cols`` number the rows; nulls come first, and rows equal in all of them are
    interchangeable. An empty table stays empty. The numbering is a range-partitioned sort
    that is checkpointed, so a lost executor cannot renumber rows.
    """
    numbered = positions(rows, [], order_cols, name="row").withColumn("row", F.col("row") - 1)
    n = rows.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(shuffled_place(row.to_numpy(), n, seed))

    return (numbered.withColumn("_place", place("row"))
            .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("_place"))


def shard_documents(docs: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the UTF-8 length of the text plus one for a line end; a null text counts as
    empty. Only these small columns are sorted, never the texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], n_shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
