"""Runs of words that repeat with a period, such as a phrase said over and over.

A text is read word by word. The lag between a word and an earlier occurrence names a diagonal,
whose match length grows by one for every word that follows in step. A diagonal that stops
growing is a run if it matched long enough. Two rules keep the set of diagonals small and change
no result: a word counts as an occurrence only with the words before it, since every run matches
at least six words in a row, and a text with so many occurrences that this stays slow is searched
for its runs lag by lag, with the same outcome.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tokens import WORDS, word_hashes, word_spans

# A run is at least this many words long, and at least twice its period.
LEAST_LENGTH = 12
# The shortest match that such a run can leave on its diagonal.
SEED = LEAST_LENGTH // 2
# Occurrences per word beyond which a text is searched lag by lag.
DENSE = 40
# Multiples of lags compared at a time in such a text.
_PART = 1 << 18


def _long_enough(matched: int, lag: int) -> bool:
    return matched + lag >= max(LEAST_LENGTH, 2 * lag)


def _online(grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, lag) of each long enough diagonal, in the order in which they end.

    ``grams[i]`` stands for the ``SEED`` words from word i on, so a diagonal that matches m
    grams in a row matches m + SEED - 1 words.
    """
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    earlier: dict[int, list[int]] = {}
    active: dict[int, int] = {}
    last = -1
    for i in np.flatnonzero(times[which] > 1).tolist() + [len(grams) + 1]:
        before = earlier.setdefault(int(which[i]), []) if i < len(grams) else []
        grown = {}
        if i == last + 1:
            for at in before:
                grown[i - at] = active.pop(i - at, 0) + 1
        else:
            grown = {i - at: 1 for at in before}
        for lag, matched in active.items():
            words = matched + SEED - 1
            if _long_enough(words, lag):
                yield last + SEED - words - lag, words + lag, lag
        active, last = grown, i
        before.append(i)


def _by_lag(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The same for a text of many occurrences: every run of lag q covers two neighbouring multiples of q.

    How far the text matches itself from there, both ways, is found by halving on hashes of spans,
    for all multiples of one lag together; that is n log n comparisons in all.
    """
    n = len(words)
    sums = WORDS.sums(words)

    def reach(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words match from ``a`` and ``b`` on (step 1), or before them (step -1)."""
        low, high = np.zeros(len(a), dtype=np.int64), n - b if step > 0 else a.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            ends = (a + middle, b + middle) if step > 0 else (a, b)
            starts = (a, b) if step > 0 else (a - middle, b - middle)
            same = WORDS.spans(sums, starts[0], ends[0]) == WORDS.spans(sums, starts[1], ends[1])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    lags = np.arange(1, n // 2 + 1)
    multiples = (n - 1) // lags
    parts = np.split(lags, np.flatnonzero(np.diff(np.cumsum(multiples) // _PART)) + 1)
    for part in parts:
        times = multiples[part - 1]
        lag = np.repeat(part, times)
        a = (np.arange(len(lag)) - np.repeat(np.cumsum(times) - times, times)) * lag
        ahead, behind = reach(a, a + lag, 1), reach(a, a + lag, -1)
        found = ahead + behind + lag >= np.maximum(LEAST_LENGTH, 2 * lag)
        yield from set(zip((a - behind)[found].tolist(), (ahead + behind + lag)[found].tolist(), lag[found].tolist()))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word hashes, by start, then period.

    A run is a longest stretch of words in which words a period apart are equal; only its
    smallest period counts. Stretches found with a multiple of that period are the same ones.
    """
    grams = WORDS.windows(words, SEED)
    times = np.unique(grams, return_counts=True)[1]
    if not (times > 1).any():
        return []
    dense = int((times * (times - 1) // 2).sum()) > DENSE * len(grams)
    smallest: dict[tuple[int, int], int] = {}
    for start, length, lag in _by_lag(words) if dense else _online(grams):
        smallest[start, length] = min(lag, smallest.get((start, length), lag))
    return sorted((start, length, period) for (start, length), period in smallest.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(word for word, n in zip(words, np.cumsum(dropped)) if n == 0)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words) and ``collapsed``, the text without repetitions.

    Words are what ASCII white space separates. Null and empty texts have no runs and collapse to
    the empty text. Each row is handled by itself: repeated rows give repeated results, and columns
    of these names are replaced.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def compute(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for text in texts:
            data = (text or "").encode()
            found = find_runs(word_hashes(data, *word_spans(data)))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(collapse(data.split(), found).decode())
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*kept, compute(F.col("text")).alias("_run")).select(*kept, "_run.runs", "_run.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest of them, and digests of all runs and of the collapsed text.

    The longest run is the first of equal ones, with the smallest period; its columns are null
    without a run. ``exponent_milli`` is how often the period fits in, in thousandths.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_top.start").alias("start"), (-F.col("_top.n")).alias("length"),
        F.col("_top.period").alias("period"), F.expr("(-1000 * _top.n) div _top.period").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256")))
