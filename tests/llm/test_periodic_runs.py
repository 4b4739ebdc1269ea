"""Runs of repeating words, against a search of every lag."""

from __future__ import annotations

import random

import numpy as np

from feedhouse.llm import periodic_runs
from feedhouse.llm.tokens import WORDS, scramble


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i - q, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    """A short sequence over few words, with stretches that repeat."""
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 20])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(3) if words else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 12)
        for i in range(start + period, min(len(words), start + rng.randrange(50))):
            words[i] = words[i - period]
    return words


def test_both_searches_find_every_run():
    rng = random.Random(2)
    for _ in range(800):
        words = made_up_words(rng)
        hashes = scramble(np.array(words, dtype=np.uint64) + np.uint64(9))
        assert periodic_runs.find_runs(hashes) == brute_force(words)
        for found in (periodic_runs._by_lag(hashes), periodic_runs._online(WORDS.windows(hashes, periodic_runs.SEED))):
            stretches: dict[tuple[int, int], int] = {}
            for start, length, lag in found:
                stretches[start, length] = min(lag, stretches.get((start, length), lag))
            assert sorted((s, n, p) for (s, n), p in stretches.items()) == brute_force(words)


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs(np.full(30_000, 7, dtype=np.uint64)) == [(0, 30_000, 1)]


def test_texts_are_collapsed_to_one_period(spark):
    said = "buy it now é " * 5
    rows = [(1, "so " + said + "end", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "a b c\td", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = sorted(periodic_runs.periodic_runs(docs).collect(), key=lambda r: r.doc_id)
    assert [r.collapsed for r in out] == ["so buy it now é end", "", "", "", "a b c d"]
    assert [tuple(x) for x in out[0].runs] == [(1, 20, 4)] and not out[1].runs
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(report[1])[1:6] == (1, 1, 20, 4, 5000) and tuple(report[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
