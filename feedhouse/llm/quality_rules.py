"""Line-first quality rules.

Each line of a document is judged on its own: odd punctuation, navigation and boilerplate
lines are taken out, and a document that loses too much of its words that way is rejected.
Counts that describe the whole text (symbols, repeated lines and passages) come with it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.tokens import WORDS, word_hashes, word_spans

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MAX_LOST_PERCENT = 40

WHITE = " \t\n\x0b\x0c\r"
# Marks that no sentence needs; words full of them are markup, code or noise.
ODD_MARKS = SYMBOLS + "{}[]\\^~=_+"
SEPARATORS = "|>»·•"
_LOUD = re.compile(r"[!?](?=\s|$)")
# Phrases of page furniture and licence notes, in lower case.
BOILERPLATE = (
    "all rights reserved", "copyright (c)", "copyright ©", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "accept cookies", "accept all cookies", "sign up", "log in", "subscribe", "click here",
    "read more", "share this", "enable javascript", "licensed under", "spdx-license", "skip to content",
    "skip to main content")


def failed_rule(line: str, n_words: int) -> str | None:
    """The rule that takes ``line`` out, or null. Lines without a word always stay."""
    if not n_words:
        return None
    if 4 * sum(map(line.count, SEPARATORS)) >= max(n_words, 4):
        return "navigation"
    if 4 * sum(map(line.count, ODD_MARKS)) > n_words:
        return "punctuation"
    if n_words > 3 and ("!" in line or "?" in line) and 2 * len(_LOUD.findall(line)) > n_words:
        return "punctuation"
    if n_words <= 40:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def repeated_words(text: bytes, width: int = REPEAT_WINDOW) -> tuple[int, int]:
    """Words of the text, and words inside windows of ``width`` words that occur twice or more."""
    starts, ends = word_spans(text)
    n = len(starts)
    if n <= width:
        return n, 0
    _, which, times = np.unique(WORDS.windows(word_hashes(text, starts, ends), width), return_inverse=True,
                                return_counts=True)
    edges = np.zeros(n + 1, dtype=np.int64)
    repeated = np.flatnonzero(times[which] > 1)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + width, -1)
    return n, int((np.cumsum(edges[:-1]) > 0).sum())


def judge(text: str | None) -> tuple:
    """All counts and verdicts of one text, in the order of ``COLUMNS``."""
    text = text or ""
    n_words, n_repeat = repeated_words(text.encode())
    seen: set[str] = set()
    n_dup = n_lost = 0
    for line in text.split("\n"):
        if not line.strip(WHITE):
            continue
        n_dup += line in seen
        seen.add(line)
        in_line = len(line.split())
        if failed_rule(line, in_line):
            n_lost += in_line
    word_chars = len(text) - sum(map(text.count, WHITE))
    base_failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), n_dup, n_repeat, base_failed,
            not base_failed and 100 * n_lost <= MAX_LOST_PERCENT * n_words, n_lost)


COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "n_lost_words": "long"}


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed``, ``kept`` and the words lost with failed lines.

    A null text counts as empty and fails, as does every text under ten words. Repeated rows
    are judged alike; other columns of ``docs`` are left out.
    """

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()))
    def rules(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=list(COLUMNS))

    return docs.select("doc_id", rules("text").alias("_judged")).select("doc_id", "_judged.*")
