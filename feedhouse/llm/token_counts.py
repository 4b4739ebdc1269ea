"""Token counts of whole texts under a public tokenizer.

The tokenizer never joins characters across ASCII white space, so the count of a text is
the sum over its words, and each distinct word is encoded once per worker. Huge texts are
encoded in overlapping chunks: the two encodings of an overlap must share a word start,
which is where the chunks are spliced; an overlap without one is widened.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 32_768
OVERLAP = 256
# Distinct words remembered by a worker; beyond it the memory starts afresh.
REMEMBERED = 400_000
_WORD = re.compile(r"[^ \t\n\r]+")


class TokenCounter:
    """Counts tokens with the library, remembering the count of each word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set(words).difference(self._known))
        for i in range(0, len(new), 4096):
            part = new[i:i + 4096]
            self._known.update(zip(part, map(len, self._tokenizer.encode_batch_fast(part, add_special_tokens=False))))

    def count(self, text: str | None) -> int:
        """Tokens of one whole text (null counts as empty)."""
        if not text:
            return 0
        return self._count_chunks(text) if len(text) > CHUNK + OVERLAP else self._count_words(_WORD.findall(text))

    def _count_words(self, words: list[str]) -> int:
        try:
            return sum(map(self._known.__getitem__, words))
        except KeyError:
            self._learn(words)
            return sum(map(self._known.__getitem__, words))

    def _encode(self, text: str, start: int, end: int) -> tuple[list[int], list[str]]:
        """Offsets in ``text`` and texts of the words that ``[start, end)`` appears to hold."""
        found = list(_WORD.finditer(text, start, end))
        return [m.start() for m in found], [m.group() for m in found]

    def _count_chunks(self, text: str) -> int:
        total = start = 0
        while len(text) - start > CHUNK + OVERLAP:
            cut, width = start + CHUNK, OVERLAP
            while True:
                end = min(len(text), cut + width)
                offsets, words = self._encode(text, start, end)
                # The later chunk may open inside a word, so its first word proves nothing;
                # any other start that both encodings have is a boundary in the whole text.
                later, _ = self._encode(text, cut, end)
                common = set(offsets).intersection(later[1:])
                if common or end == len(text):
                    break
                width *= 2
            if not common:
                return total + self._count_words(words)
            splice = min(common)
            total += self._count_words(words[:offsets.index(splice)])
            start = splice
        return total + self._count_words(_WORD.findall(text, start))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of ``text`` under the tokenizer file at ``path``, on every worker."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(path).count, na_action=None).astype("int64")

    return count(text)


def document_tokens(docs, path: str, limit: int = 2048):
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    A null text counts as empty; an empty table gives no rows.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
