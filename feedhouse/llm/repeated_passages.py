"""Removal of word passages that occur more than once.

Whether a window of words repeats is asked at about a quarter of its length first, then at
twice that length, then in full: only windows whose shorter part repeats are extended. The
shorter part is chosen by content, so equal windows ask about equal parts and neighbouring
windows mostly share one, which keeps the first and largest round small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedhouse.llm.blocks import (MESSAGE, answer_shared, ask_shared, block_documents, messages, notes, own,
                                  shared_bits, text_blocks)
from feedhouse.llm.tokens import WORDS, chosen_grams, word_hashes, word_spans

WINDOW = 35


def lengths(window: int) -> list[int]:
    """The lengths at which repeats are looked for, each twice the last, up to ``window``."""
    return sorted({-(-window // 4), -(-window // 2), window})


class _Block:
    """The texts of one block and the windows that may still repeat."""

    def __init__(self, table: pa.Table, window: int, note: bytes | None):
        self.ids, self.texts = block_documents(table)
        self.window = window
        self.spans = [word_spans(t) for t in self.texts]
        counts = np.array([max(0, len(s) - window + 1) for s, _ in self.spans], dtype=np.int64)
        self.edges = np.concatenate(([0], np.cumsum(counts)))
        self.alive = (np.ones(self.edges[-1], dtype=bool) if note is None else
                      np.unpackbits(np.frombuffer(note, dtype=np.uint8), count=self.edges[-1]).astype(bool))
        self._words: dict[int, np.ndarray] = {}

    def _judge(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Part hashes by living window, and by the place where a part stands."""
        by_window, by_place = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
        for i, (text, (starts, ends)) in enumerate(zip(self.texts, self.spans)):
            alive = self.alive[self.edges[i]:self.edges[i + 1]]
            if alive.any():
                if i not in self._words:
                    self._words[i] = word_hashes(text, starts, ends)
                hashes = WORDS.windows(self._words[i], length)
                at = (np.arange(len(hashes)) if length == self.window else
                      chosen_grams(hashes, self.window - length + 1))[alive]
                by_window.append(hashes[at])
                by_place.append(hashes[np.unique(at)])
        return np.concatenate(by_window), np.concatenate(by_place)

    def settle(self, length: int, answers: list[bytes]) -> None:
        """Keep the windows whose part of ``length`` words was found to repeat."""
        parts, _ = self._judge(length)
        self.alive[self.alive] = shared_bits(answers)[np.searchsorted(np.unique(parts), parts)] if len(parts) else False

    def ask(self, block: int, length: int, n: int) -> pa.Table:
        """Ask about the parts of this length, and note which windows are alive.

        One part serves several windows around it, so its places are counted, not its windows.
        """
        hashes, times = np.unique(self._judge(length)[1], return_counts=True)
        return messages([(own(block), block, np.packbits(self.alive).tobytes()),
                         *ask_shared(block, hashes, times > 1, n)])

    def results(self) -> pa.Table:
        """Each document without the words that a repeated window covers."""
        rows = []
        for i, (text, (starts, ends)) in enumerate(zip(self.texts, self.spans)):
            gone = covered(np.flatnonzero(self.alive[self.edges[i]:self.edges[i + 1]]), self.window, len(starts))
            kept = text.split() if len(starts) else []
            if gone.any():
                kept = [w for w, g in zip(kept, gone.tolist()) if not g]
            rows.append((len(starts), int(gone.sum()), b" ".join(kept).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": pa.array(self.ids, mask=self.ids == np.iinfo(np.int64).min),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.string())})


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``width`` that begins at one of ``starts``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept_text``, the words left, space-joined.

    A word goes if it lies in ``window`` consecutive words that also start anywhere else, in
    the same document or another; this is judged on the input. Null texts have no words.
    """
    blocks, n = text_blocks(docs)
    grouped, steps = blocks.groupBy("block"), lengths(window)

    def first(table: pa.Table) -> pa.Table:
        return _Block(table, window, None).ask(table["block"][0].as_py(), steps[0], n)

    def extend(length: int, longer: int | None):
        def step(table: pa.Table, replies: pa.Table) -> pa.Table:
            note, answers = notes(replies)
            block = _Block(table, window, note)
            block.settle(length, answers)
            return block.ask(table["block"][0].as_py(), longer, n) if longer else block.results()

        return step

    asked = grouped.applyInArrow(first, MESSAGE)
    for length, longer in zip(steps, [*steps[1:], None]):
        answered = asked.groupBy("bucket").applyInArrow(answer_shared, MESSAGE)
        asked = grouped.cogroup(answered.groupBy("block")).applyInArrow(
            extend(length, longer), MESSAGE if longer else "doc_id long, n_words long, n_removed long, kept_text string")
    return asked
