"""N-best segmentation of text into the pieces of a SentencePiece vocabulary, and back.

All ways to cut a word into pieces form a lattice. A forward Viterbi pass finds the best
score from the start to every position; searching backward from the end, that score is the
exact cost of what is left, so A* meets the segmentations in order and never leaves the
paths it returns. No piece goes on past a word into the next space, so the best
segmentations of a text combine those of its words, and each distinct word is searched once.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 150_000
# New units are learned together, and results handed on, for so many characters of text; longer
# units than BULK_LENGTH are learned singly.
TOGETHER = 2_000_000
BULK_LENGTH, BULK_CELLS = 32, 1_000_000
FAR = 1 << 60
# Characters whose steps in the tree of pieces stand in a table; those of others are searched.
COMMON = 256
# A unit ends before a space, around a line end, and between a Latin letter and a mark that
# follows it: no piece of the vocabulary spans those places, which is checked on loading.
_LATIN = "A-Za-z\u00c0-\u024f"
_UNIT = re.compile(f" *[{_LATIN}]+(?=[ .,;:!?\n]|$)|\n| *[^ \n]+| +")
_SPANNING = re.compile(f"[{_LATIN}][.,;:!?]|\n")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def _cost(rank: int) -> int:
    return round(1e6 * math.log(rank + 2))


class Pieces:
    """A piece vocabulary with a cost for each piece.

    The vocabulary lists its pieces from frequent to rare, so the cost of a piece is the
    logarithm of its rank (Zipf's law), in whole millionths so that sums are exact.
    Characters without a piece fall back to bytes.
    """

    def __init__(self, path: str, n_best: int):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._n_best = n_best
        self.names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self._bytes = {int(m[1], 16): i for i, p in enumerate(self.names) if (m := _BYTE.fullmatch(p))}
        plain = [i for i, p in enumerate(self.names)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._ids = {self.names[i]: (i, _cost(rank)) for rank, i in enumerate(plain)}
        self._byte_cost = _cost(len(self.names))
        self._longest = max(map(len, self._ids))
        if any(SPACE in p.lstrip(SPACE) or _SPANNING.search(p) for p in self._ids):
            raise ValueError("a piece of this vocabulary spans several words")
        self._known: dict[str, tuple[bytes, int, float]] = {}
        self._searched: dict[str, list[tuple[int, tuple[int, ...]]]] = {}

    def lattice(self, unit: str) -> tuple[list[int], list[list[tuple[int, int, tuple[int, ...]]]]]:
        """Best costs from the start to each position, and the pieces that end there."""
        shown = unit.replace(SPACE, "\0").replace(" ", SPACE)
        best, ending = [0] + [math.inf] * len(unit), [[] for _ in range(len(unit) + 1)]
        ids, longest = self._ids, self._longest
        for end in range(1, len(unit) + 1):
            low = math.inf
            for start in range(max(0, end - longest), end):
                if found := ids.get(shown[start:end]):
                    ending[end].append((start, found[1], (found[0],)))
                    if (cost := best[start] + found[1]) < low:
                        low = cost
            if not ending[end] or ending[end][-1][0] != end - 1:
                raw = unit[end - 1].encode("utf-8", "surrogatepass")
                cost = self._byte_cost * len(raw)
                ending[end].append((end - 1, cost, tuple(self._bytes[b] for b in raw)))
                low = min(low, best[end - 1] + cost)
            best[end] = low
        return best, ending

    def search(self, unit: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` cheapest segmentations of one unit, as (cost, piece ids)."""
        best, ending = self.lattice(unit)
        # Entries: estimate of the whole, newest first, position, cost so far, pieces behind it.
        queue, pushed, out = [(best[-1], 0, len(unit), 0, None)], 0, []
        while queue and len(out) < n:
            estimate, _, at, cost, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((cost, tuple(ids)))
                continue
            for start, step, ids in ending[at]:
                pushed -= 1
                heapq.heappush(queue, (cost + step + best[start], pushed, start, cost + step, (ids, path)))
        return out

    def _learn(self, units: list[str]) -> None:
        """Remember of each unit its best ids, their cost and the gap to the next best.

        The cheapest entry that the search leaves in its queue is the cost of the second
        segmentation. All units of one length are searched together.
        """
        by_length: dict[int, list[str]] = {}
        for unit in units:
            by_length.setdefault(len(unit), []).append(unit)
        for length, same in by_length.items():
            if length > BULK_LENGTH:
                self._learn_singly(same)
                continue
            together = BULK_CELLS // length ** 2
            for i in range(0, len(same), together):
                self._learn_together(same[i:i + together], length)

    def _learn_singly(self, units: list[str]) -> None:
        for unit in units:
            found = self.search(unit, 2)
            gap = found[1][0] - found[0][0] if len(found) > 1 else math.inf
            self._known[unit] = (np.array(found[0][1], dtype=np.int32).tobytes(), found[0][0], gap)

    def _learn_together(self, units: list[str], length: int) -> None:
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, length)
        spelled = (self._step(np.zeros(chars.size, dtype=np.int64), chars.ravel())[1] >= 0).reshape(chars.shape).all(axis=1)
        if not spelled.all():  # characters that fall back to bytes
            self._learn_singly([u for u, ok in zip(units, spelled) if not ok])
            units, chars = [u for u, ok in zip(units, spelled) if ok], chars[spelled]
        # The piece of each unit between two positions, by its end and its start; all are read on side by side.
        pieces = np.full((len(units), length + 1, length), -1, dtype=np.int32)
        rows, starts = (x.ravel() for x in np.indices(chars.shape))
        node = np.zeros(chars.size, dtype=np.int64)
        for size in range(1, length + 1):
            node, ids = self._step(node, chars[rows, starts + size - 1])
            ends = ids >= 0
            pieces[rows[ends], starts[ends] + size, starts[ends]] = ids[ends]
            on = (node >= 0) & (starts + size < length)
            rows, starts, node = rows[on], starts[on], node[on]
        best = np.full((len(units), length + 1), FAR)
        best[:, 0] = 0
        for end in range(1, length + 1):
            best[:, end] = (best[:, :end] + self._costs[pieces[:, end, :end]]).min(axis=1)
        path, gap = self._search_together(best, pieces)
        used = path >= 0
        raw, stops = path[used].tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
        begin = 0
        for unit, stop, cost, more in zip(units, stops, best[:, length].tolist(), gap.tolist()):
            self._known[unit] = (raw[begin:stop], cost, more if more < FAR // 2 else math.inf)
            begin = stop

    def _search_together(self, best: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``search`` for many units of one length, each with a queue of its own, up to its first segmentation.

        Returns the piece that begins at each position, or -1, and the gap to the second segmentation.
        """
        units, length = len(best), best.shape[1] - 1
        path, gap = np.full((units, length), -1, dtype=np.int32), np.full(units, FAR)
        # Units still searched, their queues, and the entry, position and cost taken from each last.
        live, queue = np.arange(units), np.zeros((units, 0), dtype=np.int64)
        at, cost, taken = np.full(units, length), np.zeros(units, dtype=np.int64), [np.full(units, length)]
        while len(live):
            # Each step adds an entry for every start, so an entry's number tells its position and its step.
            ids = pieces[live, at]
            estimate = np.where(ids >= 0, cost[:, None] + self._costs[ids] + best[live, :length], FAR)
            queue, row = np.hstack([queue, estimate]), np.arange(len(live))
            entry = queue.shape[1] - 1 - queue[:, ::-1].argmin(axis=1)  # of equal ones the newest
            at = entry % length
            cost = queue[row, entry] - best[live, at]
            queue[row, entry] = FAR
            taken.append(np.zeros(units, dtype=np.int64))
            taken[-1][live] = entry
            ended = at == 0
            done, last = live[ended], entry[ended]
            gap[done] = queue[ended].min(axis=1) - cost[ended]
            steps = np.stack(taken)
            while len(done):
                step, start = last // length, last % length
                before = steps[step, done]
                end = np.where(step > 0, before % length, length)
                path[done, start] = pieces[done, end, start]
                done, last = done[step > 0], before[step > 0]
            live, queue, at, cost = live[~ended], queue[~ended], at[~ended], cost[~ended]
        return path, gap

    def forget(self) -> None:
        """Free the memory that the units of former texts take."""
        self._known.clear()
        self._searched.clear()

    def _step(self, node: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one character in the tree of pieces: the next node and the piece that ends there, or -1."""
        edges, targets, ends, table = self._tree
        after = table[node, np.minimum(char, COMMON)]
        rare = np.flatnonzero(char >= COMMON)
        if len(rare):
            key = (node[rare] << 21) | char[rare]
            at = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            after[rare] = np.where(edges[at] == key, targets[at], -1)
        return after, ends[after]

    @cached_property
    def _tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tree of pieces, spaces written as such.

        Its edges as sorted (node, character) keys with their targets, the piece that ends at each
        node, and the targets of common characters by node. The last entries stand for no node.
        """
        nodes: dict[int, int] = {}
        ended: dict[int, int] = {}
        for name, (i, _) in self._ids.items():
            node = 0
            for char in name.replace(SPACE, " "):
                node = nodes.setdefault((node << 21) | ord(char), len(nodes) + 1)
            ended[node] = i
        edges = np.array(sorted(nodes), dtype=np.int64)
        targets = np.array([nodes[k] for k in edges.tolist()], dtype=np.int64)
        ends = np.full(len(nodes) + 2, -1, dtype=np.int32)
        ends[list(ended)] = list(ended.values())
        table = np.full((len(nodes) + 1, COMMON + 1), -1, dtype=np.int32)
        common = edges & ((1 << 21) - 1) < COMMON
        table[edges[common] >> 21, edges[common] & ((1 << 21) - 1)] = targets[common]
        return edges, targets, ends, table

    @cached_property
    def _costs(self) -> np.ndarray:
        """The cost of each piece; the last entry stands for no piece."""
        costs = np.full(len(self.names) + 1, FAR)
        for i, cost in self._ids.values():
            costs[i] = cost
        return costs

    def encode(self, text: str) -> list[tuple[int, np.ndarray]]:
        """The best segmentations of a whole text, cheapest first, as (cost, ids).

        As the library does, one space is put before the text. Equal costs keep the order in
        which the search meets them.
        """
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[tuple[int, np.ndarray]]]:
        """``encode`` for many texts, whose new units are learned together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(_UNIT.findall(" " + text))
            size += len(text)
            if size > TOGETHER:
                yield from self._encode_units(waiting)
                waiting, size = [], 0
        yield from self._encode_units(waiting)

    def _encode_units(self, texts: list[list[str]]) -> Iterator[list[tuple[int, np.ndarray]]]:
        if len(self._known) > REMEMBERED:
            self.forget()
        self._learn(list(set().union(*texts).difference(self._known)))
        for names in texts:
            units = [self._known[u] for u in names]
            parts, costs, gaps = zip(*units)
            out = [(sum(costs), np.frombuffer(b"".join(parts), dtype=np.int32))]
            if self._n_best > 1:
                out += self._alternatives(names, parts, costs, gaps)
            yield out

    def _alternatives(self, names: list[str], parts: tuple, costs: tuple, gaps: tuple) -> list[tuple[int, np.ndarray]]:
        """The second to n-th best segmentation of a text."""
        # Only the n - 1 units with the nearest alternatives can differ from the best.
        if self._n_best == 2:
            near = [gaps.index(min(gaps))]
        else:
            near = heapq.nsmallest(self._n_best - 1, range(len(gaps)), key=gaps.__getitem__)
        ways = [(0, ())]
        for i in near:
            if names[i] not in self._searched:
                self._searched[names[i]] = self.search(names[i], self._n_best)
            choices = [(c - costs[i], ids) for c, ids in self._searched[names[i]]]
            ways = heapq.nsmallest(self._n_best, ((a + b, way + (((i, ids),) if k else ()))
                                                  for a, way in ways for k, (b, ids) in enumerate(choices)),
                                   key=lambda w: w[0])
        out = []
        for extra, way in ways[1:]:
            other = list(parts)
            for i, ids in way:
                other[i] = np.array(ids, dtype=np.int32).tobytes()
            out.append((sum(costs) + extra, np.frombuffer(b"".join(other), dtype=np.int32)))
        return out

    def decode(self, ids) -> str:
        """The text of a segmentation; ``decode(encode(text))`` is the text itself."""
        raw = b"".join(self._piece_bytes[np.asarray(ids, dtype=np.int64)].tolist())
        return raw.decode("utf-8", "surrogatepass")[1:]

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        value = {i: bytes([b]) for b, i in self._bytes.items()}
        return np.array([value.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.names)], dtype=object)


@lru_cache(maxsize=2)
def _pieces(path: str, n_best: int) -> Pieces:
    return Pieces(path, n_best)


def encode_pieces(docs: DataFrame, path: str, n_best: int = 1) -> DataFrame:
    """Add ``piece_ids``, ``other_piece_ids``, ``piece_costs`` and ``round_trip`` to ``docs``.

    ``piece_ids`` is the best segmentation, ``other_piece_ids`` the next best ones up to
    ``n_best`` in all (fewer if there are no more), ``piece_costs`` the costs of all of them, and
    ``round_trip`` tells whether each decodes to the text. A null text counts as empty. Columns
    of these names are replaced.
    """

    names = ["piece_ids", "other_piece_ids", "piece_costs", "round_trip"]

    @F.pandas_udf("piece_ids array<int>, other_piece_ids array<array<int>>, piece_costs array<double>, round_trip boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(path, n_best)
        for batch in batches:
            texts, rows, size = [text or "" for text in batch], [], 0
            for text, found in zip(texts, pieces.encode_all(texts)):
                ways = [ids for _, ids in found]
                rows.append((ways[0], ways[1:], [cost / 1e6 for cost, _ in found],
                             all(pieces.decode(ids) == text for ids in ways)))
                size += len(text)
                if size > TOGETHER:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)
        # The worker lives on and may next do something else that needs the memory.
        pieces.forget()

    found = docs.select(F.struct("*").alias("doc"), encode("text").alias("found"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {c: F.col("found")[c] for c in names}
    return found.select(*[value.alias(c) for c, value in columns.items()])


def decode_pieces(ids: Column, path: str) -> Column:
    """The text of an array of piece ids, as a column."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        pieces = _pieces(path, 1)
        return pd.Series([None if r is None else pieces.decode(r) for r in rows], dtype="object")

    return decode(ids)
