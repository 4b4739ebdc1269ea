"""Removal of byte passages that an earlier document holds too.

A suffix array brings equal passages together by sorting. Only suffixes that can matter are
sorted: of every ``width`` bytes one gram is chosen by content, and the suffixes around it
count if that gram stands in two documents. They are range-partitioned by the gram, their
leading token, at splitters taken from a sample of the texts; each bucket sorts its
suffixes by multikey quicksort, and neighbours that agree in ``width`` bytes are compared by
document. A gram and all suffixes that begin around it fall between the same two splitters,
so no match crosses the boundary of a bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.blocks import (MESSAGE, answer_shared, ask_shared, block_documents, from_planes, messages, notes,
                                  own, planes, shared_bits, text_blocks)
from feedhouse.llm.repeated_passages import covered
from feedhouse.llm.tokens import BYTES, byte_values, chosen_grams

WIDTH = 50
GRAM = 16
# Texts sampled for the splitters, and the bytes read of each: the sample only balances buckets.
SAMPLED_TEXTS, SAMPLED_BYTES = 2_000, 1_000


def _leading(strings: np.ndarray) -> np.ndarray:
    """Rows of eight bytes as numbers that sort as the bytes do."""
    return np.ascontiguousarray(strings).view(">u8").ravel().astype(np.uint64)


def suffix_classes(strings: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Number equal rows of bytes alike, by multikey quicksort with eight bytes as one character.

    Every pass sorts by the next character, and only suffixes still tied take part. Rows of
    different ``group`` are apart from the start.
    """
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    keys = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    group = np.zeros(len(keys), dtype=np.int64) if group is None else group.copy()
    tied, used = np.arange(len(keys)), int(group.max(initial=0)) + 1
    for key in keys.T:
        order = np.argsort(key[tied], kind="quicksort")
        tied = tied[order[np.argsort(group[tied][order], kind="stable")]]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (group[tied][1:] != group[tied][:-1]) | (key[tied][1:] != key[tied][:-1])
        run = np.cumsum(new) - 1
        group[tied] = used + run
        used += len(tied)
        tied = tied[np.bincount(run)[run] > 1] if len(tied) else tied
    return group


class _Grams:
    """The chosen grams of one block's texts: where they stand and which windows they serve."""

    def __init__(self, table: pa.Table):
        self.ids, self.texts = block_documents(table)
        doc, at, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for i, text in enumerate(self.texts):
            grams = BYTES.windows(byte_values(text), GRAM)
            places = np.unique(chosen_grams(grams, WIDTH - GRAM + 1))
            doc.append(np.full(len(places), i))
            at.append(places)
            hashes.append(grams[places])
        self.doc, self.at, self.hashes = np.concatenate(doc), np.concatenate(at), np.concatenate(hashes)

    def ask(self, block: int, n: int) -> pa.Table:
        """Ask which grams stand in several documents."""
        order = np.lexsort((self.ids[self.doc], self.hashes))
        hashes, ids = self.hashes[order], self.ids[self.doc][order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
        last = np.append(first[1:], len(hashes)) - 1 if len(first) else first
        return messages([(own(block), block, b""), *ask_shared(block, hashes[first], ids[first] != ids[last], n)])

    def keep(self, shared: np.ndarray) -> None:
        """Forget the grams that are not marked."""
        self.doc, self.at, self.hashes = self.doc[shared], self.at[shared], self.hashes[shared]

    def surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct surroundings of the grams, the first document of each, and each gram's own.

        A row holds the bytes before and after a gram that its windows can reach, and how many
        of them belong to the text.
        """
        before, reach = WIDTH - GRAM, 2 * WIDTH - GRAM
        rows = np.zeros((len(self.at), reach + 2), dtype=np.uint8)
        edges = np.searchsorted(self.doc, np.arange(len(self.texts) + 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                data = np.frombuffer(bytes(before) + self.texts[i] + bytes(WIDTH), dtype=np.uint8)
                rows[a:b, :reach] = data[self.at[a:b, None] + np.arange(reach)]
                rows[a:b, reach] = np.minimum(self.at[a:b], before)
                rows[a:b, reach + 1] = np.minimum(len(self.texts[i]) - self.at[a:b], WIDTH)
        if not len(rows):
            return rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
        group = suffix_classes(rows)
        _, first, which = np.unique(group, return_index=True, return_inverse=True)
        return rows[first], _smallest(self.ids[self.doc], which, len(first)), which


def _smallest(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of each of ``n`` groups."""
    out = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(out, group, values)
    return out


def _packed(rows: np.ndarray, earliest: np.ndarray) -> bytes:
    """Surroundings and the first document of each, compressed, as one bucket gets them."""
    reach = rows.shape[1] - 2
    return (len(rows).to_bytes(4, "little") + planes(earliest) + rows[:, reach:].T.tobytes()
            + pa.compress(rows[:, :reach].tobytes(), codec="zstd", asbytes=True))


def _unpacked(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The surroundings and first documents that ``_packed`` wrote."""
    n, reach = int.from_bytes(body[:4], "little"), 2 * WIDTH - GRAM
    text = pa.decompress(body[4 + 10 * n:], decompressed_size=n * reach, codec="zstd", asbytes=True)
    lengths = np.frombuffer(body, dtype=np.uint8, offset=4 + 8 * n, count=2 * n).reshape(2, n).T
    return np.hstack([np.frombuffer(text, dtype=np.uint8).reshape(n, reach), lengths]), from_planes(body[4:4 + 8 * n], np.int64)


def _match_bucket(table: pa.Table) -> pa.Table:
    """For each surrounding of one bucket, a bit per window that an earlier document holds."""
    if table["bucket"][0].as_py() < 0:
        return table.select(["bucket", "block", "body"])
    before, reach = WIDTH - GRAM, 2 * WIDTH - GRAM
    bodies, firsts = zip(*(_unpacked(b) for b in table["body"].to_pylist()))
    sent, docs = np.concatenate(bodies), np.concatenate(firsts)
    # Surroundings that several blocks sent are sorted once, with their earliest document.
    _, first, which = np.unique(suffix_classes(sent), return_index=True, return_inverse=True)
    rows, earliest = sent[first], _smallest(docs, which, len(first))
    grams = suffix_classes(rows[:, before:before + GRAM])
    varied = np.flatnonzero(np.bincount(grams)[grams] > 1)
    found = np.zeros((len(rows), before + 1), dtype=bool)
    for offset in range(before + 1):
        fits = varied[(rows[varied, reach] >= offset) & (rows[varied, reach + 1] >= WIDTH - offset)]
        # Equal grams are known; what is left of the suffix is the bytes after and before them.
        rest = np.hstack([rows[fits, before + GRAM:reach - offset], rows[fits, before - offset:before]])
        _, same = np.unique(suffix_classes(rest, grams[fits]), return_inverse=True)
        found[fits, offset] = _smallest(earliest[fits], same, len(fits))[same] < earliest[fits]
    found = found[which] | (earliest[which] < docs)[:, None]
    parts = np.split(np.packbits(found, axis=1), np.cumsum([len(b) for b in bodies])[:-1])
    return messages([(bucket, block, p.tobytes()) for bucket, block, p in
                     zip(table["bucket"].to_pylist(), table["block"].to_pylist(), parts)])


def _splitters(docs: DataFrame, n: int) -> np.ndarray:
    """Leading bytes that part the chosen grams of a sample of texts into ``n`` ranges."""
    rows = (docs.select(F.substring("text", 1, SAMPLED_BYTES).alias("text")).filter(F.length("text") >= WIDTH)
            .orderBy(F.xxhash64("text")).limit(SAMPLED_TEXTS).collect())
    heads = [np.zeros(0, dtype=np.uint64)]
    for row in rows:
        text = row["text"].encode()
        at = np.unique(chosen_grams(BYTES.windows(byte_values(text), GRAM), WIDTH - GRAM + 1))
        heads.append(_leading(np.frombuffer(text, dtype=np.uint8)[at[:, None] + np.arange(8)]))
    heads = np.sort(np.concatenate(heads))
    return np.unique(heads[[len(heads) * i // n for i in range(1, n)]]) if len(heads) else heads


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a
    smaller doc_id; this is judged on the input. Null texts are empty, a null doc_id comes
    before all others, and rows that share a doc_id are one document in this comparison.
    """
    blocks, n = text_blocks(docs)
    grouped, splitters = blocks.groupBy("block"), _splitters(docs, n)
    before = WIDTH - GRAM

    def ask(table: pa.Table) -> pa.Table:
        return _Grams(table).ask(table["block"][0].as_py(), n)

    def deal(table: pa.Table, replies: pa.Table) -> pa.Table:
        grams, block = _Grams(table), table["block"][0].as_py()
        hashes = np.unique(grams.hashes)
        shared = shared_bits(notes(replies)[1])[np.searchsorted(hashes, grams.hashes)]
        grams.keep(shared)
        rows, earliest, which = grams.surroundings()
        bucket = np.searchsorted(splitters, _leading(rows[:, before:before + 8]), side="right")
        order = np.argsort(bucket, kind="stable")
        rows, earliest = rows[order], earliest[order]
        cuts = np.searchsorted(bucket[order], np.arange(len(splitters) + 2))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        # Documents and places as steps from the gram before, most of which are small.
        note = planes(np.concatenate([np.diff(grams.doc, prepend=0), np.diff(grams.at, prepend=0), rank[which]]).astype(np.int32))
        return messages([(own(block), block, note),
                         *((i, block, _packed(rows[a:b], earliest[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        ids, texts = block_documents(table)
        note, answers = notes(replies)
        bits = np.unpackbits(np.frombuffer(b"".join(answers), dtype=np.uint8).reshape(-1, -(-(before + 1) // 8)),
                             axis=1, count=before + 1).astype(bool)
        doc, at, which = from_planes(note, np.int32).reshape(3, -1).astype(np.int64)
        doc, at = np.cumsum(doc), np.cumsum(at)
        earliest = _smallest(ids[doc], which, len(bits))[which]
        edges, rows = np.searchsorted(doc, np.arange(len(texts) + 1)), []
        for i, (text, a, b) in enumerate(zip(texts, edges, edges[1:])):
            # A later document of the same block has the whole surroundings in common.
            found = bits[which[a:b]] | (earliest[a:b] < ids[i])[:, None]
            starts = (at[a:b, None] - np.arange(before + 1))[found]
            starts = np.unique(starts[(starts >= 0) & (starts <= len(text) - WIDTH)])
            gone = covered(starts, WIDTH, len(text))
            kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                         hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.table({"doc_id": pa.array(ids, mask=ids == np.iinfo(np.int64).min),
                         "n_bytes": pa.array(columns[0], pa.int64()), "n_removed": pa.array(columns[1], pa.int64()),
                         "n_spans": pa.array(columns[2], pa.int64()), "kept_sha256": pa.array(columns[3], pa.string())})

    answered = grouped.applyInArrow(ask, MESSAGE).groupBy("bucket").applyInArrow(answer_shared, MESSAGE)
    dealt = grouped.cogroup(answered.groupBy("block")).applyInArrow(deal, MESSAGE)
    matched = dealt.groupBy("bucket").applyInArrow(_match_bucket, MESSAGE)
    return grouped.cogroup(matched.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
