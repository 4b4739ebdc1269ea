"""Texts in blocks that ask shared questions about their passages.

Documents are dealt into blocks of a few megabytes. A block hashes its passages in one go
and asks, for each distinct hash, whether other blocks have it too. Questions are grouped
by hash range, so a passage that a third of all documents share costs one entry per block,
and an answer is one bit. Every step depends on its input alone and can be run again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
MESSAGE = "bucket long, block long, body binary"
_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("body", pa.binary())])


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the ``block`` of each document, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block")), n


def block_documents(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and UTF-8 texts of a block in a fixed order; null ids sort first, null texts are empty."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    return ids, [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]


def messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else ([], [], []), _ARROW)], schema=_ARROW)


def planes(values: np.ndarray) -> bytes:
    """Whole numbers by bytes: the lowest byte of each number, then the next one of each, and so on.

    Bytes that hardly change lie together this way, and the compression of a shuffle takes them away.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def own(block: int) -> int:
    """The bucket in which a block leaves a note for itself."""
    return -1 - block


def notes(table: pa.Table) -> tuple[bytes, list[bytes]]:
    """A block's note to itself, and the answers in the order of their buckets."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["body"].to_pylist()))
    mine = [body for bucket, body in rows if bucket < 0]
    return (mine[0] if mine else b""), [body for bucket, body in rows if bucket >= 0]


def _cuts(hashes: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal hash ranges begins in sorted ``hashes``."""
    edges = [((i << 64) + n - 1) // n for i in range(1, n)]
    return np.concatenate(([0], np.searchsorted(hashes, np.array(edges, dtype=np.uint64)), [len(hashes)]))


def ask_shared(block: int, hashes: np.ndarray, already: np.ndarray, n: int) -> list[tuple[int, int, bytes]]:
    """Questions about sorted distinct ``hashes``; ``already`` marks those shared inside the block."""
    cuts = _cuts(hashes, n)
    return [(int(i), block, np.packbits(already[a:b]).tobytes() + planes(hashes[a:b]))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def answer_shared(table: pa.Table) -> pa.Table:
    """Answer one bucket: a bit per hash, set if another block has it or it was shared already."""
    if table["bucket"][0].as_py() < 0:
        return table.select(_ARROW.names).cast(_ARROW)
    hashes, marks, sizes = [], [], []
    for body in table["body"].to_pylist():
        n = len(body) * 8 // 65  # a bit and eight bytes each
        head = len(body) - 8 * n
        hashes.append(from_planes(body[head:], np.uint64))
        marks.append(np.unpackbits(np.frombuffer(body, dtype=np.uint8, count=head), count=n))
        sizes.append(n)
    _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = times > 1
    shared[which[np.concatenate(marks) > 0]] = True
    parts = np.split(shared[which], np.cumsum(sizes)[:-1])
    return messages([(bucket, block, np.packbits(p).tobytes() + bytes([-len(p) % 8])) for bucket, block, p in zip(
        table["bucket"].to_pylist(), table["block"].to_pylist(), parts)])


def shared_bits(answers: list[bytes]) -> np.ndarray:
    """The answers to a block's questions, in the order of its hashes."""
    bits = [np.unpackbits(np.frombuffer(a, dtype=np.uint8, count=len(a) - 1)) for a in answers]
    return np.concatenate([b[:len(b) - a[-1]] for a, b in zip(answers, bits)] or [np.zeros(0, np.uint8)]).astype(bool)
