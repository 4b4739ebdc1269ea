"""Groups of documents whose SimHash fingerprints differ in a few bits.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit segments.
The Manhattan distance of two such vectors never exceeds the number of differing bits, so
fingerprints within ``max_bits`` differ in that many segments at most. The segments are halved
in several ways, chosen so that one half at least has none of them. The counts in a half are
the cell of a grid: fingerprints meet in a cell, are compared by Manhattan distance, and the
remaining ones bit by bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.components import connected_components
from feedhouse.llm.simhash import simhash
from feedhouse.session import shared_scratch

_LOW_BITS = 0x5555555555555555
# A cell with more fingerprints is divided once more by the segments that may still differ.
CELL_LIMIT = 4_000


def _segment_counts(x):
    """The set bits of each two-bit segment, written as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of differing
    bits. Works on a long column and on a numpy array alike.
    """
    half = F.shiftright(x, 1) if isinstance(x, Column) else x >> 1
    if isinstance(x, Column):
        either, both = x.bitwiseOR(half).bitwiseAND(F.lit(_LOW_BITS)), x.bitwiseAND(half).bitwiseAND(F.lit(_LOW_BITS))
        return either.bitwiseOR(F.shiftleft(both, 1))
    return ((x | half) & _LOW_BITS) | ((x & half & _LOW_BITS) << 1)


def _distance(many: np.ndarray, one: np.int64) -> np.ndarray:
    """Differing bits; numpy counts the bits of signed numbers without their sign."""
    return np.bitwise_count((many ^ one).view(np.uint64))


def _halves(segments: list[int], most: int) -> list[list[int]]:
    """Halves of ``segments``: whichever ``most`` of these differ, one half has none of them.

    Places in the list are halved by whether they have an odd number of binary digits in common
    with a number below ``2 ** most``. Up to ``most`` places always fall on the same side for one
    such number, which leaves the other side free. Too few segments for that are dealt into two
    parts first, one of which has half of the differing ones at most.
    """
    if 1 << most > len(segments):
        return [half for part in (segments[::2], segments[1::2]) for half in _halves(part, most // 2)]
    return [[s for place, s in enumerate(segments) if (place & number).bit_count() % 2 == odd]
            for number in range(1, 1 << max(most, 1)) for odd in (0, 1)]


def _masks(halves: list[list[int]]) -> list[int]:
    """The bits of each half, as signed numbers."""
    masks = [sum(3 << (2 * s) for s in half) for half in halves]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _met(members: DataFrame) -> DataFrame:
    """Members of cells that hold two or more, with the number ``n`` in their cell."""
    return members.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("cell"))).filter("n > 1")


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one cell which are within reach of each other."""
    links, rest = [], np.unique(fps)
    counts = _segment_counts(rest)
    while len(rest) > 1:
        reached = [(rest[0], counts[0])]
        rest, counts = rest[1:], counts[1:]
        while reached and len(rest):
            at, at_counts = reached.pop()
            near = np.flatnonzero(_distance(counts, at_counts) <= max_bits)
            near = near[_distance(rest[near], at) <= max_bits]
            if len(near):
                links += [(int(at), int(x)) for x in rest[near]]
                reached += zip(rest[near], counts[near])
                rest, counts = np.delete(rest, near), np.delete(counts, near)
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fp`` values within ``max_bits`` bits.

    Not every pair is listed: a cell contributes one link less than it has members at most,
    and chains of links join what is joined by near pairs.
    """
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def forest(cells: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _forest(np.asarray(c, dtype=np.int64), max_bits)]
                          for c in cells])

    def joined(met: DataFrame) -> DataFrame:
        return met.groupBy("cell").agg(F.collect_list("fp").alias("fps")).select(F.explode(forest("fps")).alias("link"))

    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7")
    segments = list(range(32))
    halves = _halves(segments, max_bits)
    finer_halves = [_halves([s for s in segments if s not in half], max_bits) for half in halves]
    counts = _segment_counts(F.col("fp"))
    # A fixed number of partitions: joined to few, they would put all cells into a handful of tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = fingerprints.select("fp").repartition(tasks, "fp").distinct()
    # Cells are worked out again after the shuffle, which is cheaper than sending them along.
    cell = F.xxhash64("half", counts.bitwiseAND(F.get(F.lit(_masks(halves)).cast("array<long>"), F.col("half"))))
    met = _met(points.select("fp", F.explode(F.sequence(F.lit(0), F.lit(len(halves) - 1))).alias("half"))
               .repartition(cell).withColumn("cell", cell))
    # Members of a crowded cell agree in its half, so only the other half can tell them apart.
    masks = F.lit([_masks(h) for h in finer_halves]).cast("array<array<long>>")
    finer = (met.filter(F.col("n") > cell_limit)
             .select("fp", "cell", F.posexplode(F.get(masks, F.col("half"))).alias("finer", "mask"))
             .select("fp", F.xxhash64("cell", "finer", counts.bitwiseAND(F.col("mask"))).alias("cell")))
    links = joined(met.filter(F.col("n") <= cell_limit)).unionByName(joined(_met(finer)))
    return links.select("link.a", "link.b").distinct()


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its group.

    Equal fingerprints are one group, and so are fingerprints joined by chains of near ones.
    Texts without words share fingerprint zero and link like any other. A null doc_id takes
    part but never names a group, unless no other id is in it.
    """
    shared_scratch(docs.sparkSession)
    printed = docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")).checkpoint()
    roots = connected_components(fingerprint_links(printed, max_bits))
    placed = (printed.join(roots, printed["fp"] == roots["node"], "left")
              .select("doc_id", "fp", F.coalesce("root", "fp").alias("root")))
    named = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the document of the smallest id of each near group, columns unchanged."""
    groups = near_groups(docs, shingle, max_bits)
    copies = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_copy"]), "left_anti")
