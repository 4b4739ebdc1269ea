"""Groups of documents that share most of their word shingles.

Documents are compared as sets of shingles, by the size of the intersection over that of the
union. MinHash values, taken in bands, bring candidates together: a pair at the least
similarity shares no band with a chance of one in two million. Candidates are then judged
value by value, a batch at a time: a pair is dropped as soon as the chance that it is similar
enough, given the agreeing values so far, falls below ``miss``. What survives is confirmed on
the full sets.

Each document is first compared with the few others that most of its bands name as their first
member, which ties a large group of copies together at the cost of a few pairs each. Only
members of a band that are still apart after that are compared with each other. Where there are
many, that happens in blocks that hold their full sets and give back no more links than it takes
to tie the block together, so a large group of loosely similar texts never becomes a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.components import connected_components
from feedhouse.llm.tokens import WORDS, scramble, word_hashes, word_spans
from feedhouse.session import shared_scratch

BANDS, ROWS = 48, 6
# Values compared before a pair is judged again.
BATCH = 32
# First members of bands that a document is compared with at first.
LEADERS = 3
# A band with more members that are apart is compared in blocks of about so many, with so many shingles in all.
CROWDED, BLOCK, BLOCK_SHINGLES = 40, 1000, 2_000_000
# Full sets that a Python worker holds at once.
HANDED_ON = 500
# Ids that are sent to every task, 8 bytes each; more of them are joined by a shuffle.
SENT_TO_ALL = 1_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles hashed at a time, which bounds the memory of a very long text.
_PART = 4096


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words than
    a shingle is one shingle; one without words, or null, has none.
    """
    data = (text or "").encode().lower()
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return np.unique(WORDS.windows(word_hashes(data, starts, ends), min(shingle, len(starts))))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the hash functions."""
    parts = (np.multiply.outer(_FACTORS, hashes[i:i + _PART]).min(axis=1) for i in range(0, len(hashes), _PART))
    return reduce(np.minimum, parts)


@lru_cache
def least_agreement(compared: int, similarity: float, miss: float) -> int:
    """The fewest agreeing values of ``compared`` with which a pair stays a candidate.

    With every similarity equally likely beforehand, the chance of ``similarity`` or more after
    k agreements is that of at most k successes in ``compared`` + 1 draws.
    """
    chance = 0.0
    for k in range(compared + 1):
        chance += comb(compared + 1, k) * similarity ** k * (1 - similarity) ** (compared + 1 - k)
        if chance >= miss:
            return k
    return compared


def still_possible(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Which rows of signatures may belong to sets of ``similarity`` or more; ``a`` may be a single row."""
    a = np.broadcast_to(a, b.shape)
    agreed, alive = np.zeros(len(b), dtype=np.int64), np.arange(len(b))
    for done in range(0, BANDS * ROWS, BATCH):
        batch = slice(done, done + BATCH)
        agreed[alive] += (a[alive, batch] == b[alive, batch]).sum(axis=1)
        alive = alive[agreed[alive] >= least_agreement(done + BATCH, similarity, miss)]
    possible = np.zeros(len(b), dtype=bool)
    possible[alive] = True
    return possible


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(len(column), BANDS * ROWS)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _set_name(hashes: np.ndarray) -> int:
    """A 64-bit name of a whole set: equal sets, and only they, share it."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _prints(text: Column, shingle: int) -> Column:
    """Of each text: its number of shingles, the name of the set, a byte of each value, and the band keys."""

    @F.pandas_udf("n_shingles long, node long, signature binary, bands array<long>")
    def compute(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text, shingle)
            if not len(hashes):
                rows.append((0, None, None, None))
                continue
            values = minhash(hashes)
            keys = scramble((values.reshape(BANDS, ROWS) * _KEY_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            rows.append((len(hashes), _set_name(hashes), scramble(values).astype(np.uint8).tobytes(), _signed(keys)))
        out = pd.DataFrame(rows, columns=["n_shingles", "node", "signature", "bands"])
        return out.astype({"node": "Int64"})

    return compute(text)


def _full_sets(nodes: DataFrame, docs: DataFrame, printed: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``shingles`` of the sets that ``nodes`` names. Of each, one text is read again."""
    holders = (printed.join(nodes.distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("_holder"))
               .select("_holder").distinct().checkpoint())
    if holders.count() <= SENT_TO_ALL:
        holders = F.broadcast(holders)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sets are larger than their texts, so they are handed on a few at a time.
        for batch in batches:
            for i in range(0, len(batch), HANDED_ON):
                sets = [shingle_hashes(t, shingle) for t in batch["text"].iloc[i:i + HANDED_ON]]
                yield pd.DataFrame({"node": [_set_name(s) for s in sets], "shingles": [_signed(s) for s in sets]})

    # Not a column function: Spark would also call that on all other texts, to filter out null names early.
    texts = docs.join(holders, docs["doc_id"].eqNullSafe(holders["_holder"]), "left_semi").select("text")
    return texts.mapInPandas(compute, "node long, shingles array<long>").dropDuplicates(["node"])


def _likely(pairs: DataFrame, points: DataFrame, percent: int, miss: float) -> DataFrame:
    """Pairs (a, b) that their sizes and signatures leave possible."""
    @F.pandas_udf("boolean")
    def possible(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(still_possible(_signatures(left), _signatures(right), percent / 100, miss))

    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("signature").alias(f"signature_{side}")), side)
    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.filter(sizes_fit).filter(possible("signature_a", "signature_b")).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, printed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    pairs = pairs.checkpoint()
    sets = _full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), docs, printed, shingle)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared, both = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return pairs.filter(100 * shared >= percent * (both - shared)).select("a", "b")


def tie_together(nodes: np.ndarray, roots: np.ndarray, blocks: np.ndarray, prints: np.ndarray, sets: list[np.ndarray],
                 percent: int, miss: float) -> list[tuple[int, int]]:
    """Links between similar sets with different roots, as few as tie together all that such links reach.

    With two different ``blocks``, only sets of one are compared with those of the other.
    """
    roots, sizes = roots.copy(), np.array([len(s) for s in sets])
    places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    held, two, found = np.zeros(sizes.sum(), dtype=bool), blocks.min() < blocks.max(), []
    for i in np.flatnonzero(blocks == blocks.min()):
        other = blocks != blocks[i] if two else np.arange(len(nodes)) > i
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(other & fits & (roots != roots[i]))
        near = near[still_possible(prints[i:i + 1], prints[near], percent / 100, miss)]
        held[places[i]] = True
        # The most similar ones first, as they make most of the others needless.
        for j in near[np.argsort((prints[near] != prints[i]).sum(axis=1), kind="stable")]:
            if roots[i] != roots[j]:
                shared = np.count_nonzero(held[places[j]])
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((nodes[i], nodes[j]))
                    roots[roots == roots[j]] = roots[i]
        held[places[i]] = False
    return found


def _across(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that tie together similar ``members`` of one band with different roots.

    ``members`` has band, blocks, node, root, signature and shingles. Each member goes to as many groups as
    its band has blocks, so that every two blocks meet in one group of bounded size.
    """
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        # A block that meets another one is not needed where the other has no members.
        if key[1] == key[2] or group["block"].nunique() > 1:
            nodes, roots, blocks = (group[c].to_numpy() for c in ("node", "root", "block"))
            found = tie_together(nodes, roots, blocks, _signatures(group["signature"]), list(group["shingles"]), percent, miss)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    dealt = (members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    groups = dealt.groupBy("band", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"))
    return groups.applyInPandas(compare, "a long, b long").distinct()


def set_groups(docs: DataFrame, shingle: int = 4, percent: int = 80, miss: float = 1e-7) -> DataFrame:
    """Per document: the size of its shingle set and the smallest doc_id of its group.

    Documents are linked when they share ``percent`` or more of their joint shingles, and a
    group is all that chains of links reach. Returns ``doc_id``, ``n_shingles``, ``component_id``
    and ``kept`` (the document names its group). Texts without words, and null ones, have no
    shingles and stand alone. Repeated rows are one group. A null doc_id takes part but names a
    group only if no other id is in it. Other columns are ignored; no rows give no rows.
    """
    shared_scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    printed = docs.select("doc_id", _prints(F.col("text"), shingle).alias("p")).select("doc_id", "p.*").checkpoint()
    points = printed.drop("doc_id").filter("n_shingles > 0").dropDuplicates(["node"]).checkpoint()

    members = points.select("node", "n_shingles", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = members.join(first.drop("n"), "band").checkpoint()
    named = met.filter("node <> first").groupBy("node", "first").agg(F.count(F.lit(1)).alias("n"))
    most = F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "first"))), 1, LEADERS)
    stars = named.groupBy("node").agg(most.alias("most")).select(F.col("node").alias("a"), F.explode("most.first").alias("b"))
    links = _confirmed(_likely(stars, points, percent, miss), docs, printed, shingle, percent).checkpoint()

    # Members of bands in which not all are linked yet.
    placed = (met.join(connected_components(links), "node", "left")
              .select("band", "node", "n_shingles", F.coalesce("root", "node").alias("root")))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    apart = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.count(F.lit(1)).alias("n"), blocks.alias("blocks"))
             .filter("low < high").drop("low", "high"))
    split = placed.drop("n_shingles").join(apart, "band").checkpoint()
    few = split.filter(F.col("n") <= CROWDED)
    pairs = (few.alias("x").join(few.alias("y"), "band").filter("x.root < y.root")
             .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    many = split.filter(F.col("n") > CROWDED)
    sets = _full_sets(many.select("node"), docs, printed, shingle).join(points.select("node", "signature"), "node")
    links = (links.unionByName(_confirmed(_likely(pairs, points, percent, miss), docs, printed, shingle, percent))
             .unionByName(_across(many.join(sets, "node"), percent, miss)))

    roots = connected_components(links)
    lowest = printed.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    by_node = lowest.join(roots, "node", "left").select("node", "low", F.coalesce("root", "node").alias("root"))
    names = by_node.groupBy("root").agg(F.min("low").alias("component_id"))
    # Stored, so that the join below is between two plain shuffles, which Spark can split at a hot key.
    named = by_node.join(names, "root").select("node", "component_id").checkpoint()
    out = printed.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))
