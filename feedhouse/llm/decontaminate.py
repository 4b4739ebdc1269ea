"""Benchmark passages inside documents.

A window as long as a benchmark item is laid wherever a document shares a five-word
shingle with it; a passage similar to an item cannot avoid that. Windows and items get
SimHash fingerprints, which meet if one of their blocks is equal: with one block more than
``max_bits``, no pair within that many bits is missed. The pairs found are confirmed by the
exact weighted similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_scratch

SHINGLE = 5
SIMILARITY = 0.8
# Passages at similarity 0.8 differ in ten of 64 bits on average, by chance in up to twice as many.
MAX_BITS = 24
# Bits that stand for document ids: 64 to a row, they make 262,144 rows at most.
ID_BITS = 1 << 24
_WHITE = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    """The words of a text in lower case; none for a null or blank text."""
    trimmed = F.trim(F.lower(text), F.lit(_WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \t\n\x0b\f\r]+")).otherwise(F.array().cast("array<string>"))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle, an empty one has none."""
    run = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                      lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
    return (F.when(F.size(words) >= SHINGLE, run).when(F.size(words) > 0, F.array(F.xxhash64(words)))
            .otherwise(F.array().cast("array<bigint>")))


def _fingerprint(shingles: Column) -> Column:
    """The SimHash of an array of hashes: a bit is set if over half of them set it."""
    def ones(i: Column) -> Column:
        return F.aggregate(shingles, F.lit(0),
                           lambda n, h: n + F.call_function("getbit", h, i).cast("int"))

    def add(bits: Column, i: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("long"), i)
        return F.when(2 * ones(i) > F.size(shingles), bits.bitwiseOR(one)).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _blocks(fp: str, max_bits: int) -> Column:
    """The fingerprint cut into ``max_bits + 1`` blocks of nearly equal width."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return F.array(*[F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
                     for lo, hi in zip(edges, edges[1:])])


def _similarity(a: Column, b: Column) -> Column:
    """Shingles in common over shingles in either, each weighted by how often it occurs."""
    def times(shingles: Column, h: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == h))

    def total(pick) -> Column:
        return F.aggregate(F.array_union(a, b), F.lit(0), lambda s, h: s + pick(times(a, h), times(b, h)))

    return total(F.least) / total(F.greatest)


def _likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is among ``ids``, and some others, found without a shuffle of texts.

    Each id sets the bit its hash names. The bits are broadcast, as their size has a limit that no
    number of ids exceeds; the more ids there are, the more other rows are let through.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    group, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    bits = ids.groupBy(group.alias("id_group")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("id_bits"))
    return docs.withColumn("id_group", group).join(F.broadcast(bits), "id_group").filter(F.getbit("id_bits", bit) == 1)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """Per document and benchmark item it holds: the best window, its bits apart and similarity.

    ``start_word`` counts from 0. Case is ignored. Null and empty texts, on either side, match
    nothing; repeated items are reported under each id, repeated documents once.
    """
    shared_scratch(docs.sparkSession)
    # Shingles are computed below an aggregate, which stores them: read from a lambda further
    # up, an expression would be worked out again for every element.
    items = (benchmark.filter(F.col("item_id").isNotNull()).withColumn("words", _words(F.col("text")))
             .filter(F.size("words") > 0)
             .select("item_id", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("shingles"))
             .groupBy("item_id").agg(F.max(F.struct("n_words", "shingles")).alias("item")).select("item_id", "item.*"))
    seeds = (items.select("n_words", F.posexplode("shingles").alias("at", "h"))
             .groupBy("h").agg(F.collect_set(F.struct("n_words", "at")).alias("places")))
    # The words are a column of their own: an expression inside a lambda runs for each element.
    split = docs.select("doc_id", _words(F.col("text")).alias("words"))
    met = (split.select("doc_id", F.posexplode(_shingles(F.col("words"))).alias("pos", "h"))
           .join(seeds, "h").select("doc_id", "pos", F.explode("places").alias("p"))
           .select("doc_id", F.greatest(F.col("pos") - F.col("p.at"), F.lit(0)).alias("start_word"), "p.n_words")
           .groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("places")).checkpoint())
    # Few documents share a shingle with the benchmark; only their texts are sent to the places found.
    # The number of partitions is fixed, as a text turns into many windows: joined by the size of the
    # texts, they would need far more memory afterwards.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = (_likely_rows(docs.select("doc_id", "text"), met).select("doc_id", "text")
               .repartition(tasks, "doc_id").join(met, "doc_id")
               .select("doc_id", "places", _words(F.col("text")).alias("words"))
               .select("doc_id", "words", F.explode("places").alias("p"))
               .select("doc_id", "p.start_word", "p.n_words",
                       F.slice("words", F.col("p.start_word") + 1, F.col("p.n_words")).alias("words"))
               .select("doc_id", "start_word", "n_words", _shingles(F.col("words")).alias("shingles"))
               .groupBy("doc_id", "start_word", "n_words").agg(F.max("shingles").alias("shingles")))
    block = F.posexplode(_blocks("fp", max_bits)).alias("block", "bits")
    left = windows.withColumn("fp", _fingerprint(F.col("shingles"))).select("*", block)
    right = (items.withColumn("fp", _fingerprint(F.col("shingles")))
             .select("item_id", "n_words", F.col("shingles").alias("item_shingles"), F.col("fp").alias("item_fp"), block))
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp")))
    # A pair may share several blocks; it is kept in the first of them only.
    same = F.array_position(F.zip_with(_blocks("fp", max_bits), _blocks("item_fp", max_bits), lambda x, y: x == y),
                            True) - 1
    pairs = (left.join(right, ["n_words", "block", "bits"]).withColumn("bits_apart", apart)
             .filter((F.col("bits_apart") <= max_bits) & (same == F.col("block")))
             .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
             .filter(F.col("similarity") >= similarity))
    best = F.max_by(F.struct("start_word", "n_words", "bits_apart", "similarity"),
                    F.struct("similarity", -F.col("start_word")))
    return pairs.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; a null doc_id is always kept."""
    return docs.join(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
