"""Removal of repeated lines, copies with one word changed included.

Equal lines meet by their hash, whatever their length. Lines within one word of each other
(changed, added or left out) become equal once that word is deleted, so one-word deletions
are emitted as hashed keys and equal keys meet. Only lines that share half their words with
another line can have such a partner; only those emit keys, and only for words outside the
shared half. The earliest line, by doc_id and position, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.session import run_folder

# One word in five is the largest share of a line that may differ; equal lines need no minimum.
MIN_WORDS = 5
_WHITE = " \t\n\x0b\f\r"


def _key() -> Column:
    """A 128-bit key of ``line``."""
    return F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that holds a word, with its place, its number of words and a 128-bit key.

    ``whole`` is a hash of the text, which tells apart rows that share a doc_id.
    """
    at = docs.select("doc_id", F.xxhash64("text").alias("whole"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (at.filter(F.ltrim("line", F.lit(_WHITE)) != "")
            .withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
            .withColumn("key", _key()))


def _half_keys() -> Column:
    """Hashes of the first and last half of a line, for its own length and for one word less.

    If one word differs, one of the halves does not hold it. The lowest bit tells the last half
    from the first.
    """
    halves = [F.floor(F.col("n") / 2).cast("int"), F.floor((F.col("n") - 1) / 2).cast("int")]
    keys = []
    for h in halves:
        for last, side in enumerate((h, -h)):
            half = F.xxhash64(F.call_function("substring_index", F.col("line"), F.lit(" "), side))
            keys.append(half.bitwiseAND(F.lit(-2)).bitwiseOR(F.lit(last)))
    return F.array_distinct(F.array(*keys))


def _hopeful_lines(docs: DataFrame, distinct: DataFrame, folder: str) -> DataFrame:
    """The distinct lines that share half their words with another, numbered in order of their places.

    ``front`` and ``back`` tell which half is shared.
    """
    halves = distinct.select("first.doc_id", "first.line_no", "key.a", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    hopeful = halves.join(shared, "half").groupBy("doc_id", "line_no", "a").agg(
        F.bool_or(F.col("half") % 2 == 0).alias("front"), F.bool_or(F.col("half") % 2 != 0).alias("back"))
    # Each line is fetched once, from the document that has it first. The join is a merge at every
    # size, so that disk and time grow in step with the input.
    wanted = hopeful.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "a", "front", "back")).alias("w"))
    fetched = (docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
               .select("doc_id", F.split("text", "\n").alias("all"), F.explode("w").alias("w"))
               .select("doc_id", "w.*", F.get("all", F.col("w.line_no")).alias("line"))
               .filter(F.xxhash64("line") == F.col("a")))
    numbered = fetched.drop("a").orderBy("doc_id", "line_no").withColumn("id", F.monotonically_increasing_id())
    return _stored(numbered, f"{folder}/lines")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _variants(lines: DataFrame) -> DataFrame:
    """The hashed keys of each line: itself, and for words outside its shared half the line without it.

    A deletion is keyed twice: alone, to meet a line that never had the word, and with its
    position, to meet a line that has another word there. ``kind`` is 0 for a whole line, 1 for
    a deletion and 2 for one with its position.
    """
    words = lines.select("id", "front", "back", F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words"))
    n = F.size("words")
    half = F.floor((n - 1) / 2).cast("int")
    places = F.sequence(F.when(F.col("back"), 1).otherwise(half + 1), F.when(F.col("front"), n).otherwise(n - half))

    def without(i: Column) -> Column:
        return F.xxhash64(F.concat(F.slice("words", F.lit(1), i - 1), F.slice("words", i + 1, n)))

    parts = words.select("id", F.explode(F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("v")))).alias("p"))
    keyed = parts.select("id", F.explode(F.array(
        F.struct(F.lit(1).alias("kind"), F.col("p.v").alias("variant")),
        F.struct(F.lit(2).alias("kind"), F.xxhash64("p.v", "p.place").alias("variant")))).alias("k")).select("id", "k.*")
    return keyed.unionByName(words.select("id", F.lit(0).alias("kind"), F.xxhash64("words").alias("variant")))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two different arrays of words are equal but for one word changed, added or left out."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = [F.slice(x, at + F.when(F.size(x) >= F.size(y), 1).otherwise(0), F.size(x)) for x, y in ((a, b), (b, a))]
    return F.when(at > 0, (F.abs(F.size(a) - F.size(b)) <= 1) & (rest[0] == rest[1])).otherwise(False)


def near_repeats(docs: DataFrame, distinct: DataFrame, folder: str) -> DataFrame:
    """Keys of distinct lines that have an earlier line within one word of them."""
    lines = _hopeful_lines(docs, distinct, folder)
    found = _stored(_variants(lines), f"{folder}/variants")  # read twice, and costly to hash
    # Equal keys meet through the earliest line of each kind, so a group never forms pairs.
    of_kind = [F.when(F.col("kind") == kind, F.col("id")) for kind in range(3)]
    earliest = found.groupBy("variant").agg(
        *[F.min(ids).alias(name) for ids, name in zip(of_kind, ("whole", "part", "changed"))],
        F.max(of_kind[2]).alias("last_changed")).filter("changed < last_changed OR (whole IS NOT NULL AND part IS NOT NULL)")
    partner = F.when(F.col("kind") == 0, F.col("part")).when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("changed"))
    pairs = (found.join(earliest.drop("last_changed"), "variant").select("id", partner.alias("other"))
             .filter("other < id").distinct())
    place, words = F.struct("doc_id", "line_no").alias("place"), F.split("line", " ").alias("words")
    texts = lines.select("id", place, words, _key().alias("key"))
    others = lines.select(F.col("id").alias("other"), place.alias("other_place"), words.alias("other_words"))
    return (pairs.join(texts, "id").join(others, "other").filter(F.col("other_place") < F.col("place"))
            .filter(_one_word_apart(F.col("words"), F.col("other_words"))).select("key").distinct())


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed_lines``.

    A line is taken out if an earlier line equals it or, from ``min_words`` words on, differs
    from it by one word; this is judged on the input, whatever becomes of the earlier line.
    Blank lines always stay. Null texts stay null. Rows that share a doc_id count as one document,
    so lines at the same place of theirs are not compared; those without a doc_id come first, and only equal lines are sought in them. A column named
    ``n_removed_lines`` is replaced; other columns stay as they are, whatever their names.
    """
    folder = run_folder(docs.sparkSession, "lines")
    lines = _lines(docs)
    # A line without halves meets its equals only.
    halves = F.when(F.col("n") >= min_words, _half_keys()).alias("halves")
    distinct = _stored(lines.select("doc_id", "line_no", "key", halves).groupBy("key").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("times"),
        F.first("halves").alias("halves")), f"{folder}/distinct")
    near = near_repeats(docs, distinct, folder).withColumn("near", F.lit(True))
    # Only lines that occur again, or are near an earlier one, can lose a place.
    judged = distinct.select("key", "first", "times").join(near, "key", "left").filter("times > 1 OR near")
    removed = (lines.select("doc_id", "whole", "line_no", "key").join(judged, "key")
               .filter(F.col("near").isNotNull() | ~F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
               .groupBy("doc_id", "whole").agg(F.collect_set("line_no").alias("gone")))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(removed, rows["doc.doc_id"].eqNullSafe(removed["doc_id"])
                       & (F.xxhash64(rows["doc.text"]) == removed["whole"]), "left").select(
        "doc", "gone", F.when(F.col("gone").isNotNull(), F.split("doc.text", "\n")).alias("all"))
    # Line numbers are subtracted as sets, which takes linear time in texts of any length.
    left = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda i: F.get("all", i)), "\n")
    columns = {c: F.col("doc")[c] for c in docs.columns}
    columns["text"] = F.when(F.col("gone").isNull(), columns["text"]).otherwise(kept)
    columns["n_removed_lines"] = F.coalesce(F.size("gone"), F.lit(0))
    return joined.select(*[value.alias(c) for c, value in columns.items()])
