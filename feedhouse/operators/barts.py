"""Barts SUS files: numbering gaps and the pairing of each file with its tail file.

Barts sends ``susopa_<x>.<n>`` files with companion ``tailopa_<x>.<n>`` files of the same
number, sometimes in a later or earlier batch. Both checks work on the file listing
(one row per file), keyed by feed and file type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.batches import BATCH_PATHS_SQL, batch_paths

SUS_TYPES = ("susopa", "tailopa")


def sus_files(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted Barts SUS files (each path once) with their number and the feed's batch sequence."""
    paths = batch_paths(landed, feeds).filter(F.col("format") == "BARTS")
    seq = (paths.select("feed_id", "batch_time").distinct()
                .withColumn("seq", F.row_number().over(Window.partitionBy("feed_id").orderBy("batch_time"))))
    return (paths.filter(F.col("file_type").isin(*SUS_TYPES))
                 .join(seq, ["feed_id", "batch_time"])
                 .select("file_id", "feed_id", "path", "file_type", "batch_time", "seq",
                         F.col("file_number").cast("bigint").alias("number")))


def file_number_gaps(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Missing numbers per (feed, type) as ranges after the previous highest number.

    Files are taken in batch then number order, starting from 0; a repeated number is no
    gap and a lower number restarts the count from itself.
    """
    files = sus_files(landed, feeds)
    order = Window.partitionBy("feed_id", "file_type").orderBy("batch_time", "number", "path")
    prev = F.coalesce(F.lag("number").over(order), F.lit(0))
    return (files.withColumn("_prev", prev)
                 .filter(F.col("number") > F.col("_prev") + 1)
                 .select("feed_id", "file_type", "batch_time", (F.col("_prev") + 1).alias("gap_from"),
                         (F.col("number") - 1).alias("gap_to")))


FILE_NUMBER_GAPS_SQL = BATCH_PATHS_SQL + r""",
sus AS (
  SELECT g.feed_id, g.file_type, g.batch_time, g.path,
         CAST(regexp_replace(regexp_extract(g.path, '([^/]*)$', 1), '\D', '', 'g') AS BIGINT) AS number
  FROM gens g JOIN feeds f ON f.feed_id = g.feed_id
  WHERE f.format = 'BARTS' AND g.file_type IN ('susopa', 'tailopa')),
prev AS (
  SELECT *, coalesce(lag(number) OVER (PARTITION BY feed_id, file_type ORDER BY batch_time, number, path), 0) AS before
  FROM sus)
SELECT feed_id, file_type, batch_time, before + 1 AS gap_from, number - 1 AS gap_to FROM prev
WHERE number > before + 1
"""


def pair_companion_files(landed: DataFrame, feeds: DataFrame, lookback: int = 30) -> DataFrame:
    """For each susopa file, the tailopa file of the same number in its batch or, failing
    that, the newest of the feed's previous ``lookback`` batches (ties by path)."""
    files = sus_files(landed, feeds)
    sus = files.filter(F.col("file_type") == "susopa").alias("s")
    tail = files.filter(F.col("file_type") == "tailopa").alias("t")
    near = ((F.col("s.feed_id") == F.col("t.feed_id")) & (F.col("s.number") == F.col("t.number"))
            & (F.col("t.seq") <= F.col("s.seq")) & (F.col("t.seq") >= F.col("s.seq") - lookback))
    pick = F.min_by(F.col("t.path"), F.struct(-F.col("t.seq"), F.col("t.path")))
    return (sus.join(tail, near, "left")
               .groupBy(F.col("s.file_id").alias("file_id"), F.col("s.batch_time").alias("batch_time"))
               .agg(pick.alias("tail_path")))
