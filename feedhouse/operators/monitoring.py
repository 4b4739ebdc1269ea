"""Feed-health reports over the poll-run and error logs.

These logs hold one row per poll or per logged error, so they are small next to the
payload; windows partition by feed and aggregates are partial (map-side) before their
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vision connection errors that come and go: they alert only when repeated and never clear.
TRANSIENT_VISION_ERRORS = ("Connection reset", "Connection refused")


def run_summary(poll_runs: DataFrame) -> DataFrame:
    """Per feed and day: runs, files fetched, batches completed, failed and unfinished runs,
    and the error of the day's latest failed run."""
    failed = F.col("error").isNotNull()
    latest_failure = F.max(F.when(failed, F.struct("started", "run_id", "error")))
    return (poll_runs.groupBy("feed_id", F.to_date("started").alias("day"))
                     .agg(F.count(F.lit(1)).alias("runs"),
                          F.sum("files_fetched").cast("bigint").alias("files"),
                          F.sum("batches_completed").cast("bigint").alias("batches"),
                          F.count_if(failed).alias("failed"),
                          F.count_if(F.col("finished").isNull()).alias("unfinished"),
                          latest_failure["error"].alias("last_error")))


RUN_SUMMARY_SQL = """
SELECT feed_id, CAST(started AS DATE) AS day, COUNT(*) AS runs,
       CAST(SUM(files_fetched) AS BIGINT) AS files, CAST(SUM(batches_completed) AS BIGINT) AS batches,
       COUNT(*) FILTER (WHERE error IS NOT NULL) AS failed,
       COUNT(*) FILTER (WHERE finished IS NULL) AS unfinished,
       arg_max(error, (started, run_id)) FILTER (WHERE error IS NOT NULL) AS last_error
FROM poll_runs GROUP BY 1, 2
"""


def error_digest(error_log: DataFrame) -> DataFrame:
    """Occurrences and latest time of each distinct (class, method, message, exception)."""
    return (error_log.groupBy("class_name", "method_name", "message", "exception")
                     .agg(F.count(F.lit(1)).alias("occurrences"), F.max("logged_at").alias("last_seen")))


ERROR_DIGEST_SQL = """
SELECT class_name, method_name, message, exception, COUNT(*) AS occurrences, MAX(logged_at) AS last_seen
FROM error_log GROUP BY 1, 2, 3, 4
"""


def run_alerts(poll_runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Alert and clear events from consecutive poll runs of each feed.

    An error run alerts when the run before it was clean or failed differently, and a
    clean run after a failed one clears. On Vision feeds a transient connection error
    alerts only when the run before it had the same text and is never cleared.
    """
    fmt = F.broadcast(feeds.select("feed_id", "format"))
    order = Window.partitionBy("feed_id").orderBy("started", "run_id")
    runs = (poll_runs.select("run_id", "feed_id", "started", "error").join(fmt, "feed_id", "left")
                     .withColumn("prev_error", F.lag("error").over(order)))

    def transient(err):
        hit = F.lit(False)
        for text in TRANSIENT_VISION_ERRORS:
            hit = hit | F.coalesce(err.contains(text), F.lit(False))
        return (F.col("format") == "VISION") & hit

    err, prev = F.col("error"), F.col("prev_error")
    event = (F.when(err.isNotNull() & transient(err),
                    F.when(prev.isNotNull() & (prev == err), F.lit("alert")))
              .when(err.isNotNull(), F.when(prev.isNull() | (prev != err), F.lit("alert")))
              .when(prev.isNotNull() & ~transient(prev), F.lit("clear")))
    return (runs.withColumn("event", event).filter(F.col("event").isNotNull())
                .select("run_id", "feed_id", "event", "error"))


RUN_ALERTS_SQL = """
WITH r AS (
  SELECT p.run_id, p.feed_id, p.error, f.format,
         lag(p.error) OVER (PARTITION BY p.feed_id ORDER BY p.started, p.run_id) AS prev_error
  FROM poll_runs p LEFT JOIN feeds f USING (feed_id)
), t AS (
  SELECT *,
    coalesce(format = 'VISION' AND (error LIKE '%Connection reset%' OR error LIKE '%Connection refused%'), false) AS tr,
    coalesce(format = 'VISION' AND (prev_error LIKE '%Connection reset%' OR prev_error LIKE '%Connection refused%'), false) AS prev_tr
  FROM r
), e AS (
  SELECT run_id, feed_id, error,
    CASE WHEN error IS NOT NULL AND tr THEN CASE WHEN prev_error = error THEN 'alert' END
         WHEN error IS NOT NULL THEN CASE WHEN prev_error IS NULL OR prev_error <> error THEN 'alert' END
         WHEN prev_error IS NOT NULL AND NOT prev_tr THEN 'clear' END AS event
  FROM t
)
SELECT run_id, feed_id, event, error FROM e WHERE event IS NOT NULL
"""
