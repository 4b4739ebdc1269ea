"""Landed files: classification, batching, batch checks and listing reports.

A *batch* is one delivery of files sharing a batch time in a feed. Every function
takes the raw tables (or frames derived from them) and returns a DataFrame; nothing
is collected to the driver. Grouping keys are (feed_id, path) or (feed_id,
batch_time); both are small metadata keys, so the shuffles here are cheap next to
the payload jobs.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.names import file_status, with_name_fields
from feedhouse.functions.shipping import ship_module

FEED_COLUMNS = ("feed_id", "format", "strict", "allowed_types", "ignored_orgs", "retention_days",
                "paused", "file_name_code", "agreement_uuid")

# A file listed more than this long after the first file of its batch opens a new generation.
GENERATION_GAP = "INTERVAL 24 HOURS"


def feed_settings(feeds: DataFrame) -> DataFrame:
    """The per-feed settings the operators read. One row per configured feed, so it is
    always safe to broadcast: its size is bounded by configuration, not by data."""
    return F.broadcast(feeds.select(*FEED_COLUMNS))


def classify_files(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every listing row with its format, parsed name fields and status.

    Status is ``skipped`` (``.filepart`` or ``FULL_`` names), ``invalid`` (no grammar
    fits, EMIS range from > to, ``%`` in the name, or a type the feed does not allow)
    or ``accepted``. ``file_type`` and ``batch_time`` are set only for accepted files.
    """
    df = landed.join(feed_settings(feeds), "feed_id")
    df = with_name_fields(df)
    df = df.withColumn("status", file_status(F.col("allowed_types")))
    accepted = F.col("status") == "accepted"
    return (df.withColumn("file_type", F.when(accepted, F.col("parsed_type")))
              .withColumn("batch_time", F.when(accepted, F.col("parsed_time"))))


def classify_landed_files(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    return classify_files(landed, feeds).select("file_id", "feed_id", "status", "file_type", "batch_time")


# The same classification in plain SQL (DuckDB dialect), written out format by format.
CLASSIFY_LANDED_FILES_SQL = r"""
WITH f AS (
  SELECT l.file_id, l.feed_id, l.path, l.modified, fe.format, fe.allowed_types,
         regexp_extract(l.path, '([^/]*)$', 1) AS base, regexp_extract(l.path, '([^/]*)/[^/]*$', 1) AS dir
  FROM landed_files l JOIN feeds fe ON fe.feed_id = l.feed_id),
p AS (
  SELECT *,
    CASE format
      WHEN 'EMIS' THEN regexp_matches(base, '^(\d+)-(\d+)_([A-Za-z0-9]+_[A-Za-z0-9]+)_(\d{14})_([0-9A-Za-z-]+)\.csv\.gpg$')
      WHEN 'EMISCUSTOM' THEN regexp_matches(base, '^Extract(RegistrationStatusHistory|OriginalTerm)_(\d{8})\.(txt|7z)$')
      WHEN 'TPP' THEN regexp_matches(base, '^(SR[A-Za-z0-9]+)\.csv$') AND regexp_matches(dir, '^\d{8}_\d{4}$')
      WHEN 'HOMERTON' THEN regexp_matches(base, '^ph_d_([A-Za-z0-9_]+)\.csv$') AND regexp_matches(dir, '^\d{8}_\d{4}$')
      WHEN 'VISION' THEN regexp_matches(base, '^INCREMENTAL_([A-Za-z0-9]+)_([A-Za-z0-9_]+)-(\d{4}-\d{2}-\d{2}-\d{6})\.csv$')
      WHEN 'ADASTRA' THEN regexp_matches(base, '^Adastra_([A-Za-z0-9]+)_([A-Za-z0-9]+)_(\d{14})\.csv$')
      WHEN 'BHRUT' THEN regexp_matches(base, '^BHRUT_1_([A-Za-z0-9]+(?:_[A-Za-z0-9]+)*)_DW_(\d{14})\.csv$')
      WHEN 'BARTS' THEN regexp_matches(base, '^([A-Za-z0-9]+)_1_RNJ_(\d{8})_1_1\.TXT$')
                        OR regexp_matches(base, '^(susopa|tailopa)_([A-Za-z0-9]+)\.(\d+)$')
      ELSE false END AS matched,
    CASE format
      WHEN 'EMIS' THEN regexp_extract(base, '^(\d+)-(\d+)_([A-Za-z0-9]+_[A-Za-z0-9]+)_', 3)
      WHEN 'EMISCUSTOM' THEN CASE regexp_extract(base, '^Extract([A-Za-z]+)_', 1)
                               WHEN 'RegistrationStatusHistory' THEN 'RegistrationStatus'
                               WHEN 'OriginalTerm' THEN 'OriginalTerms' END
      WHEN 'TPP' THEN regexp_extract(base, '^(SR[A-Za-z0-9]+)\.csv$', 1)
      WHEN 'HOMERTON' THEN regexp_extract(base, '^ph_d_([A-Za-z0-9_]+)\.csv$', 1)
      WHEN 'VISION' THEN regexp_extract(base, '^INCREMENTAL_([A-Za-z0-9]+)_([A-Za-z0-9_]+)-(\d{4}-\d{2}-\d{2}-\d{6})\.csv$', 2)
      WHEN 'ADASTRA' THEN regexp_extract(base, '^Adastra_([A-Za-z0-9]+)_([A-Za-z0-9]+)_(\d{14})\.csv$', 2)
      WHEN 'BHRUT' THEN regexp_extract(base, '^BHRUT_1_([A-Za-z0-9]+(?:_[A-Za-z0-9]+)*)_DW_(\d{14})\.csv$', 1)
      WHEN 'BARTS' THEN coalesce(nullif(regexp_extract(base, '^([A-Za-z0-9]+)_1_RNJ_(\d{8})_1_1\.TXT$', 1), ''),
                                 regexp_extract(base, '^(susopa|tailopa)_([A-Za-z0-9]+)\.(\d+)$', 1))
    END AS ftype,
    CASE format
      WHEN 'EMIS' THEN try_strptime(regexp_extract(base, '_(\d{14})_[0-9A-Za-z-]+\.csv\.gpg$', 1), '%Y%m%d%H%M%S')
      WHEN 'EMISCUSTOM' THEN date_trunc('day', modified)
      WHEN 'TPP' THEN try_strptime(dir, '%Y%m%d_%H%M')
      WHEN 'HOMERTON' THEN try_strptime(dir, '%Y%m%d_%H%M')
      WHEN 'VISION' THEN try_strptime(regexp_extract(base, '-(\d{4}-\d{2}-\d{2}-\d{6})\.csv$', 1), '%Y-%m-%d-%H%M%S')
      WHEN 'ADASTRA' THEN try_strptime(regexp_extract(base, '_(\d{14})\.csv$', 1), '%Y%m%d%H%M%S')
      WHEN 'BHRUT' THEN try_strptime(regexp_extract(base, '_DW_(\d{14})\.csv$', 1), '%Y%m%d%H%M%S')
      WHEN 'BARTS' THEN CASE WHEN regexp_matches(base, '^([A-Za-z0-9]+)_1_RNJ_(\d{8})_1_1\.TXT$')
                             THEN try_strptime(regexp_extract(base, '_1_RNJ_(\d{8})_1_1\.TXT$', 1), '%d%m%Y')
                             ELSE date_trunc('day', modified) END
    END AS ftime,
    format = 'EMIS' AND coalesce(TRY_CAST(regexp_extract(base, '^(\d+)-', 1) AS DECIMAL(38, 0))
                                 > TRY_CAST(regexp_extract(base, '^\d+-(\d+)_', 1) AS DECIMAL(38, 0)), false) AS range_bad
  FROM f),
s AS (
  SELECT file_id, feed_id, ftype, ftime,
    CASE WHEN path LIKE '%.filepart' OR starts_with(base, 'FULL_') THEN 'skipped'
         WHEN NOT matched OR ftype IS NULL OR ftype = '' OR ftime IS NULL OR range_bad OR contains(base, '%')
              OR (allowed_types IS NOT NULL AND NOT coalesce(list_contains(allowed_types, ftype), false)) THEN 'invalid'
         ELSE 'accepted' END AS status
  FROM p)
SELECT file_id, feed_id, status, CASE WHEN status = 'accepted' THEN ftype END AS file_type,
       CAST(CASE WHEN status = 'accepted' THEN ftime END AS TIMESTAMP) AS batch_time
FROM s
"""

# Accepted paths at their first listing with their generation, in plain SQL over the
# classification above; the batch queries below select from ``gens``.
BATCH_PATHS_SQL = """
WITH c AS (""" + CLASSIFY_LANDED_FILES_SQL + """),
firsts AS (
  SELECT c.feed_id, l.path, arg_min(c.batch_time, (l.listed_at, l.file_id)) AS batch_time,
         arg_min(c.file_type, (l.listed_at, l.file_id)) AS file_type,
         arg_min(l.size, (l.listed_at, l.file_id)) AS size, min(l.listed_at) AS listed_at
  FROM c JOIN landed_files l ON l.file_id = c.file_id
  WHERE c.status = 'accepted' GROUP BY 1, 2),
gens AS (
  SELECT *, CASE WHEN listed_at > min(listed_at) OVER (PARTITION BY feed_id, batch_time) + INTERVAL 24 HOURS
                 THEN 2 ELSE 1 END AS generation
  FROM firsts)
"""

REGISTER_BATCHES_SQL = BATCH_PATHS_SQL + """,
b AS (
  SELECT feed_id, batch_time, generation, count(*) AS files, sum(size) AS bytes, min(listed_at) AS first_listed
  FROM gens GROUP BY 1, 2, 3)
SELECT feed_id, batch_time, CAST(generation AS INTEGER) AS generation,
       CAST(row_number() OVER (PARTITION BY feed_id ORDER BY batch_time, generation) AS BIGINT) AS seq,
       CAST(files AS BIGINT) AS files, CAST(bytes AS BIGINT) AS bytes, first_listed
FROM b
"""

BATCH_SUMMARY_SQL = BATCH_PATHS_SQL + """
SELECT feed_id, batch_time, CAST(generation AS INTEGER) AS generation,
       list_sort(list(regexp_extract(path, '([^/]*)$', 1))) AS files, CAST(count(*) AS BIGINT) AS file_count,
       CAST(sum(size) AS BIGINT) AS bytes, CAST(floor(sum(size) / 1048576) AS BIGINT) AS mib
FROM gens GROUP BY 1, 2, 3
"""

LATEST_PER_FEED_SQL = BATCH_PATHS_SQL + """,
lb AS (SELECT feed_id, max(batch_time) AS last_batch FROM gens GROUP BY 1),
lr AS (SELECT feed_id, arg_max(run_id, (started, run_id)) AS last_run_id, max(started) AS last_run_started
       FROM poll_runs GROUP BY 1)
SELECT f.feed_id, lb.last_batch, lr.last_run_id, lr.last_run_started
FROM feeds f LEFT JOIN lb ON lb.feed_id = f.feed_id LEFT JOIN lr ON lr.feed_id = f.feed_id
"""


CHECK_BATCH_CONSISTENCY_SQL = BATCH_PATHS_SQL + r""",
e AS (
  SELECT g.feed_id, g.batch_time, f.agreement_uuid, regexp_extract(g.path, '([^/]*)$', 1) AS base
  FROM gens g JOIN feeds f ON f.feed_id = g.feed_id WHERE f.format = 'EMIS'),
per_batch AS (
  SELECT feed_id, batch_time, CAST(count(DISTINCT regexp_extract(base, '^(\d+-\d+)_', 1)) AS BIGINT) AS ranges,
         CAST(count(*) FILTER (WHERE lower(regexp_extract(base, '_([0-9A-Za-z-]+)\.csv\.gpg$', 1))
                                     <> lower(agreement_uuid)) AS BIGINT) AS wrong_uuid
  FROM e GROUP BY 1, 2)
SELECT * FROM per_batch WHERE ranges <> 1 OR wrong_uuid <> 0
"""


QUARANTINE_UNKNOWN_FILES_SQL = """
WITH c AS (""" + CLASSIFY_LANDED_FILES_SQL + """)
SELECT l.feed_id, l.path, CAST(arg_min(l.size, (l.listed_at, l.file_id)) AS BIGINT) AS size,
       min(l.listed_at) AS first_seen, CAST(count(*) AS BIGINT) AS sightings
FROM c JOIN landed_files l ON l.file_id = c.file_id JOIN feeds f ON f.feed_id = l.feed_id
WHERE c.status = 'invalid' AND f.strict GROUP BY 1, 2
"""

# As of the latest listing, like the job's default.
EXPIRE_LANDED_FILES_SQL = """
WITH c AS (""" + CLASSIFY_LANDED_FILES_SQL + """),
acc AS (
  SELECT l.feed_id, l.path, arg_min(l.file_id, (l.listed_at, l.file_id)) AS file_id, min(l.listed_at) AS listed_at,
         any_value(f.retention_days) AS retention_days
  FROM c JOIN landed_files l ON l.file_id = c.file_id JOIN feeds f ON f.feed_id = l.feed_id
  WHERE c.status = 'accepted' AND f.retention_days IS NOT NULL GROUP BY 1, 2)
SELECT file_id, feed_id, path, listed_at FROM acc
WHERE listed_at + to_days(CAST(retention_days AS INTEGER)) <= (SELECT max(listed_at) FROM landed_files)
"""

# Generation-1 batches with their arrival, for the ordering queries below.
_ARRIVALS_SQL = BATCH_PATHS_SQL + """,
g1 AS (SELECT feed_id, batch_time, min(listed_at) AS arrival FROM gens WHERE generation = 1 GROUP BY 1, 2)
"""

OUT_OF_ORDER_BATCHES_SQL = _ARRIVALS_SQL + """
SELECT a.feed_id, a.batch_time, a.arrival, min(b.batch_time) AS newer_batch, CAST(count(*) AS BIGINT) AS reopen
FROM g1 a JOIN g1 b ON b.feed_id = a.feed_id AND b.batch_time > a.batch_time AND b.arrival < a.arrival
GROUP BY 1, 2, 3
"""

REPLAY_LATE_BATCHES_SQL = _ARRIVALS_SQL + """
SELECT a.feed_id, a.batch_time,
       CAST(row_number() OVER (PARTITION BY a.feed_id ORDER BY a.batch_time) AS BIGINT) AS final_seq,
       CAST(count(b.batch_time) AS BIGINT) AS replays
FROM g1 a LEFT JOIN g1 b ON b.feed_id = a.feed_id AND b.batch_time < a.batch_time AND b.arrival > a.arrival
GROUP BY a.feed_id, a.batch_time
"""

HOLD_OPEN_DAY_SQL = BATCH_PATHS_SQL + """
SELECT DISTINCT g.feed_id, g.batch_time,
       CAST(g.batch_time AS DATE) < CAST((SELECT max(listed_at) FROM landed_files) AS DATE) AS released
FROM gens g JOIN feeds f ON f.feed_id = g.feed_id WHERE f.format = 'BARTS'
"""

ARRIVAL_CALENDAR_SQL = BATCH_PATHS_SQL + """,
days AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(batch_time) FROM gens) AS DATE),
                                     CAST((SELECT max(listed_at) FROM landed_files) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day),
made AS (SELECT DISTINCT feed_id, CAST(batch_time AS DATE) AS day FROM gens)
SELECT d.day, f.feed_id, CAST(CASE WHEN m.day IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_batch
FROM days d CROSS JOIN feeds f LEFT JOIN made m ON m.feed_id = f.feed_id AND m.day = d.day
"""

def accepted_files(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted listing rows (every listing of a path keeps its own file_id)."""
    return classify_files(landed, feeds).filter(F.col("status") == "accepted")


def batch_paths(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per accepted (feed_id, path) at its earliest listing, with its generation.

    Generation 1 holds the files listed within 24 hours of the batch's earliest
    listing; any later file goes to generation 2.
    """
    acc = accepted_files(landed, feeds)
    first = (acc.groupBy("feed_id", "path")
                .agg(F.min_by(F.struct("file_id", "listed_at", "size", "modified", "format", "file_type",
                                       "batch_time", "base_name", "org_token", "range_from", "range_to",
                                       "name_uuid", "file_number", "agreement_uuid", "retention_days"),
                              F.struct("listed_at", "file_id")).alias("r"))
                .select("feed_id", "path", "r.*"))
    earliest = F.min("listed_at").over(Window.partitionBy("feed_id", "batch_time"))
    return first.withColumn(
        "generation",
        F.when(F.col("listed_at") > earliest + F.expr(GENERATION_GAP), F.lit(2)).otherwise(F.lit(1)))


FILE_KEY = ("feed_id", "batch_time", "file_type", "base_name")


def new_files(landed: DataFrame, feeds: DataFrame, fetched: DataFrame | None = None) -> DataFrame:
    """Accepted files still to be fetched, each at its earliest listing.

    A file is known by its feed, batch time, type and base name; its folder, size and
    modification time play no part. Files in ``fetched`` (those four columns) are left out.
    The earliest listing is a partial aggregate, so a file that is listed in every poll
    costs one row per task.
    """
    listing = F.struct("listed_at", "file_id", "path", "size")
    found = (classify_files(landed, feeds).filter(F.col("status") == "accepted")
             .groupBy(*FILE_KEY).agg(F.min(listing).alias("first")))
    if fetched is not None:
        found = found.join(fetched.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti")
    return found.select("first.file_id", "feed_id", "batch_time", "file_type", "first.path", "first.size",
                        "first.listed_at")


def register_batches(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per (feed_id, batch_time, generation), numbered per feed without gaps."""
    paths = batch_paths(landed, feeds)
    batches = (paths.groupBy("feed_id", "batch_time", "generation")
                    .agg(F.count("path").alias("files"), F.sum("size").alias("bytes"),
                         F.min("listed_at").alias("first_listed")))
    seq = F.row_number().over(Window.partitionBy("feed_id").orderBy("batch_time", "generation"))
    return batches.select("feed_id", "batch_time", F.col("generation").cast("int").alias("generation"),
                          seq.cast("bigint").alias("seq"), "files", F.col("bytes").cast("bigint").alias("bytes"),
                          "first_listed")


def batch_id(feed_id, batch_time, generation):
    """Deterministic batch id: the same (feed, batch time, generation) always gives the same id."""
    return F.sha2(F.concat_ws("|", feed_id, F.date_format(batch_time, "yyyy-MM-dd'T'HH:mm:ss"),
                              generation.cast("string")), 256).substr(1, 32)


def current_listing(landed: DataFrame) -> DataFrame:
    """One row per landed path with size and modification time from its latest listing."""
    latest = F.max_by(F.struct("size", "modified"), F.struct("listed_at", "file_id"))
    return (landed.groupBy("feed_id", "path")
                  .agg(latest.alias("r"), F.min("listed_at").alias("first_listed"),
                       F.max("listed_at").alias("last_listed"), F.count(F.lit(1)).alias("listings"))
                  .select("feed_id", "path", "r.size", "r.modified", "first_listed", "last_listed", "listings"))


CURRENT_LISTING_SQL = """
SELECT feed_id, path, arg_max(size, (listed_at, file_id)) AS size, arg_max(modified, (listed_at, file_id)) AS modified,
       MIN(listed_at) AS first_listed, MAX(listed_at) AS last_listed, COUNT(*) AS listings
FROM landed_files GROUP BY 1, 2
"""


def unknown_sightings(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every listing of an invalid name of a strict feed."""
    return (classify_files(landed, feeds).filter((F.col("status") == "invalid") & F.col("strict"))
            .select("feed_id", "path", "file_id", "size", "listed_at"))


def quarantine_unknown_files(sightings: DataFrame) -> DataFrame:
    """Unknown files, once per path with the first sighting.

    A feed is blocked exactly when it has a row here.
    """
    return (sightings.groupBy("feed_id", "path")
               .agg(F.min_by("size", F.struct("listed_at", "file_id")).alias("size"),
                    F.min("listed_at").alias("first_seen"), F.count(F.lit(1)).alias("sightings")))


def blocked_feeds(quarantined: DataFrame) -> DataFrame:
    """Feeds that must not proceed because an unknown file name was recorded."""
    return quarantined.groupBy("feed_id").agg(F.count(F.lit(1)).alias("unknown_files"))


def expire_landed_files(landed: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    """Accepted raw files whose earliest listing plus the feed's retention is at or before ``as_of``."""
    acc = accepted_files(landed, feeds).filter(F.col("retention_days").isNotNull())
    first = (acc.groupBy("feed_id", "path")
                .agg(F.min_by(F.struct("file_id", "listed_at", "retention_days"),
                              F.struct("listed_at", "file_id")).alias("r"))
                .select("feed_id", "path", "r.*"))
    due = F.expr("timestampadd(DAY, retention_days, listed_at)") <= F.lit(as_of).cast("timestamp_ntz")
    return first.filter(due).select("file_id", "feed_id", "path", "listed_at")


def check_batch_composition(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Generation-1 batches that break their format's file-count or required-type rule."""
    paths = batch_paths(landed, feeds).filter(F.col("generation") == 1)
    per_type = (paths.groupBy("feed_id", "batch_time", "file_type")
                     .agg(F.count("path").alias("n"), F.sum("size").alias("bytes")))
    per_batch = (per_type.groupBy("feed_id", "batch_time")
                         .agg(F.sum("n").alias("files"), F.sum("bytes").alias("bytes"),
                              F.collect_set("file_type").alias("present"),
                              F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("file_type"))))
                               .alias("duplicated"))
                         .join(feed_settings(feeds), "feed_id"))
    fmt = F.col("format")
    required = (F.when(fmt == "EMIS", F.coalesce(F.col("allowed_types"), F.array().cast("array<string>")))
                 .when(fmt == "TPP", F.array(F.lit("SRManifest")))
                 .otherwise(F.array().cast("array<string>")))
    missing = F.array_sort(F.array_except(required, F.col("present")))
    files = F.col("files")
    broken = (F.when(fmt == "EMIS", (F.size(missing) > 0) | (F.size(F.col("duplicated")) > 0))
               .when(fmt == "TPP", (files < 1) | (F.size(missing) > 0))
               .when(fmt == "VISION", files > 5)
               .when(fmt == "ADASTRA", (files != 11) & (F.col("bytes") != 0))
               .when(fmt == "BHRUT", files > 6)
               .otherwise(F.lit(False)))
    return (per_batch.withColumn("missing", missing).filter(broken)
                     .select("feed_id", "batch_time", F.col("files").cast("bigint").alias("files"),
                             "missing", "duplicated"))


def check_batch_consistency(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """EMIS batches whose files disagree on processing range or carry the wrong agreement uuid."""
    paths = batch_paths(landed, feeds).filter(F.col("format") == "EMIS")
    range_text = F.regexp_extract("base_name", r"^(\d+-\d+)_", 1)
    wrong = F.coalesce(F.lower("name_uuid") != F.lower("agreement_uuid"), F.lit(False))
    out = (paths.groupBy("feed_id", "batch_time")
                .agg(F.count_distinct(range_text).alias("ranges"),
                     F.count_if(wrong).alias("wrong_uuid")))
    return out.filter((F.col("ranges") != 1) | (F.col("wrong_uuid") != 0)).select(
        "feed_id", "batch_time", F.col("ranges").cast("bigint").alias("ranges"),
        F.col("wrong_uuid").cast("bigint").alias("wrong_uuid"))


def first_generation_batches(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """(feed_id, batch_time, arrival) of each generation-1 batch."""
    return (register_batches(landed, feeds).filter(F.col("generation") == 1)
            .select("feed_id", "batch_time", F.col("first_listed").alias("arrival")))


ARRIVAL_SCHEMA = ("feed_id string, batch_time timestamp_ntz, arrival timestamp_ntz, "
                  "newer_batch timestamp_ntz, reopen bigint, replays bigint, final_seq bigint")


def _arrival_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay bookkeeping for one feed's batch list (one row per batch, a small table).

    Walks the batches in arrival order keeping the batch times already seen in a
    sorted list: a batch is late when seen batch times exceed its own; those are
    reopened. A reverse walk counts, for each batch, later arrivals that precede it.
    """
    pdf = pdf.sort_values(["arrival", "batch_time"], kind="mergesort").reset_index(drop=True)
    times = list(pdf["batch_time"])
    seen: list = []
    newer, reopen = [], []
    for t in times:
        pos = bisect.bisect_right(seen, t)
        reopen.append(len(seen) - pos)
        newer.append(seen[pos] if pos < len(seen) else None)
        bisect.insort(seen, t)
    later: list = []
    replays = [0] * len(times)
    for i in range(len(times) - 1, -1, -1):
        replays[i] = bisect.bisect_left(later, times[i])
        bisect.insort(later, times[i])
    pdf["newer_batch"] = pd.Series(newer, dtype="datetime64[us]") if newer else pd.Series([], dtype="datetime64[us]")
    pdf["reopen"] = reopen
    pdf["replays"] = replays
    pdf["final_seq"] = pdf["batch_time"].rank(method="first").astype("int64")
    return pdf[["feed_id", "batch_time", "arrival", "newer_batch", "reopen", "replays", "final_seq"]]


def arrival_order(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per generation-1 batch: the replay counts implied by the order batches arrived in.

    Grouped by feed; each group is one feed's list of batches (metadata, one row per
    delivery), so it stays small whatever the payload volume.
    """
    return first_generation_batches(landed, feeds).groupBy("feed_id").applyInPandas(_arrival_order, ARRIVAL_SCHEMA)


def out_of_order_batches(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Batches that arrived after a batch with a later batch time in the same feed."""
    return (arrival_order(landed, feeds).filter(F.col("reopen") > 0)
            .select("feed_id", "batch_time", "arrival", "newer_batch", "reopen"))


def replay_late_batches(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Final sequence numbers after replays, and how often each batch was reopened."""
    return arrival_order(landed, feeds).select("feed_id", "batch_time", "final_seq", "replays")


def hold_open_day(landed: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    """Barts batches are released only once their day has passed."""
    b = batch_paths(landed, feeds).filter(F.col("format") == "BARTS").select("feed_id", "batch_time").distinct()
    return b.withColumn("released", F.to_date("batch_time") < F.to_date(F.lit(as_of).cast("timestamp_ntz")))


def arrival_calendar(landed: DataFrame, feeds: DataFrame, as_of, first_day) -> DataFrame:
    """One row per (day, feed) from ``first_day`` to ``as_of``: 1 when the feed made a batch that day.

    The day range is generated per feed row with ``sequence``; no join multiplies rows.
    """
    days = (batch_paths(landed, feeds).select("feed_id", F.to_date("batch_time").alias("day"))
            .distinct().withColumn("has_batch", F.lit(1)))
    grid = feeds.select("feed_id", F.explode(F.sequence(F.lit(first_day).cast("date"),
                                                        F.lit(as_of).cast("date"))).alias("day"))
    return (grid.join(days, ["feed_id", "day"], "left")
                .select("day", "feed_id", F.coalesce("has_batch", F.lit(0)).cast("int").alias("has_batch")))


def first_batch_day(landed: DataFrame, feeds: DataFrame):
    """Earliest batch day over all feeds (one scalar)."""
    return batch_paths(landed, feeds).agg(F.min(F.to_date("batch_time"))).first()[0]


def batch_summary(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each batch with its sorted file names, count, bytes and whole MiB."""
    paths = batch_paths(landed, feeds)
    return (paths.groupBy("feed_id", "batch_time", "generation")
                 .agg(F.array_sort(F.collect_list("base_name")).alias("files"),
                      F.count("path").alias("file_count"), F.sum("size").alias("bytes"))
                 .select("feed_id", "batch_time", F.col("generation").cast("int").alias("generation"), "files",
                         F.col("file_count").cast("bigint").alias("file_count"),
                         F.col("bytes").cast("bigint").alias("bytes"),
                         F.floor(F.col("bytes") / 1048576).cast("bigint").alias("mib")))


def latest_per_feed(landed: DataFrame, feeds: DataFrame, poll_runs: DataFrame) -> DataFrame:
    """Latest batch time and latest poll run of each configured feed."""
    last_batch = batch_paths(landed, feeds).groupBy("feed_id").agg(F.max("batch_time").alias("last_batch"))
    last_run = (poll_runs.groupBy("feed_id")
                         .agg(F.max_by(F.struct("run_id", "started"), F.struct("started", "run_id")).alias("r"))
                         .select("feed_id", F.col("r.run_id").alias("last_run_id"),
                                 F.col("r.started").alias("last_run_started")))
    return (feeds.select("feed_id").join(last_batch, "feed_id", "left").join(last_run, "feed_id", "left")
                 .select("feed_id", "last_batch", "last_run_id", "last_run_started"))


def default_as_of(landed: DataFrame):
    """The time of the most recent poll: the latest ``listed_at`` (one scalar)."""
    return landed.agg(F.max("listed_at")).first()[0]


ship_module(__name__)
