"""When each batch's extract was made and how far its data reaches.

Both are one value per batch. The payload-derived ones (Barts extract times, the
latest event time of some formats) are partial max aggregates keyed by file or batch,
so only one small row per file or batch crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.times import midnight, parse_event_time, parse_prefix
from feedhouse.operators.batches import batch_paths
from feedhouse.operators.rows import rows_in_batches

# Barts file types that carry an extract time, in the order they are tried.
BARTS_EXTRACT_TYPES = ("PPATI", "ENCNT", "CVREF", "OPATT", "IPEPI")

# Tables whose latest event time is a batch's cutoff, per format.
CUTOFF_TABLES = {
    "BHRUT": ("AE_ATTENDANCES", "INPATIENT_SPELLS"),
    "ADASTRA": ("CASE",),
    "HOMERTON": ("procedure",),
}


def batches(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """(feed_id, batch_time, format) of every batch, generations merged."""
    return batch_paths(landed, feeds).select("feed_id", "batch_time", "format").distinct()


def barts_extract_times(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per Barts batch: the latest extract time of the first file, by type priority then
    path, that has at least one parsable event time."""
    rows = rows_in_batches(payload, landed, feeds, formats=("BARTS",), columns=("event_time",))
    rows = rows.filter(F.col("file_type").isin(*BARTS_EXTRACT_TYPES))
    stamp = F.coalesce(parse_prefix(F.col("event_time"), r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "dd/MM/yyyy HH:mm:ss"),
                       parse_prefix(F.col("event_time"), r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"))
    priority = F.array_position(F.array(*[F.lit(t) for t in BARTS_EXTRACT_TYPES]), F.col("file_type"))
    per_file = (rows.withColumn("_ts", stamp).filter(F.col("_ts").isNotNull())
                    .groupBy("feed_id", "batch_time", "path", "file_type")
                    .agg(F.max("_ts").alias("_latest")))
    return (per_file.groupBy("feed_id", "batch_time")
                    .agg(F.min_by("_latest", F.struct(priority.alias("p"), F.col("path"))).alias("extract_ts")))


def extract_dates(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract time per batch: the batch time, none for EMIS-custom, and for Barts the
    time found in its files (the batch time when none is found)."""
    barts = barts_extract_times(payload, landed, feeds)
    out = batches(landed, feeds).join(barts, ["feed_id", "batch_time"], "left")
    fmt = F.col("format")
    ts = (F.when(fmt == "EMISCUSTOM", F.lit(None).cast("timestamp_ntz"))
           .when(fmt == "BARTS", F.coalesce(F.col("extract_ts"), F.col("batch_time")))
           .otherwise(F.col("batch_time")))
    return out.select("feed_id", "batch_time", ts.alias("extract_ts"), "format")


def latest_event_times(payload: DataFrame, landed: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    """Latest valid event time per batch over the cutoff tables of BHRUT, Adastra and Homerton.

    Blank, NUL, unparsable and later-than-``as_of`` values are ignored.
    """
    tables = tuple(sorted({t for ts in CUTOFF_TABLES.values() for t in ts}))
    rows = rows_in_batches(payload, landed, feeds, formats=tuple(CUTOFF_TABLES), tables=tables,
                           columns=("event_time",))
    wanted = F.lit(False)
    for fmt, ts in CUTOFF_TABLES.items():
        wanted = wanted | ((F.col("format") == fmt) & F.col("table_name").isin(*ts))
    text = F.regexp_replace(F.col("event_time"), "\u0000", "")
    stamp = parse_event_time(text, F.col("format"))
    valid = stamp.isNotNull() & (stamp <= F.lit(as_of).cast("timestamp_ntz"))
    return (rows.filter(wanted).withColumn("_ts", stamp).filter(valid)
                .groupBy("feed_id", "batch_time").agg(F.max("_ts").alias("latest_event")))


def extract_cutoffs(payload: DataFrame, landed: DataFrame, feeds: DataFrame, interval_ends: DataFrame,
                    as_of) -> DataFrame:
    """How far each batch's data reaches, by format.

    EMIS and Vision: midnight of the batch. TPP: the manifest's end (``interval_ends``,
    one row per TPP batch). EMIS-custom: none. BHRUT, Adastra and Homerton: the latest
    valid event time. Barts: midnight of the extract time.
    """
    dates = extract_dates(payload, landed, feeds)
    latest = latest_event_times(payload, landed, feeds, as_of)
    ends = interval_ends.select("feed_id", "batch_time", F.col("end_ts"))
    out = (dates.join(latest, ["feed_id", "batch_time"], "left").join(ends, ["feed_id", "batch_time"], "left"))
    fmt = F.col("format")
    cutoff = (F.when(fmt.isin("EMIS", "VISION"), midnight(F.col("batch_time")))
               .when(fmt == "TPP", F.col("end_ts"))
               .when(fmt.isin(*CUTOFF_TABLES), F.col("latest_event"))
               .when(fmt == "BARTS", midnight(F.col("extract_ts"))))
    return out.select("feed_id", "batch_time", cutoff.alias("cutoff_ts"))
