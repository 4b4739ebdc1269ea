"""The resent-record filter with stored state, so that a run reads new files and the state only.

The state holds, for every SRCode record, the versions it was received in: the batch, the row
that decides there, a digest of its content, and the verdict. Rows may arrive in any order and
in any portions: a file that joins an old batch adds a version in the middle, and the verdicts
of that record's later versions are worked out again. So the state always equals one built from
the whole history, and applying the same rows twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators.tpp import CONTENT_COLUMNS
from feedhouse.sources.versions import VersionedTable, same_key

RECORD = ["feed_id", "org_ref", "record_id"]
BATCH = ["feed_id", "batch_time"]
STATE_SCHEMA = ("feed_id string, org_ref string, record_id string, batch_time timestamp_ntz, file_id long, row_ord long, "
                "digest binary, verdict string")


def change_state(spark: SparkSession, path: str) -> VersionedTable:
    """The stored state of the filter, split by record."""
    return VersionedTable(spark, path, RECORD, STATE_SCHEMA)


def received_versions(rows: DataFrame) -> DataFrame:
    """One row per record and batch of ``rows``: the first by file and row, with a digest of its content."""
    # A null field is left out of the text, so it differs from an empty one.
    content = F.unhex(F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256))
    return _first_of_batch(rows.select(*RECORD, "batch_time", "file_id", "row_ord", content.alias("digest")))


def _first_of_batch(versions: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("file_id", "row_ord", "digest"), F.struct("file_id", "row_ord"))
    return versions.groupBy(*RECORD, "batch_time").agg(first.alias("v")).select(*RECORD, "batch_time", "v.*")


def apply_rows(state: VersionedTable, rows: DataFrame, run: str, since: int | None = None) -> DataFrame:
    """Bring ``state`` up to date with SRCode ``rows``; the batches (feed_id, batch_time) with other verdicts now.

    Only records that ``rows`` name are read from the state and written to it. Verdicts are
    compared with those of version ``since``, by default the one that ``run`` started from.
    """
    before = state.version_before(run) if since is None else since
    received = received_versions(rows).checkpoint()
    touched = received.select(*RECORD).distinct()
    stored = state.read().alias("s").join(touched.alias("t"), same_key("s", "t", RECORD), "left_semi")
    merged = _first_of_batch(stored.drop("verdict").unionByName(received))
    previous = F.lag("digest").over(Window.partitionBy(*RECORD).orderBy("batch_time"))
    verdict = F.when(previous.isNull(), "new").when(previous == F.col("digest"), "unchanged").otherwise("changed")
    version = state.replace(merged.withColumn("verdict", verdict), run)
    old, new = state.read(before).alias("o"), state.read(version).alias("n")
    same = same_key("n", "o", [*RECORD, "batch_time", "verdict"])
    changed = new.join(touched.alias("t"), same_key("n", "t", RECORD), "left_semi").alias("n").join(old, same, "left_anti")
    return changed.select(*BATCH).distinct()


def kept_rows(rows: DataFrame, state: VersionedTable, bulks: DataFrame | None = None) -> DataFrame:
    """SRCode ``rows`` of records that were new or changed in their batch, repeats within the batch included.

    Shares in ``bulks`` (feed_id, batch_time, org_ref) are full snapshots and stay whole.
    """
    known = state.read().filter("verdict = 'unchanged'")
    if bulks is not None:
        known = known.join(bulks, ["feed_id", "batch_time", "org_ref"], "left_anti")
    return rows.alias("r").join(known.alias("k"), same_key("r", "k", [*RECORD, "batch_time"]), "left_anti")


def update_filter(rows: DataFrame, out_dir: str) -> VersionedTable:
    """Apply the files of ``rows`` that no earlier run with this ``out_dir`` has seen.

    Below ``out_dir``, ``state`` is the state, ``files`` lists the files applied, and ``kept`` holds the
    rows to pass on, one set per batch. A run that stops half-way is completed by the next one:
    files are listed last, and what was done before is done again with the same outcome.
    """
    spark = rows.sparkSession
    state = change_state(spark, f"{out_dir}/state")
    applied = VersionedTable(spark, f"{out_dir}/files", ["file_id"], "file_id long, state_version long")
    kept = VersionedTable(spark, f"{out_dir}/kept", BATCH, _schema_of(rows))
    files = rows.select("file_id").distinct().join(applied.read(), "file_id", "left_anti").checkpoint()
    # A run that stopped may have moved the state on; what it changed is still to be passed on.
    since = applied.read().agg(F.max("state_version")).first()[0] or 0
    if files.isEmpty():
        return state
    run = str(applied.version())
    new_rows = rows.join(files, "file_id", "left_semi")
    batches = (apply_rows(state, new_rows, f"{run}-{state.version()}", since)
               .unionByName(new_rows.select(*BATCH)).distinct().checkpoint())
    of_batches = rows.join(batches, BATCH, "left_semi")
    kept.replace(kept_rows(of_batches, state), f"{run}-{kept.version()}", gone=batches)
    applied.replace(files.withColumn("state_version", F.lit(state.version()).cast("long")), run)
    return state


def _schema_of(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
