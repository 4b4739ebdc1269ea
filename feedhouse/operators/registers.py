"""What a feed remembers between runs: unknown file names it has seen, and the org directory.

Both are keyed tables in versions. A run may get new rows only, or all of them again: what an
earlier run has recorded is neither counted nor reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.rows import batch_files, guid_key
from feedhouse.sources.versions import VersionedTable


def unknown_file_tables(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """Every sighting of an unknown file, and one alert per name."""
    return (VersionedTable(spark, f"{out_dir}/sightings", ["feed_id", "path", "file_id"],
                           "feed_id string, path string, file_id long, size long, listed_at timestamp_ntz"),
            VersionedTable(spark, f"{out_dir}/alerts", ["feed_id", "path"], "feed_id string, path string, first_seen timestamp_ntz"))


def record_unknown_files(sightings: VersionedTable, alerts: VersionedTable, found: DataFrame, run: str) -> None:
    """Add ``found`` sightings; only names never seen before raise an alert."""
    sightings.replace(found, run)
    known = alerts.read(alerts.version_before(run)).select("feed_id", "path")
    new = found.groupBy("feed_id", "path").agg(F.min("listed_at").alias("first_seen")).join(known, ["feed_id", "path"], "left_anti")
    alerts.replace(new, run)


def directory_tables(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """The org directory, and the code changes that are errors."""
    return (VersionedTable(spark, f"{out_dir}/directory", ["org_guid"],
                           "org_guid string, org_code string, from_extract boolean, code_changed boolean"),
            VersionedTable(spark, f"{out_dir}/errors", ["org_guid"], "org_guid string, old_code string, new_code string"))


def stored_directory(directory: VersionedTable, organisations: DataFrame, version: int) -> DataFrame:
    """The directory as of ``version``; orgs it doesn't hold are taken from ``organisations``."""
    stored = directory.read(version).select("org_guid", F.col("org_code").alias("ods_code"))
    given = organisations.select(F.upper("org_guid").alias("org_guid"), "ods_code")
    return stored.unionByName(given.join(stored, "org_guid", "left_anti"))


def activated_orgs(agreements: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """GUIDs of the orgs whose newest sharing agreement is activated."""
    newest = F.max_by(F.lower("is_activated") == "true", F.struct("batch_time", "file_id", "row_ord"))
    files = batch_files(landed, feeds).select("file_id", "batch_time")
    return (agreements.join(files, "file_id").groupBy(guid_key(F.col("org_guid")).alias("org_guid"))
            .agg(newest.alias("_active")).filter("_active").select("org_guid"))


def write_directory(directory: VersionedTable, errors: VersionedTable, new: DataFrame, current: DataFrame,
                    activated: DataFrame, run: str) -> None:
    """Store the ``new`` directory; a changed code of an activated org is recorded as an error."""
    changed = (new.filter("code_changed").join(current, "org_guid").join(activated, "org_guid", "left_semi")
               .select("org_guid", F.col("ods_code").alias("old_code"), F.col("org_code").alias("new_code")))
    errors.replace(changed, run)
    directory.replace(new, run)
