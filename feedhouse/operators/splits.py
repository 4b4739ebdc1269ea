"""Stored shares of batches that are corrected after the fact, in versions.

A correction is one new version of the table, so a reader sees all of it or nothing, and the
version before it stays readable. Each correction names itself: doing it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.delivery import SHARE, record_deliveries
from feedhouse.operators.emis import OUTAGE_TABLES
from feedhouse.sources.versions import VersionedTable

SPLIT = ["feed_id", "batch_time", "org_guid", "table_name"]
SPLIT_SCHEMA = ("feed_id string, batch_time timestamp_ntz, org_guid string, table_name string, file_id long, row_ord long, "
                "record_id string, patient_ref string, change_code string")


def split_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored rows of each org's tables, one key per table of a share."""
    return VersionedTable(spark, path, SPLIT, SPLIT_SCHEMA)


def write_outage_deletes(splits: VersionedTable, outages: DataFrame, tombstones: DataFrame, run: str) -> int:
    """Replace what orgs were sent during mass-delete outages; the new version.

    The first disabled batch of each outage (feed_id, org_guid, disabled_from, restored_at) gets the
    ``tombstones`` in place of its own records; later disabled batches are emptied.
    """
    rows = tombstones.select("feed_id", F.col("disabled_from").alias("batch_time"), "org_guid", "table_name",
                             F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("row_ord"),
                             "record_id", "patient_ref", F.lit("true").alias("change_code"))
    stored = splits.read(splits.version_before(run)).select(*SPLIT).distinct()
    first = F.col("batch_time") == F.col("disabled_from")
    emptied = (stored.join(outages, ["feed_id", "org_guid"])
               .filter((F.col("batch_time") >= F.col("disabled_from")) & (F.col("batch_time") < F.col("restored_at")))
               .filter(~first | F.col("table_name").isin(*OUTAGE_TABLES)))
    return splits.replace(rows, run, gone=emptied)


def withdraw_batches(tables: list[VersionedTable], batches: DataFrame, run: str) -> None:
    """Drop all that ``tables`` hold of reopened ``batches`` (feed_id, batch_time), so that they can be made again.

    Each table's batch_time may be a time or the text that identifies a batch; ``batches`` has
    both, the latter as ``batch``.
    """
    for table in tables:
        held = table.read(table.version_before(run)).select(*table.keys).distinct()
        key = "batch" if dict(held.dtypes)["batch_time"] == "string" else "batch_time"
        reopened = batches.select("feed_id", F.col(key).alias("batch_time")).distinct()
        gone = held.join(reopened, ["feed_id", "batch_time"], "left_semi")
        table.replace(table.read(0), run, gone=gone)


ATTEMPT_SCHEMA = ("attempt_id long, feed_id string, batch_time string, org_code string, attempt_ts timestamp_ntz, "
                  "success boolean, error string, outbound string")
DELIVERY_SCHEMA = "feed_id string, batch_time string, org_code string, attempts long, failures long, delivered_ts timestamp_ntz"


def delivery_tables(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, VersionedTable]:
    """The log of delivery attempts and the state of each share."""
    return (VersionedTable(spark, f"{out_dir}/attempts", [*SHARE, "attempt_id"], ATTEMPT_SCHEMA),
            VersionedTable(spark, f"{out_dir}/shares", list(SHARE), DELIVERY_SCHEMA))


def log_attempts(log: VersionedTable, shares: VersionedTable, attempts: DataFrame, run: str) -> None:
    """Append ``attempts`` to the log and bring the state of their shares up to date."""
    log.replace(attempts, run)
    of_shares = log.read().join(attempts.select(*SHARE).distinct(), list(SHARE), "left_semi")
    shares.replace(record_deliveries(of_shares), run)
