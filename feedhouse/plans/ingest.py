"""The whole batch ingest: classify landed files, form and validate batches, split payload
rows by owning org, filter them, and write each org's share of each batch.

Outputs below ``out_dir``:

* ``batches``: one row per (feed, batch time, generation) with its deterministic
  ``batch_id``, sequence number, problems and state (``ready``, ``failed``, ``held``).
  A feed's batches are taken in sequence: after a failed batch every later batch of
  the feed is held, so an org never receives batches out of order.
* ``batch_files``: the accepted files of each batch.
* ``shares``: the rows of ready batches, partitioned by feed and batch, sorted by org and
  table and then in file order. Shared tables are written once per batch under org ``_shared`` instead
  of one copy per org.

Writes overwrite only the batches they produce, so rerunning a batch replaces its whole
output instead of duplicating it, and batch ids do not change between runs.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators import batches as B
from feedhouse.operators import bulk as K
from feedhouse.operators import routing as R
from feedhouse.operators import tpp as T
from feedhouse.operators.rows import PAYLOAD_COLUMNS, activated_agreements, rows_in_batches, share_org
from feedhouse.sources.tables import Tables

SHARED_ORG = "_shared"
SHARE_KEY = ["feed_id", "batch_id", "org_code", "table_name"]

# Schema of the written shares; partition values are read back as text, never inferred.
SHARES_SCHEMA = ", ".join([f"{c} string" for c in SHARE_KEY] + ["file_id bigint", "row_ord bigint"]
                          + [f"{c} string" for c in PAYLOAD_COLUMNS[3:]])


def plan_batches(t: Tables) -> DataFrame:
    """Every batch with its id, sequence, problems and state."""
    batches = B.register_batches(t.landed_files, t.feeds)
    batches = batches.withColumn("batch_id", B.batch_id(F.col("feed_id"), F.col("batch_time"), F.col("generation")))
    key = ["feed_id", "batch_time"]
    composition = B.check_batch_composition(t.landed_files, t.feeds).select(*key, F.lit("composition").alias("p"))
    consistency = B.check_batch_consistency(t.landed_files, t.feeds).select(*key, F.lit("consistency").alias("p"))
    manifest = (T.missing_manifest_files(t.manifests, t.landed_files, t.feeds)
                .select(*key, F.col("kind").alias("p")))
    problems = (composition.unionByName(consistency).unionByName(manifest)
                .groupBy(*key).agg(F.array_sort(F.collect_set("p")).alias("problems")))
    blocked = B.blocked_feeds(B.quarantine_unknown_files(B.unknown_sightings(t.landed_files, t.feeds))).select(
        "feed_id", F.lit(True).alias("_blocked"))
    plan = (batches.join(problems, key, "left").join(blocked, "feed_id", "left")
                   .withColumn("problems", F.coalesce("problems", F.array().cast("array<string>"))))
    bad = (F.size("problems") > 0) & (F.col("generation") == 1)
    order = Window.partitionBy("feed_id").orderBy("seq")
    earlier_bad = F.max(bad.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    state = (F.when(F.coalesce(F.col("_blocked"), F.lit(False)), F.lit("held"))
              .when(bad, F.lit("failed"))
              .when(F.coalesce(earlier_bad, F.lit(0)) > 0, F.lit("held"))
              .otherwise(F.lit("ready")))
    return plan.select("feed_id", "batch_id", "batch_time", "generation", "seq", "files", "bytes", "first_listed",
                       "problems", state.alias("state"))


def plan_files(t: Tables) -> DataFrame:
    """Accepted files of every batch, each path once at its first listing, with the batch id."""
    paths = B.batch_paths(t.landed_files, t.feeds)
    return paths.select("feed_id", B.batch_id(F.col("feed_id"), F.col("batch_time"), F.col("generation"))
                        .alias("batch_id"), "batch_time", "generation", "file_id", "path", "file_type", "size")


def share_rows(t: Tables, files: DataFrame, unsent: DataFrame | None = None) -> DataFrame:
    """Payload rows of ``files`` with their batch id and owning org, after every row filter.

    Org rules as in the split job (directory GUIDs with an activated agreement for EMIS,
    org refs for TPP, file-name orgs for Vision and Adastra, the feed's org for BHRUT
    and Barts), minus ignored orgs. TPP SRCode rows must be controlled by the receiving
    org and be new or changed against what it got before: ``unsent`` lists them (file_id,
    row_ord); without it, they are found by comparing ``files`` with each other. Shared tables
    keep one copy per batch under the ``_shared`` org.
    """
    rows = rows_in_batches(_rows_of(t, files), t.landed_files, t.feeds, columns=PAYLOAD_COLUMNS)
    rows = rows.join(files.select("file_id", "batch_id", "generation"), "file_id")
    shared = R._shared_table(F.col("format"), F.col("table_name"))
    common = rows.filter(shared).withColumn("org_code", F.lit(SHARED_ORG))
    owned = share_org(rows.filter(~shared), t.organisations, activated_agreements(t.agreements, t.landed_files, t.feeds))
    # Only SRCode rows are filtered further, so only they meet the row-key join;
    # every other row passes straight through without another shuffle.
    srcode = (F.col("format") == "TPP") & (F.col("table_name") == "SRCode")
    if unsent is None:
        unsent = T.unsent_rows(*allowed_codes(t, files))
    codes = owned.filter(srcode).join(unsent.select("file_id", "row_ord"), ["file_id", "row_ord"], "left_semi")
    owned = owned.filter(~srcode).unionByName(codes)
    cols = ["feed_id", "batch_id", "org_code", "table_name", "file_id", "row_ord", *PAYLOAD_COLUMNS[3:]]
    return owned.select(*cols).unionByName(common.select(*cols))


def _rows_of(t: Tables, files: DataFrame) -> DataFrame:
    return t.payload_rows.join(files.select("file_id"), "file_id", "left_semi")


def allowed_codes(t: Tables, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The SRCode rows of ``files`` that their org may hold, and the shares that are full snapshots."""
    payload, feeds = _rows_of(t, files), t.feeds.filter(F.col("format") == "TPP")
    controlled = R.filter_controlled_rows(payload, t.registrations, t.landed_files, feeds).select("file_id", "row_ord")
    allowed = T.srcode_rows(payload, t.landed_files, feeds).join(controlled, ["file_id", "row_ord"], "left_semi")
    content = K.detect_bulk_by_content(payload, t.landed_files, feeds, t.organisations)
    bulks = (T.detect_bulk_by_manifest(content, t.manifests, t.landed_files, feeds).filter("bypass_filter")
             .select("feed_id", "batch_time", F.col("org_code").alias("org_ref")))
    return allowed, bulks


def write_shares(rows: DataFrame, out_dir: str) -> None:
    """Write share rows into one folder per batch, in order of org, table, file and row.

    A batch that is written again is replaced as a whole, so an org that no longer has rows
    in it leaves none behind. Range partitioning keeps a share together, splits a huge one
    over several tasks, and lets a reader of one org skip the other files by their statistics.
    """
    order = [*SHARE_KEY, "file_id", "row_ord"]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("feed_id", "batch_id").parquet(os.path.join(out_dir, "shares")))


@contextmanager
def listing_reused(t: Tables):
    """Keep the classified listing and its per-path batches cached while a run lasts.

    Batch planning, validation and row placement each start from the same classified
    listing; Spark substitutes the cached copy wherever an identical plan appears, so
    the listing is parsed once per run instead of once per step. The listing has one
    row per landed file, so the cache is metadata-sized; a lost block is recomputed.
    """
    classified = B.classify_files(t.landed_files, t.feeds).cache()
    paths = B.batch_paths(t.landed_files, t.feeds).cache()
    try:
        yield
    finally:
        paths.unpersist()
        classified.unpersist()


def ingest_extract_batches(t: Tables, out_dir: str) -> DataFrame:
    """Run the whole ingest into ``out_dir``; return one row per written share and table.

    The result is read back from the written output, so it reports what is on disk.
    """
    with listing_reused(t):
        write_ingest(t, out_dir)
    return share_summary(t.spark, out_dir)


def write_ingest(t: Tables, out_dir: str) -> None:
    """Write the batch plan, the batch files and the shares of ready batches below ``out_dir``."""
    plan = plan_batches(t)
    files = plan_files(t)
    plan.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_id").parquet(
        os.path.join(out_dir, "batches"))
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_id").parquet(
        os.path.join(out_dir, "batch_files"))
    spark = t.spark
    stored_plan = spark.read.parquet(os.path.join(out_dir, "batches"))
    ready = stored_plan.filter(F.col("state") == "ready").select("feed_id", "batch_id")
    # Only files of batches to be written are looked up in the payload.
    ready_files = spark.read.parquet(os.path.join(out_dir, "batch_files")).join(ready, ["feed_id", "batch_id"], "left_semi")
    rows = share_rows(t, ready_files)
    write_shares(rows, out_dir)


def share_summary(spark, out_dir: str) -> DataFrame:
    """Rows written per (feed, batch, org, table), with the batch's time and sequence."""
    shares = read_shares(spark, out_dir)
    plan = spark.read.parquet(os.path.join(out_dir, "batches")).select("feed_id", "batch_id", "batch_time", "seq")
    counts = shares.groupBy(*SHARE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(plan, ["feed_id", "batch_id"]).select(
        "feed_id", "batch_id", "batch_time", "seq", "org_code", "table_name", "rows")


def read_shares(spark, out_dir: str) -> DataFrame:
    """The written share rows, with partition columns as text."""
    return spark.read.schema(SHARES_SCHEMA).parquet(os.path.join(out_dir, "shares"))
