"""The batch ingest run incrementally as new files land.

The stream reads the landed-file listing. Each micro-batch appends the new listing
rows to ``listings`` and re-plans batches from everything listed so far (metadata, one
row per file). A ready batch is complete once its 24-hour window for late files has
closed, and so have those of all batches before it in the feed. Complete batches are
written with the same code as the batch ingest and noted in ``done`` with the set of
files they held.

Restarting with the same ``out_dir`` resumes from the stream checkpoint. A batch is
written again, in place and as a whole, only if a file was added to it since (listings may
reach the stream out of order), if such a file changed what counts as already sent in it, or
if the run stopped before noting it, so nothing is lost or repeated.

Which SRCode records an org already has is kept as stored state (``operators.changes``), so a
micro-batch reads the codes of its own batches and not the history.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.operators import changes as C
from feedhouse.operators.batches import GENERATION_GAP
from feedhouse.plans import ingest as I
from feedhouse.session import shared_scratch
from feedhouse.sources.streams import read_table_stream
from feedhouse.sources.tables import Tables

DONE_SCHEMA = "feed_id string, batch_id string, seq bigint, file_set bigint, epoch bigint"
BATCH = ["feed_id", "batch_id"]


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by an earlier micro-batch, or no rows if there was none yet."""
    return spark.read.schema(schema).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], schema)


def complete_batches(plan: DataFrame, files: DataFrame, newest: datetime) -> DataFrame:
    """Ready batches whose late-file window, and that of every earlier batch of the feed, ended
    before ``newest``, each with a hash of its files."""
    so_far = Window.partitionBy("feed_id").orderBy("seq")
    file_sets = files.groupBy(*BATCH).agg(F.xxhash64(F.sort_array(F.collect_list("file_id"))).alias("file_set"))
    return (plan.withColumn("_last", F.max("first_listed").over(so_far))
                .filter((F.col("state") == "ready")
                        & (F.col("_last") + F.expr(GENERATION_GAP) < F.lit(newest).cast("timestamp_ntz")))
                .join(file_sets, BATCH).select(*BATCH, "seq", "file_set"))


def process_listing_batch(spark: SparkSession, folder: str, out_dir: str, listed: DataFrame, epoch: int) -> None:
    """Handle one micro-batch of new listing rows."""
    listed.write.mode("append").parquet(os.path.join(out_dir, "listings"))
    listings = spark.read.parquet(os.path.join(out_dir, "listings")).distinct()
    newest = listings.agg(F.max("listed_at")).first()[0]
    if newest is None:
        return
    t = Tables(spark, folder, overrides={"landed_files": listings})
    done_path = os.path.join(out_dir, "done")
    with I.listing_reused(t):
        plan, files = I.plan_batches(t).checkpoint(), I.plan_files(t)
        done = _read_or_empty(spark, done_path, DONE_SCHEMA)
        todo = complete_batches(plan, files, newest).join(done, [*BATCH, "file_set"], "left_anti").checkpoint()
        if todo.isEmpty():
            return
        state = C.change_state(spark, os.path.join(out_dir, "sent_codes"))
        received, _ = I.allowed_codes(t, files.join(todo, BATCH, "left_semi"))
        moved = C.apply_rows(state, received, f"epoch-{epoch}")
        written = done.select(*BATCH).distinct().join(todo, BATCH, "left_anti")
        again = plan.join(moved, ["feed_id", "batch_time"], "left_semi").join(written, BATCH, "left_semi").select(*BATCH)
        due = files.join(todo.select(*BATCH).unionByName(again), BATCH, "left_semi").checkpoint()
        allowed, bulks = I.allowed_codes(t, due)
        I.write_shares(I.share_rows(t, due, C.kept_rows(allowed, state, bulks)), out_dir)
    todo.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(done_path)


def run_ingest_stream(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Run the ingest stream over everything landed in ``folder`` until caught up.

    Returns the rows written per (feed, batch, org, table) for every completed batch.
    """
    stream = read_table_stream(spark, folder, "landed_files", max_files_per_trigger)
    shared_scratch(spark)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch: process_listing_batch(spark, folder, out_dir, df, epoch))
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    done = (_read_or_empty(spark, os.path.join(out_dir, "done"), DONE_SCHEMA)
            .groupBy(*BATCH).agg(F.max_by("seq", "epoch").alias("seq"), F.max("epoch").alias("epoch")))
    shares = _read_or_empty(spark, os.path.join(out_dir, "shares"), I.SHARES_SCHEMA)
    counts = shares.groupBy(*I.SHARE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return done.join(counts, BATCH).select("feed_id", "batch_id", "seq", "org_code", "table_name", "rows", "epoch")
