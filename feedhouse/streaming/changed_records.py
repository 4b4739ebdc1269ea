"""The resent-record filter as a stream: SRCode rows in, the verdict of every record in every batch out.

Each micro-batch is applied to the stored state of the filter (``operators.changes``). The state
works out again what new rows affect, so it does not matter how the rows of a batch are split
over micro-batches, or in which order batches come. State never expires.

A micro-batch names itself when it writes, so one that is run again after a stop counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.changes import apply_rows, change_state
from feedhouse.operators.tpp import srcode_rows
from feedhouse.session import shared_scratch
from feedhouse.sources.streams import read_table_stream
from feedhouse.sources.tables import Tables


def run_changed_records_stream(spark: SparkSession, folder: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every payload file in ``folder`` until caught up; return the verdicts.

    ``out_dir`` holds the state and the stream checkpoint, so a rerun with the same ``out_dir``
    resumes where the last run stopped and counts nothing twice.
    """
    shared_scratch(spark)
    t = Tables(spark, folder)
    state = change_state(spark, os.path.join(out_dir, "state"))

    def apply(rows: DataFrame, epoch: int) -> None:
        if not state.has_run(f"epoch-{epoch}"):
            apply_rows(state, srcode_rows(rows, t.landed_files, t.feeds), f"epoch-{epoch}")

    stream = read_table_stream(spark, folder, "payload_rows", max_files_per_trigger)
    query = (stream.filter(F.col("table_name") == "SRCode").writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state.read().select("feed_id", "batch_time", "org_ref", "record_id", "verdict")
