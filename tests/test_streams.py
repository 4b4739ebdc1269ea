"""Streaming jobs: same results as their batch forms, and a rerun resumes without repeats."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.plans import ingest as I
from feedhouse.sources.tables import TABLES, Tables
from feedhouse.streaming import changed_records as CR
from feedhouse.streaming import ingest as IS


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_changed_records_stream_equals_batch_and_resumes(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="verdicts-")
    first = CR.run_changed_records_stream(spark, tables_dir, out)
    expected = jobs.filter_resent_records(spark, tables_dir)
    assert _rows(first) == _rows(expected)
    again = CR.run_changed_records_stream(spark, tables_dir, out)
    assert _rows(again) == _rows(expected)


def test_ingest_stream_writes_what_the_batch_ingest_writes(spark, tables_dir):
    batch = I.ingest_extract_batches(Tables(spark, tables_dir), tempfile.mkdtemp(prefix="ingest-"))
    out = tempfile.mkdtemp(prefix="ingest-stream-")
    streamed = IS.run_ingest_stream(spark, tables_dir, out)
    cols = ["feed_id", "batch_id", "org_code", "table_name", "rows"]
    got = _rows(streamed.select(*cols))
    want = _rows(batch.select(*cols).join(streamed.select("feed_id", "batch_id").distinct(), ["feed_id", "batch_id"],
                                          "left_semi"))
    assert got == want and got
    again = IS.run_ingest_stream(spark, tables_dir, out)
    assert _rows(again.select(*cols)) == got


def _folder_with_listing_parts(data_root: str, order: list[int]) -> str:
    """The small tables with the listing cut by time into part files that arrive in ``order``."""
    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="parts-")
    for name in TABLES:
        if name != "landed_files":
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    listing = pq.read_table(f"{source}/landed_files.parquet").sort_by("listed_at")
    os.mkdir(f"{folder}/landed_files.parquet")
    size = -(-len(listing) // len(order))
    for arrival, part in enumerate(order):
        path = f"{folder}/landed_files.parquet/part-{part}.parquet"
        pq.write_table(listing.slice(part * size, size), path)
        os.utime(path, (1_700_000_000 + arrival, 1_700_000_000 + arrival))
    return folder


def test_ingest_stream_loses_no_file_that_arrives_in_a_later_part(spark, data_root):
    folder = _folder_with_listing_parts(data_root, [0, 2, 1])
    out = tempfile.mkdtemp(prefix="ingest-parts-")
    streamed = IS.run_ingest_stream(spark, folder, out, max_files_per_trigger=1)
    batch = I.ingest_extract_batches(Tables(spark, folder), tempfile.mkdtemp(prefix="ingest-"))
    assert streamed.select("epoch").distinct().count() > 1
    cols = ["feed_id", "batch_id", "org_code", "table_name", "rows"]
    want = batch.join(streamed.select("feed_id", "batch_id").distinct(), ["feed_id", "batch_id"], "left_semi")
    assert _rows(streamed.select(*cols)) == _rows(want.select(*cols))


def test_a_late_code_file_changes_what_later_batches_pass_on(spark, data_root, monkeypatch):
    """Made-up re-sends: each SRCode file comes again, unchanged, with the feed's next one.

    Batches of the test tables that checks would hold back are let through, as few hold codes.
    """
    plan = I.plan_batches
    monkeypatch.setattr(I, "plan_batches", lambda t: plan(t).withColumn("state", F.lit("ready")))
    source, folder = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="late-")
    for name in TABLES:
        if name not in ("landed_files", "payload_rows"):
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    listing = pq.read_table(f"{source}/landed_files.parquet").to_pandas()
    codes = listing[listing["path"].str.endswith("/SRCode.csv")].drop_duplicates("path").sort_values("path")
    following = codes.groupby("feed_id")["file_id"].shift(-1)
    payload = pq.read_table(f"{source}/payload_rows.parquet").to_pandas()
    first = payload[payload["file_id"].isin(codes["file_id"])]
    resent = first.assign(file_id=first["file_id"].map(dict(zip(codes["file_id"], following))),
                          row_ord=first["row_ord"] + 1_000_000).dropna(subset=["file_id"])
    schema = pq.read_schema(f"{source}/payload_rows.parquet")
    both = pd.concat([payload, resent]).astype({"file_id": "int64"})
    pq.write_table(pa.Table.from_pandas(both, schema, preserve_index=False), f"{folder}/payload_rows.parquet")

    late = listing["file_id"].isin(codes["file_id"].iloc[::3])
    os.mkdir(f"{folder}/landed_files.parquet")
    schema = pq.read_schema(f"{source}/landed_files.parquet")
    for arrival, part in enumerate((listing[~late], listing[late])):
        path = f"{folder}/landed_files.parquet/part-{arrival}.parquet"
        pq.write_table(pa.Table.from_pandas(part, schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + arrival, 1_700_000_000 + arrival))
    out = tempfile.mkdtemp(prefix="ingest-late-")
    streamed = IS.run_ingest_stream(spark, folder, out, max_files_per_trigger=1)
    fresh = tempfile.mkdtemp(prefix="ingest-")
    I.ingest_extract_batches(Tables(spark, folder), fresh)
    key = ["feed_id", "batch_id", "org_code", "table_name", "file_id", "row_ord"]
    done = streamed.select("feed_id", "batch_id").distinct()
    assert streamed.select("epoch").distinct().count() > 1
    want = I.read_shares(spark, fresh).join(done, ["feed_id", "batch_id"], "left_semi").filter("table_name = 'SRCode'")
    got = I.read_shares(spark, out).filter("table_name = 'SRCode'")
    assert _rows(got.select(*key)) == _rows(want.select(*key)) and got.count()
