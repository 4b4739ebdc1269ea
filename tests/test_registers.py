"""What jobs write besides their result: padded files, unknown file names, the org directory, errors."""

from __future__ import annotations

import os
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from feedhouse import jobs
from feedhouse.operators import batches, registers
from feedhouse.operators.routing import padding_files
from feedhouse.sources.files import create_files
from feedhouse.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def files_below(root):
    return {os.path.relpath(os.path.join(at, name), root): open(os.path.join(at, name)).read() for at, _, names in os.walk(root) for name in names}


def test_every_missing_table_gets_its_file_also_when_done_again(spark, folder, tmp_path):
    for _ in range(2):
        padded = jobs.pad_empty_outputs(spark, folder, f"file://{tmp_path}").collect()
        made = files_below(tmp_path)
        want = {f"feed_id={r.feed_id}/batch_time={r.batch_time:%Y-%m-%dT%H.%M.%S}/org_code={quote_plus(r.org_code)}/{r.table_name}.csv": r.fill for r in padded}
        assert set(made) == set(want) and len(want) == len(padded)
        for path, fill in want.items():
            assert made[path] == "" if fill == "empty" else made[path].startswith("record_id,org_ref,") and made[path].count("\n") == 1
    assert want


def test_padding_is_a_header_or_nothing(spark, tmp_path):
    """Made-up shares, one of them of an org with a blank code."""
    padded = spark.sql("select 'f' feed_id, timestamp_ntz'2024-01-02 03:04:05' batch_time, * from values ('A/1', 'CASE', 'empty'), ('', 'T', 'header') v(org_code, table_name, fill)")
    assert create_files(padding_files(padded, ["a", "b"]), str(tmp_path)) == 2
    batch = "feed_id=f/batch_time=2024-01-02T03.04.05"
    assert files_below(tmp_path) == {f"{batch}/org_code=A%2F1/CASE.csv": "", f"{batch}/org_code=/T.csv": "a,b\n"}


def test_no_rows_create_no_files(spark, tmp_path):
    assert create_files(spark.createDataFrame([], "path string, text string"), str(tmp_path)) == 0
    assert create_files(spark.createDataFrame([("a/b c/é.csv", "ü\n"), ("a/d", "")], "path string, text string"), str(tmp_path)) == 2
    assert files_below(tmp_path) == {"a/b c/é.csv": "ü\n", "a/d": ""}


def test_an_unknown_name_raises_one_alert(spark, folder, tmp_path):
    t = Tables(spark, folder)
    found = batches.unknown_sightings(t.landed_files, t.feeds)
    sightings, alerts = registers.unknown_file_tables(spark, str(tmp_path))
    half = found.filter(F.col("file_id") % 2 == 0)
    registers.record_unknown_files(sightings, alerts, half, "one")
    first = {tuple(r) for r in alerts.read().collect()}
    for run in ("two", "three"):
        registers.record_unknown_files(sightings, alerts, found, run)
        whole = {tuple(r) for r in batches.quarantine_unknown_files(found).collect()}
        assert {tuple(r) for r in batches.quarantine_unknown_files(sightings.read()).collect()} == whole
        told = [tuple(r) for r in alerts.read().collect()]
        assert first <= set(told) and {r[:2] for r in told} == {r[:2] for r in whole} and len(told) == len(whole)
    assert len(first) == half.select("feed_id", "path").distinct().count()


def test_a_changed_code_is_an_error_for_activated_orgs_only(spark, tmp_path):
    """Made-up orgs: A changes its code and is activated, B changes it and isn't, C is new."""
    directory, errors = registers.directory_tables(spark, str(tmp_path))
    orgs = spark.createDataFrame([("a", "1"), ("B", "2"), ("D", None)], "org_guid string, ods_code string")
    current = registers.stored_directory(directory, orgs, directory.version())
    new = spark.createDataFrame([("A", "9", True, True), ("B", "8", True, True), ("C", "3", True, False), ("D", None, False, False)],
                                "org_guid string, org_code string, from_extract boolean, code_changed boolean")
    active = spark.createDataFrame([("A",), ("C",)], "org_guid string")
    for _ in range(2):
        registers.write_directory(directory, errors, new, current, active, "run")
        assert [tuple(r) for r in errors.read().collect()] == [("A", "1", "9")]
    assert {tuple(r) for r in registers.stored_directory(directory, orgs, 1).collect()} == {("A", "9"), ("B", "8"), ("C", "3"), ("D", None)}


def test_the_directory_keeps_its_codes_in_the_next_run(spark, folder, tmp_path):
    first = jobs.upsert_org_directory(spark, folder, str(tmp_path)).collect()
    again = jobs.upsert_org_directory(spark, folder, str(tmp_path)).collect()
    assert {r[:3] for r in first} == {r[:3] for r in again} and len(again) == len(first)
    assert any(r.code_changed for r in first) and not any(r.code_changed for r in again)


def test_children_without_a_parent_are_errors(spark, folder, tmp_path):
    routed = jobs.route_via_parent(spark, folder, str(tmp_path))
    errors = spark.read.parquet(f"{tmp_path}/errors")
    assert errors.agg(F.sum("rows")).first()[0] == routed.filter("orphan").count() > 0


def test_a_share_with_nothing_left_to_send_has_an_empty_list(spark, folder):
    t = Tables(spark, folder)
    lists = jobs.delivery_manifests(spark, folder)
    open_shares = jobs.record_deliveries(spark, folder).filter("delivered_ts is null").join(t.feeds.filter("not paused"), "feed_id", "left_semi")
    assert lists.count() == open_shares.count()
    assert all(r.payload == "W10=" and r.bytes == 0 and r.files == [] for r in lists.filter("file_count = 0").collect())
