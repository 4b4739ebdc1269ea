"""Corrections of stored shares: outage deletes, withdrawn batches and logged deliveries."""

from __future__ import annotations

import os
from datetime import datetime
from feedhouse.operators import splits

DAYS = [datetime(2024, 1, d) for d in range(1, 6)]


def stored_splits(spark, tmp_path):
    """Two made-up orgs with one patient and one table without patients in each of five batches."""
    table = splits.split_table(spark, f"{tmp_path}/splits")
    rows = [("f", day, org, name, i, 0, f"{name}-{i}", "p", None) for i, day in enumerate(DAYS) for org in ("A", "B")
            for name in ("Admin_Patient", "Admin_Location")]
    table.replace(spark.createDataFrame(rows, splits.SPLIT_SCHEMA), "received")
    return table


def held(table, version=None):
    return {(r.org_guid, r.batch_time.day, r.table_name, r.record_id) for r in table.read(version).collect()}


def test_outage_deletes_replace_the_disabled_batches(spark, tmp_path):
    table = stored_splits(spark, tmp_path)
    before = held(table)
    outages = spark.createDataFrame([("f", "A", DAYS[1], DAYS[3])],
                                    "feed_id string, org_guid string, disabled_from timestamp_ntz, restored_at timestamp_ntz")
    deletes = spark.createDataFrame([("f", "A", DAYS[1], "Admin_Patient", "gone", "p")],
                                    "feed_id string, org_guid string, disabled_from timestamp_ntz, table_name string, "
                                    "record_id string, patient_ref string")
    for _ in range(2):
        version = splits.write_outage_deletes(table, outages, deletes, "repair")
    after = held(table)
    assert version == 2 and held(table, 1) == before
    assert {r for r in after if r[0] == "B"} == {r for r in before if r[0] == "B"}
    assert {r for r in after if r[0] == "A" and 1 < r[1] < 4} == {("A", 2, "Admin_Patient", "gone"), ("A", 2, "Admin_Location", "Admin_Location-1")}
    assert {r for r in after if r[0] == "A" and r[1] in (1, 4, 5)} == {r for r in before if r[0] == "A" and r[1] in (1, 4, 5)}


def test_reopened_batches_lose_their_shares_and_deliveries(spark, data_root, tmp_path):
    table = stored_splits(spark, tmp_path)
    log, shares = splits.delivery_tables(spark, f"{tmp_path}/deliveries")
    attempts = spark.createDataFrame([(i, "f", day.strftime("%Y-%m-%dT00.00.00"), "A", day, True, None, "") for i, day in enumerate(DAYS)],
                                     splits.ATTEMPT_SCHEMA)
    for _ in range(2):
        splits.log_attempts(log, shares, attempts, "run")
    assert log.read().count() == 5 and log.version() == 1
    reopened = spark.createDataFrame([("f", DAYS[4], "2024-01-05T00.00.00")], "feed_id string, batch_time timestamp_ntz, batch string")
    for _ in range(2):
        splits.withdraw_batches([table, log, shares], reopened, "late batch")
        assert {r[1] for r in held(table)} == {1, 2, 3, 4}
        assert [t.read().count() for t in (log, shares)] == [4, 4] and table.version() == 2
