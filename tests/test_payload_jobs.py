"""Row-level jobs over the payload, checked against brute-force pandas versions."""

from __future__ import annotations

import os

import pandas as pd

from feedhouse import jobs
from feedhouse.operators import rows as RW
from feedhouse.sources.tables import Tables


def _payload(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "payload_rows.parquet")).drop_duplicates(["file_id", "row_ord"])


def _files(spark, tables_dir, accepted_only=True):
    t = Tables(spark, tables_dir)
    return RW.batch_files(t.landed_files, t.feeds, accepted_only).select(
        "file_id", "feed_id", "format", "batch_time").toPandas()


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == b) or (
        isinstance(a, float) and isinstance(b, float) and a != a and b != b)


def test_order_by_processing_id_is_a_permutation(spark, tables_dir):
    out = jobs.order_by_processing_id(spark, tables_dir).toPandas()
    key = ["feed_id", "batch_time", "org_code", "table_name"]
    for _, g in out.groupby(key, dropna=False):
        assert sorted(g["pos"]) == list(range(1, len(g) + 1))


def test_route_via_parent_brute_force(spark, tables_dir):
    files = _files(spark, tables_dir)
    ada = files[files["format"] == "ADASTRA"]
    rows = _payload(tables_dir).merge(ada, on="file_id")
    parents = (rows[rows["table_name"] == "CASE"].sort_values(["file_id", "row_ord"])
               .groupby(["feed_id", "batch_time", "record_id"]).tail(1)
               .set_index(["feed_id", "batch_time", "record_id"])["org_ref"].to_dict())
    children = rows[rows["parent_ref"].notna()]
    got = jobs.route_via_parent(spark, tables_dir).toPandas().set_index(["file_id", "row_ord"])
    assert len(got) == len(children)
    for r in children.itertuples():
        key = (r.feed_id, r.batch_time, r.parent_ref)
        g = got.loc[(r.file_id, r.row_ord)]
        assert bool(g["orphan"]) == (key not in parents)
        assert _same(g["org_code"], parents.get(key))
