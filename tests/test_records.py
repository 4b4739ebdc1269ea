"""Current records, their history and joined tables, against plain Python over the same rows."""

from __future__ import annotations

import glob
import os
from itertools import groupby

import pytest

from feedhouse import jobs
from feedhouse.operators.ordering import running_positions
from feedhouse.sources.files import write_joined


def test_joined_tables_have_one_header_and_rows_in_order(spark, tmp_path):
    made = [("f", "t", file, place, f'a "{file}",{place}') for file in (3, 1) for place in (0, 2, 3, 9)] + [("g", "t", 5, 7, None)]
    df = running_positions(spark.createDataFrame(made, "feed_id string, table_name string, file_id long, row_ord long, label string"),
                           ["feed_id", "table_name"], ["file_id"], "row_ord", block=3)
    assert [(r.file_id, r.row_ord) for r in df.filter("feed_id = 'f'").orderBy("pos").collect()] == sorted((m[2], m[3]) for m in made[:8])
    assert sorted(r.pos for r in df.collect()) == [1, *range(1, 9)]
    write_joined(df, ["feed_id", "table_name"], "pos", f"{tmp_path}/out")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{tmp_path}/out/feed_id=f/table_name=t/*.txt")))
    assert text.splitlines()[:2] == ["file_id,row_ord,label", '1,0,"a ""1"",0"'] and len(text.splitlines()) == 9


def test_joined_tables_hold_copies_of_a_row_once(spark, tmp_path):
    df = spark.createDataFrame([("f", 2, "b"), ("f", 1, "a"), ("f", 2, "b")], "feed_id string, pos long, label string")
    write_joined(df, ["feed_id"], "pos", f"{tmp_path}/out")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{tmp_path}/out/feed_id=f/*.txt")))
    assert text.splitlines() == ["label", "a", "b"]


def test_every_row_has_its_place_in_the_joined_table(spark, data_root):
    places = jobs.concat_tables(spark, os.path.join(data_root, "odd")).toPandas()
    for _, table in places.groupby(["feed_id", "table_name"]):
        assert sorted(table["pos"]) == list(range(1, len(table) + 1))
    assert places.sort_values(["feed_id", "table_name", "file_id", "row_ord"]).groupby(["feed_id", "table_name", "file_id"])["pos"].apply(
        lambda p: (p.diff().dropna() == 1).all()).all()
