"""Raw-file readers and writers on small files made up for the tests."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
import pytest

from feedhouse.sources import files as FS


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_read_delimited_keeps_order_quotes_and_encoding(spark):
    folder = tempfile.mkdtemp()
    # Made-up records: quoted separators, a quoted line break, doubled quotes and a
    # Windows-1252 character.
    text = 'id,text\r\n1,"a, b"\r\n2,"line one\nline two"\r\n3,"say ""hi"""\r\n4,caf\xe9\r\n'
    path = _write(folder, "t.csv", text.encode("windows-1252"))
    dialect = FS.Dialect(",", True, quote_all=True, encoding="windows-1252")
    got = FS.read_delimited(spark, [path], dialect).orderBy("row_ord").collect()
    assert [r["row_ord"] for r in got] == [0, 1, 2, 3]
    assert [r["text"] for r in got] == ["a, b", "line one\nline two", 'say "hi"', "café"]


def test_read_delimited_matches_files_by_column_name(spark):
    folder = tempfile.mkdtemp()
    # Made-up files: the same columns in another order, one more column, and an empty file.
    files = {"a.csv": b"id,org\n1,X\n2,Y\n", "b 50%.csv": b"org,id\nY,3\n", "c.csv": b"id,org,note\n4,Z,n\n", "d.csv": b""}
    paths = [_write(folder, name, data) for name, data in files.items()]
    got = FS.read_delimited(spark, paths, FS.Dialect(",", True)).orderBy("id").collect()
    assert [(r["id"], r["org"], r["note"], r["row_ord"]) for r in got] == [
        ("1", "X", None, 0), ("2", "Y", None, 1), ("3", "Y", None, 0), ("4", "Z", "n", 0)]


def _read_folder_in_name_order(spark, folder, dialect):
    """Every key folder's rows, reading its part files in name order."""
    listing = FS.list_files(spark, folder).filter("path like '%.csv'").collect()
    out = {}
    for path in sorted(r["path"] for r in listing):
        key = path.split("key=")[1].split("/")[0]
        back = FS.read_delimited(spark, [path], dialect, schema="value string").orderBy("row_ord").collect()
        out.setdefault(key, []).extend(x["value"] for x in back)
    return out, listing


def test_write_then_read_round_trip_in_order(spark):
    folder = tempfile.mkdtemp()
    # Made-up rows: some values hold the separator, so they must be quoted.
    rows = spark.createDataFrame(
        [(k, i, f"v{i}|x" if i % 3 == 0 else f"v{i}") for k in ("a", "b") for i in range(50)],
        "key string, ord long, value string")
    dialect = FS.DIALECTS["ADASTRA"]
    FS.write_delimited(rows, ["key"], ["ord"], dialect, folder)
    got, _ = _read_folder_in_name_order(spark, folder, dialect)
    expected = [f"v{i}|x" if i % 3 == 0 else f"v{i}" for i in range(50)]
    assert got == {"a": expected, "b": expected}


def test_write_spreads_a_hot_key_and_keeps_its_order(spark):
    folder = tempfile.mkdtemp()
    # Made-up rows: one key holds almost every row, another holds one.
    rows = spark.createDataFrame([("hot", i, f"r{i}") for i in range(4000)] + [("cold", 0, "only")],
                                 "key string, ord long, value string").repartition(8)
    dialect = FS.DIALECTS["EMIS"]
    # Small inputs are merged into one task by adaptive execution; a large folder is
    # not, which is what switching the merge off stands in for here.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        FS.write_delimited(rows, ["key"], ["ord"], dialect, folder)
    finally:
        spark.conf.set(key, before)
    got, listing = _read_folder_in_name_order(spark, folder, dialect)
    assert got == {"hot": [f"r{i}" for i in range(4000)], "cold": ["only"]}
    assert sum("key=hot" in r["path"] for r in listing) > 1


def test_concat_tables_keeps_part_order_and_checks_columns(spark):
    a = spark.createDataFrame([(0, "x"), (1, "y")], "row_ord long, v string")
    b = spark.createDataFrame([(0, "z")], "row_ord long, v string")
    got = FS.concat_tables([a, b]).orderBy("part", "row_ord").collect()
    assert [(r["part"], r["v"]) for r in got] == [(0, "x"), (0, "y"), (1, "z")]
    swapped = spark.createDataFrame([("z", 0)], "v string, row_ord long")
    with pytest.raises(ValueError):
        FS.concat_tables([a, swapped])
    with pytest.raises(ValueError):
        FS.concat_tables([])


def test_write_requires_key_columns(spark):
    rows = spark.createDataFrame([(1, "x")], "ord long, value string")
    with pytest.raises(ValueError):
        FS.write_delimited(rows, ["missing"], ["ord"], FS.DIALECTS["EMIS"], tempfile.mkdtemp())


def test_headerless_layouts_and_undeclared_types(spark):
    folder = tempfile.mkdtemp()
    p1 = _write(folder, "a.csv", b"1,x\n2,y\n")
    p2 = _write(folder, "b.csv", b"7,8,9\n")
    files = spark.createDataFrame([(p1, "A"), (p2, "B")], "path string, file_type string")
    layouts = {"A": ["id", "name"], "B": ["x", "y", "z"]}
    got = FS.read_headerless(spark, files, FS.DIALECTS["VISION"], layouts).orderBy("file_type", "row_ord").collect()
    assert [(r["file_type"], r["id"], r["name"], r["z"]) for r in got] == [
        ("A", "1", "x", None), ("A", "2", "y", None), ("B", None, None, "9")]
    with pytest.raises(ValueError):
        FS.read_headerless(spark, files, FS.DIALECTS["VISION"], {"A": ["id", "name"]})


def test_layout_width_and_continuations(spark):
    folder = tempfile.mkdtemp()
    # Made-up tab-separated extract: a record whose text broke over two lines, a record
    # with an extra tab, and a continuation line at the very start of a second file.
    p1 = _write(folder, "terms.txt", b"1\tA\tP1\tC1\tfirst part\nsecond part\n2\tA\tP2\tC2\tok\n3\tA\tP3\tC3\tbad\textra\n")
    p2 = _write(folder, "orphan.txt", b"dangling\n4\tA\tP4\tC4\tfine\n")
    lines = FS.read_lines(spark, [p1, p2])
    stitched = {(os.path.basename(r["path"]), r["line_no"]): r for r in FS.stitch_continuations(lines, "\t", 5).collect()}
    assert stitched[("terms.txt", 0)]["stitched"] == "1\tA\tP1\tC1\tfirst part, second part"
    assert stitched[("terms.txt", 2)]["stitched"] == "2\tA\tP2\tC2\tok"
    assert stitched[("terms.txt", 3)]["error"] and stitched[("orphan.txt", 0)]["error"]
    assert not stitched[("orphan.txt", 1)]["error"]
    widths = FS.check_record_width(lines, "\t", 5).collect()
    assert sorted((os.path.basename(r["path"]), r["line_no"], r["fields"]) for r in widths) == [
        ("orphan.txt", 0, 1), ("terms.txt", 1, 1), ("terms.txt", 3, 6)]
    typed = lines.withColumn("file_type", lines["path"].substr(0, 0))
    layout = FS.detect_layout(typed, "\t", {"": {5: "v1"}}).collect()
    assert {os.path.basename(r["path"]): (r["fields"], r["version"]) for r in layout} == {
        "terms.txt": (5, "v1"), "orphan.txt": (1, None)}


def test_unpack_archives_statuses(spark):
    folder = tempfile.mkdtemp()
    good = os.path.join(folder, "good.zip")
    with zipfile.ZipFile(good, "w") as zf:
        zf.writestr("data.csv", "a,b\n1,2\n")
        zf.writestr("readme.txt", "not data")
    bad = _write(folder, "bad.zip", b"this is not a zip archive")
    archives = spark.createDataFrame([(good,), (bad,)], "path string")
    dest = os.path.join(folder, "out")
    got = {(os.path.basename(r["archive"]), r["member"]): r for r in FS.unpack_archives(archives, dest, True).collect()}
    assert got[("good.zip", "data.csv")]["status"] == "ok"
    assert open(got[("good.zip", "data.csv")]["written"]).read() == "a,b\n1,2\n"
    assert got[("good.zip", "readme.txt")]["status"] == "rejected"
    assert got[("bad.zip", None)]["status"] == "invalid_archive"


def test_records_are_numbered_across_splits_without_a_sort(spark, tmp_path):
    for name, n in (("a", 900), ("b", 5)):
        (tmp_path / f"{name}.txt").write_text("".join(f"{name}{i}\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = FS.read_lines(spark, [f"{tmp_path}/a.txt", f"{tmp_path}/b.txt"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 905 and all(r.text[1:] == str(r.line_no) for r in lines)
    records = FS.read_delimited(spark, [f"{tmp_path}/a.txt"], FS.Dialect(",", False), schema="value string")
    assert "Exchange" not in records._jdf.queryExecution().executedPlan().toString()


def test_each_file_is_written_whole_by_a_task(spark, tmp_path):
    # Made-up rows: file 1 is longer than an Arrow batch, one row is repeated, one value needs quotes.
    rows = (spark.range(12_000).selectExpr("if(id < 11000, 1L, id) AS file_id", "12000 - id AS row_ord",
                                           "if(id = 3, 'a,\"b\"', string(id)) AS code", "string(null) AS label"))
    rows = rows.unionByName(rows.filter("row_ord = 7"))
    dialect = FS.Dialect(",", True)
    plain = FS.write_single_files(rows, "file_id", "row_ord", dialect, f"{tmp_path}/plain").collect()
    assert len(plain) == len({r.path for r in plain}) == 1001
    lines = open(next(r.path for r in plain if r.file_id == 1)).read().splitlines()
    assert lines == ["code,label", *('"a,""b""",' if i == 3 else f"{i}," for i in reversed(range(11_000)))]
    zips = FS.write_single_files(rows, "file_id", "row_ord", dialect, f"{tmp_path}/zips", archived=True)
    unpacked = FS.unpack_archives(zips, f"{tmp_path}/unpacked").collect()
    assert {r.status for r in unpacked} == {"ok"} and len(unpacked) == 1001
    assert open(next(r.written for r in unpacked if r.member == "1.csv")).read().splitlines() == lines


def test_rows_of_single_files_are_shuffled_packed_and_written_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FS, "STRETCH", 7)
    places = [None, *range(-10, 40), *range(5, 20)]  # the last ones are copies
    rows = spark.createDataFrame([(k, p, f"{k} {p}") for p in places[::-1] for k in (1, 2)], "file_id int, row_ord long, text string")
    files = FS.write_single_files(rows.repartition(5), "file_id", "row_ord", FS.Dialect(",", False), f"{tmp_path}/out")
    assert files.schema["file_id"].dataType == rows.schema["file_id"].dataType
    for file in files.collect():
        with open(file.path) as written:
            assert written.read().splitlines() == [f"{file.file_id} {p}" for p in (None, *range(-10, 40))]
    lines = [f"a line that is much like the others {i}" for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"file_id": [1, 2] * 500, "part": [0] * 1000, "place": list(range(1000)), "line": lines})
    packed, = FS._pack("file_id")(iter([batch]))
    assert packed["file_id"].to_pylist() == [1, 2] and packed.nbytes < sum(map(len, lines)) / 3
    assert FS._unpacked([packed["body"][1].as_py()]) == lines[1::2]
