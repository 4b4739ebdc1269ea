"""Records from raw lines, against a reader that walks through each file character by character."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedhouse.operators.ordering import running
from feedhouse.session import run_folder
from feedhouse.sources import raw_text
from feedhouse.sources.files import DIALECTS
from feedhouse.sources.tables import Tables


def walk(lines, dialect):
    """(first line, values) of each record of a file."""
    out, start, fields, value, inside = [], None, [], "", False
    for number, line in lines:
        if start is None:
            if line == "":
                continue
            start = number
        else:
            value += "\n"
        for char in line:
            if dialect.quote and char == dialect.quote:
                inside = not inside
            if char == dialect.sep and not inside:
                fields, value = [*fields, value], ""
            else:
                value += char
        if not inside:
            out.append((start, [*fields, value]))
            start, fields, value = None, [], ""
    if start is not None:
        out.append((start, [*fields, value]))

    def clean(v):
        if dialect.quote and len(v) > 1 and v[0] == v[-1] == dialect.quote:
            return v[1:-1].replace(dialect.quote * 2, dialect.quote)
        return v.strip(" ") if dialect.padded else v
    return [(start, [clean(v) for v in values]) for start, values in out]


def expected(lines, files, layouts):
    """{(raw_id, pos): (first line, status, fields)}; ``files`` maps each raw_id to its format and type."""
    out = {}
    for raw_id, (fmt, file_type) in files.items():
        records = walk(sorted((n, text) for i, n, text in lines if i == raw_id), DIALECTS[fmt])
        if not records:
            continue
        if DIALECTS[fmt].header:
            names = records.pop(0)[1]
        else:
            fitting = sorted((i, c) for i, f, t, c in layouts if (f, t, len(c)) == (fmt, file_type, len(records[0][1])))
            names = fitting[0][1] if fitting else None
        rows = []
        for first, values in records:
            if file_type == "OriginalTerms" and len(values) == 1 and rows and rows[-1][1] == "ok":
                rows[-1][2][-1] += ", " + values[0]
                continue
            status = "no_layout" if names is None else "ok" if len(values) == len(names) else "bad_width"
            rows.append((first, status, values if status == "ok" else None))
        for pos, (first, status, values) in enumerate(rows, 1):
            out[raw_id, pos] = (first, status, values and list(zip(names, values)))
    return out


def loaded(df):
    rows = df.collect()
    out = {(r.raw_id, r.pos): (r.first_line, r.status, r.fields and [tuple(f) for f in r.fields]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_all_raw_files_are_read_as_a_walk_through_them_reads_them(spark, tables_dir):
    t = Tables(spark, tables_dir)
    out = loaded(raw_text.load_extracts(t.raw_lines, t.raw_files, t.layouts, t.feeds, run_folder(spark, "raw")))
    formats = {r.feed_id: r.format for r in t.feeds.collect()}
    files = {r.raw_id: (formats[r.feed_id], r.file_type) for r in t.raw_files.collect()}
    want = expected([tuple(r) for r in t.raw_lines.select("raw_id", "line_no", "line").collect()], files,
                    [tuple(r) for r in t.layouts.select("layout_id", "format", "file_type", "columns").collect()])
    assert out == want and {status for _, status, _ in want.values()} == {"ok", "bad_width", "no_layout"}


# Made up for the test: what suppliers' files hold at their worst.
ODD_FILES = {
    1: ("EMIS", "A", ['a,"b', 'c",d', "", '1,"x,', "", ' y ""z""",', ',""', ',"",""', 'p"q,r"s,""",é']),
    2: ("EMIS", "A", ['a,"b', "1,2", "3,4"]),
    3: ("ADASTRA", "OUTCOMES", ["", '|"""|"', '"x"|y|z', '"1"|"' + "long text " * 20000 + '"', "1|2", '1|"never closed', "3|4"]),
    4: ("EMISCUSTOM", "OriginalTerms", ["1\t2\t3\t4\t one ", " two", "", "  ", "1\t2", "alone", "alone too", '1\t2\t3\t4\t"', "end"]),
    5: ("EMISCUSTOM", "OriginalTerms", ["lone", "1\t2\t3\t4\t5", "more"]),
    6: ("BARTS", "P", ['"a|b', '1|"', "|", "1"]),
    7: ("VISION", "unheard of", ["1,2"]),
    8: ("TPP", "SRCode", ["", ""]),
}


@pytest.fixture(scope="module")
def odd_run(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    lines = [(i, n, text) for i, (_, _, texts) in ODD_FILES.items() for n, text in enumerate(texts)]
    folder = run_folder(spark, "raw")
    out = raw_text.load_extracts(spark.createDataFrame(lines + [(99, 0, "no such file")], "raw_id long, line_no long, line string"),
                                 spark.createDataFrame([(i, f, kind) for i, (f, kind, _) in ODD_FILES.items()], "raw_id long, feed_id string, file_type string"),
                                 t.layouts, spark.createDataFrame([(f, f) for f in DIALECTS], "feed_id string, format string"), folder)
    layouts = [tuple(r) for r in t.layouts.select("layout_id", "format", "file_type", "columns").collect()]
    return loaded(out), expected(lines, {i: f[:2] for i, f in ODD_FILES.items()}, layouts), folder


def test_odd_files(odd_run):
    out, want, _ = odd_run
    assert out == want
    assert out[4, 1][2][-1] == ("OriginalTerm", "one, two, ") and out[4, 3][1] == out[4, 4][1] == "bad_width"
    assert not [key for key in out if key[0] in (2, 8, 99)]


def test_good_records_are_tables_and_the_others_keep_their_text(spark, odd_run):
    out, _, folder = odd_run
    table = raw_text.read_extract(spark, folder, "EMISCUSTOM", "OriginalTerms")
    assert {(r.raw_id, r.pos, r.OriginalTerm) for r in table.collect()} == {(4, 1, "one, two, "), (4, 5, '", end')}
    bad = spark.read.parquet(f"{folder}/quarantine")
    assert {(r.raw_id, r.pos) for r in bad.collect()} == {key for key, r in out.items() if r[1] != "ok"}
    assert [r.line for r in bad.filter("raw_id = 4").orderBy("line_no").collect()] == ["1\t2", "alone", "alone too"]


def test_no_lines_give_no_records(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    assert not raw_text.load_extracts(t.raw_lines.limit(0), t.raw_files, t.layouts, t.feeds, run_folder(spark, "raw")).collect()


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_values_cross_blocks(spark, how):
    rows = [("a", n, None if n % 3 else n) for n in range(0, 40, 2)] + [("b", 5, 7)]
    df = running(spark.createDataFrame(rows, "g string, n long, v long"), ["g"], "n", "out", F.col("v"), how, block=7)
    total = {"sum": sum, "max": max}[how]
    assert {(r.g, r.n): r.out for r in df.collect()} == {(g, n): total(v for h, m, v in rows if h == g and m <= n and v is not None) for g, n, _ in rows}
