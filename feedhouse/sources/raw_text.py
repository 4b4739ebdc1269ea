"""Records from the text lines of raw files, in every supplier's dialect.

A quoted value may hold line breaks, so a line's meaning depends on all quotes before it in its
file. Those are counted in blocks of lines (``operators.ordering.running``), which lets many tasks
share one very large file. The lines themselves stay out of this: only numbers per line are
scanned. Their text is fetched once the records are known, and put together only for records
with the right number of fields, so one stray quote can't pull the rest of a file into one value.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators.ordering import running
from feedhouse.session import shared_scratch
from feedhouse.sources.files import DIALECTS, Dialect

# Files whose unquoted last value may run on over several lines.
CONTINUED_TYPES = ("OriginalTerms",)

RECORD_COLUMNS = ("raw_id", "pos", "first_line", "status", "fields")


def _in_dialect(build: Callable[[Dialect], Column]) -> Column:
    """What ``build`` gives for the dialect of each row's ``format``."""
    formats = list(DIALECTS.items())
    first = F.when(F.col("format") == formats[0][0], build(formats[0][1]))
    return reduce(lambda case, f: case.when(F.col("format") == f[0], build(f[1])), formats[1:], first)


def _count(text: Column, what: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))


def _separators(inside_quotes: bool) -> Column:
    """Separators of a line that end a field, if the line begins inside or outside quotes."""
    def build(d: Dialect) -> Column:
        if not d.quote:
            return _count(F.col("line"), d.sep)
        line = F.concat(F.lit(d.quote), "line") if inside_quotes else F.col("line")
        return _count(F.regexp_replace(line, f"{d.quote}[^{d.quote}]*{d.quote}?", ""), d.sep)
    return _in_dialect(build)


def split_fields(text: Column) -> Column:
    """The values of a record in its ``format``, without the quotes or spaces around them."""
    def build(d: Dialect) -> Column:
        if not d.quote:
            fields = F.split(text, re.escape(d.sep), -1)
            return F.transform(fields, lambda v: F.trim(v)) if d.padded else fields
        q, sep = d.quote, re.escape(d.sep)
        # Possessive, as a backtracking group would overflow the stack on long values.
        fields = F.regexp_extract_all(F.concat(F.lit(d.sep), text), F.lit(f"{sep}((?:[^{q}{sep}]++|{q}[^{q}]*+{q}?+)*+)"), 1)
        quoted = lambda v: (F.length(v) > 1) & v.startswith(q) & v.endswith(q)
        return F.transform(fields, lambda v: F.when(quoted(v), F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit(q * 2), F.lit(q)))
                           .otherwise(v))
    return _in_dialect(build)


def place_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each line with the line its record starts at and the fields that end in it; empty lines between records are left out."""
    quotes = _in_dialect(lambda d: _count(F.col("line"), d.quote) if d.quote else F.lit(0))
    marks = lines.join(files, "raw_id").select(
        "raw_id", "line_no", (F.col("line") == "").alias("_empty"), quotes.alias("_quotes"),
        _separators(False).alias("_outside"), _separators(True).alias("_inside"))
    counted = running(marks, ["raw_id"], "line_no", "_so_far", F.col("_quotes"))
    inside = (F.col("_so_far") - F.col("_quotes")) % 2 == 1
    kept = (counted.withColumn("_in", inside).filter("_in or not _empty")
            .select("raw_id", "line_no", "_in", F.when(F.col("_in"), F.col("_inside")).otherwise(F.col("_outside")).alias("ends"))
            .checkpoint())
    return running(kept, ["raw_id"], "line_no", "first_line", F.when(~F.col("_in"), F.col("line_no")), "max").drop("_in")


def _texts(lines: DataFrame, placed: DataFrame, records: DataFrame) -> DataFrame:
    """The lines of ``records``, with the columns of their record."""
    return placed.drop("ends").join(records, ["raw_id", "first_line"]).join(lines, ["raw_id", "line_no"])


def _joined(lines: Column) -> Column:
    return F.array_join(F.transform(lines, lambda x: x["line"]), "\n")


def file_layouts(lines: DataFrame, placed: DataFrame, records: DataFrame, files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Each file with its format, type, first record and column ``names``: those of its header, else of the declared layout.

    ``names`` is null where no layout of the file's type has as many columns as its first record.
    """
    firsts = (records.groupBy("raw_id").agg(F.min("first_line").alias("top"), F.min_by("n_fields", "first_line").alias("width"),
                                            F.count(F.lit(1)).alias("_records")).join(files, "raw_id"))
    with_header = F.col("format").isin([f for f, d in DIALECTS.items() if d.header])
    # A header with no record after it is not needed, and could be a whole file behind a stray quote.
    tops = firsts.filter(with_header & (F.col("_records") > 1)).select("raw_id", F.col("top").alias("first_line"), "format")
    headers = (_texts(lines, placed, tops).groupBy("raw_id", "format").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
               .select("raw_id", split_fields(_joined(F.col("_lines"))).alias("_header")))
    declared = layouts.select("format", "file_type", F.size("columns").alias("width"), "layout_id", "columns")
    declared = declared.groupBy("format", "file_type", "width").agg(F.min_by("columns", "layout_id").alias("_declared"))
    return (firsts.join(headers, "raw_id", "left").join(declared, ["format", "file_type", "width"], "left")
            .select("raw_id", "format", "file_type", "top", with_header.alias("has_header"),
                    F.when(with_header, F.col("_header")).otherwise(F.col("_declared")).alias("names")))


def number_records(records: DataFrame, described: DataFrame) -> DataFrame:
    """Add status, position and ``owner``, the first line of the row that a record belongs to.

    Only a continuation belongs to another record's row: a lone value after a good record, in files
    whose last value may run on. Headers are left out.
    """
    status = (F.when(F.col("names").isNull(), "no_layout").when(F.col("n_fields") != F.size("names"), "bad_width").otherwise("ok"))
    body = (records.join(described, "raw_id").filter(~F.col("has_header") | (F.col("first_line") != F.col("top")))
            .withColumn("status", status)
            .withColumn("_lone", F.col("file_type").isin(*CONTINUED_TYPES) & (F.col("n_fields") == 1) & (F.col("first_line") != F.col("top")))
            .select("raw_id", "first_line", "status", "_lone"))
    owned = running(body, ["raw_id"], "first_line", "_head", F.when(~F.col("_lone"), F.struct("first_line", "status")), "max")
    continues = F.col("_lone") & (F.col("_head.status") == "ok")
    marked = owned.select("raw_id", "first_line", "status", continues.alias("continues"),
                          F.when(continues, F.col("_head.first_line")).otherwise(F.col("first_line")).alias("owner"))
    marked = marked.withColumn("status", F.when(F.col("continues"), "ok").otherwise(F.col("status")))
    return running(marked, ["raw_id"], "first_line", "pos", (~F.col("continues")).cast("long"))


def load_extracts(lines: DataFrame, raw_files: DataFrame, layouts: DataFrame, feeds: DataFrame, out_dir: str) -> DataFrame:
    """One row per record of ``lines``: its place, its status, and its named values if it fits its file's layout.

    Good records are written below ``out_dir/tables`` by format and file type (see ``read_extract``),
    the others to ``out_dir/quarantine``, one row per line of text. Lines of unknown files give no record.
    """
    spark = lines.sparkSession
    shared_scratch(spark)
    lines = lines.select("raw_id", "line_no", "line")
    files = raw_files.join(feeds.select("feed_id", "format"), "feed_id").select("raw_id", "format", "file_type")
    placed = place_lines(lines, files).checkpoint()
    records = placed.groupBy("raw_id", "first_line").agg((F.sum("ends") + 1).alias("n_fields"))
    described = file_layouts(lines, placed, records, files, layouts).checkpoint()
    numbered = number_records(records, described).checkpoint()

    bad = numbered.filter("status != 'ok'")
    _texts(lines, placed, bad.select("raw_id", "pos", "first_line", "status")).write.parquet(f"{out_dir}/quarantine")

    parts = F.array_sort(F.collect_list(F.struct("line_no", "continues", "line")))
    good = (_texts(lines, placed, numbered.filter("status = 'ok'").drop("status")).groupBy("raw_id", "owner", "pos").agg(parts.alias("_lines"))
            .join(described.select("raw_id", "format", "file_type", "names"), "raw_id")
            .withColumn("_values", split_fields(_joined(F.filter("_lines", lambda x: ~x["continues"]))))
            .withColumn("_more", F.array_join(F.transform(F.filter("_lines", lambda x: x["continues"]),
                                                          lambda x: F.concat(F.lit(", "), F.trim(x["line"]))), "")))
    value = lambda i: F.concat(F.get("_values", i), F.when(i == F.size("names") - 1, F.col("_more")).otherwise(""))
    fields = F.transform("names", lambda name, i: F.struct(name.alias("name"), value(i).alias("value")))
    good = good.select("raw_id", "pos", F.col("owner").alias("first_line"), F.lit("ok").alias("status"), fields.alias("fields"), "format", "file_type")
    good.write.partitionBy("format", "file_type").parquet(f"{out_dir}/tables")
    written = spark.read.schema(good.schema).parquet(f"{out_dir}/tables")
    return written.select(*RECORD_COLUMNS).unionByName(bad.select("raw_id", "pos", "first_line", "status"), allowMissingColumns=True)


def read_extract(spark: SparkSession, out_dir: str, file_format: str, file_type: str) -> DataFrame:
    """One written table with a column per name; a record whose layout lacks the column has null there."""
    rows = spark.read.parquet(f"{out_dir}/tables").filter((F.col("format") == file_format) & (F.col("file_type") == file_type))
    names = [r["name"] for r in rows.select(F.explode("fields.name").alias("name")).distinct().orderBy("name").collect()]
    pick = lambda name: F.get(F.filter("fields", lambda f: f["name"] == name), F.lit(0))["value"].alias(name)
    return rows.select("raw_id", "pos", *[pick(name) for name in names])
