"""Raw landed files: listing, reading in each supplier's dialect, layouts, raw lines and archives.

Every reader keeps record order: each record gets ``row_ord``, its 0-based position in
its file. A task counts the records of each split as it reads them; only the counts of the
splits before (``_metadata.file_block_start``) are added, so records are neither sorted nor
shuffled, and even a very large file is numbered by many tasks.

Archives are expanded on the executors, one task per group of archives, streaming each
member to the destination folder; the driver only sees the status rows.
"""

from __future__ import annotations

import os
import posixpath
import re
import zipfile
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from feedhouse.functions.shipping import ship_module
from feedhouse.session import shared_scratch


@dataclass(frozen=True)
class Dialect:
    """How a supplier writes delimited text."""
    sep: str
    header: bool
    quote: str | None = '"'
    quote_all: bool = False
    encoding: str = "UTF-8"
    padded: bool = False  # spaces around a value don't belong to it


# Each format's dialect: separator, header row, quoting and encoding.
DIALECTS = {
    "EMIS": Dialect(",", True),
    "EMISCUSTOM": Dialect("\t", False, quote=None, padded=True),
    "TPP": Dialect(",", True, quote_all=True, encoding="windows-1252"),
    "VISION": Dialect(",", False),
    "ADASTRA": Dialect("|", False, quote_all=True),
    "BARTS": Dialect("|", True, quote=None),
    "BHRUT": Dialect(",", True),
    "HOMERTON": Dialect(",", True),
}

# Layout versions by the field count of a file's first record.
LAYOUT_WIDTHS = {
    "CASE": {7: "v1", 11: "v2"},
    "journal_data_extract": {23: "v1", 42: "v2"},
}

# Places of a file whose lines a task holds at once when it writes the file.
STRETCH = 20_000

# Field count of a raw registration-status record.
REGISTRATION_WIDTH = 6

# Field count of the line that starts a record in files whose text may break over lines.
CONTINUED_RECORD_WIDTH = 5


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root`` (path, size, modified); folders are skipped, empty files kept.

    Only file metadata is read; file contents are not loaded.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified"))


def _placed(df: DataFrame) -> DataFrame:
    """Records just read, with their file and what orders them in it."""
    return df.select("*", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_in_split"))


def _count_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill ``row_ord`` with the position of each record in its split; a task reads one split after the other."""
    last, n = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        path, block = batch["path"], batch["_block"]
        new = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        starts = np.concatenate(([0], np.flatnonzero(new) + 1))
        place = np.arange(batch.num_rows) - np.repeat(starts, np.diff(np.append(starts, batch.num_rows)))
        if (path[0].as_py(), block[0].as_py()) == last:
            place[:starts[1] if len(starts) > 1 else None] += n
        last, n = (path[-1].as_py(), block[-1].as_py()), int(place[-1]) + 1
        yield batch.set_column(batch.schema.get_field_index("row_ord"), "row_ord", pa.array(place, pa.int64()))


def _with_file_order(placed: DataFrame, whole: bool) -> DataFrame:
    """Add ``row_ord`` (0-based position of the record in its file) to placed records, straight from the reader.

    ``whole`` tells that no file is split among tasks.
    """
    rows = placed.drop("_in_split").withColumn("row_ord", F.lit(0).cast("long"))
    counted = rows.mapInArrow(_count_in_splits, StructType([StructField(f.name, f.dataType) for f in rows.schema]))
    if whole:
        return counted.drop("_block")
    sizes = placed.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_before", F.sum("_n").over(earlier)).filter("_before > 0").drop("_n")
    # Only the later splits of files that have several are listed here, whatever Spark expects.
    return (counted.join(F.broadcast(before), ["path", "_block"], "left")
            .withColumn("row_ord", F.col("row_ord") + F.coalesce("_before", F.lit(0)))
            .select(*[c for c in counted.columns if c != "_block"]))


# Charsets Spark's text sources accept without the legacy switch.
_STANDARD_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Let Spark use any Java charset (e.g. Windows-1252) when a dialect needs one."""
    if encoding.lower() not in _STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _reader(spark: SparkSession, dialect: Dialect):
    _allow_charset(spark, dialect.encoding)
    reader = (spark.read.option("sep", dialect.sep).option("header", str(dialect.header).lower())
              .option("encoding", dialect.encoding).option("multiLine", "true").option("mode", "PERMISSIVE"))
    if dialect.quote is None:
        reader = reader.option("quote", "")
    else:
        reader = reader.option("quote", dialect.quote).option("escape", dialect.quote)
    return reader


def read_delimited(spark: SparkSession, paths: list[str], dialect: Dialect, schema=None) -> DataFrame:
    """Records of delimited files with their ``path`` and ``row_ord``, all values as text.

    Quoted values may hold separators and line breaks, so each file is parsed whole. Without
    a ``schema``, files are matched by the column names of their headers, whatever the order;
    a column that a file lacks is null.
    """
    reader = _reader(spark, dialect)
    if schema is not None:
        return _with_file_order(_placed(reader.schema(schema).csv(paths)), whole=True)
    groups = _same_header(spark, paths, dialect) if dialect.header and len(paths) > 1 else []
    frames = [_placed(reader.csv(group)) for group in groups or [paths]]
    return _with_file_order(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), whole=True)


def _same_header(spark: SparkSession, paths: list[str], dialect: Dialect) -> list[list[str]]:
    """The files in groups that begin with the same line; empty files are left out."""
    lines = spark.read.option("encoding", dialect.encoding).text(paths)
    first = (_placed(lines).filter("_block = 0").groupBy("path")
             .agg(F.min_by("value", "_in_split").alias("header")))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("paths")
    return [[unquote(path) for path in row["paths"]] for row in groups.collect()]


def read_headerless(spark: SparkSession, files: DataFrame, dialect: Dialect, layouts: dict[str, list[str]]
                    ) -> DataFrame:
    """Apply the declared column list of each file type to headerless files.

    ``files`` has ``path`` and ``file_type``. A type without a declared layout is an
    error. Rows of all types are returned in one frame; columns absent from a type's
    layout are null.
    """
    types = [r["file_type"] for r in files.select("file_type").distinct().collect()]
    undeclared = sorted(set(types) - set(layouts))
    if undeclared:
        raise ValueError(f"no column layout declared for file types: {', '.join(undeclared)}")
    columns = list(dict.fromkeys(c for t in types for c in layouts[t]))
    frames = []
    for file_type in sorted(types):
        paths = [r["path"] for r in files.filter(F.col("file_type") == file_type).select("path").collect()]
        schema = ", ".join(f"`{c}` string" for c in layouts[file_type])
        df = read_delimited(spark, paths, dialect, schema=schema).withColumn("file_type", F.lit(file_type))
        frames.append(df.select("path", "row_ord", "file_type",
                                *[F.col(c) if c in layouts[file_type] else F.lit(None).cast("string").alias(c)
                                  for c in columns]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_lines(spark: SparkSession, paths: list[str], encoding: str = "UTF-8") -> DataFrame:
    """Physical lines of text files: ``path``, ``line_no`` (0-based) and ``text``."""
    _allow_charset(spark, encoding)
    df = spark.read.option("encoding", encoding).text(paths)
    return _with_file_order(_placed(df), whole=False).withColumnRenamed("value", "text").withColumnRenamed("row_ord", "line_no")


def field_count(text, sep: str):
    """Number of fields of a raw record; trailing empty fields count."""
    return F.size(F.split(text, re.escape(sep), -1))


def detect_layout(lines: DataFrame, sep: str, widths: dict[str, dict[int, str]] = LAYOUT_WIDTHS) -> DataFrame:
    """Layout version of each file from the field count of its first record.

    ``lines`` has ``path``, ``file_type``, ``line_no`` and ``text``. A width not declared
    for the type gives version null and ``error`` true; files without records give none.
    """
    first = (lines.groupBy("path", "file_type")
                  .agg(F.min_by(field_count(F.col("text"), sep), F.col("line_no")).alias("fields")))
    table = [(t, n, v) for t, by_width in widths.items() for n, v in by_width.items()]
    spark = lines.sparkSession
    known = F.broadcast(spark.createDataFrame(table, "file_type string, fields int, version string"))
    out = first.join(known, ["file_type", "fields"], "left")
    return out.select("path", "file_type", "fields", "version", F.col("version").isNull().alias("error"))


def check_record_width(lines: DataFrame, sep: str, width: int = REGISTRATION_WIDTH) -> DataFrame:
    """Raw records whose field count is not ``width``."""
    n = field_count(F.col("text"), sep)
    return (lines.withColumn("fields", n).filter(F.col("fields") != width)
                 .select("path", "line_no", "fields", F.lit(width).alias("expected")))


def stitch_continuations(lines: DataFrame, sep: str, width: int = CONTINUED_RECORD_WIDTH) -> DataFrame:
    """Rebuild records whose unquoted text was broken over lines.

    A line with ``width`` fields starts a record; a one-field line continues the last
    field of the record before it, joined with ", "; any other line is an error, as is
    a continuation with no record before it. Returns one row per line with its record
    number (``record``), the rebuilt text on the record's first line, and ``error``.
    """
    n = field_count(F.col("text"), sep)
    order = Window.partitionBy("path").orderBy("line_no")
    marked = (lines.withColumn("_n", n)
                   .withColumn("_start", (F.col("_n") == width).cast("int"))
                   .withColumn("record", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    error = ((F.col("_n") != width) & (F.col("_n") != 1)) | ((F.col("_n") == 1) & (F.col("record") == 0))
    marked = marked.withColumn("error", error)
    good = marked.filter(~F.col("error") & (F.col("record") > 0))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    records = (good.groupBy("path", "record")
                   .agg(parts.alias("_parts"), F.min("line_no").alias("line_no"))
                   .select("path", "record", "line_no",
                           F.array_join(F.transform("_parts", lambda p: p["text"]), ", ").alias("stitched")))
    return (marked.join(records, ["path", "record", "line_no"], "left")
                  .select("path", "line_no", "record", "stitched", "error"))


UNPACK_SCHEMA = "archive string, member string, size long, status string, written string"


def _unpack(dest: str, csv_only: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for archive in pdf["path"]:
                local = archive[len("file:"):] if archive.startswith("file:") else archive
                try:
                    with zipfile.ZipFile(local) as zf:
                        members = [m for m in zf.infolist() if not m.is_dir()]
                        for m in members:
                            # A name that climbs out of its folder, or starts at the root, is never written.
                            unsafe = m.filename.startswith("/") or ".." in m.filename.replace("\\", "/").split("/")
                            if unsafe or (csv_only and not m.filename.lower().endswith(".csv")):
                                out.append((archive, m.filename, m.file_size, "rejected", None))
                                continue
                            target = posixpath.join(dest, posixpath.basename(local), m.filename)
                            os.makedirs(posixpath.dirname(target), exist_ok=True)
                            with zf.open(m) as src, open(target, "wb") as dst:
                                while chunk := src.read(1 << 20):
                                    dst.write(chunk)
                            out.append((archive, m.filename, m.file_size, "ok", target))
                except zipfile.BadZipFile:
                    out.append((archive, None, None, "invalid_archive", None))
            yield pd.DataFrame(out, columns=["archive", "member", "size", "status", "written"])
    return run


def unpack_archives(archives: DataFrame, dest: str, csv_only: bool = False, tasks: int | None = None) -> DataFrame:
    """Expand ZIP archives (``path`` column) into ``dest``, one status row per member.

    Invalid archives give one ``invalid_archive`` row and are skipped; other read or write
    errors fail the task. Members whose names lead outside their folder are ``rejected``,
    and with ``csv_only`` so are non-CSV members. Archives are spread over ``tasks``
    tasks and each member is streamed to disk in 1 MiB chunks. ``dest`` must be a
    folder every executor can write (a mounted shared file system).
    """
    spark = archives.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    return archives.select("path").repartition(n, "path").mapInPandas(_unpack(dest, csv_only), UNPACK_SCHEMA)


def write_delimited(rows: DataFrame, keys: list[str], order: list[str], dialect: Dialect, dest: str,
                    single_file: bool = False) -> None:
    """Write rows to one folder per value of ``keys``, in ``order`` within each, in ``dialect``.

    A header is written only when the dialect has one. Rerunning replaces the folders
    it writes.

    Rows are range-partitioned on ``keys`` then ``order``, so a folder holding a third
    of all rows is written by many tasks, and each task writes one contiguous run of
    rows. Part files are numbered in range order, so reading a folder's files in name
    order gives its rows in ``order``.

    ``single_file`` writes each folder as exactly one file instead (one task per
    folder), for outputs that must look like one supplier file each.
    """
    missing = [k for k in keys if k not in rows.columns]
    if missing:
        raise ValueError(f"key columns missing from the rows: {', '.join(missing)}")
    _allow_charset(rows.sparkSession, dialect.encoding)
    spread = (rows.repartition(*[F.col(k) for k in keys]) if single_file
              else rows.repartitionByRange(*[F.col(k) for k in keys], *[F.col(c) for c in order]))
    writer = (spread.sortWithinPartitions(*keys, *order)
                  .drop(*[c for c in order if c not in keys])
                  .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
                  .option("sep", dialect.sep).option("header", str(dialect.header).lower())
                  .option("encoding", dialect.encoding)
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if dialect.quote is None:
        writer = writer.option("quote", "")
    else:
        writer = writer.option("quote", dialect.quote).option("escape", dialect.quote)
    if dialect.quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(dest)


def _pack(key: str):
    """Lines of each ``key`` and ``part`` in a batch, by ``place``, as one compressed table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [(c, "ascending") for c in (key, "part", "place")]))
            owners = list(zip(batch[key].to_pylist(), batch["part"].to_pylist()))
            starts = [i for i in range(len(owners)) if not i or owners[i] != owners[i - 1]]
            bodies = []
            for a, b in pairwise([*starts, len(owners)]):
                body = pa.BufferOutputStream()
                with pa.ipc.new_stream(body, pa.schema([batch.schema.field("place"), batch.schema.field("line")]), options=options) as out:
                    out.write_batch(batch.select(["place", "line"]).slice(a, b - a))
                bodies.append(body.getvalue().to_pybytes())
            first = batch.select([key, "part"]).take(pa.array(starts, pa.int64()))
            yield pa.RecordBatch.from_arrays([*first.columns, pa.array(bodies, pa.binary())], [key, "part", "body"])
    return run


def _unpacked(bodies: list[bytes]) -> list[str]:
    """The lines of packed tables by their place, null first; of several at one place, one."""
    tables = [pa.ipc.open_stream(body).read_all() for body in bodies]
    lines = {place: line for t in tables for place, line in zip(t["place"].to_pylist(), t["line"].to_pylist())}
    return [lines[place] for place in sorted(lines, key=lambda p: (p is not None, p))]


def write_single_files(rows: DataFrame, key: str, place: str, dialect: Dialect, dest: str,
                       archived: bool = False) -> DataFrame:
    """Write the rows of each ``key`` as one file below ``dest``, by ``place``; returns ``key`` and ``path``.

    For outputs that must look like one supplier file each, of which there may be very many: the tasks
    write them where they belong, so nothing is left for the driver to move or list. A task that runs
    again writes the same files again. With ``archived``, each file stands in a ZIP archive of its own. Equal places (whole numbers) are copies, of which one is
    written. Rows are shuffled once, as compressed stretches of text, of which a task unpacks ``STRETCH`` places at a time. The
    result is stored, so the files are written when this returns.
    """
    spark = rows.sparkSession
    shared_scratch(spark)
    columns = [c for c in rows.columns if c not in (key, place)]
    options = {"sep": dialect.sep, "quote": dialect.quote or "", "quoteAll": str(dialect.quote_all).lower(),
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if dialect.quote:
        options["escape"] = dialect.quote
    names = spark.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]), options)).first()[0]
    header, ending = f"{names}\n" if dialect.header else "", "zip" if archived else "csv"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(dest)
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in (key, "part", "body"))))
        for name, of_key in groupby(rows, key=itemgetter(0)):
            folder = f"{top}/{key}={name}"
            store.create_dir(folder, recursive=True)
            with ExitStack() as opened:
                out = opened.enter_context(store.open_output_stream(f"{folder}/{name}.{ending}"))
                if archived:
                    archive = opened.enter_context(zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED))
                    out = opened.enter_context(archive.open(f"{name}.csv", "w", force_zip64=True))
                out.write(header.encode(dialect.encoding))
                for _, stretch in groupby(of_key, key=itemgetter(1)):
                    out.write("".join(f"{line}\n" for line in _unpacked([body for *_, body in stretch])).encode(dialect.encoding))
            yield pa.RecordBatch.from_arrays([pa.array([None if name is None else str(name)], pa.string())], [key])

    lines = rows.select(key, F.floor(F.col(place) / STRETCH).alias("part"), F.col(place).alias("place"),
                        F.to_csv(F.struct(*columns), options).alias("line"))
    packed = lines.mapInArrow(_pack(key), StructType([lines.schema[key], lines.schema["part"], StructField("body", BinaryType())]))
    written = (packed.repartition(key).sortWithinPartitions(key, "part")
               .mapInArrow(write, StructType([StructField(key, StringType())]))
               .select(F.col(key).cast(rows.schema[key].dataType)).checkpoint())
    name = F.col(key).cast("string")
    return written.select(key, F.concat(F.lit(f"{dest}/{key}="), name, F.lit("/"), name, F.lit(f".{ending}")).alias("path"))


def concat_tables(parts: list[DataFrame]) -> DataFrame:
    """Ordered union of parts of one table: every row of part 0, then part 1, and so on.

    Every part must have the same column names in the same order (as files joined
    under one header must); otherwise this raises ``ValueError``. Each row keeps its
    ``row_ord`` within its part when it has one, and gains ``part``; sorting on
    (``part``, ``row_ord``) gives the joined order. Nothing is collected: the union is
    lazy and each part stays partitioned as it was read.
    """
    if not parts:
        raise ValueError("no parts to join")
    columns = parts[0].columns
    for i, part in enumerate(parts[1:], start=1):
        if part.columns != columns:
            raise ValueError(f"part {i} has columns {part.columns}, expected {columns}")
    out = parts[0].withColumn("part", F.lit(0))
    for i, part in enumerate(parts[1:], start=1):
        out = out.unionByName(part.withColumn("part", F.lit(i)))
    return out


def write_joined(rows: DataFrame, keys: list[str], place: str, dest: str) -> None:
    """Write each table of ``rows`` as comma-separated text with a single header, in order of ``place``.

    There is one folder per value of ``keys``. Its part files, joined in name order, are the table:
    the header line stands at the start of the first one only, however many tasks write the table.
    Equal rows at the same place are copies and are written once.
    """
    columns = [c for c in rows.columns if c not in (*keys, place)]
    lines = rows.select(*keys, F.col(place).alias("_place"), F.to_csv(F.struct(*columns), {"escape": '"'}).alias("value"))
    headers = rows.select(*keys).distinct().select("*", F.lit(None).cast(rows.schema[place].dataType).alias("_place"), F.lit(",".join(columns)).alias("value"))
    order = [*keys, "_place"]
    (headers.unionByName(lines).repartitionByRange(*order).distinct().sortWithinPartitions(*order).drop("_place")
     .write.partitionBy(*keys).text(dest))


def create_files(files: DataFrame, root: str) -> int:
    """Create a file below ``root`` for each row's ``path``, holding its ``text``; the number of files.

    For files that Spark's writers can't make, such as empty ones. They are made by the executors on
    the file system that ``root`` names, and a task that runs again makes the same files again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(root)
        for batch in batches:
            for path, text in zip(batch["path"].to_pylist(), batch["text"].to_pylist()):
                store.create_dir(posixpath.dirname(f"{top}/{path}"), recursive=True)
                with store.open_output_stream(f"{top}/{path}") as out:
                    out.write(text.encode())
            yield pa.RecordBatch.from_pydict({"made": pa.array([batch.num_rows], pa.int64())})
    return files.select("path", "text").mapInArrow(write, "made long").agg(F.coalesce(F.sum("made"), F.lit(0))).first()[0]


ship_module(__name__)
