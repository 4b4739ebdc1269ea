"""Streaming readers for tables that grow by new Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream table ``name`` of ``folder``: the part files of ``<name>.parquet``, or that one file.

    The schema is taken from the files present now, so later files must share it.
    """
    base = folder.rstrip("/")
    table = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system holds it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()
