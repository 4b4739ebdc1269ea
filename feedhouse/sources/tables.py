"""Readers for the landed tables: one Parquet table per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "feeds", "organisations", "landed_files", "payload_rows", "agreements", "manifests",
    "registrations", "delivery_log", "poll_runs", "error_log", "raw_files", "raw_lines", "layouts",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the service's tables in one folder: ``Tables(spark, folder).landed_files``."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        """``overrides`` replaces named tables with given frames (e.g. a listing built by a stream)."""
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
