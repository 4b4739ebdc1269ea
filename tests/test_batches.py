"""File classification and batching, checked against a plain-Python reading of the name grammars."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pandas as pd

from feedhouse import jobs

# The name grammars, written out once more with Python's re module as an independent check.
GRAMMARS = {
    "EMIS": (r"(\d+)-(\d+)_([A-Za-z0-9]+_[A-Za-z0-9]+)_(\d{14})_([0-9A-Za-z-]+)\.csv\.gpg", 3, 4, "%Y%m%d%H%M%S"),
    "VISION": (r"INCREMENTAL_([A-Za-z0-9]+)_([A-Za-z0-9_]+)-(\d{4}-\d{2}-\d{2}-\d{6})\.csv", 2, 3, "%Y-%m-%d-%H%M%S"),
    "ADASTRA": (r"Adastra_([A-Za-z0-9]+)_([A-Za-z0-9]+)_(\d{14})\.csv", 2, 3, "%Y%m%d%H%M%S"),
    "BHRUT": (r"BHRUT_1_([A-Za-z0-9]+(?:_[A-Za-z0-9]+)*)_DW_(\d{14})\.csv", 1, 2, "%Y%m%d%H%M%S"),
    "BARTS": (r"([A-Za-z0-9]+)_1_RNJ_(\d{8})_1_1\.TXT", 1, 2, "%d%m%Y"),
}


def expected_status(fmt, path, modified, allowed):
    base = path.rsplit("/", 1)[-1]
    parent = path.rsplit("/", 2)[-2] if path.count("/") >= 2 else ""
    if path.endswith(".filepart") or base.startswith("FULL_"):
        return "skipped", None, None
    ftype = when = None
    if fmt in GRAMMARS:
        regex, ti, wi, pattern = GRAMMARS[fmt]
        m = re.fullmatch(regex, base)
        if m:
            ftype = m.group(ti)
            try:
                when = datetime.strptime(m.group(wi), pattern)
            except ValueError:
                when = None
            if fmt == "EMIS" and int(m.group(1)) > int(m.group(2)):
                ftype = None
        elif fmt == "BARTS":
            m = re.fullmatch(r"(susopa|tailopa)_([A-Za-z0-9]+)\.(\d+)", base)
            if m:
                ftype, when = m.group(1), datetime(modified.year, modified.month, modified.day)
    elif fmt in ("TPP", "HOMERTON"):
        m = re.fullmatch(r"SR([A-Za-z0-9]+)\.csv" if fmt == "TPP" else r"ph_d_([A-Za-z0-9_]+)\.csv", base)
        if m and re.fullmatch(r"\d{8}_\d{4}", parent):
            ftype = ("SR" + m.group(1)) if fmt == "TPP" else m.group(1)
            try:
                when = datetime.strptime(parent, "%Y%m%d_%H%M")
            except ValueError:
                when = None
    elif fmt == "EMISCUSTOM":
        m = re.fullmatch(r"Extract(RegistrationStatusHistory|OriginalTerm)_(\d{8})\.(txt|7z)", base)
        if m:
            ftype = {"RegistrationStatusHistory": "RegistrationStatus", "OriginalTerm": "OriginalTerms"}[m.group(1)]
            when = datetime(modified.year, modified.month, modified.day)
    if ftype is None or when is None or "%" in base or (allowed is not None and ftype not in list(allowed)):
        return "invalid", None, None
    return "accepted", ftype, when


def test_classification_matches_plain_python(spark, tables_dir):
    actual = jobs.classify_landed_files(spark, tables_dir).toPandas().set_index("file_id").sort_index()
    landed = pd.read_parquet(os.path.join(tables_dir, "landed_files.parquet"))
    feeds = pd.read_parquet(os.path.join(tables_dir, "feeds.parquet")).set_index("feed_id")
    assert len(actual) == len(landed)
    for row in landed.itertuples():
        feed = feeds.loc[row.feed_id]
        status, ftype, when = expected_status(feed["format"], row.path, row.modified, feed["allowed_types"])
        got = actual.loc[row.file_id]
        assert got["status"] == status, (row.path, got["status"], status)
        assert (got["file_type"] if status == "accepted" else None) == ftype, row.path
        if status == "accepted":
            assert pd.Timestamp(got["batch_time"]) == pd.Timestamp(when), row.path


def test_same_path_same_classification(spark, tables_dir):
    df = jobs.classify_landed_files(spark, tables_dir).toPandas()
    landed = pd.read_parquet(os.path.join(tables_dir, "landed_files.parquet"))[["file_id", "path"]]
    merged = df.merge(landed, on="file_id")
    assert (merged.groupby("path")["status"].nunique() == 1).all()


def test_batches_are_numbered_without_gaps(spark, tables_dir):
    b = jobs.register_batches(spark, tables_dir).toPandas()
    for _, g in b.groupby("feed_id"):
        g = g.sort_values(["batch_time", "generation"])
        assert list(g["seq"]) == list(range(1, len(g) + 1))
    assert not b.duplicated(["feed_id", "batch_time", "generation"]).any()
