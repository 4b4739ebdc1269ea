"""Outage, manifest, extract-date and Barts SUS jobs against brute-force pandas versions."""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd

from feedhouse import jobs
from tests.test_file_and_org_jobs import _blank, _nan_to_none, _paths, _payload, _read

OUTAGE_TABLES = ("Admin_Patient", "CareRecord_Consultation", "CareRecord_Observation", "Prescribing_IssueRecord")


def _emis_rows(spark, tables_dir):
    p = _payload(spark, tables_dir)
    p = p[p["format"] == "EMIS"].copy()
    p["guid"] = p["org_ref"].map(lambda v: None if _nan_to_none(v) is None else v.upper())
    return p


def test_classify_outages_brute_force(spark, tables_dir):
    outages = jobs.find_org_outages(spark, tables_dir).toPandas()
    p = _emis_rows(spark, tables_dir)
    patients = p[p["table_name"] == "Admin_Patient"]
    expected = set()
    for o in outages.itertuples():
        rows = patients[(patients["feed_id"] == o.feed_id) & (patients["batch_time"] == o.disabled_from)
                        & (patients["guid"] == o.org_guid.upper())]
        deletes = int((rows["change_code"] == "true").sum())
        kind = "paused" if len(rows) == 0 else ("mass_delete" if deletes == len(rows) else "error")
        expected.add((o.feed_id, o.org_guid, pd.Timestamp(o.disabled_from), len(rows), deletes, kind))
    got = {(r.feed_id, r.org_guid, pd.Timestamp(r.disabled_from), r.rows, r.deletes, r.kind)
           for r in jobs.classify_outages(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_infer_outage_deletes_brute_force(spark, tables_dir):
    kinds = jobs.classify_outages(spark, tables_dir).toPandas()
    outages = jobs.find_org_outages(spark, tables_dir).toPandas().merge(
        kinds[["feed_id", "org_guid", "disabled_from", "kind"]], on=["feed_id", "org_guid", "disabled_from"])
    p = _emis_rows(spark, tables_dir)
    p = p[p["table_name"].isin(OUTAGE_TABLES)]
    expected = set()
    for o in outages[(outages["kind"] == "mass_delete") & outages["enabled_since"].notna()].itertuples():
        org = p[(p["feed_id"] == o.feed_id) & (p["guid"] == o.org_guid.upper())]
        outside = (org["batch_time"] < o.disabled_from) | (org["batch_time"] >= o.restored_at)
        exempt = set(org[outside & (org["table_name"] == "Admin_Patient") & (org["change_code"] == "true")]
                     ["patient_ref"].dropna())
        before = org[(org["batch_time"] >= o.enabled_since) & (org["batch_time"] < o.disabled_from)]
        restored = org[org["batch_time"] == o.restored_at]
        restored_keys = set(zip(restored["table_name"], restored["record_id"]))
        for (table, key), g in before.groupby(["table_name", "record_id"]):
            newest = g[g["batch_time"] == g["batch_time"].max()].sort_values(["row_ord", "file_id"]).iloc[0]
            if (table, key) in restored_keys or newest["change_code"] == "true" or newest["patient_ref"] in exempt:
                continue
            expected.add((o.feed_id, o.org_guid, pd.Timestamp(o.disabled_from), table, key,
                          _nan_to_none(newest["patient_ref"])))
    got = {(r.feed_id, r.org_guid, pd.Timestamp(r.disabled_from), r.table_name, r.record_id, _nan_to_none(r.patient_ref))
           for r in jobs.infer_outage_deletes(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def _manifest_time(text):
    if _blank(text):
        return None, True
    if not re.fullmatch(r"\d{8}_\d{4}", text):
        return None, False
    try:
        return datetime.strptime(text, "%Y%m%d_%H%M"), True
    except ValueError:
        return None, False


def test_type_manifests_brute_force(spark, tables_dir):
    m = _read(tables_dir, "manifests").merge(_read(tables_dir, "landed_files")[["file_id", "path"]], on="file_id", how="left")
    expected = []
    for r in m.itertuples():
        directory = None if _nan_to_none(r.path) is None else r.path.rsplit("/", 2)[-2]
        bt = _manifest_time(directory)[0] if directory else None
        flag = {"y": True, "n": False}.get(str(r.is_delta).lower())
        start, ok1 = _manifest_time(r.date_extract_from)
        end, ok2 = _manifest_time(r.date_extract_to)
        expected.append((r.file_id, r.row_ord, bt, r.file_name, flag, start, end, flag is not None and ok1 and ok2))
    got = jobs.type_manifests(spark, tables_dir).toPandas()
    got = [(r.file_id, r.row_ord, _nan_to_none(r.batch_time), r.table_name, _nan_to_none(r.is_delta),
            _nan_to_none(r.from_ts), _nan_to_none(r.to_ts), bool(r.valid)) for r in got.astype(object).itertuples()]
    norm = lambda rows: sorted((tuple(None if v is None else (pd.Timestamp(v) if isinstance(v, datetime) else v)
                                      for v in row) for row in rows), key=repr)
    assert norm(got) == norm(expected)


def test_missing_manifest_files_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    tpp = paths[paths["format"] == "TPP"]
    m = _read(tables_dir, "manifests")
    expected = set()
    for (feed, bt), g in tpp.groupby(["feed_id", "batch_time"]):
        names = set(g["base_name"])
        manifest_ids = set(g[g["file_type"] == "SRManifest"]["file_id"])
        if not manifest_ids:
            expected.add((feed, pd.Timestamp(bt), "no_manifest", None))
        for table in set(m[m["file_id"].isin(manifest_ids)]["file_name"]):
            if f"{table}.csv" not in names:
                expected.add((feed, pd.Timestamp(bt), "missing_file", table))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.kind, _nan_to_none(r.table_name))
           for r in jobs.missing_manifest_files(spark, tables_dir).toPandas().astype(object).itertuples()}
    assert got == expected


def test_coverage_gaps_from_intervals(spark, tables_dir):
    spans = jobs.check_manifest_dates(spark, tables_dir).toPandas()
    expected = set()
    for feed, g in spans.groupby("feed_id"):
        g = g.sort_values("batch_time").reset_index(drop=True)
        for i in range(1, len(g)):
            start, prev_end = g.loc[i, "start_ts"], g.loc[i - 1, "end_ts"]
            if pd.isna(start):
                continue
            if pd.isna(prev_end):
                expected.add((feed, pd.Timestamp(g.loc[i, "batch_time"]), "no_previous_end", pd.Timestamp(start), None))
            elif start > prev_end:
                expected.add((feed, pd.Timestamp(g.loc[i, "batch_time"]), "gap", pd.Timestamp(start),
                              pd.Timestamp(prev_end)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.kind, pd.Timestamp(r.start_ts),
            None if pd.isna(r.previous_end) else pd.Timestamp(r.previous_end))
           for r in jobs.coverage_gaps(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def _barts_time(text):
    """Lenient read: the leading date-time, else the leading date, else nothing."""
    if _blank(text):
        return None
    for regex, fmt in ((r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "%d/%m/%Y %H:%M:%S"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        m = re.match(regex, text)
        if m:
            try:
                return datetime.strptime(m.group(0), fmt)
            except ValueError:
                pass
    return None


def test_extract_dates_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    p = _payload(spark, tables_dir)
    p = p[p["format"] == "BARTS"]
    priority = ["PPATI", "ENCNT", "CVREF", "OPATT", "IPEPI"]
    expected = set()
    for (feed, bt), g in paths.groupby(["feed_id", "batch_time"]):
        fmt = g["format"].iloc[0]
        ts = None if fmt == "EMISCUSTOM" else pd.Timestamp(bt)
        if fmt == "BARTS":
            files = g[g["file_type"].isin(priority)].copy()
            files["p"] = files["file_type"].map(priority.index)
            for f in files.sort_values(["p", "path"]).itertuples():
                rows = p[(p["path"] == f.path) & (p["batch_time"] == bt)]
                stamps = [s for s in map(_barts_time, rows["event_time"]) if s is not None]
                if stamps:
                    ts = pd.Timestamp(max(stamps))
                    break
        expected.add((feed, pd.Timestamp(bt), ts))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), None if pd.isna(r.extract_ts) else pd.Timestamp(r.extract_ts))
           for r in jobs.extract_dates(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def _sus(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    barts = paths[paths["format"] == "BARTS"]
    sus = barts[barts["file_type"].isin(["susopa", "tailopa"])].copy()
    sus["number"] = sus["base_name"].map(lambda n: int(re.sub(r"\D", "", n)))
    return barts, sus


def test_file_number_gaps_brute_force(spark, tables_dir):
    _, sus = _sus(spark, tables_dir)
    expected = set()
    for (feed, kind), g in sus.groupby(["feed_id", "file_type"]):
        prev = 0
        for r in g.sort_values(["batch_time", "number", "path"]).itertuples():
            if r.number > prev + 1:
                expected.add((feed, kind, pd.Timestamp(r.batch_time), prev + 1, r.number - 1))
            prev = r.number
    got = {(r.feed_id, r.file_type, pd.Timestamp(r.batch_time), r.gap_from, r.gap_to)
           for r in jobs.file_number_gaps(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_pair_companion_files_brute_force(spark, tables_dir):
    barts, sus = _sus(spark, tables_dir)
    expected = set()
    for r in sus[sus["file_type"] == "susopa"].itertuples():
        times = sorted(barts[barts["feed_id"] == r.feed_id]["batch_time"].unique())
        earlier = [t for t in times if t < r.batch_time][-30:]
        tails = sus[(sus["feed_id"] == r.feed_id) & (sus["file_type"] == "tailopa") & (sus["number"] == r.number)]
        match = None
        for t in [r.batch_time] + earlier[::-1]:
            hit = tails[tails["batch_time"] == t]
            if len(hit):
                match = sorted(hit["path"])[0]
                break
        expected.add((r.file_id, pd.Timestamp(r.batch_time), match))
    got = {(r.file_id, pd.Timestamp(r.batch_time), _nan_to_none(r.tail_path))
           for r in jobs.pair_companion_files(spark, tables_dir).toPandas().astype(object).itertuples()}
    assert got == expected


# Leading text and pattern of each format's event times that bound a batch's data.
CUTOFF_TIMES = {
    "BHRUT": (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", "%d/%m/%Y %H:%M:%S", {"AE_ATTENDANCES", "INPATIENT_SPELLS"}),
    "ADASTRA": (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S", {"CASE"}),
    "HOMERTON": (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S", {"procedure"}),
}


def _event_time(text, fmt):
    if _blank(text):
        return None
    m = re.match(CUTOFF_TIMES[fmt][0], text.replace("\x00", ""))
    if not m:
        return None
    try:
        return datetime.strptime(m.group(0), CUTOFF_TIMES[fmt][1])
    except ValueError:
        return None


def test_extract_cutoffs_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    as_of = _read(tables_dir, "landed_files")["listed_at"].max()
    p = _payload(spark, tables_dir)
    ends = {(r.feed_id, pd.Timestamp(r.batch_time)): _nan_to_none(r.end_ts)
            for r in jobs.check_manifest_dates(spark, tables_dir).toPandas().astype(object).itertuples()}
    extracts = {(r.feed_id, pd.Timestamp(r.batch_time)): _nan_to_none(r.extract_ts)
                for r in jobs.extract_dates(spark, tables_dir).toPandas().astype(object).itertuples()}
    expected = set()
    for (feed, bt), g in paths.groupby(["feed_id", "batch_time"]):
        fmt, key = g["format"].iloc[0], (feed, pd.Timestamp(bt))
        if fmt in ("EMIS", "VISION"):
            cutoff = pd.Timestamp(bt).normalize()
        elif fmt == "TPP":
            cutoff = ends.get(key)
        elif fmt in CUTOFF_TIMES:
            rows = p[(p["feed_id"] == feed) & (p["batch_time"] == bt) & p["table_name"].isin(CUTOFF_TIMES[fmt][2])]
            stamps = [s for s in (_event_time(v, fmt) for v in rows["event_time"]) if s is not None and s <= as_of]
            cutoff = max(stamps) if stamps else None
        elif fmt == "BARTS":
            cutoff = None if extracts.get(key) is None else pd.Timestamp(extracts[key]).normalize()
        else:
            cutoff = None
        expected.add((feed, pd.Timestamp(bt), None if cutoff is None else pd.Timestamp(cutoff)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), None if pd.isna(r.cutoff_ts) else pd.Timestamp(r.cutoff_ts))
           for r in jobs.extract_cutoffs(spark, tables_dir).toPandas().itertuples()}
    assert got == expected
