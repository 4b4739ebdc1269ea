"""Per-share jobs (bulk detection, subject-data flags, shared tables, padding, uniformity)
and unsent delivery files, against brute-force pandas versions."""

from __future__ import annotations

import base64
import json
import re

import pandas as pd

from feedhouse import jobs
from tests.test_file_and_org_jobs import _blank, _nan_to_none, _paths, _payload, _read


def _owned(spark, tables_dir):
    """Distinct payload rows of accepted files with the org of their share (no agreement test)."""
    p = _payload(spark, tables_dir)
    orgs = _read(tables_dir, "organisations")
    by_guid, by_site = {}, {}
    for r in orgs.itertuples():
        by_guid.setdefault(r.org_guid.upper(), set()).add(r.ods_code)
        if not _blank(r.site_name):
            by_site.setdefault(r.site_name.strip(), set()).add(r.ods_code)
    feed_org = orgs.groupby("feed_id")["ods_code"].min().to_dict()
    codes = []
    for r in p.itertuples():
        ref = _nan_to_none(r.org_ref)
        code = None
        if r.format in ("EMIS", "EMISCUSTOM") and ref is not None:
            found = by_guid.get(ref.replace("{", "").replace("}", "").upper())
            code = min(found) if found else None
        elif r.format == "TPP":
            code = ref
        elif r.format == "HOMERTON" and not _blank(ref):
            found = by_site.get(ref.strip())
            code = min(found) if found else None
        elif r.format in ("VISION", "ADASTRA"):
            m = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_", r.base_name)
            code = m.group(1) if m else None
        elif r.format in ("BHRUT", "BARTS"):
            code = feed_org.get(r.feed_id)
        if code is not None and r.ignored_orgs is not None and code in set(r.ignored_orgs):
            code = None
        codes.append(code)
    p = p.assign(org_code=codes)
    return p[p["org_code"].notna()]


# Per format: subject table, fact table, minimum subjects, minimum facts, subject key,
# delete test on subject rows, delete test on fact rows, orphan test.
RULES = {
    "EMIS": ("Admin_Patient", "CareRecord_Observation", 1000, 4000, "patient_ref",
             lambda c: c == "true", lambda c: c == "true", True),
    "TPP": ("SRPatient", "SRCode", 900, 10000, "record_id", lambda c: c == "1", lambda c: c == "1", True),
    "VISION": ("patient_data_extract", "journal_data_extract", 1000, 25000, "patient_ref",
               lambda c: c == "D", lambda c: False, True),
    "BHRUT": ("PMI", None, 1500, None, "patient_ref", lambda c: c != "Added", lambda c: False, False),
}


def _content(g, rule):
    subject_table, fact_table, min_s, min_f, key, del_s, del_f, orphan_test = rule
    subj = g[g["table_name"] == subject_table]
    fact = g[g["table_name"] == fact_table] if fact_table else g.iloc[0:0]
    keys = {k for k in subj[key] if _nan_to_none(k) is not None}
    deletes = sum(del_s(_nan_to_none(c)) for c in subj["change_code"]) + \
        sum(del_f(_nan_to_none(c)) for c in fact["change_code"])
    orphans = sum(1 for k in fact["patient_ref"] if _nan_to_none(k) is None or k not in keys) if orphan_test else 0
    if len(keys) < min_s:
        reason = "subjects"
    elif min_f is not None and len(fact) < min_f:
        reason = "facts"
    elif deletes:
        reason = "deletes"
    elif orphans:
        reason = "orphans"
    else:
        reason = None
    return len(keys), len(fact), reason


def test_detect_bulk_by_content_brute_force(spark, tables_dir):
    owned = _owned(spark, tables_dir)
    expected = set()
    for (feed, bt, org, fmt), g in owned[owned["format"].isin(list(RULES))].groupby(
            ["feed_id", "batch_time", "org_code", "format"]):
        subjects, facts, reason = _content(g, RULES[fmt])
        expected.add((feed, pd.Timestamp(bt), org, subjects, None if fmt == "BHRUT" else facts, reason is None, reason))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, r.subjects, _nan_to_none(r.facts), bool(r.is_bulk),
            _nan_to_none(r.reason))
           for r in jobs.detect_bulk_by_content(spark, tables_dir).toPandas().astype(object).itertuples()}
    assert got == expected


def test_backfill_bulk_flags_brute_force(spark, tables_dir):
    owned = _owned(spark, tables_dir)
    emis = owned[(owned["format"] == "EMIS") & owned["table_name"].isin(["Admin_Patient", "CareRecord_Observation"])]
    expected = set()
    for (feed, bt, org), g in emis.groupby(["feed_id", "batch_time", "org_code"]):
        subjects, facts, reason = _content(g, RULES["EMIS"])
        expected.add((feed, pd.Timestamp(bt), org, subjects, facts, reason is None))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, r.subjects, r.facts, bool(r.is_bulk))
           for r in jobs.backfill_bulk_flags(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


SUBJECT_TABLES = {
    "EMIS": {"Admin_Patient", "CareRecord_Consultation", "CareRecord_Observation", "Prescribing_IssueRecord"},
    "TPP": {"SRPatient", "SREvent", "SRCode"},
    "VISION": {"patient_data_extract", "journal_data_extract"},
    "ADASTRA": {"PATIENT", "CASE"},
    "BHRUT": {"PMI", "AE_ATTENDANCES", "INPATIENT_SPELLS"},
    "HOMERTON": {"person", "condition", "procedure"},
    "BARTS": {"PPATI", "ENCNT"},
}


def test_backfill_has_patient_data_brute_force(spark, tables_dir):
    owned = _owned(spark, tables_dir)
    expected = set()
    for (feed, bt, org), g in owned.groupby(["feed_id", "batch_time", "org_code"]):
        fmt = g["format"].iloc[0]
        has = fmt == "EMISCUSTOM" or bool(set(g["table_name"]) & SUBJECT_TABLES.get(fmt, set()))
        expected.add((feed, pd.Timestamp(bt), org, has))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, bool(r.has_data))
           for r in jobs.backfill_has_patient_data(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


SHARED = {("EMIS", "Admin_Organisation"), ("TPP", "SROrganisation"), ("ADASTRA", "USERS")}


def test_replicate_shared_tables_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    is_shared = [(f, t) in SHARED for f, t in zip(p["format"], p["table_name"])]
    shared = p[is_shared]
    owned = _owned(spark, tables_dir)
    owned = owned[[(f, t) not in SHARED for f, t in zip(owned["format"], owned["table_name"])]]
    owned = owned[owned["format"].isin(["EMIS", "TPP", "ADASTRA"])]
    orgs = owned.groupby(["feed_id", "batch_time"])["org_code"].agg(set).to_dict()
    expected = set()
    for (feed, bt, table), g in shared.groupby(["feed_id", "batch_time", "table_name"]):
        for org in orgs.get((feed, bt), ()):
            expected.add((feed, pd.Timestamp(bt), org, table, len(g)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, r.table_name, r.rows)
           for r in jobs.replicate_shared_tables(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def _padding(spark, tables_dir):
    p = _payload(spark, tables_dir)
    p = p[p["format"].isin(["EMIS", "ADASTRA"])]
    owned = _owned(spark, tables_dir)
    owned = owned[owned["format"].isin(["EMIS", "ADASTRA"])]
    present = set(zip(owned["feed_id"], owned["batch_time"], owned["org_code"], owned["table_name"]))
    out = set()
    for (feed, bt), g in p.groupby(["feed_id", "batch_time"]):
        fmt = g["format"].iloc[0]
        tables = set(g["table_name"])
        for org in {o for f, b, o, _ in present if f == feed and b == bt}:
            for table in tables:
                if (feed, bt, org, table) not in present:
                    out.add((feed, pd.Timestamp(bt), org, table, "header" if fmt == "EMIS" else "empty"))
    return out, present


def test_pad_empty_outputs_brute_force(spark, tables_dir):
    expected, _ = _padding(spark, tables_dir)
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, r.table_name, r.fill)
           for r in jobs.pad_empty_outputs(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_check_split_uniformity_brute_force(spark, tables_dir):
    padded, present = _padding(spark, tables_dir)
    per_org = {}
    for feed, bt, org, table in present:
        per_org.setdefault((feed, pd.Timestamp(bt), org), set()).add(table)
    for feed, bt, org, table, _ in padded:
        per_org.setdefault((feed, bt, org), set()).add(table)
    fmt = dict(zip(_read(tables_dir, "feeds")["feed_id"], _read(tables_dir, "feeds")["format"]))
    by_batch = {}
    for (feed, bt, org), tables in per_org.items():
        if fmt[feed] == "EMIS":
            by_batch.setdefault((feed, bt), []).append(len(tables))
    expected = {(feed, bt, min(n), max(n)) for (feed, bt), n in by_batch.items() if min(n) != max(n)}
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.min_tables, r.max_tables)
           for r in jobs.check_split_uniformity(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def _delivered(log):
    """(feed, org, path) carried by each successful attempt's message."""
    out = set()
    for r in log[log["success"]].itertuples():
        m = re.search(r"<payload>([\s\S]*?)</payload>", r.outbound)
        if not m:
            continue
        try:
            text = base64.b64decode(re.sub(r"\s", "", m.group(1)), validate=True).decode("utf-8")
        except ValueError:
            continue
        paths = [e.get("path") for e in json.loads(text)] if text.lstrip().startswith("[") else re.split(r"\r?\n", text)
        out |= {(r.feed_id, r.org_code, p) for p in paths if p is not None and p.strip()}
    return out


def test_unsent_files_brute_force(spark, tables_dir):
    log = _read(tables_dir, "delivery_log")
    paths = _paths(spark, tables_dir)
    paths = paths[paths["size"] > 0]
    stamp = paths["batch_time"].dt.strftime("%Y-%m-%dT%H.%M.%S")
    files = {}
    for feed, st, name in zip(paths["feed_id"], stamp, paths["base_name"]):
        files.setdefault((feed, st), set()).add(f"{st}/{name}")
    sent = _delivered(log)
    expected = set()
    for feed, st, org in set(zip(log["feed_id"], log["batch_time"], log["org_code"])):
        for rel in files.get((feed, st), ()):
            if any(f == feed and o != org and p == rel for f, o, p in sent):
                continue
            expected.add((feed, st, org, rel))
    got = {tuple(r) for r in jobs.unsent_files(spark, tables_dir).toPandas().itertuples(index=False)}
    assert got == expected


def test_detect_bulk_by_manifest_brute_force(spark, tables_dir):
    typed = jobs.type_manifests(spark, tables_dir).toPandas().astype(object)
    typed = typed[typed["batch_time"].notna()]
    feeds = _read(tables_dir, "feeds")
    files = _read(tables_dir, "landed_files")[["file_id", "feed_id"]]
    typed = typed.merge(files, on="file_id")
    flags = {}
    for (feed, bt), g in typed.groupby(["feed_id", "batch_time"]):
        names = set(g["table_name"])
        bulk_rows = g[g["table_name"].isin(["SRPatient", "SRCode"])]
        manifest_bulk = {"SRPatient", "SRCode"} <= names and not any(v is True for v in bulk_rows["is_delta"])
        code_full = any(v is False for v in g[g["table_name"] == "SRCode"]["is_delta"])
        flags[(feed, pd.Timestamp(bt))] = (manifest_bulk, code_full)
    tpp = set(feeds[feeds["format"] == "TPP"]["feed_id"])
    content = jobs.detect_bulk_by_content(spark, tables_dir).toPandas()
    expected = set()
    for r in content[content["feed_id"].isin(tpp)].itertuples():
        if (r.feed_id, pd.Timestamp(r.batch_time)) not in flags:  # a batch without a manifest is never split
            continue
        m, full = flags[(r.feed_id, pd.Timestamp(r.batch_time))]
        c = bool(r.is_bulk)
        expected.add((r.feed_id, pd.Timestamp(r.batch_time), r.org_code, m, m != c, m or c, not (m or c) and full))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, _nan_to_none(r.is_bulk), _nan_to_none(r.disagree),
            _nan_to_none(r.bypass_filter), _nan_to_none(r.rebulk))
           for r in jobs.detect_bulk_by_manifest(spark, tables_dir).toPandas().astype(object).itertuples()}
    assert got == expected


def test_org_patient_estimates_within_five_percent(spark, tables_dir):
    p = _payload(spark, tables_dir)
    orgs = _read(tables_dir, "organisations")
    by_guid = {g.upper(): c for g, c in sorted(zip(orgs["org_guid"], orgs["ods_code"]), reverse=True)}
    by_site = {}
    for s, c in zip(orgs["site_name"], orgs["ods_code"]):
        if not _blank(s):
            by_site[s.strip()] = min(c, by_site.get(s.strip(), c))
    exact = {}
    for r in p.itertuples():
        ref = _nan_to_none(r.org_ref)
        if r.format in ("EMIS", "EMISCUSTOM"):
            code = None if _blank(ref) else by_guid.get(ref.replace("{", "").replace("}", "").upper())
        elif r.format == "HOMERTON":
            code = None if _blank(ref) else by_site.get(ref.strip())
        elif r.format == "TPP":
            code = ref
        elif r.format in ("VISION", "ADASTRA"):
            m = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_", r.base_name)
            code = m.group(1) if m else None
        else:
            code = None
        key = (r.feed_id, code, r.batch_time.date().replace(day=1))
        patients, rows = exact.setdefault(key, (set(), [0]))
        rows[0] += 1
        if not _blank(r.patient_ref):
            patients.add(r.patient_ref)
    got = jobs.org_patient_estimates(spark, tables_dir).toPandas().astype(object)
    got = {(r.feed_id, _nan_to_none(r.org_code), r.month): (r.patients, r.rows) for r in got.itertuples()}
    assert set(got) == set(exact)
    for key, (patients, rows) in exact.items():
        est, n = got[key]
        assert n == rows[0], key
        assert abs(est - len(patients)) <= max(1, 0.05 * len(patients)), (key, est, len(patients))
