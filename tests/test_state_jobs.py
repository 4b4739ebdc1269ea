"""Agreement, manifest, delivery and carry-forward jobs against brute-force pandas versions."""

from __future__ import annotations

import base64
import json
import os
import re
from datetime import datetime

import pandas as pd

from feedhouse import jobs
from feedhouse.operators import rows as RW
from feedhouse.sources.tables import Tables


def _read(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _files(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return RW.batch_files(t.landed_files, t.feeds).select(
        "file_id", "feed_id", "format", "batch_time", "path").toPandas()


def _agreement_states(spark, tables_dir):
    files = _files(spark, tables_dir)
    files = files[files["format"] == "EMIS"]
    a = _read(tables_dir, "agreements").merge(files, on="file_id")
    a["org_guid"] = a["org_guid"].str.upper()
    a = a.sort_values(["row_ord", "file_id"]).groupby(["feed_id", "batch_time", "org_guid"]).tail(1)
    for src, name in (("is_activated", "activated"), ("disabled", "disabled"), ("deleted", "deleted")):
        a[name] = a[src].str.strip().str.lower() == "true"
    return a, files


def test_diff_agreements_brute_force(spark, tables_dir):
    states, _ = _agreement_states(spark, tables_dir)
    expected = set()
    for feed, g in states.groupby("feed_id"):
        batches = sorted(g["batch_time"].unique())
        by_batch = {b: g[g["batch_time"] == b].set_index("org_guid") for b in batches}
        for prev, cur in zip(batches, batches[1:]):
            for guid, old in by_batch[prev].iterrows():
                if guid not in by_batch[cur].index:
                    expected.add((feed, pd.Timestamp(cur), guid, "vanished", None, None))
                    continue
                new = by_batch[cur].loc[guid]
                for flag in ("activated", "disabled", "deleted"):
                    if bool(old[flag]) != bool(new[flag]):
                        expected.add((feed, pd.Timestamp(cur), guid, flag, bool(old[flag]), bool(new[flag])))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_guid, r.flag, r.old_value, r.new_value)
           for r in jobs.diff_agreements(spark, tables_dir).toPandas().astype(object).itertuples()}
    got = {tuple(None if isinstance(v, float) and v != v else v for v in row) for row in got}
    assert got == expected


def test_find_org_outages_brute_force(spark, tables_dir):
    states, _ = _agreement_states(spark, tables_dir)
    expected = set()
    for (feed, guid), g in states.groupby(["feed_id", "org_guid"]):
        seq = list(g.sort_values("batch_time")[["batch_time", "disabled"]].itertuples(index=False))
        i = 0
        while i < len(seq):
            if seq[i].disabled and (i == 0 or not seq[i - 1].disabled):
                j = i
                while j < len(seq) and seq[j].disabled:
                    j += 1
                if j < len(seq):
                    k = i - 1
                    while k > 0 and not seq[k - 1].disabled:
                        k -= 1
                    since = pd.Timestamp(seq[k].batch_time) if i > 0 else None
                    expected.add((feed, guid, since, pd.Timestamp(seq[i].batch_time), pd.Timestamp(seq[j].batch_time)))
                i = j
            else:
                i += 1
    got = jobs.find_org_outages(spark, tables_dir).toPandas()
    got = {(r.feed_id, r.org_guid, None if pd.isna(r.enabled_since) else pd.Timestamp(r.enabled_since),
            pd.Timestamp(r.disabled_from), pd.Timestamp(r.restored_at)) for r in got.itertuples()}
    assert got == expected


def test_delivered_paths_brute_force(spark, tables_dir):
    log = _read(tables_dir, "delivery_log")
    expected = set()
    for r in log[log["success"]].itertuples():
        m = re.search(r"<payload>([\s\S]*?)</payload>", r.outbound)
        if not m:
            continue
        try:
            text = base64.b64decode(re.sub(r"\s", "", m.group(1)), validate=True).decode("utf-8")
        except ValueError:
            continue
        if text.lstrip().startswith("["):
            paths = [e.get("path") for e in json.loads(text)]
        else:
            paths = re.split(r"\r?\n", text)
        for p in paths:
            if p is not None and p.strip():
                expected.add((r.attempt_id, r.feed_id, r.org_code, p))
    got = {tuple(x) for x in jobs.delivered_paths(spark, tables_dir).toPandas().itertuples(index=False)}
    assert got == expected


def test_deliverable_splits_brute_force(spark, tables_dir):
    log = _read(tables_dir, "delivery_log")
    feeds = _read(tables_dir, "feeds")
    active = set(feeds[~feeds["paused"]]["feed_id"])
    expected = set()
    for (feed, org), g in log[log["feed_id"].isin(active)].groupby(["feed_id", "org_code"]):
        shares = []
        for bt, s in g.groupby("batch_time"):
            latest = s.sort_values(["attempt_ts", "attempt_id"]).iloc[-1]
            shares.append((bt, bool(s["success"].any()), not bool(latest["success"])))
        shares.sort()
        stuck_before, pos = False, 0
        for bt, delivered, latest_failed in shares:
            if not delivered:
                pos += 1
                expected.add((feed, bt, org, pos, stuck_before))
            stuck_before = stuck_before or (not delivered and latest_failed)
    got = {tuple(x) for x in jobs.deliverable_splits(spark, tables_dir).toPandas().itertuples(index=False)}
    assert got == expected


def test_check_manifest_dates_brute_force(spark, tables_dir):
    files = _files(spark, tables_dir)
    m = _read(tables_dir, "manifests").merge(files[files["format"] == "TPP"], on="file_id")

    def stamp(v):
        if v is None or v.strip() == "":
            return None
        try:
            return pd.Timestamp(datetime.strptime(v, "%Y%m%d_%H%M")) if re.fullmatch(r"\d{8}_\d{4}", v) else "bad"
        except ValueError:
            return "bad"
    expected = {}
    for (feed, bt), g in m.groupby(["feed_id", "batch_time"]):
        rows = g[~g["file_name"].isin(["SRAppointmentAttendees", "SRReferralContactEvent"])]
        ends = [stamp(v) for v in rows["date_extract_to"]]
        ends = [None if e == "bad" else e for e in ends]
        delta = rows[rows["is_delta"].str.upper() == "Y"]
        starts = [stamp(v) for v in delta["date_extract_from"]]
        starts = [None if s == "bad" else s for s in starts]
        ok = all(e is not None for e in ends) and len(set(ends)) <= 1 and all(
            s is not None for s in starts) and len(set(starts)) <= 1
        end = ends[0] if ok and ends else None
        start = starts[0] if ok and starts else None
        expected[(feed, pd.Timestamp(bt))] = (start, end, ok)
    got = jobs.check_manifest_dates(spark, tables_dir).toPandas()
    actual = {(r.feed_id, pd.Timestamp(r.batch_time)): (None if pd.isna(r.start_ts) else pd.Timestamp(r.start_ts),
                                                         None if pd.isna(r.end_ts) else pd.Timestamp(r.end_ts), bool(r.ok))
              for r in got.itertuples()}
    assert actual == expected


def test_carry_forward_orgs_brute_force(spark, tables_dir):
    files = _files(spark, tables_dir)
    tpp = files[files["format"] == "TPP"]
    batches = {f: sorted(g["batch_time"].unique()) for f, g in tpp.groupby("feed_id")}
    rows = _read(tables_dir, "payload_rows").merge(tpp, on="file_id")
    rows = rows[rows["org_ref"].notna() & (rows["org_ref"].str.strip() != "")]
    orgs = rows.groupby(["feed_id", "batch_time"])["org_ref"].agg(set).to_dict()
    m = _read(tables_dir, "manifests").merge(tpp, on="file_id")
    qualifying = m[(m["file_name"] == "SROrganisation") & (m["is_delta"].str.upper() == "Y")][
        ["feed_id", "batch_time"]].drop_duplicates()
    expected = set()
    for feed, bt in qualifying.itertuples(index=False):
        seq = batches[feed]
        i = seq.index(bt)
        own = orgs.get((feed, bt), set())
        seen = set(own)
        for prev in seq[max(0, i - 30):i]:
            seen |= orgs.get((feed, prev), set())
        for org in seen:
            expected.add((feed, pd.Timestamp(bt), org, org not in own))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, bool(r.added))
           for r in jobs.carry_forward_orgs(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_seed_hash_state_brute_force(spark, tables_dir):
    files = _files(spark, tables_dir)
    sizes = _read(tables_dir, "landed_files")[["file_id", "size"]]
    tpp = files[files["format"] == "TPP"].merge(sizes, on="file_id")
    rows = _read(tables_dir, "payload_rows").drop_duplicates(["file_id", "row_ord"]).merge(tpp, on="file_id")
    rows = rows[rows["table_name"] == "SRCode"]
    big = rows[rows["size"] > 157286400].groupby(["feed_id", "org_ref"])["batch_time"].max().to_dict()
    expected = {}
    for (feed, org, rec), g in rows.groupby(["feed_id", "org_ref", "record_id"], dropna=False):
        org, rec = (None if v != v else v for v in (org, rec))
        start = big.get((feed, org))
        g = g if start is None else g[g["batch_time"] >= start]
        if g.empty:
            continue
        newest = g["batch_time"].max()
        first = g[g["batch_time"] == newest].sort_values(["row_ord", "file_id"]).iloc[0]
        expected[(feed, org, rec)] = (first["file_id"], first["row_ord"], pd.Timestamp(newest))
    got = jobs.seed_hash_state(spark, tables_dir).toPandas()
    actual = {(r.feed_id, r.org_ref, r.record_id): (r.file_id, r.row_ord, pd.Timestamp(r.changed_ts))
              for r in got.itertuples()}
    assert actual == expected
