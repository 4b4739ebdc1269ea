"""Batch reports and org-routing jobs against brute-force pandas versions.

The file classification itself is checked against plain Python in ``test_batches``;
here its output is taken as given and everything built on it is recomputed by hand.
"""

from __future__ import annotations

import os
import re
from datetime import timedelta

import pandas as pd

from feedhouse import jobs
from feedhouse.operators import batches as B
from feedhouse.operators import routing as R
from feedhouse.sources.tables import Tables


def _read(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def _rows(df: pd.DataFrame) -> set:
    return {tuple(_nan_to_none(v) if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") else
                  tuple(v) for v in r) for r in df.astype(object).itertuples(index=False)}


def _classified(spark, tables_dir):
    """Every listing row with its status, type, batch time, format and listing fields."""
    c = jobs.classify_landed_files(spark, tables_dir).toPandas()
    landed = _read(tables_dir, "landed_files")
    feeds = _read(tables_dir, "feeds")
    return c.merge(landed.drop(columns=["feed_id"]), on="file_id").merge(feeds, on="feed_id")


def _paths(spark, tables_dir):
    """Accepted paths, each at its earliest listing, with their generation."""
    c = _classified(spark, tables_dir)
    acc = c[c["status"] == "accepted"].sort_values(["listed_at", "file_id"])
    first = acc.groupby(["feed_id", "path"], as_index=False).head(1).copy()
    earliest = first.groupby(["feed_id", "batch_time"])["listed_at"].transform("min")
    first["generation"] = (first["listed_at"] > earliest + timedelta(hours=24)).map({True: 2, False: 1})
    first["base_name"] = first["path"].str.rsplit("/", n=1).str[-1]
    return first


def _payload(spark, tables_dir, accepted_only=True):
    """Distinct payload rows joined to their file's feed, format, batch time and name."""
    p = _read(tables_dir, "payload_rows").drop_duplicates(["file_id", "row_ord"])
    c = _classified(spark, tables_dir)
    if accepted_only:
        c = c[c["status"] == "accepted"]
    c = c[["file_id", "feed_id", "format", "batch_time", "path", "ignored_orgs"]].copy()
    c["base_name"] = c["path"].str.rsplit("/", n=1).str[-1]
    return p.merge(c, on="file_id")


def _blank(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or str(v).strip() == ""


def test_latest_per_feed_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    runs = _read(tables_dir, "poll_runs")
    expected = set()
    for feed in _read(tables_dir, "feeds")["feed_id"]:
        bt = paths[paths["feed_id"] == feed]["batch_time"]
        r = runs[runs["feed_id"] == feed].sort_values(["started", "run_id"])
        last = r.iloc[-1] if len(r) else None
        expected.add((feed, pd.Timestamp(bt.max()) if len(bt) else None,
                      None if last is None else int(last["run_id"]),
                      None if last is None else pd.Timestamp(last["started"])))
    got = jobs.latest_per_feed(spark, tables_dir).toPandas()
    got = {(r.feed_id, None if pd.isna(r.last_batch) else pd.Timestamp(r.last_batch),
            None if pd.isna(r.last_run_id) else int(r.last_run_id),
            None if pd.isna(r.last_run_started) else pd.Timestamp(r.last_run_started)) for r in got.itertuples()}
    assert got == expected


def test_batch_summary_brute_force(spark, tables_dir):
    expected = set()
    for (feed, bt, gen), g in _paths(spark, tables_dir).groupby(["feed_id", "batch_time", "generation"]):
        total = int(g["size"].sum())
        expected.add((feed, pd.Timestamp(bt), gen, tuple(sorted(g["base_name"])), len(g), total, total // 1048576))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.generation, tuple(r.files), r.file_count, r.bytes, r.mib)
           for r in jobs.batch_summary(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_expire_landed_files_at_several_times(spark, tables_dir):
    c = _classified(spark, tables_dir)
    acc = c[(c["status"] == "accepted") & c["retention_days"].notna()].sort_values(["listed_at", "file_id"])
    first = acc.groupby("path", as_index=False).head(1)
    t = Tables(spark, tables_dir)
    latest = c["listed_at"].max()
    for as_of in (latest, latest - timedelta(days=20), latest + timedelta(days=400)):
        due = first[first["listed_at"] + pd.to_timedelta(first["retention_days"], unit="D") <= as_of]
        expected = {(int(r.file_id), r.feed_id, r.path, pd.Timestamp(r.listed_at)) for r in due.itertuples()}
        got = {(int(r.file_id), r.feed_id, r.path, pd.Timestamp(r.listed_at))
               for r in B.expire_landed_files(t.landed_files, t.feeds, as_of.to_pydatetime()).toPandas().itertuples()}
        assert got == expected


def test_check_change_codes_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir, accepted_only=False)
    allowed = {"VISION": {"i", "u", "d"}, "BHRUT": {"added", "updated", "deleted"}}
    expected = set()
    for r in p[p["format"].isin(list(allowed))].itertuples():
        code = _nan_to_none(r.change_code)
        if code is None or code.lower() not in allowed[r.format]:
            expected.add((r.file_id, r.row_ord, r.feed_id, code))
    got = _rows(jobs.check_change_codes(spark, tables_dir).toPandas())
    assert got == expected


def _directory(tables_dir):
    orgs = _read(tables_dir, "organisations")
    by_guid, by_site = {}, {}
    for r in orgs.itertuples():
        by_guid.setdefault(r.org_guid.upper(), set()).add(r.ods_code)
        if not _blank(r.site_name):
            by_site.setdefault(r.site_name.strip(), set()).add(r.ods_code)
    return by_guid, by_site


def _resolved(r, by_guid, by_site):
    ref = _nan_to_none(r.org_ref)
    if ref is None or ref.strip() == "":
        return None, "blank"
    if r.format == "HOMERTON":
        codes = by_site.get(ref.strip())
    else:
        codes = by_guid.get(ref.replace("{", "").replace("}", "").upper())
    return (min(codes), "ok") if codes else (None, "unknown")


def test_resolve_organisation_brute_force(spark, tables_dir):
    by_guid, by_site = _directory(tables_dir)
    p = _payload(spark, tables_dir, accepted_only=False)
    expected = set()
    for r in p[p["format"].isin(["EMIS", "EMISCUSTOM", "HOMERTON"])].itertuples():
        expected.add((r.file_id, r.row_ord, *_resolved(r, by_guid, by_site)))
    got = _rows(jobs.resolve_organisation(spark, tables_dir).toPandas())
    assert got == expected


def test_filter_ignored_orgs_with_and_without_pattern(spark, tables_dir):
    by_guid, by_site = _directory(tables_dir)
    p = _payload(spark, tables_dir, accepted_only=False)
    codes = []
    for r in p.itertuples():
        if r.format in ("EMIS", "EMISCUSTOM", "HOMERTON"):
            code = _resolved(r, by_guid, by_site)[0]
        elif r.format == "TPP":
            code = _nan_to_none(r.org_ref)
        elif r.format in ("VISION", "ADASTRA"):
            m = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_", r.base_name)
            code = m.group(1) if m else None
        else:
            code = None
        codes.append(code)
    p = p.assign(org_code=codes)
    t = Tables(spark, tables_dir)
    for pattern in (None, r"[A-Z]\d[A-Z]\d\d", r"E.*"):
        expected = set()
        for r in p.itertuples():
            ignored = r.ignored_orgs is not None and r.org_code in set(r.ignored_orgs)
            if ignored:
                continue
            if pattern is not None and (r.org_code is None or not re.fullmatch(pattern, r.org_code)):
                continue
            expected.add((r.file_id, r.row_ord, r.org_code))
        got = _rows(R.filter_ignored_orgs(t.payload_rows, t.landed_files, t.feeds, t.organisations,
                                          pattern).toPandas())
        assert got == expected, pattern


def test_filter_by_agreement_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    c = _classified(spark, tables_dir)
    c = c[c["status"] == "accepted"][["file_id", "feed_id", "batch_time"]]
    a = _read(tables_dir, "agreements").merge(c, on="file_id")
    active = {(r.feed_id, r.batch_time, r.org_guid.upper()) for r in a.itertuples()
              if str(r.is_activated).lower() == "true"}
    expected = set()
    for r in p[(p["format"] == "EMIS") & p["org_ref"].notna()].itertuples():
        if (r.feed_id, r.batch_time, r.org_ref.upper()) in active:
            expected.add((r.file_id, r.row_ord, r.org_ref))
    got = _rows(jobs.filter_by_agreement(spark, tables_dir).toPandas())
    assert got == expected


def test_out_of_order_batches_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    first = paths[paths["generation"] == 1].groupby(["feed_id", "batch_time"], as_index=False)["listed_at"].min()
    expected = set()
    for feed, g in first.groupby("feed_id"):
        for r in g.itertuples():
            newer = g[(g["batch_time"] > r.batch_time) & (g["listed_at"] < r.listed_at)]
            if len(newer):
                expected.add((feed, pd.Timestamp(r.batch_time), pd.Timestamp(r.listed_at),
                              pd.Timestamp(newer["batch_time"].min()), len(newer)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), pd.Timestamp(r.arrival), pd.Timestamp(r.newer_batch), r.reopen)
           for r in jobs.out_of_order_batches(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_accumulate_member_orgs_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    p = p[(p["format"] == "ADASTRA") & (p["table_name"] == "CASE")]
    expected = {}
    for r in p.itertuples():
        if _blank(r.org_ref):
            continue
        code = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_", r.base_name).group(1)
        key = (r.feed_id, code, r.org_ref)
        expected[key] = min(expected.get(key, r.batch_time), r.batch_time)
    got = {(r.feed_id, r.file_code, r.org_code): r.first_batch
           for r in jobs.accumulate_member_orgs(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_accumulate_registrations_brute_force(spark, tables_dir):
    c = _classified(spark, tables_dir)
    c = c[c["status"] == "accepted"][["file_id", "batch_time"]]
    regs = _read(tables_dir, "registrations").merge(c, on="file_id")
    expected = {}
    for r in regs.itertuples():
        if "GMS" not in r.registration_status or _blank(r.id_patient):
            continue
        receiver = r.id_organisation_visible_to
        for other in (r.id_organisation, r.id_organisation_registered_at):
            if _blank(other) or other == receiver:
                continue
            key = (receiver, r.id_patient, other)
            expected[key] = min(expected.get(key, r.batch_time), r.batch_time)
    got = {(r.org_code, r.patient_id, r.other_org): r.first_batch
           for r in jobs.accumulate_registrations(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_upsert_org_directory_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    p = p[(p["format"] == "EMIS") & (p["table_name"] == "Admin_Organisation")]
    p = p[~p["code"].map(_blank) & ~p["record_id"].map(_blank)].sort_values(["batch_time", "file_id", "row_ord"])
    incoming = {}
    for r in p.itertuples():
        incoming[r.record_id.upper()] = r.code
    current = {g.upper(): c for g, c in _read(tables_dir, "organisations")[["org_guid", "ods_code"]].itertuples(index=False)}
    expected = set()
    for guid in set(current) | set(incoming):
        new, old = incoming.get(guid), current.get(guid)
        changed = new is not None and old is not None and new.lower() != old.lower()
        expected.add((guid, new if new is not None else old, new is not None, changed))
    got = _rows(jobs.upsert_org_directory(spark, tables_dir).toPandas())
    assert got == expected


def test_check_batch_composition_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    paths = paths[paths["generation"] == 1]
    expected = set()
    for (feed, bt), g in paths.groupby(["feed_id", "batch_time"]):
        fmt = g["format"].iloc[0]
        counts = g["file_type"].value_counts()
        n = len(g)
        if fmt == "EMIS":
            allowed = g["allowed_types"].iloc[0]
            required = set(allowed) if allowed is not None else set()
        elif fmt == "TPP":
            required = {"SRManifest"}
        else:
            required = set()
        missing = tuple(sorted(required - set(counts.index)))
        duplicated = tuple(sorted(counts[counts > 1].index))
        broken = {"EMIS": bool(missing) or bool(duplicated), "TPP": n < 1 or bool(missing),
                  "VISION": n > 5, "ADASTRA": n != 11 and int(g["size"].sum()) != 0,
                  "BHRUT": n > 6}.get(fmt, False)
        if broken:
            expected.add((feed, pd.Timestamp(bt), n, missing, duplicated))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.files, tuple(r.missing), tuple(r.duplicated))
           for r in jobs.check_batch_composition(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_quarantine_unknown_files_brute_force(spark, tables_dir):
    c = _classified(spark, tables_dir)
    bad = c[(c["status"] == "invalid") & c["strict"]].sort_values(["listed_at", "file_id"])
    expected = set()
    for (feed, path), g in bad.groupby(["feed_id", "path"]):
        expected.add((feed, path, int(g["size"].iloc[0]), pd.Timestamp(g["listed_at"].iloc[0]), len(g)))
    got = {(r.feed_id, r.path, r.size, pd.Timestamp(r.first_seen), r.sightings)
           for r in jobs.quarantine_unknown_files(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_check_batch_consistency_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    paths = paths[paths["format"] == "EMIS"]
    expected = set()
    for (feed, bt), g in paths.groupby(["feed_id", "batch_time"]):
        ranges = {re.match(r"^(\d+-\d+)_", n).group(1) for n in g["base_name"]}
        uuid = g["agreement_uuid"].iloc[0]
        wrong = sum(1 for n in g["base_name"]
                    if uuid is not None and re.search(r"_([0-9A-Za-z-]+)\.csv\.gpg$", n).group(1).lower() != uuid.lower())
        if len(ranges) != 1 or wrong:
            expected.add((feed, pd.Timestamp(bt), len(ranges), wrong))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.ranges, r.wrong_uuid)
           for r in jobs.check_batch_consistency(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_replay_late_batches_by_simulation(spark, tables_dir):
    """Process batches one by one in arrival order, reopening every newer batch already done."""
    paths = _paths(spark, tables_dir)
    first = paths[paths["generation"] == 1].groupby(["feed_id", "batch_time"], as_index=False)["listed_at"].min()
    expected = set()
    for feed, g in first.groupby("feed_id"):
        done, replays = [], {}
        for r in g.sort_values(["listed_at", "batch_time"]).itertuples():
            for t in done:
                if t > r.batch_time:
                    replays[t] = replays.get(t, 0) + 1
            done.append(r.batch_time)
        for seq, t in enumerate(sorted(g["batch_time"]), start=1):
            expected.add((feed, pd.Timestamp(t), seq, replays.get(t, 0)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.final_seq, r.replays)
           for r in jobs.replay_late_batches(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_hold_open_day_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    t = Tables(spark, tables_dir)
    barts = paths[paths["format"] == "BARTS"][["feed_id", "batch_time"]].drop_duplicates()
    for as_of in sorted(barts["batch_time"].unique())[:3] + [paths["listed_at"].max()]:
        as_of = pd.Timestamp(as_of)
        expected = {(r.feed_id, pd.Timestamp(r.batch_time), r.batch_time.date() < as_of.date())
                    for r in barts.itertuples()}
        got = {(r.feed_id, pd.Timestamp(r.batch_time), bool(r.released))
               for r in B.hold_open_day(t.landed_files, t.feeds, as_of.to_pydatetime()).toPandas().itertuples()}
        assert got == expected


def test_arrival_calendar_brute_force(spark, tables_dir):
    paths = _paths(spark, tables_dir)
    as_of = _read(tables_dir, "landed_files")["listed_at"].max().date()
    days = pd.date_range(paths["batch_time"].min().date(), as_of, freq="D").date
    made = {(r.feed_id, r.batch_time.date()) for r in paths.itertuples()}
    expected = {(d, f, int((f, d) in made)) for d in days for f in _read(tables_dir, "feeds")["feed_id"]}
    got = {(r.day, r.feed_id, r.has_batch) for r in jobs.arrival_calendar(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_split_rows_by_org_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    orgs = _read(tables_dir, "organisations")
    by_guid = {}
    for r in orgs.itertuples():
        by_guid.setdefault(r.org_guid.upper(), set()).add(r.ods_code)
    by_site = {}
    for r in orgs.itertuples():
        if not _blank(r.site_name):
            by_site.setdefault(r.site_name.strip(), set()).add(r.ods_code)
    feed_org = orgs.groupby("feed_id")["ods_code"].min().to_dict()
    c = _classified(spark, tables_dir)
    c = c[c["status"] == "accepted"][["file_id", "feed_id", "batch_time"]]
    a = _read(tables_dir, "agreements").merge(c, on="file_id")
    active = {(r.feed_id, r.batch_time, r.org_guid.upper()) for r in a.itertuples()
              if str(r.is_activated).lower() == "true"}
    counts = {}
    for r in p.itertuples():
        ref = _nan_to_none(r.org_ref)
        code = None
        if r.format == "EMIS" and ref is not None:
            codes = by_guid.get(ref.upper())
            if codes and (r.feed_id, r.batch_time, ref.upper()) in active:
                code = min(codes)
        elif r.format == "EMISCUSTOM" and ref is not None:
            codes = by_guid.get(ref.replace("{", "").replace("}", "").upper())
            code = min(codes) if codes else None
        elif r.format == "TPP":
            code = ref
        elif r.format == "HOMERTON" and not _blank(ref):
            codes = by_site.get(ref.strip())
            code = min(codes) if codes else None
        elif r.format in ("VISION", "ADASTRA"):
            m = re.match(r"^[A-Za-z]+_([A-Za-z0-9]+)_", r.base_name)
            code = m.group(1) if m else None
        elif r.format in ("BHRUT", "BARTS"):
            code = feed_org.get(r.feed_id)
        if code is None or (r.ignored_orgs is not None and code in set(r.ignored_orgs)):
            continue
        key = (r.feed_id, pd.Timestamp(r.batch_time), code, r.table_name)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.org_code, r.table_name): r.rows
           for r in jobs.split_rows_by_org(spark, tables_dir).toPandas().itertuples()}
    assert got == counts


def test_filter_controlled_rows_brute_force(spark, tables_dir):
    regs = {(r.org_code, r.patient_id, r.other_org): r.first_batch
            for r in jobs.accumulate_registrations(spark, tables_dir).toPandas().itertuples()}
    p = _payload(spark, tables_dir)
    expected = set()
    for r in p[(p["format"] == "TPP") & (p["table_name"] == "SRCode")].itertuples():
        at, receiver = _nan_to_none(r.registered_at), _nan_to_none(r.org_ref)
        first = regs.get((receiver, _nan_to_none(r.patient_ref), at))
        if at is not None and at == receiver:
            reason = "own"
        elif r.change_code == "1":
            reason = "removed"
        elif first is not None and first <= r.batch_time:
            reason = "registered"
        elif _blank(at):
            reason = "no_column"
        else:
            continue
        expected.add((r.file_id, r.row_ord, reason))
    got = _rows(jobs.filter_controlled_rows(spark, tables_dir).toPandas())
    assert got == expected


def test_route_tables_brute_force(spark, tables_dir):
    p = _payload(spark, tables_dir)
    shared = {("EMIS", "Admin_Organisation"), ("TPP", "SROrganisation"), ("ADASTRA", "USERS")}
    expected = set()
    for (feed, bt, fmt, table), g in p.groupby(["feed_id", "batch_time", "format", "table_name"]):
        has = lambda c: bool(g[c].notna().any())
        if (fmt, table) in shared:
            route = "shared"
        elif fmt == "ADASTRA" and table != "CASE" and has("parent_ref"):
            route = "parent"
        elif fmt == "EMIS" and not has("org_ref") and not has("processing_id"):
            route = "error"
        elif not has("org_ref") and fmt in ("EMIS", "TPP", "HOMERTON"):
            route = "shared"
        elif has("org_ref") or fmt in ("VISION", "ADASTRA", "BHRUT", "BARTS"):
            route = "split"
        else:
            route = "error"
        expected.add((feed, pd.Timestamp(bt), table, route, len(g)))
    got = {(r.feed_id, pd.Timestamp(r.batch_time), r.table_name, r.route, r.rows)
           for r in jobs.route_tables(spark, tables_dir).toPandas().itertuples()}
    assert got == expected


def test_new_files_are_listed_once_at_their_first_sighting(spark, tables_dir):
    listed = jobs.classify_landed_files(spark, tables_dir).toPandas()
    landed = spark.read.parquet(f"{tables_dir}/landed_files.parquet").toPandas()
    files = listed[listed["status"] == "accepted"][["file_id", "batch_time", "file_type"]].merge(landed, on="file_id")
    files["base_name"] = files["path"].str.rsplit("/", n=1).str[-1]
    key = ["feed_id", "batch_time", "file_type", "base_name"]
    first = files.sort_values(["listed_at", "file_id"]).drop_duplicates(key)
    assert sorted(jobs.new_files(spark, tables_dir).toPandas()["file_id"]) == sorted(first["file_id"])
    t = Tables(spark, tables_dir)
    fetched = spark.createDataFrame(first[key].head(3))
    assert B.new_files(t.landed_files, t.feeds, fetched).count() == len(first) - 3
