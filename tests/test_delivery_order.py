"""Delivery ordering and outbox jobs: natural file order on file lists made up for the test,
and manifests, outbox messages and outage repair checked by what they must hold."""

from __future__ import annotations


def _natural_key(path):
    import re
    nums = [int(t) for t in re.split(r"[._-]", path) if re.fullmatch(r"[0-9]{1,18}", t)]
    return (len(nums), nums, path)


def test_delivery_manifests_payload_matches_files_in_order(spark, tables_dir):
    import base64
    import json

    from feedhouse import jobs
    from tests.test_file_and_org_jobs import _read
    fmt = dict(zip(_read(tables_dir, "feeds")["feed_id"], _read(tables_dir, "feeds")["format"]))
    unsent = jobs.unsent_files(spark, tables_dir).toPandas()
    got = jobs.delivery_manifests(spark, tables_dir).toPandas()
    assert len(got) > 0
    for r in got.itertuples():
        entries = json.loads(base64.b64decode(r.payload).decode("utf-8"))
        paths = [e["path"] for e in entries]
        assert paths == list(r.files)
        assert r.file_count == len(paths) and r.bytes == sum(e["size"] for e in entries)
        key = _natural_key if fmt[r.feed_id] == "BARTS" else (lambda p: p)
        assert paths == sorted(paths, key=key)
        expected = set(unsent[(unsent["feed_id"] == r.feed_id) & (unsent["batch_time"] == r.batch_time)
                              & (unsent["org_code"] == r.org_code)]["rel_path"])
        assert set(paths) == expected


def test_deliver_org_shares_sends_every_unblocked_share(spark, tables_dir):
    from feedhouse import jobs
    queue = jobs.deliverable_splits(spark, tables_dir).toPandas()
    out = jobs.deliver_org_shares(spark, tables_dir).toPandas()
    assert len(out) == len(queue)
    merged = out.merge(queue, on=["feed_id", "batch_time", "org_code"], suffixes=("", "_q"))
    assert len(merged) == len(queue)
    for r in merged.itertuples():
        assert r.position == r.position_q and r.blocked == r.blocked_q
        send = not r.blocked
        assert r.action == ("send" if send else "hold")
        assert (r.outbound is not None) == send
        if send:
            assert r.outbound.startswith(f"<message><org>{r.org_code}</org><payload>")


def test_repair_emis_outages_writes_the_inferred_tombstones(spark, tables_dir):
    from feedhouse import jobs
    tombstones = jobs.infer_outage_deletes(spark, tables_dir).toPandas()
    repair = jobs.repair_emis_outages(spark, tables_dir).toPandas()
    assert len(repair) == len(tombstones)
    assert set(repair["change_code"]) <= {"true"}
    key = lambda df, t: {(a, b, c, d, e) for a, b, c, d, e in zip(df["feed_id"], df[t], df["org_guid"],
                                                                df["table_name"], df["record_id"])}
    assert key(repair, "batch_time") == key(tombstones, "disabled_from")
