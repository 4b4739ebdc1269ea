"""Splitting payload rows by owning organisation, and the row filters around it.

All operators work on every feed, batch and org at once; the keys travel as
columns. Aggregations are partial (map-side) so a hot org does not concentrate
raw rows in one task; joins that fan out (shared tables, padding) only fan out
per-batch metadata, never payload rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.times import identifier_text
from feedhouse.operators.batches import CLASSIFY_LANDED_FILES_SQL
from feedhouse.operators.rows import (activated_agreements, batch_files, blank, drop_ignored, resolve_org,
                                      rows_in_batches, share_org)

# Shared tables: every org of a batch receives a full copy.
SHARED_TABLES = {"EMIS": "Admin_Organisation", "TPP": "SROrganisation", "ADASTRA": "USERS"}


def _shared_table(fmt, table):
    expr = F.lit(False)
    for f, t in SHARED_TABLES.items():
        expr = expr | ((fmt == f) & (table == t))
    return expr


def split_rows_by_org(payload: DataFrame, landed: DataFrame, feeds: DataFrame, organisations: DataFrame,
                      agreements: DataFrame | None) -> DataFrame:
    """Rows per (feed_id, batch_time, org_code, table_name) after org assignment and filters."""
    rows = rows_in_batches(payload, landed, feeds, columns=("org_ref",))
    act = activated_agreements(agreements, landed, feeds) if agreements is not None else None
    owned = share_org(rows, organisations, act)
    return (owned.groupBy("feed_id", "batch_time", "org_code", "table_name")
                 .agg(F.count(F.lit(1)).alias("rows")))


def resolve_organisation(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                         organisations: DataFrame) -> DataFrame:
    """Org code and match status of every EMIS, EMIS-custom and Homerton row."""
    rows = rows_in_batches(payload, landed, feeds, formats=("EMIS", "EMISCUSTOM", "HOMERTON"),
                           columns=("org_ref",), accepted_only=False)
    return (resolve_org(rows, organisations)
            .select("file_id", "row_ord", F.col("resolved_code").alias("org_code"),
                    F.col("resolve_status").alias("status")))


def row_org_code(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """``org_code`` per row: directory match for EMIS formats and Homerton, ``org_ref`` for TPP,
    the file-name token for Vision and Adastra, null otherwise."""
    fmt = F.col("format")
    df = resolve_org(rows, organisations)
    code = (F.when(fmt.isin("EMIS", "EMISCUSTOM", "HOMERTON"), F.col("resolved_code"))
             .when(fmt == "TPP", F.col("org_ref"))
             .when(fmt.isin("VISION", "ADASTRA"), F.col("org_token")))
    return df.withColumn("org_code", code).drop("resolved_code", "resolve_status")


def filter_ignored_orgs(payload: DataFrame, landed: DataFrame, feeds: DataFrame, organisations: DataFrame,
                        pattern: str | None = None) -> DataFrame:
    """Rows whose org is not ignored and, with ``pattern``, whose whole code matches it."""
    rows = rows_in_batches(payload, landed, feeds, columns=("org_ref",), accepted_only=False)
    df = drop_ignored(row_org_code(rows, organisations))
    if pattern is not None:
        df = df.filter(F.col("org_code").isNotNull() & F.col("org_code").rlike(f"^(?:{pattern})$"))
    return df.select("file_id", "row_ord", "org_code")


def filter_by_agreement(payload: DataFrame, agreements: DataFrame, landed: DataFrame,
                        feeds: DataFrame) -> DataFrame:
    """EMIS rows whose org has an activated agreement in the same feed and batch."""
    rows = (rows_in_batches(payload, landed, feeds, formats=("EMIS",), columns=("org_ref",))
            .filter(F.col("org_ref").isNotNull())
            .withColumn("guid", F.upper("org_ref")))
    act = activated_agreements(agreements, landed, feeds)
    return rows.join(act, ["feed_id", "batch_time", "guid"], "left_semi").select("file_id", "row_ord", "org_ref")


# Formats whose org comes from the file name or the feed, not from a column.
NAME_OR_FEED_ORG = ("VISION", "ADASTRA", "BHRUT", "BARTS")


def route_tables(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """How each table of each batch reaches the orgs: ``shared`` (every org gets a copy),
    ``parent`` (rows take their parent row's org), ``split`` (by the row's own org) or
    ``error`` (an EMIS table with neither an org nor a processing-id value, which cannot
    be split or ordered). EMIS, TPP and Homerton tables whose rows name no org are shared.

    A column counts as present in a table when any of its rows has a value. The counts
    are partial aggregates per (batch, table), so only one row per table and task
    crosses the shuffle.
    """
    rows = rows_in_batches(payload, landed, feeds, columns=("org_ref", "parent_ref", "processing_id"))
    per_table = (rows.groupBy("feed_id", "batch_time", "format", "table_name")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.count("org_ref").alias("_org"), F.count("parent_ref").alias("_parent"),
                          F.count("processing_id").alias("_pid")))
    fmt = F.col("format")
    route = (F.when(_shared_table(fmt, F.col("table_name")), F.lit("shared"))
              .when((fmt == "ADASTRA") & (F.col("table_name") != "CASE") & (F.col("_parent") > 0), F.lit("parent"))
              .when((fmt == "EMIS") & (F.col("_org") == 0) & (F.col("_pid") == 0), F.lit("error"))
              .when((F.col("_org") == 0) & fmt.isin("EMIS", "TPP", "HOMERTON"), F.lit("shared"))
              .when((F.col("_org") > 0) | fmt.isin(*NAME_OR_FEED_ORG), F.lit("split"))
              .otherwise(F.lit("error")))
    return per_table.select("feed_id", "batch_time", "table_name", route.alias("route"),
                            F.col("rows").cast("bigint").alias("rows"))


# Reference SQL (DuckDB dialect) for the row queries below. Copies of a payload or
# registration row are identical, so DISTINCT keeps one of each.
_ROWS_SQL = """
WITH c AS (""" + CLASSIFY_LANDED_FILES_SQL + """),
fc AS (SELECT c.*, f.format, regexp_extract(l.path, '([^/]*)$', 1) AS base
       FROM c JOIN feeds f ON f.feed_id = c.feed_id JOIN landed_files l ON l.file_id = c.file_id),
acc AS (SELECT * FROM fc WHERE status = 'accepted'),
p AS (SELECT DISTINCT * FROM payload_rows)
"""

CHECK_CHANGE_CODES_SQL = _ROWS_SQL + """
SELECT p.file_id, p.row_ord, fc.feed_id, p.change_code
FROM p JOIN fc ON fc.file_id = p.file_id
WHERE (fc.format = 'VISION' AND NOT coalesce(lower(p.change_code) IN ('i', 'u', 'd'), false))
   OR (fc.format = 'BHRUT' AND NOT coalesce(lower(p.change_code) IN ('added', 'updated', 'deleted'), false))
"""

RESOLVE_ORGANISATION_SQL = _ROWS_SQL + """,
dg AS (SELECT upper(replace(replace(org_guid, '{', ''), '}', '')) AS k, min(ods_code) AS code
       FROM organisations GROUP BY 1),
ds AS (SELECT trim(site_name) AS k, min(ods_code) AS code FROM organisations
       WHERE site_name IS NOT NULL AND trim(site_name) <> '' GROUP BY 1),
r AS (
  SELECT p.file_id, p.row_ord, p.org_ref, CASE WHEN fc.format = 'HOMERTON' THEN ds.code ELSE dg.code END AS code
  FROM p JOIN fc ON fc.file_id = p.file_id
  LEFT JOIN dg ON fc.format IN ('EMIS', 'EMISCUSTOM') AND dg.k = upper(replace(replace(p.org_ref, '{', ''), '}', ''))
  LEFT JOIN ds ON fc.format = 'HOMERTON' AND ds.k = trim(p.org_ref)
  WHERE fc.format IN ('EMIS', 'EMISCUSTOM', 'HOMERTON'))
SELECT file_id, row_ord,
       CASE WHEN org_ref IS NULL OR trim(org_ref) = '' THEN NULL ELSE code END AS org_code,
       CASE WHEN org_ref IS NULL OR trim(org_ref) = '' THEN 'blank' WHEN code IS NULL THEN 'unknown' ELSE 'ok' END
         AS status
FROM r
"""

FILTER_BY_AGREEMENT_SQL = _ROWS_SQL + """,
act AS (SELECT DISTINCT acc.feed_id, acc.batch_time, upper(a.org_guid) AS guid
        FROM agreements a JOIN acc ON acc.file_id = a.file_id WHERE lower(a.is_activated) = 'true')
SELECT p.file_id, p.row_ord, p.org_ref
FROM p JOIN acc ON acc.file_id = p.file_id
WHERE acc.format = 'EMIS' AND p.org_ref IS NOT NULL
  AND EXISTS (SELECT 1 FROM act WHERE act.feed_id = acc.feed_id AND act.batch_time = acc.batch_time
                                  AND act.guid = upper(p.org_ref))
"""

ACCUMULATE_REGISTRATIONS_SQL = _ROWS_SQL + """,
t AS (
  SELECT r.id_organisation_visible_to AS org_code, r.id_patient AS patient_id, acc.batch_time,
         unnest([r.id_organisation, r.id_organisation_registered_at]) AS other_org
  FROM (SELECT DISTINCT * FROM registrations) r JOIN acc ON acc.file_id = r.file_id
  WHERE contains(r.registration_status, 'GMS') AND r.id_patient IS NOT NULL AND trim(r.id_patient) <> '')
SELECT org_code, patient_id, other_org, min(batch_time) AS first_batch FROM t
WHERE other_org IS NOT NULL AND trim(other_org) <> '' AND other_org <> org_code
GROUP BY 1, 2, 3
"""

ACCUMULATE_MEMBER_ORGS_SQL = _ROWS_SQL + """
SELECT acc.feed_id, regexp_extract(acc.base, '^[A-Za-z]+_([A-Za-z0-9]+)_', 1) AS file_code, p.org_ref AS org_code,
       min(acc.batch_time) AS first_batch
FROM p JOIN acc ON acc.file_id = p.file_id
WHERE acc.format = 'ADASTRA' AND p.table_name = 'CASE' AND p.org_ref IS NOT NULL AND trim(p.org_ref) <> ''
GROUP BY 1, 2, 3
"""

SPLIT_ROWS_BY_ORG_SQL = _ROWS_SQL + """,
dg AS (SELECT upper(replace(replace(org_guid, '{', ''), '}', '')) AS k, min(ods_code) AS code
       FROM organisations GROUP BY 1),
ds AS (SELECT trim(site_name) AS k, min(ods_code) AS code FROM organisations
       WHERE site_name IS NOT NULL AND trim(site_name) <> '' GROUP BY 1),
fo AS (SELECT feed_id, min(ods_code) AS code FROM organisations GROUP BY 1),
act AS (SELECT DISTINCT acc.feed_id, acc.batch_time, upper(replace(replace(a.org_guid, '{', ''), '}', '')) AS guid
        FROM agreements a JOIN acc ON acc.file_id = a.file_id WHERE lower(a.is_activated) = 'true'),
r AS (
  SELECT acc.feed_id, acc.batch_time, acc.format, p.table_name, p.org_ref,
         CASE WHEN acc.format IN ('EMIS', 'EMISCUSTOM') THEN dg.code
              WHEN acc.format = 'TPP' THEN p.org_ref
              WHEN acc.format = 'HOMERTON' THEN CASE WHEN trim(p.org_ref) <> '' THEN ds.code END
              WHEN acc.format IN ('VISION', 'ADASTRA') THEN regexp_extract(acc.base, '^[A-Za-z]+_([A-Za-z0-9]+)_', 1)
              WHEN acc.format IN ('BHRUT', 'BARTS') THEN fo.code END AS org_code
  FROM p JOIN acc ON acc.file_id = p.file_id
  LEFT JOIN dg ON acc.format IN ('EMIS', 'EMISCUSTOM') AND dg.k = upper(replace(replace(p.org_ref, '{', ''), '}', ''))
  LEFT JOIN ds ON acc.format = 'HOMERTON' AND ds.k = trim(p.org_ref)
  LEFT JOIN fo ON fo.feed_id = acc.feed_id)
SELECT r.feed_id, r.batch_time, r.org_code, r.table_name, CAST(count(*) AS BIGINT) AS rows
FROM r JOIN feeds f ON f.feed_id = r.feed_id
WHERE r.org_code IS NOT NULL AND NOT coalesce(list_contains(f.ignored_orgs, r.org_code), false)
  AND (r.format <> 'EMIS' OR EXISTS (
        SELECT 1 FROM act WHERE act.feed_id = r.feed_id AND act.batch_time = r.batch_time
                            AND act.guid = upper(replace(replace(r.org_ref, '{', ''), '}', ''))))
GROUP BY 1, 2, 3, 4
"""

def route_via_parent(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Adastra child rows take the org of their parent CASE row in the same batch.

    A parent key repeated in a batch resolves to its last row. Children whose key has
    no parent are orphans (an error finding for the batch).
    """
    rows = rows_in_batches(payload, landed, feeds, formats=("ADASTRA",),
                           columns=("record_id", "org_ref", "parent_ref"))
    parents = (rows.filter(F.col("table_name") == "CASE")
                   .groupBy("feed_id", "batch_time", F.col("record_id").alias("parent_ref"))
                   .agg(F.max_by("org_ref", F.struct("file_id", "row_ord")).alias("parent_org"),
                        F.lit(True).alias("_found")))
    children = rows.filter(F.col("parent_ref").isNotNull())
    return (children.join(parents, ["feed_id", "batch_time", "parent_ref"], "left")
                    .select("file_id", "row_ord", "batch_time", "parent_ref",
                            F.col("parent_org").alias("org_code"), F.col("_found").isNull().alias("orphan")))


def parent_route_findings(routed: DataFrame) -> DataFrame:
    """Error findings for orphan child rows, one per batch and parent key."""
    return (routed.filter("orphan").groupBy("batch_time", "parent_ref")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("rule", F.lit("orphan_child")).withColumn("severity", F.lit("error")))


def replicate_shared_tables(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                            organisations: DataFrame) -> DataFrame:
    """Row count of each shared table, given to every org present in the batch.

    The shared table is counted once per batch and the count is joined to the
    batch's org list; payload rows are never copied.
    """
    rows = rows_in_batches(payload, landed, feeds, formats=tuple(SHARED_TABLES), columns=("org_ref",))
    shared = _shared_table(F.col("format"), F.col("table_name"))
    counts = (rows.filter(shared).groupBy("feed_id", "batch_time", "table_name")
                  .agg(F.count(F.lit(1)).alias("rows")))
    orgs = share_org(rows.filter(~shared), organisations).select("feed_id", "batch_time", "org_code").distinct()
    return orgs.join(counts, ["feed_id", "batch_time"]).select(
        "feed_id", "batch_time", "org_code", "table_name", "rows")


def pad_empty_outputs(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                      organisations: DataFrame) -> DataFrame:
    """(org, table) pairs of EMIS and Adastra batches that need an empty file.

    Expected tables are the batch's tables that carry rows; an org missing one gets
    a header-only file (EMIS) or a zero-byte file (Adastra).
    """
    rows = rows_in_batches(payload, landed, feeds, formats=("EMIS", "ADASTRA"), columns=("org_ref",))
    expected = rows.select("feed_id", "batch_time", "format", "table_name").distinct()
    present = (share_org(rows, organisations)
               .select("feed_id", "batch_time", "org_code", "table_name").distinct())
    orgs = present.select("feed_id", "batch_time", "org_code").distinct()
    wanted = orgs.join(expected, ["feed_id", "batch_time"])
    missing = wanted.join(present, ["feed_id", "batch_time", "org_code", "table_name"], "left_anti")
    fill = F.when(F.col("format") == "EMIS", F.lit("header")).otherwise(F.lit("empty"))
    return missing.select("feed_id", "batch_time", "org_code", "table_name", fill.alias("fill"))


def padding_files(padded: DataFrame, header: list[str]) -> DataFrame:
    """Path and text of the file for each missing table: the header alone, or nothing."""
    parts = {"feed_id": F.col("feed_id"), "batch_time": identifier_text(F.col("batch_time")), "org_code": F.url_encode("org_code")}
    place = F.concat_ws("/", *[F.concat(F.lit(f"{name}="), value) for name, value in parts.items()], F.url_encode("table_name"))
    text = F.when(F.col("fill") == "header", ",".join(header) + "\n").otherwise("")
    return padded.select(F.concat(place, F.lit(".csv")).alias("path"), text.alias("text"))


def check_split_uniformity(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                           organisations: DataFrame) -> DataFrame:
    """EMIS batches whose orgs hold different numbers of tables after splitting and padding."""
    rows = rows_in_batches(payload, landed, feeds, formats=("EMIS",), columns=("org_ref",))
    present = (share_org(rows, organisations)
               .select("feed_id", "batch_time", "org_code", "table_name").distinct())
    padded = (pad_empty_outputs(payload, landed, feeds, organisations)
              .select("feed_id", "batch_time", "org_code", "table_name"))
    per_org = (present.unionByName(padded).distinct()
               .groupBy("feed_id", "batch_time", "org_code").agg(F.count(F.lit(1)).alias("tables")))
    out = per_org.groupBy("feed_id", "batch_time").agg(F.min("tables").alias("min_tables"),
                                                      F.max("tables").alias("max_tables"))
    return out.filter(F.col("min_tables") != F.col("max_tables")).select(
        "feed_id", "batch_time", F.col("min_tables").cast("bigint"), F.col("max_tables").cast("bigint"))


def check_change_codes(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Vision and BHRUT rows whose change code is outside the allowed set (any case, untrimmed)."""
    rows = rows_in_batches(payload, landed, feeds, formats=("VISION", "BHRUT"), columns=("change_code",),
                           accepted_only=False)
    code = F.lower("change_code")
    allowed = (F.when(F.col("format") == "VISION", code.isin("i", "u", "d"))
                .otherwise(code.isin("added", "updated", "deleted")))
    return (rows.filter(~F.coalesce(allowed, F.lit(False)))
                .select("file_id", "row_ord", "feed_id", "change_code"))


def accumulate_member_orgs(payload: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every org seen in Adastra CASE rows under each file-name code, with its first batch."""
    rows = (rows_in_batches(payload, landed, feeds, formats=("ADASTRA",), tables=("CASE",), columns=("org_ref",))
            .filter(~blank(F.col("org_ref"))))
    return (rows.groupBy("feed_id", F.col("org_token").alias("file_code"), F.col("org_ref").alias("org_code"))
                .agg(F.min("batch_time").alias("first_batch")))


def registration_triples(registrations: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """(receiver, patient, other org, batch_time) added by each qualifying GMS registration row."""
    files = batch_files(landed, feeds).select("file_id", "batch_time")
    regs = (registrations.join(files, "file_id")
            .filter(F.col("registration_status").contains("GMS") & ~blank(F.col("id_patient"))))
    receiver = F.col("id_organisation_visible_to")
    others = F.array(F.col("id_organisation"), F.col("id_organisation_registered_at"))
    return (regs.select(receiver.alias("org_code"), F.col("id_patient").alias("patient_id"),
                        F.explode(others).alias("other_org"), "batch_time")
                .filter(~blank(F.col("other_org")) & (F.col("other_org") != F.col("org_code"))))


def accumulate_registrations(registrations: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Grow-only set of (receiving org, patient, other org), with the first batch that added it."""
    return (registration_triples(registrations, landed, feeds)
            .groupBy("org_code", "patient_id", "other_org").agg(F.min("batch_time").alias("first_batch")))


def filter_controlled_rows(payload: DataFrame, registrations: DataFrame, landed: DataFrame,
                           feeds: DataFrame) -> DataFrame:
    """SRCode rows the receiving org may hold, with the reason each one is kept."""
    rows = rows_in_batches(payload, landed, feeds, formats=("TPP",), tables=("SRCode",),
                           columns=("org_ref", "patient_ref", "change_code", "registered_at"))
    regs = accumulate_registrations(registrations, landed, feeds)
    cond = ((rows["org_ref"] == regs["org_code"]) & (rows["patient_ref"] == regs["patient_id"])
            & (rows["registered_at"] == regs["other_org"]) & (regs["first_batch"] <= rows["batch_time"]))
    joined = rows.join(regs, cond, "left")
    reason = (F.when(F.col("registered_at") == F.col("org_ref"), F.lit("own"))
               .when(F.col("change_code") == "1", F.lit("removed"))
               .when(F.col("first_batch").isNotNull(), F.lit("registered"))
               .when(blank(F.col("registered_at")), F.lit("no_column")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                  .select("file_id", "row_ord", "reason").distinct())


def upsert_org_directory(organisations: DataFrame, payload: DataFrame, landed: DataFrame,
                         feeds: DataFrame) -> DataFrame:
    """New directory: the last non-blank code seen per GUID in EMIS org tables wins.

    Org rows without a GUID cannot update any entry and are skipped.
    """
    rows = (rows_in_batches(payload, landed, feeds, formats=("EMIS",), tables=("Admin_Organisation",),
                            columns=("record_id", "code"))
            .filter(~blank(F.col("code")) & ~blank(F.col("record_id"))))
    incoming = (rows.groupBy(F.upper("record_id").alias("org_guid"))
                    .agg(F.max_by("code", F.struct("batch_time", "file_id", "row_ord")).alias("incoming")))
    current = organisations.select(F.upper("org_guid").alias("org_guid"), "ods_code")
    merged = current.join(incoming, "org_guid", "full_outer")
    changed = (F.col("incoming").isNotNull() & F.col("ods_code").isNotNull()
               & (F.lower("incoming") != F.lower("ods_code")))
    return merged.select("org_guid", F.coalesce("incoming", "ods_code").alias("org_code"),
                         F.col("incoming").isNotNull().alias("from_extract"), changed.alias("code_changed"))


def preferred_org_names(organisations: DataFrame) -> DataFrame:
    """One display name per org code: the longest name, ties to the smallest in binary order."""
    orgs = organisations.filter(~blank(F.col("ods_code")))
    pick = F.min_by("org_name", F.struct(-F.length("org_name"), F.col("org_name")))
    return orgs.groupBy("ods_code").agg(pick.alias("org_name"), F.count(F.lit(1)).alias("entries"))


PREFERRED_ORG_NAMES_SQL = """
SELECT ods_code, arg_min(org_name, (-length(org_name), org_name)) AS org_name, COUNT(*) AS entries
FROM organisations WHERE ods_code IS NOT NULL AND trim(ods_code) <> '' GROUP BY 1
"""


def org_patient_estimates(payload: DataFrame, landed: DataFrame, feeds: DataFrame, organisations: DataFrame,
                          rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients and exact rows per (feed, org, month).

    HyperLogLog++ with a 2% relative standard deviation keeps the estimate within 5%
    at 95% confidence while each task holds only a fixed-size sketch per group.
    """
    rows = rows_in_batches(payload, landed, feeds, columns=("org_ref", "patient_ref"))
    df = row_org_code(rows, organisations)
    patient = F.when(~blank(F.col("patient_ref")), F.col("patient_ref"))
    return (df.groupBy("feed_id", "org_code", F.trunc(F.to_date("batch_time"), "month").alias("month"))
              .agg(F.approx_count_distinct(patient, rsd).alias("patients"), F.count(F.lit(1)).alias("rows")))

