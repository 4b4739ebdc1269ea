"""Payload rows placed in their batches, and the org each row belongs to.

``payload_rows`` can hold the same record twice (same file_id and row_ord); every job
counts such copies once. The de-duplication shuffles on (file_id, row_ord), which
spreads evenly whatever the org or table sizes. The file-to-batch lookup is one row
per landed file, and the org directory is one row per organisation; Spark's size
check decides whether those sides are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.batches import accepted_files, classify_files

PAYLOAD_COLUMNS = ("file_id", "row_ord", "table_name", "record_id", "org_ref", "patient_ref", "parent_ref",
                   "processing_id", "change_code", "event_time", "code", "label", "registered_at")

FILE_COLUMNS = ("file_id", "feed_id", "format", "path", "base_name", "size", "batch_time", "file_type",
                "org_token", "ignored_orgs")


def distinct_rows(payload: DataFrame) -> DataFrame:
    """One row per (file_id, row_ord).

    Rows sharing (file_id, row_ord) are identical copies, so ``distinct`` keeps exactly
    one. Unlike ``dropDuplicates`` on the two keys, whose ``first()`` over text columns
    needs a sort-based aggregate, this runs as a hash aggregate with a map-side partial
    step.
    """
    return payload.distinct()


def batch_files(landed: DataFrame, feeds: DataFrame, accepted_only: bool = True) -> DataFrame:
    """One row per listed file with its feed, format, batch time and the org token of its name."""
    files = accepted_files(landed, feeds) if accepted_only else classify_files(landed, feeds)
    return files.select(*FILE_COLUMNS)


def rows_in_batches(payload: DataFrame, landed: DataFrame, feeds: DataFrame, *,
                    formats: tuple[str, ...] | None = None, tables: tuple[str, ...] | None = None,
                    columns: tuple[str, ...] = PAYLOAD_COLUMNS, accepted_only: bool = True) -> DataFrame:
    """Distinct payload rows of accepted files joined to their file's batch attributes.

    ``tables`` filters on ``table_name`` before the de-duplication shuffle, so the
    filter reaches the Parquet scan; ``columns`` prunes what is read.
    """
    rows = payload.select(*dict.fromkeys(("file_id", "row_ord", "table_name") + tuple(columns)))
    if tables:
        rows = rows.filter(F.col("table_name").isin(list(tables)))
    files = batch_files(landed, feeds, accepted_only)
    if formats:
        files = files.filter(F.col("format").isin(list(formats)))
        # Rows of other formats leave before the de-duplication shuffle, not after it.
        rows = rows.join(files.select("file_id"), "file_id", "left_semi")
    return distinct_rows(rows).join(files, "file_id")


def blank(c: Column) -> Column:
    """True for null or whitespace-only text."""
    return c.isNull() | (F.trim(c) == "")


def guid_key(c: Column) -> Column:
    """Normalised org GUID: braces removed, upper case."""
    return F.upper(F.regexp_replace(c, r"[{}]", ""))


def org_directory(organisations: DataFrame) -> DataFrame:
    """Lookup rows ``(kind, key, ods_code)``: by GUID (any case, no braces) and by trimmed site label.

    The directory has one row per organisation, so it is broadcast; a site label
    shared by two entries resolves to the smallest code.
    """
    by_guid = organisations.select(F.lit("guid").alias("kind"), guid_key(F.col("org_guid")).alias("key"),
                                   "ods_code")
    by_site = (organisations.filter(~blank(F.col("site_name")))
               .select(F.lit("site").alias("kind"), F.trim("site_name").alias("key"), "ods_code"))
    return F.broadcast(by_guid.unionByName(by_site).groupBy("kind", "key").agg(F.min("ods_code").alias("ods_code")))


def feed_orgs(organisations: DataFrame) -> DataFrame:
    """The org of single-organisation feeds (BHRUT, Barts): the feed's directory entry."""
    return F.broadcast(organisations.groupBy("feed_id").agg(F.min("ods_code").alias("feed_org")))


def resolve_org(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Add ``resolved_code`` and ``resolve_status`` for EMIS, EMIS-custom and Homerton rows.

    EMIS formats match the GUID in ``org_ref`` (braces removed, any case); Homerton
    matches the trimmed site label exactly. Status is ``ok``, ``unknown`` or
    ``blank``; other formats get nulls.
    """
    fmt = F.col("format")
    guid_fmt = fmt.isin("EMIS", "EMISCUSTOM")
    kind = F.when(guid_fmt, F.lit("guid")).when(fmt == "HOMERTON", F.lit("site"))
    key = F.when(guid_fmt, guid_key(F.col("org_ref"))).when(fmt == "HOMERTON", F.trim("org_ref"))
    d = org_directory(organisations)
    joined = (rows.withColumn("_kind", kind).withColumn("_key", key)
                  .join(d, (F.col("_kind") == d["kind"]) & (F.col("_key") == d["key"]), "left")
                  .drop("kind", "key"))
    status = (F.when(F.col("_kind").isNull(), F.lit(None).cast("string"))
               .when(blank(F.col("org_ref")), F.lit("blank"))
               .when(F.col("ods_code").isNull(), F.lit("unknown"))
               .otherwise(F.lit("ok")))
    return (joined.withColumn("resolve_status", status)
                  .withColumn("resolved_code", F.when(F.col("resolve_status") == "ok", F.col("ods_code")))
                  .drop("_kind", "_key", "ods_code"))


def activated_agreements(agreements: DataFrame, landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct (feed_id, batch_time, guid) whose sharing agreement in that batch is activated."""
    files = batch_files(landed, feeds).select("file_id", "feed_id", "batch_time")
    return (agreements.filter(F.lower("is_activated") == "true")
            .join(files, "file_id")
            .select("feed_id", "batch_time", guid_key(F.col("org_guid")).alias("guid"))
            .distinct())


def share_org(rows: DataFrame, organisations: DataFrame, activated: DataFrame | None = None) -> DataFrame:
    """Assign ``org_code`` by each format's rule and drop rows without an owner.

    EMIS and EMIS-custom: the directory code of the GUID (unknown GUIDs dropped);
    EMIS also needs an activated agreement in the same batch when ``activated`` is
    given. TPP: ``org_ref``. Homerton: the site label's org (blank or unknown
    dropped). Vision and Adastra: the org token of the file name. BHRUT and Barts:
    the feed's only org. Orgs on the feed's ignore list are dropped.
    """
    fmt = F.col("format")
    df = resolve_org(rows, organisations).join(feed_orgs(organisations), "feed_id", "left")
    code = (F.when(fmt.isin("EMIS", "EMISCUSTOM", "HOMERTON"), F.col("resolved_code"))
             .when(fmt == "TPP", F.col("org_ref"))
             .when(fmt.isin("VISION", "ADASTRA"), F.col("org_token"))
             .when(fmt.isin("BHRUT", "BARTS"), F.col("feed_org")))
    df = df.withColumn("org_code", code).filter(F.col("org_code").isNotNull())
    if activated is not None:
        act = activated.withColumn("_activated", F.lit(True))
        df = (df.withColumn("guid", F.when(fmt == "EMIS", guid_key(F.col("org_ref"))))
                .join(act, ["feed_id", "batch_time", "guid"], "left")
                .filter((fmt != "EMIS") | F.col("_activated").isNotNull())
                .drop("_activated", "guid"))
    return drop_ignored(df).drop("resolved_code", "resolve_status", "feed_org")


def drop_ignored(df: DataFrame, code: str = "org_code") -> DataFrame:
    """Drop rows whose org is on the feed's ignore list (rows without an org are kept)."""
    listed = F.coalesce(F.array_contains(F.col("ignored_orgs"), F.col(code)), F.lit(False))
    return df.filter(~listed)
