"""Telling full snapshots ("bulks") from deltas, and other per-share flags over history.

A share is one org's part of a batch: (feed_id, batch_time, org_code). Counts are
partial aggregates keyed by share; the orphan test is an anti-join keyed by (share,
patient), which spreads even the largest org's share over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.rows import rows_in_batches, share_org

SHARE = ["feed_id", "batch_time", "org_code"]


@dataclass(frozen=True)
class BulkRule:
    """Content rule of one format: subject and fact tables, thresholds and what counts as a delete."""
    subject_table: str
    fact_table: str | None
    min_subjects: int
    min_facts: int | None
    subject_key: str
    delete_in_subjects: object
    delete_in_facts: object
    orphan_test: bool


def _eq(value: str):
    return lambda c: c == value


# Per-format content rules (subject table, fact table, minimum subjects, minimum facts,
# subject key, delete test on subject rows, delete test on fact rows, orphan test).
BULK_RULES = {
    "EMIS": BulkRule("Admin_Patient", "CareRecord_Observation", 1000, 4000, "patient_ref",
                     _eq("true"), _eq("true"), True),
    "TPP": BulkRule("SRPatient", "SRCode", 900, 10000, "record_id", _eq("1"), _eq("1"), True),
    "VISION": BulkRule("patient_data_extract", "journal_data_extract", 1000, 25000, "patient_ref",
                       _eq("D"), None, True),
    "BHRUT": BulkRule("PMI", None, 1500, None, "patient_ref",
                      lambda c: ~c.eqNullSafe(F.lit("Added")), None, False),
}

# Tables holding subject data, per format; an EMIS-custom share counts with any table.
SUBJECT_DATA_TABLES = {
    "EMIS": ("Admin_Patient", "CareRecord_Consultation", "CareRecord_Observation", "Prescribing_IssueRecord"),
    "TPP": ("SRPatient", "SREvent", "SRCode"),
    "VISION": ("patient_data_extract", "journal_data_extract"),
    "ADASTRA": ("PATIENT", "CASE"),
    "BHRUT": ("PMI", "AE_ATTENDANCES", "INPATIENT_SPELLS"),
    "HOMERTON": ("person", "condition", "procedure"),
    "BARTS": ("PPATI", "ENCNT"),
}


def _by_format(values: dict[str, Column]) -> Column:
    fmt = F.col("format")
    expr = None
    for name, value in values.items():
        expr = F.when(fmt == name, value) if expr is None else expr.when(fmt == name, value)
    return expr


def share_rows(payload: DataFrame, landed: DataFrame, feeds: DataFrame, organisations: DataFrame,
               formats: tuple[str, ...]) -> DataFrame:
    """Distinct payload rows of ``formats`` with their share's org (no agreement test)."""
    rows = rows_in_batches(payload, landed, feeds, formats=formats,
                           columns=("record_id", "org_ref", "patient_ref", "change_code"))
    return share_org(rows, organisations)


def content_flags(rows: DataFrame, rules: dict[str, BulkRule]) -> DataFrame:
    """Per share: subjects, facts, deletes and orphans under each format's rule.

    Subjects are distinct subject keys; the distinct count is an aggregate over
    (share, key), so a large share is split by key across tasks.
    """
    fmt, table, code = F.col("format"), F.col("table_name"), F.col("change_code")
    is_subject = F.coalesce(_by_format({f: table == r.subject_table for f, r in rules.items()}), F.lit(False))
    is_fact = F.coalesce(_by_format({f: (table == r.fact_table) if r.fact_table else F.lit(False)
                                     for f, r in rules.items()}), F.lit(False))
    subject_key = _by_format({f: F.col(r.subject_key) for f, r in rules.items()})
    deletes = F.coalesce(_by_format({
        f: ((is_subject & r.delete_in_subjects(code)) if r.delete_in_subjects else F.lit(False))
        | ((is_fact & r.delete_in_facts(code)) if r.delete_in_facts else F.lit(False))
        for f, r in rules.items()}), F.lit(False))
    orphan_test = _by_format({f: F.lit(r.orphan_test) for f, r in rules.items()})
    tagged = (rows.filter(fmt.isin(*rules))
                  .select(*SHARE, "format", "patient_ref", is_subject.alias("_subject"), is_fact.alias("_fact"),
                          subject_key.alias("_key"), deletes.alias("_delete"), orphan_test.alias("_orphan_test")))
    totals = (tagged.groupBy(*SHARE, "format")
                    .agg(F.count_if("_fact").alias("facts"), F.count_if("_delete").alias("deletes")))
    subjects = (tagged.filter("_subject").select(*SHARE, "_key").distinct()
                      .groupBy(*SHARE).agg(F.count("_key").alias("subjects")))
    known = tagged.filter("_subject").select(*SHARE, F.col("_key").alias("patient_ref")).distinct()
    orphans = (tagged.filter(F.col("_fact") & F.col("_orphan_test"))
                     .join(known, [*SHARE, "patient_ref"], "left_anti")
                     .groupBy(*SHARE).agg(F.count(F.lit(1)).alias("orphans")))
    return (totals.join(subjects, SHARE, "left").join(orphans, SHARE, "left")
                  .fillna(0, ["subjects", "orphans"]))


def bulk_decision(flags: DataFrame, rules: dict[str, BulkRule]) -> DataFrame:
    """``is_bulk`` and the first failing test (subjects, facts, deletes, orphans)."""
    min_subjects = _by_format({f: F.lit(r.min_subjects) for f, r in rules.items()})
    min_facts = _by_format({f: F.lit(r.min_facts) for f, r in rules.items() if r.min_facts is not None})
    reason = (F.when(F.col("subjects") < min_subjects, F.lit("subjects"))
               .when(F.coalesce(F.col("facts") < min_facts, F.lit(False)), F.lit("facts"))
               .when(F.col("deletes") > 0, F.lit("deletes"))
               .when(F.col("orphans") > 0, F.lit("orphans")))
    return flags.withColumn("reason", reason).withColumn("is_bulk", F.col("reason").isNull())


def detect_bulk_by_content(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                           organisations: DataFrame) -> DataFrame:
    """Whether each share of an EMIS, TPP, Vision or BHRUT batch is a full snapshot."""
    rows = share_rows(payload, landed, feeds, organisations, tuple(BULK_RULES))
    out = bulk_decision(content_flags(rows, BULK_RULES), BULK_RULES)
    facts = F.when(F.col("format") != "BHRUT", F.col("facts"))
    return out.select(*SHARE, F.col("subjects").cast("bigint"), facts.cast("bigint").alias("facts"),
                      "is_bulk", "reason")


def backfill_bulk_flags(payload: DataFrame, landed: DataFrame, feeds: DataFrame, organisations: DataFrame,
                        min_subjects: int = 1000, min_facts: int = 4000) -> DataFrame:
    """Recomputed bulk flag of every stored EMIS share that has patient or observation rows."""
    base = BULK_RULES["EMIS"]
    rules = {"EMIS": BulkRule(base.subject_table, base.fact_table, min_subjects, min_facts, base.subject_key,
                              base.delete_in_subjects, base.delete_in_facts, True)}
    rows = (share_rows(payload, landed, feeds, organisations, ("EMIS",))
            .filter(F.col("table_name").isin(base.subject_table, base.fact_table)))
    out = bulk_decision(content_flags(rows, rules), rules)
    return out.select(*SHARE, F.col("subjects").cast("bigint"), F.col("facts").cast("bigint"), "is_bulk")


def backfill_has_patient_data(payload: DataFrame, landed: DataFrame, feeds: DataFrame,
                              organisations: DataFrame) -> DataFrame:
    """Whether each share holds any row of its format's subject-data tables."""
    rows = share_rows(payload, landed, feeds, organisations, tuple(SUBJECT_DATA_TABLES) + ("EMISCUSTOM",))
    table = F.col("table_name")
    hit = F.coalesce(_by_format({**{f: table.isin(*t) for f, t in SUBJECT_DATA_TABLES.items()},
                                 "EMISCUSTOM": F.lit(True)}), F.lit(False))
    return rows.groupBy(*SHARE).agg(F.max(hit.cast("int")).cast("boolean").alias("has_data"))
