"""File-name grammars of the eight supplier formats, as column expressions.

A landed file is recognised from its path alone (plus its modification time for the
formats whose names carry no time). Everything here is a built-in Spark expression,
so classification runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.times import midnight

# Name grammars, matched against the base name (the directory for TPP and HOMERTON
# holds the batch time). Literal tokens are case-sensitive.
EMIS_NAME = r"^(\d+)-(\d+)_([A-Za-z0-9]+_[A-Za-z0-9]+)_(\d{14})_([0-9A-Za-z-]+)\.csv\.gpg$"
EMISCUSTOM_NAME = r"^Extract(RegistrationStatusHistory|OriginalTerm)_(\d{8})\.(txt|7z)$"
TPP_NAME = r"^(SR[A-Za-z0-9]+)\.csv$"
HOMERTON_NAME = r"^ph_d_([A-Za-z0-9_]+)\.csv$"
BATCH_DIRECTORY = r"^\d{8}_\d{4}$"
VISION_NAME = r"^INCREMENTAL_([A-Za-z0-9]+)_([A-Za-z0-9_]+)-(\d{4}-\d{2}-\d{2}-\d{6})\.csv$"
ADASTRA_NAME = r"^Adastra_([A-Za-z0-9]+)_([A-Za-z0-9]+)_(\d{14})\.csv$"
BHRUT_NAME = r"^BHRUT_1_([A-Za-z0-9]+(?:_[A-Za-z0-9]+)*)_DW_(\d{14})\.csv$"
BARTS_DATED_NAME = r"^([A-Za-z0-9]+)_1_RNJ_(\d{8})_1_1\.TXT$"
BARTS_SUS_NAME = r"^(susopa|tailopa)_([A-Za-z0-9]+)\.(\d+)$"

def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def _by_format(fmt: Column, cases: dict[str, Column]) -> Column:
    expr = None
    for name, value in cases.items():
        expr = F.when(fmt == name, value) if expr is None else expr.when(fmt == name, value)
    return expr


# Per format: (name grammar, replacement giving "\x01<type>\x01<time token>", time
# pattern). Barts has two grammars in one pattern: dated files and SUS files, whose
# time is the modification date. An empty time token means "use the modification date";
# TPP and HOMERTON take the time from the batch directory instead.
SEP = "\x01"
GRAMMARS = {
    "EMIS": (EMIS_NAME, SEP + "$3" + SEP + "$4", "yyyyMMddHHmmss"),
    "EMISCUSTOM": (EMISCUSTOM_NAME, SEP + "$1" + SEP, None),
    "TPP": (TPP_NAME, SEP + "$1" + SEP, "yyyyMMdd_HHmm"),
    "HOMERTON": (HOMERTON_NAME, SEP + "$1" + SEP, "yyyyMMdd_HHmm"),
    "VISION": (VISION_NAME, SEP + "$2" + SEP + "$3", "yyyy-MM-dd-HHmmss"),
    "ADASTRA": (ADASTRA_NAME, SEP + "$2" + SEP + "$3", "yyyyMMddHHmmss"),
    "BHRUT": (BHRUT_NAME, SEP + "$1" + SEP + "$2", "yyyyMMddHHmmss"),
    "BARTS": ("^(?:" + BARTS_DATED_NAME[1:-1] + "|" + BARTS_SUS_NAME[1:-1] + ")$",
              SEP + "$1$3" + SEP + "$2", "ddMMyyyy"),
}

# EMIS-custom file kinds and the table type each one carries.
EMISCUSTOM_TYPES = {"RegistrationStatusHistory": "RegistrationStatus", "OriginalTerm": "OriginalTerms"}


def with_name_fields(df: DataFrame, fmt: str = "format", path: str = "path",
                     modified: str = "modified") -> DataFrame:
    """Add the fields parsed from each file name.

    Adds ``base_name``, ``name_matched``, ``parsed_type``, ``parsed_time``,
    ``org_token`` (org code carried in the name), ``range_from``/``range_to`` and
    ``name_uuid`` (EMIS), and ``file_number`` (all digits of the name).

    Each row runs one ``regexp_replace`` with its format's grammar, which rewrites a
    matching name to its type and time token; every other field is cheap string work
    on that result. Filters on these fields are pushed below the projection with the
    expressions inlined, so keeping each field a single small expression keeps the
    generated code small.
    """
    f = F.col(fmt)
    grammar = _by_format(f, {k: F.lit(v[0]) for k, v in GRAMMARS.items()})
    replacement = _by_format(f, {k: F.lit(v[1]) for k, v in GRAMMARS.items()})
    pattern = _by_format(f, {k: F.lit(v[2]) for k, v in GRAMMARS.items() if v[2]})
    dated_dir = f.isin("TPP", "HOMERTON")
    df = df.withColumn("base_name", base_name(F.col(path)))
    base = F.col("base_name")
    parts = F.regexp_replace(base, grammar, replacement)
    df = df.withColumn("_parts", parts).withColumn("_dir", F.when(dated_dir, parent_name(F.col(path))))
    parts = F.col("_parts")
    matched = parts.startswith(SEP) & (~dated_dir | F.col("_dir").rlike(BATCH_DIRECTORY))
    raw_type = F.split_part(parts, F.lit(SEP), F.lit(2))
    kind = F.create_map(*[F.lit(x) for kv in EMISCUSTOM_TYPES.items() for x in kv])
    ftype = F.when(f == "EMISCUSTOM", kind[raw_type]).otherwise(raw_type)
    token = F.when(dated_dir, F.col("_dir")).otherwise(F.split_part(parts, F.lit(SEP), F.lit(3)))
    btime = (F.when(token == "", midnight(F.col(modified)))
              .otherwise(F.try_to_timestamp(token, pattern).cast("timestamp_ntz")))
    org_token = F.when(f.isin("VISION", "ADASTRA"), F.regexp_extract(base, r"^[A-Za-z]+_([A-Za-z0-9]+)_", 1))
    emis = f == "EMIS"
    fields = F.struct(
        matched.alias("name_matched"),
        F.when(matched, ftype).alias("parsed_type"),
        F.when(matched, btime).alias("parsed_time"),
        F.when(matched, org_token).alias("org_token"),
        F.when(emis, F.regexp_extract(base, r"^(\d+)-\d+_", 1)).try_cast("decimal(38,0)").alias("range_from"),
        F.when(emis, F.regexp_extract(base, r"^\d+-(\d+)_", 1)).try_cast("decimal(38,0)").alias("range_to"),
        F.when(emis, F.regexp_extract(base, r"_([0-9A-Za-z-]+)\.csv\.gpg$", 1)).alias("name_uuid"),
        F.nullif(F.regexp_replace(base, r"\D", ""), F.lit("")).try_cast("decimal(38,0)").alias("file_number"))
    # The parsed fields come out of a one-row ``inline``: a filter on them stops there
    # instead of being pushed down with every regular expression copied into it.
    keep = [c for c in df.columns if c not in ("_parts", "_dir")]
    return df.select(*keep, F.inline(F.array(fields)))


def file_status(allowed_types: Column) -> Column:
    """``skipped``, ``invalid`` or ``accepted``, tested in that order (needs ``with_name_fields``)."""
    path_col, base = F.col("path"), F.col("base_name")
    range_bad = F.coalesce(F.col("range_from") > F.col("range_to"), F.lit(False))
    type_refused = F.coalesce(
        allowed_types.isNotNull() & ~F.coalesce(F.array_contains(allowed_types, F.col("parsed_type")), F.lit(False)),
        F.lit(False))
    invalid = (~F.col("name_matched") | F.col("parsed_type").isNull() | (F.col("parsed_type") == "")
               | F.col("parsed_time").isNull() | range_bad | base.contains("%") | type_refused)
    return (F.when(path_col.endswith(".filepart") | base.startswith("FULL_"), F.lit("skipped"))
            .when(invalid, F.lit("invalid"))
            .otherwise(F.lit("accepted")))
