"""Ready-to-run jobs: each reads the service's tables from one folder and returns a DataFrame.

Every function here has the signature ``(spark, folder) -> DataFrame``, so a scheduler
(or a notebook) can run any of them by name. They only wire tables to the operators
in ``feedhouse.operators`` and pick defaults for parameters; parameters that depend on
"now" default to the time of the most recent poll (the latest ``listed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.operators import barts as BA
from feedhouse.operators import batches as B
from feedhouse.operators import bulk as K
from feedhouse.operators import changes as C
from feedhouse.operators import emis as E
from feedhouse.operators import extracts as X
from feedhouse.operators import tpp as T
from feedhouse.operators import delivery as D
from feedhouse.operators import monitoring as M
from feedhouse.operators import records as RC
from feedhouse.operators import registers as G
from feedhouse.operators import routing as R
from feedhouse.operators import splits as S
from feedhouse.operators.ordering import running_positions
from feedhouse.operators.rows import PAYLOAD_COLUMNS, batch_files
from feedhouse.session import run_folder, shared_scratch
from feedhouse.plans import ingest as I
from feedhouse.streaming import changed_records as CR
from feedhouse.streaming import ingest as IS
from feedhouse.sources import raw_text as RT
from feedhouse.sources.files import create_files, write_joined
from feedhouse.sources.tables import Tables


# --- landed files and batches -------------------------------------------------------

def classify_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.classify_landed_files(t.landed_files, t.feeds)


def register_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.register_batches(t.landed_files, t.feeds)


def current_listing(spark: SparkSession, folder: str) -> DataFrame:
    return B.current_listing(Tables(spark, folder).landed_files)


def quarantine_unknown_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All unknown files recorded below ``out_dir``; each name raises one alert there."""
    t = Tables(spark, folder)
    sightings, alerts = G.unknown_file_tables(spark, out_dir or run_folder(spark, "unknown-files"))
    G.record_unknown_files(sightings, alerts, B.unknown_sightings(t.landed_files, t.feeds), f"listing-{sightings.version()}")
    return B.quarantine_unknown_files(sightings.read())


def expire_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.expire_landed_files(t.landed_files, t.feeds, B.default_as_of(t.landed_files))


def check_batch_composition(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.check_batch_composition(t.landed_files, t.feeds)


def check_batch_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.check_batch_consistency(t.landed_files, t.feeds)


def out_of_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.out_of_order_batches(t.landed_files, t.feeds)


def replay_late_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.replay_late_batches(t.landed_files, t.feeds)


def hold_open_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.hold_open_day(t.landed_files, t.feeds, B.default_as_of(t.landed_files))


def arrival_calendar(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    as_of = B.default_as_of(t.landed_files)
    return B.arrival_calendar(t.landed_files, t.feeds, as_of, B.first_batch_day(t.landed_files, t.feeds))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.batch_summary(t.landed_files, t.feeds)


def latest_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.latest_per_feed(t.landed_files, t.feeds, t.poll_runs)


# --- splitting rows by organisation --------------------------------------------------

def split_rows_by_org(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.split_rows_by_org(t.payload_rows, t.landed_files, t.feeds, t.organisations, t.agreements)


def resolve_organisation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.resolve_organisation(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def filter_ignored_orgs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.filter_ignored_orgs(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def filter_by_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.filter_by_agreement(t.payload_rows, t.agreements, t.landed_files, t.feeds)


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.route_tables(t.payload_rows, t.landed_files, t.feeds)


def route_via_parent(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The org of each child row; rows without a parent are errors, written below ``out_dir``, a new folder."""
    t = Tables(spark, folder)
    routed = R.route_via_parent(t.payload_rows, t.landed_files, t.feeds)
    R.parent_route_findings(routed).write.parquet(f"{out_dir or run_folder(spark, 'parent-routes')}/errors")
    return routed


def replicate_shared_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.replicate_shared_tables(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def pad_empty_outputs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The tables that orgs lack in a batch; a file for each is created below ``out_dir``."""
    shared_scratch(spark)
    t, out_dir = Tables(spark, folder), out_dir or run_folder(spark, "padded-files")
    padded = R.pad_empty_outputs(t.payload_rows, t.landed_files, t.feeds, t.organisations).checkpoint()
    create_files(R.padding_files(padded, [c for c in PAYLOAD_COLUMNS if c not in ("file_id", "row_ord", "table_name")]), out_dir)
    return padded


def check_split_uniformity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.check_split_uniformity(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def check_change_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.check_change_codes(t.payload_rows, t.landed_files, t.feeds)


def accumulate_member_orgs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.accumulate_member_orgs(t.payload_rows, t.landed_files, t.feeds)


def accumulate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.accumulate_registrations(t.registrations, t.landed_files, t.feeds)


def filter_controlled_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.filter_controlled_rows(t.payload_rows, t.registrations, t.landed_files, t.feeds)


def upsert_org_directory(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The org directory after all extracts, stored below ``out_dir`` with the code changes that are errors."""
    t = Tables(spark, folder)
    directory, errors = G.directory_tables(spark, out_dir or run_folder(spark, "org-directory"))
    before = directory.version()
    current = G.stored_directory(directory, t.organisations, before)
    new = R.upsert_org_directory(current, t.payload_rows, t.landed_files, t.feeds)
    G.write_directory(directory, errors, new, current, G.activated_orgs(t.agreements, t.landed_files, t.feeds), f"extracts-{before}")
    return directory.read()


def preferred_org_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.preferred_org_names(Tables(spark, folder).organisations)


def org_patient_estimates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.org_patient_estimates(t.payload_rows, t.landed_files, t.feeds, t.organisations)


# --- feed health ------------------------------------------------------------------------

def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.run_summary(Tables(spark, folder).poll_runs)


def error_digest(spark: SparkSession, folder: str) -> DataFrame:
    return M.error_digest(Tables(spark, folder).error_log)


def run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.run_alerts(t.poll_runs, t.feeds)


# --- delivery downstream ----------------------------------------------------------------

def record_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append the attempts to the stored log below ``out_dir`` and return the state of each share."""
    log, shares = S.delivery_tables(spark, out_dir or run_folder(spark, "deliveries"))
    S.log_attempts(log, shares, Tables(spark, folder).delivery_log, f"attempts-{log.version()}")
    return shares.read()


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.reconcile_deliveries(t.landed_files, t.feeds, t.delivery_log)


def delivery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.delivery_alerts(Tables(spark, folder).delivery_log)


def delivered_paths(spark: SparkSession, folder: str) -> DataFrame:
    return D.delivered_paths(Tables(spark, folder).delivery_log)


def deliverable_splits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.deliverable_splits(t.delivery_log, t.feeds)


def unsent_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.unsent_files(t.landed_files, t.feeds, t.delivery_log).select(*D.SHARE, "rel_path")


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.new_files(t.landed_files, t.feeds)


def delivery_manifests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.delivery_manifests(t.landed_files, t.feeds, t.delivery_log)


def deliver_org_shares(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.deliver_org_shares(t.landed_files, t.feeds, t.delivery_log)


# --- EMIS records, agreements and outages -------------------------------------------------
# Jobs that number rows inside large groups checkpoint to the shared folder, which must be set.

def drop_adjacent_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    shared_scratch(spark)
    t = Tables(spark, folder)
    return E.drop_adjacent_duplicates(t.payload_rows, t.landed_files, t.feeds)


def order_by_processing_id(spark: SparkSession, folder: str) -> DataFrame:
    shared_scratch(spark)
    t = Tables(spark, folder)
    return E.order_by_processing_id(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def diff_agreements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.diff_agreements(t.agreements, t.landed_files, t.feeds)


def find_org_outages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.find_org_outages(t.agreements, t.landed_files, t.feeds)


def classify_outages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return (E.classify_outages(t.agreements, t.payload_rows, t.landed_files, t.feeds)
            .select("feed_id", "org_guid", "disabled_from", "rows", "deletes", "kind"))


def infer_outage_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.infer_outage_deletes(t.agreements, t.payload_rows, t.landed_files, t.feeds)


def repair_emis_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Store what orgs with a mass-delete outage were sent, correct it, and return the deletes written."""
    t = Tables(spark, folder)
    shared_scratch(spark)
    outages = (E.classify_outages(t.agreements, t.payload_rows, t.landed_files, t.feeds)
               .filter("kind = 'mass_delete' and enabled_since is not null").checkpoint())
    splits = S.split_table(spark, run_folder(spark, "repaired-splits"))
    splits.replace(E.org_rows(t.payload_rows, t.landed_files, t.feeds).join(outages, ["feed_id", "org_guid"], "left_semi"), "received")
    S.write_outage_deletes(splits, outages, E.infer_outage_deletes(t.agreements, t.payload_rows, t.landed_files, t.feeds), "repaired")
    return E.with_org_codes(splits.read().filter("file_id is null"), t.organisations)


# --- records over all extracts ------------------------------------------------------------

def _record_states(spark: SparkSession, folder: str, out_dir: str | None) -> DataFrame:
    """The last row of each record in each batch, stored below ``out_dir``."""
    shared_scratch(spark)
    table = RC.record_table(spark, out_dir or run_folder(spark, "records"))
    RC.update_records(table, RC.org_records(Tables(spark, folder)), f"rows-{table.version()}")
    return table.read()


def build_current_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The newest row of every record that isn't deleted."""
    return RC.current_records(_record_states(spark, folder, out_dir), columns=()).select(
        *RC.RECORD, "file_id", "row_ord", "batch_time", "first_batch")


def build_record_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The versions every record has had."""
    return RC.record_history(_record_states(spark, folder, out_dir))


def concat_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a feed's table as one table, written with one header; the place of each row in it."""
    t, out_dir = Tables(spark, folder), run_folder(spark, "joined-tables")
    batches = F.broadcast(batch_files(t.landed_files, t.feeds).select("file_id", "feed_id", "batch_time"))
    rows = t.payload_rows.select(*PAYLOAD_COLUMNS).join(batches, "file_id")
    write_joined(rows.withColumn("place", F.struct("batch_time", "file_id", "row_ord")).drop("batch_time"),
                 ["feed_id", "table_name"], "place", out_dir)
    # Rows are numbered by their keys alone, without their values.
    keys = t.payload_rows.select("file_id", "row_ord", "table_name").distinct().join(batches, "file_id")
    return (running_positions(keys, ["feed_id", "table_name"], ["batch_time", "file_id"], "row_ord")
            .select("feed_id", "table_name", "file_id", "row_ord", "pos"))


def load_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The records in the text lines of all suppliers' files, written as one table per format and file type.

    Records that fit no layout go to a quarantine table with their text.
    """
    t = Tables(spark, folder)
    return RT.load_extracts(t.raw_lines, t.raw_files, t.layouts, t.feeds, run_folder(spark, "raw-extracts"))


# --- snapshot detection and per-share flags -------------------------------------------------

def detect_bulk_by_content(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.detect_bulk_by_content(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def backfill_bulk_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.backfill_bulk_flags(t.payload_rows, t.landed_files, t.feeds, t.organisations)


def backfill_has_patient_data(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.backfill_has_patient_data(t.payload_rows, t.landed_files, t.feeds, t.organisations)


# --- TPP manifests, carry-forward and the resent-record filter ------------------------------

def type_manifests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.type_manifests(t.manifests, t.landed_files, t.feeds).drop("feed_id")


def check_manifest_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.check_manifest_dates(t.manifests, t.landed_files, t.feeds)


def missing_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.missing_manifest_files(t.manifests, t.landed_files, t.feeds)


def find_unsent_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that vanished from a full TPP table without a delete."""
    t = Tables(spark, folder)
    return T.find_unsent_deletes(t.payload_rows, t.manifests, t.landed_files, t.feeds, t.organisations)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.coverage_gaps(t.manifests, t.landed_files, t.feeds)


def detect_bulk_by_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    content = K.detect_bulk_by_content(t.payload_rows, t.landed_files, t.feeds, t.organisations)
    return T.detect_bulk_by_manifest(content, t.manifests, t.landed_files, t.feeds)


def carry_forward_orgs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.carry_forward_orgs(t.payload_rows, t.manifests, t.landed_files, t.feeds)


def filter_resent_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The verdict of every record, and below ``out_dir`` the rows to pass on and the filter's state.

    With the ``out_dir`` of an earlier run, only files that came since are read.
    """
    t = Tables(spark, folder)
    shared_scratch(spark)
    state = C.update_filter(T.srcode_rows(t.payload_rows, t.landed_files, t.feeds),
                            out_dir or run_folder(spark, "resent-records"))
    return state.read().select("feed_id", "batch_time", "org_ref", "record_id", "verdict")


def seed_hash_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every record, written with one folder per org."""
    t, out_dir = Tables(spark, folder), run_folder(spark, "seed-state")
    seed = T.seed_hash_state(t.payload_rows, t.landed_files, t.feeds)
    # The folders are named after a copy, as a blank org would be read back as null.
    (seed.withColumn("org", F.col("org_ref")).repartitionByRange("org", "record_id")
     .write.partitionBy("org").parquet(out_dir))
    return spark.read.schema(seed.schema).parquet(out_dir)


# --- extract dates and cutoffs -------------------------------------------------------------

def extract_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return X.extract_dates(t.payload_rows, t.landed_files, t.feeds).drop("format")


def extract_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ends = T.check_manifest_dates(t.manifests, t.landed_files, t.feeds)
    return X.extract_cutoffs(t.payload_rows, t.landed_files, t.feeds, ends, B.default_as_of(t.landed_files))


# --- Barts SUS files ---------------------------------------------------------------------

def file_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return BA.file_number_gaps(t.landed_files, t.feeds)


def pair_companion_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return BA.pair_companion_files(t.landed_files, t.feeds)


# --- streams ---------------------------------------------------------------------------------
# Streaming jobs keep their output and checkpoint in a new folder below the shared folder.

def changed_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return CR.run_changed_records_stream(spark, folder, run_folder(spark, "changed-records"))


def ingest_extract_batches(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_extract_batches(Tables(spark, folder), run_folder(spark, "ingest"))


def ingest_extract_stream(spark: SparkSession, folder: str) -> DataFrame:
    return IS.run_ingest_stream(spark, folder, run_folder(spark, "ingest-stream"))
