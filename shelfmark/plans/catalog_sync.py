"""Apply a poll of the share to the catalogue.

A sync never deletes catalogue rows. It assigns ids to new files, studies and organisations, appends
valid new access files to the access log, and creates a version for each study with new content.
All changes are staged alongside the current state, validated, and then committed atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_row_number
from shelfmark.errors import IntegrityError
from shelfmark.operators.access import classify_listed_access_files
from shelfmark.operators.content import (
    fetch_plan,
    get_file_upserts,
    get_candidate_paths,
)
from shelfmark.operators.fingerprints import compute_study_fingerprints
from shelfmark.operators.integrity import get_max_ids, find_new_row_violations
from shelfmark.operators.listing import (
    STUDY_KEY,
    get_listed_studies,
    find_rejected_entries,
)
from shelfmark.operators.lookups import with_study, with_version
from shelfmark.operators.studies import reconcile_studies, get_study_upserts
from shelfmark.operators.versions import get_new_version_files, resolve_versions
from shelfmark.plans.poll import Poll
from shelfmark.plans.publish import publish_dashboards
from shelfmark.plans.site import Site
from shelfmark.schemas import (
    ACCESS_LOG,
    CATALOG_TABLES,
    CONFLICTING_STUDIES,
    FETCH_PLAN,
    FILES,
    MIGRATED_ORGS,
    REJECTED_ENTRIES,
    STUDIES,
    UNSETTLED_STUDIES,
    VERSION_FILES,
    VERSION_FLAGS,
    VERSION_ORIGINS,
    VERSIONS,
    VIOLATIONS,
    Table,
)
from shelfmark.sources.content import ContentStore
from shelfmark.sources.tables import Tables, empty_table
from shelfmark.workspace import run_in_parallel, materialize

# Key in ``marks`` for the timestamp, in microseconds, of the last applied poll.
APPLIED_POLL = "applied_poll"


def sync_catalog(
    site: Site, poll: Poll, content_store: ContentStore, publish: bool = True
) -> None:
    """Update the catalogue from ``poll`` and optionally publish the dashboards.

    The sync is idempotent: reapplying the same poll changes no rows.

    Raises:
        IntegrityError: The new rows violate a constraint. They are discarded, and the details are
            written to the ``violations`` table.
    """
    txn = CatalogTransaction(site, poll)
    txn.merge_all(content_store)
    txn.commit()
    if publish:
        publish_dashboards(site)


def plan_fetches(
    entries: DataFrame, files: DataFrame, content_store: ContentStore, download_dir: str
) -> DataFrame:
    """Build the fetch plan for a poll's file entries, reading only their candidate paths."""
    candidate_paths = get_candidate_paths(entries, files, download_dir)
    metadata = content_store.facts_of(candidate_paths, "actual_hash", "is_valid_access")
    return fetch_plan(entries, files, metadata, download_dir)


def get_synced_versions(state: Tables) -> DataFrame:
    """Return the versions created by syncs, with their study, poll time and file count."""
    origins = with_study(
        with_version(state.read(VERSION_ORIGINS), state.versions), state.studies
    )
    file_counts = state.version_files.groupBy("study_version_id").count()
    return origins.join(file_counts, "study_version_id").selectExpr(
        *STUDY_KEY, "aggregate_hash", "polled_at", "count AS file_count", "available"
    )


class CatalogTransaction:
    """Staged catalogue changes, which are not visible to readers until ``commit``.

    Attributes:
        before: Snapshot of the state at the start of the sync.
        candidate: That snapshot with the changes staged so far.
    """

    def __init__(self, site: Site, poll: Poll):
        self.site = site
        self.settings = site.settings
        self.poll = poll
        self.candidate = site.state.begin()
        self.before = self.candidate.base
        self._added: dict[Table, DataFrame] = {}
        self._last_id = get_max_ids(
            self.before.read_all(*CATALOG_TABLES, MIGRATED_ORGS)
        )
        self._unsettled = empty_table(site.spark, UNSETTLED_STUDIES)
        if poll.unsettled is not None:
            self._unsettled = self.candidate.replace(
                UNSETTLED_STUDIES, poll.unsettled.distinct()
            )

    def merge_all(self, content_store: ContentStore) -> None:
        """Run every step: first assign ids, then write the rows that reference them."""
        new_access, new_versions, *_ = self._together(
            lambda: self.merge_content(content_store),
            self.number_new_versions,
            self.merge_studies,
            self.quarantine_entries,
        )
        self._together(
            lambda: self.add_access(new_access), lambda: self.add_versions(new_versions)
        )
        self.candidate.marks[APPLIED_POLL] = self.poll.micros

    def quarantine_entries(self) -> None:
        """Record the entries that can't be catalogued, so that their owners can fix them."""
        self.candidate.replace(
            REJECTED_ENTRIES, find_rejected_entries(self.poll.entries)
        )

    def merge_content(self, content_store: ContentStore) -> DataFrame:
        """Plan downloads and merge the files; return the new access files with their ids."""
        plan = self.plan_downloads(content_store)
        new_access, _ = self._together(
            lambda: self.number_new_access(self.judge_access(plan)),
            lambda: self.merge_files(plan),
        )
        return new_access

    def plan_downloads(self, content_store: ContentStore) -> DataFrame:
        """Write and return the fetch plan."""
        download_dir = self.settings.download_dir
        plan = plan_fetches(
            self.poll.files, self.before.files, content_store, download_dir
        )
        return self.candidate.replace(FETCH_PLAN, plan)

    def merge_files(self, plan: DataFrame) -> None:
        """Insert new files and update the stored paths of repaired files."""
        self._upsert(FILES, get_file_upserts(plan, self._last_id[FILES.name]))

    def merge_studies(self) -> DataFrame:
        """Add new organisations and studies, set availability, and return the reconciliation."""
        listed = get_listed_studies(
            self.poll.files.select(*STUDY_KEY).union(self._unsettled)
        )
        existing = self.before.studies
        retire_orgs = self.settings.retire_vanished_orgs
        reconciled = materialize(reconcile_studies(listed, existing, retire_orgs))
        last_ids = self._last_id[STUDIES.name], self._last_id["orgs"]
        self._upsert(STUDIES, get_study_upserts(reconciled, existing, *last_ids))
        return reconciled

    def judge_access(self, plan: DataFrame) -> DataFrame:
        """Return the status of every listed access file."""
        base = self.before
        return classify_listed_access_files(
            self.poll.files, plan, base.studies, base.access_log
        )

    def number_new_access(self, classified: DataFrame) -> DataFrame:
        """Assign an access log id to each added access file, in listing order."""
        added = classified.filter("status = 'added'")
        return add_row_number(
            added, ["first_seq"], "id", after=self._last_id[ACCESS_LOG.name]
        )

    def number_new_versions(self) -> DataFrame:
        """Assign a version id to each study with new content, and quarantine conflicting studies.

        In strict mode, conflicting studies also get a version, so that they fail the key check.
        Studies that were changing during the poll never get a version.
        """
        fingerprints = compute_study_fingerprints(self.poll.files)
        base = self.before
        resolved = materialize(
            resolve_versions(fingerprints, base.studies, base.versions)
        )
        conflicting, new = resolved.filter("status = 'conflict'"), resolved.filter(
            "status = 'new'"
        )
        if self.settings.strict:
            new = new.union(conflicting)
        new = new.join(self._unsettled, STUDY_KEY, "left_anti")
        with_ids, _ = self._together(
            lambda: add_row_number(
                new, STUDY_KEY, "study_version_id", after=self._last_id[VERSIONS.name]
            ),
            lambda: self.candidate.replace(CONFLICTING_STUDIES, conflicting),
        )
        return with_ids

    def add_access(self, new_access: DataFrame) -> None:
        """Append the new access files to the access log. Files and studies must be merged first."""
        self._append(
            ACCESS_LOG, self._with_new_file_ids(self._with_new_study_ids(new_access))
        )

    def add_versions(self, new_versions: DataFrame) -> None:
        """Append the new versions and their files. Files and studies must be merged first."""
        null_flags = [f"boolean(NULL) AS {flag}" for flag in VERSION_FLAGS]
        versions = new_versions.selectExpr("*", "study_version_id AS id", *null_flags)
        origins = new_versions.withColumn(
            "polled_at", timestamp_micros(lit(self.poll.micros))
        )
        paths = get_new_version_files(
            self.poll.files, new_versions.select("study_version_id", *STUDY_KEY)
        )
        self._together(
            lambda: self._append(VERSIONS, self._with_new_study_ids(versions)),
            lambda: self._append(
                VERSION_FILES, skew_join(paths, self._file_ids(), "content_hash")
            ),
            lambda: self.candidate.append(VERSION_ORIGINS, origins),
        )

    def commit(self) -> None:
        """Validate and commit the added rows. On failure, commit only the violations and raise."""
        added = {t: df for t, df in self._added.items() if self.candidate.changed(t)}
        if added:
            # Skip VERSION_FILES: new rows belong to new versions, so they can't duplicate old keys.
            existing = self.before.read_all(FILES, STUDIES, VERSIONS, ACCESS_LOG)
            violations = self.candidate.replace(
                VIOLATIONS, find_new_row_violations(added, existing)
            )
            if not violations.isEmpty():
                with self.site.state.begin() as report_txn:
                    report_txn.replace(VIOLATIONS, violations)
                raise IntegrityError(
                    f"Sync abandoned over {violations.count()} violations."
                )
        self.candidate.commit()

    def _together(self, *steps: Callable[[], object]) -> list:
        return run_in_parallel(self.site.spark, *steps)

    def _file_ids(self) -> DataFrame:
        """Return the existing or newly assigned ``file_id`` of every listed hash."""
        existing = (
            self.candidate.read(FETCH_PLAN).select("content_hash", "file_id").dropna()
        )
        return existing.unionByName(
            self._added[FILES].selectExpr("content_hash", "id AS file_id")
        )

    def _with_new_file_ids(self, df: DataFrame) -> DataFrame:
        return _fill_ids(df, "file_id", self._added[FILES], ["content_hash"])

    def _with_new_study_ids(self, df: DataFrame) -> DataFrame:
        return _fill_ids(df, "study_id", self._added[STUDIES], STUDY_KEY)

    def _append(self, table: Table, df: DataFrame) -> None:
        self._added[table] = self.candidate.append(table, df)

    def _upsert(self, table: Table, df: DataFrame) -> None:
        """Append the rows if all ids are new (the common case); otherwise rewrite the table."""
        is_new = col("id") > self._last_id[table.name]
        written = self.candidate.upsert(table, df, replacing=~is_new)
        self._added[table] = written.filter(is_new)


def _fill_ids(
    df: DataFrame, column: str, added: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Fill nulls in ``column`` with the id of the ``added`` row that matches on ``join_keys``."""
    joined = skew_join(
        df, added.selectExpr(*join_keys, "id AS added_id"), join_keys, "left"
    )
    return joined.withColumn(column, coalesce(column, "added_id")).drop("added_id")
