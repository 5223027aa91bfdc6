"""Declared schemas of every table that is read from or written to storage."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, upsert key and nullable columns."""

    name: str
    columns: dict[str, DataType]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


# External inputs.

LISTING = Table(
    "share_listing",
    dict(
        entry_seq=LONG,
        polled_at=TIME,
        entry_type=TEXT,
        path_display=TEXT,
        content_hash=TEXT,
        server_modified=TIME,
        size_bytes=LONG,
    ),
    optional=("content_hash", "server_modified", "size_bytes"),
)
POLL_ENDS = Table(
    "poll_ends",
    dict(polled_at=TIME, entry_count=LONG, previous_poll=TIME),
    optional=("previous_poll",),
)
BODIES = Table(
    "stored_bodies", dict(stored_path=TEXT, body=BYTES), key=("stored_path",)
)
BODY_FACTS = Table(
    "body_facts",
    dict(
        stored_path=TEXT,
        size_bytes=LONG,
        actual_hash=TEXT,
        is_valid_access=FLAG,
        is_study_meta=FLAG,
        identifier=TEXT,
        modified_micros=LONG,
    ),
    key=("stored_path",),
    optional=("identifier", "modified_micros"),
)
# Parquet files of bodies landed by another process, and the metadata extracted from each.
LANDED_FILES = Table("landed_files", dict(landed_file=LONG), key=("landed_file",))
LANDED_FACTS = Table(
    "landed_facts",
    dict(landed_file=LONG, **BODY_FACTS.columns),
    key=("landed_file",),
    optional=BODY_FACTS.optional,
)
SHEET = Table(
    "user_sheet",
    dict(
        row_no=LONG,
        submitted_at=TIME,
        first_name=TEXT,
        last_name=TEXT,
        email_address=TEXT,
        institution=TEXT,
        approved=TEXT,
        approved_in_portal=TEXT,
    ),
    optional=(
        "submitted_at",
        "first_name",
        "last_name",
        "email_address",
        "institution",
        "approved",
        "approved_in_portal",
    ),
)

# Catalogue tables. A higher id means a newer row. A null version flag means "never attempted".

FILES = Table(
    "catalog_files", dict(id=LONG, content_hash=TEXT, stored_path=TEXT), key=("id",)
)
STUDIES = Table(
    "studies",
    dict(id=LONG, org_id=LONG, org_name=TEXT, study_name=TEXT, available=FLAG),
    key=("id",),
    optional=("available",),
)
VERSION_FLAGS = ("passes_validation", "loads_successfully", "currently_loaded")
VERSIONS = Table(
    "study_versions",
    dict(
        id=LONG,
        study_id=LONG,
        aggregate_hash=TEXT,
        **dict.fromkeys(VERSION_FLAGS, FLAG),
    ),
    key=("id",),
    optional=VERSION_FLAGS,
)
VERSION_FILES = Table(
    "study_version_files",
    dict(study_version_id=LONG, file_id=LONG, file_path=TEXT, file_modified_date=TIME),
    optional=("file_modified_date",),
)
ACCESS_LOG = Table("study_access", dict(id=LONG, study_id=LONG, file_id=LONG))
OUTCOMES = Table(
    "version_outcomes",
    dict(
        id=LONG,
        kind=TEXT,
        study_version_id=LONG,
        status_code=INT,
        tool_output=TEXT,
        time_added=LONG,
    ),
    optional=("status_code", "tool_output", "time_added"),
)
CATALOG_TABLES = (FILES, STUDIES, VERSIONS, VERSION_FILES, ACCESS_LOG, OUTCOMES)

# Organisations from a migrated catalogue, including those with no studies.
MIGRATED_ORGS = Table("migrated_orgs", dict(id=LONG, org_name=TEXT))

# Lineage: the source poll of each version added by a sync.
VERSION_ORIGINS = Table("version_origins", dict(study_version_id=LONG, polled_at=TIME))

# Portal tables.

USERS = Table(
    "portal_users",
    dict(email=TEXT, user_name=TEXT, enabled=FLAG),
    key=("email",),
    optional=("user_name", "enabled"),
)
GRANTS = Table("portal_authorities", dict(email=TEXT, authority=TEXT))
PORTAL_STUDIES = Table(
    "portal_studies",
    dict(cancer_study_identifier=TEXT, user_groups=TEXT),
    optional=("cancer_study_identifier", "user_groups"),
)
PORTAL_TABLES = (USERS, GRANTS, PORTAL_STUDIES)

# Logs of the tool results that have been applied.

_RESULT = dict(
    outcome_id=LONG, status_code=INT, success=FLAG, tool_output=TEXT, time_added=LONG
)
VALIDATION_LOG = Table(
    "validation_log", dict(study_version_id=LONG, **_RESULT), optional=OUTCOMES.optional
)
IMPORT_LOG = Table(
    "import_log",
    dict(
        run_no=LONG,
        study_id=LONG,
        attempt_no=INT,
        study_version_id=LONG,
        **_RESULT,
        ran_importer=FLAG,
    ),
    optional=("outcome_id", *OUTCOMES.optional),
)
LOG_ENTRIES = Table(
    "import_log_entries", dict(study_version_id=LONG, import_id=LONG, entry=TEXT)
)
TOOL_RUNS = Table(
    "tool_runs",
    dict(
        study_version_id=LONG,
        kind=TEXT,
        status_code=INT,
        tool_output=TEXT,
        time_added=LONG,
        report=TEXT,
    ),
    optional=("status_code", "report"),
)

# Work queues and reports that jobs write for users and downstream tools.

LISTED_FILES = Table(
    "listed_files",
    dict(
        org_name=TEXT,
        study_name=TEXT,
        file_path=TEXT,
        content_hash=TEXT,
        entry_seq=LONG,
        server_modified=TIME,
        size_bytes=LONG,
    ),
    optional=("server_modified", "size_bytes"),
)
SCANNED_FILES = Table(
    "scanned_files",
    dict(
        relative_path=TEXT,
        size_bytes=LONG,
        modified_micros=LONG,
        content_hash=TEXT,
        is_text=FLAG,
    ),
    optional=("modified_micros", "content_hash", "is_text"),
)
FETCH_PLAN = Table(
    "fetch_plan",
    dict(
        content_hash=TEXT,
        remote_path=TEXT,
        action=TEXT,
        target_path=TEXT,
        first_seq=LONG,
        file_id=LONG,
        stored_path=TEXT,
        is_valid_access=FLAG,
    ),
    optional=("file_id", "stored_path", "is_valid_access"),
)
DOWNLOAD_QUEUE = Table(
    "download_queue", dict(content_hash=TEXT, target_path=TEXT, remote_path=TEXT)
)
MANIFEST = Table(
    "staging_manifest",
    dict(
        study_version_id=LONG,
        file_path=TEXT,
        link_path=TEXT,
        stored_path=TEXT,
        for_validation=FLAG,
        for_import=FLAG,
    ),
    key=("study_version_id",),
    optional=("stored_path",),
)
REMOVALS = Table(
    "removals",
    dict(
        run_no=LONG,
        study_version_id=LONG,
        study_id=LONG,
        attempt_no=INT,
        meta_path=TEXT,
        identifier=TEXT,
    ),
    optional=("identifier",),
)
APPROVAL_MARKS = Table(
    "approval_marks",
    dict(email=TEXT, row_no=LONG, mark=TEXT, already_marked=FLAG, sheet_rows=LONG),
)
DAILY_OUTCOMES = Table(
    "daily_outcomes",
    dict(kind=TEXT, day_start=LONG, runs=LONG, clean=LONG, warnings=LONG, errors=LONG),
    key=("kind", "day_start"),
    optional=("day_start",),
)
VIOLATIONS = Table(
    "violations",
    dict(
        rule=TEXT,
        table_name=TEXT,
        key_columns=TEXT,
        value_1=TEXT,
        value_2=TEXT,
        row_count=LONG,
    ),
    optional=("value_1", "value_2"),
)

# Quarantine tables: unusable input, retained so that its owners can correct it.

UNREADABLE_RECORDS = Table(
    "quarantine/unreadable_records", dict(page=TEXT, record=TEXT)
)
REJECTED_ENTRIES = Table(
    "quarantine/listing_entries",
    dict(entry_seq=LONG, polled_at=TIME, path_display=TEXT, reason=TEXT),
)
CONFLICTING_STUDIES = Table(
    "quarantine/conflicting_studies",
    dict(org_name=TEXT, study_name=TEXT, aggregate_hash=TEXT),
)
UNSETTLED_STUDIES = Table(
    "quarantine/unsettled_studies", dict(org_name=TEXT, study_name=TEXT)
)
ABANDONED_POLLS = Table("quarantine/abandoned_polls", dict(polled_at=TIME, reason=TEXT))
REJECTED_BODIES = Table(
    "quarantine/bodies", dict(content_hash=TEXT, actual_hash=TEXT, body=BYTES)
)
LOST_BODIES = Table(
    "quarantine/lost_bodies", dict(content_hash=TEXT, remote_path=TEXT, status=TEXT)
)
FAILED_DOWNLOADS = Table("quarantine/failed_downloads", LOST_BODIES.columns)
DAMAGED_FILES = Table(
    "quarantine/damaged_files",
    dict(
        file_id=LONG, content_hash=TEXT, actual_hash=TEXT, size_bytes=LONG, status=TEXT
    ),
    optional=("actual_hash", "size_bytes"),
)
REJECTED_SIGN_UPS = Table(
    "quarantine/sign_ups", dict(row_no=LONG, user_name=TEXT, enabled=FLAG)
)

# Streaming state: buffered entries from incomplete polls, and the last record applied for each
# key, so that a late-arriving older record cannot overwrite a newer one.

WAITING_ENTRIES = Table("waiting_entries", LISTING.columns, optional=LISTING.optional)
APPLIED_OUTCOMES = Table(
    "applied_outcomes",
    dict(study_version_id=LONG, validation_id=LONG, import_id=LONG),
    key=("study_version_id",),
    optional=("validation_id", "import_id"),
)
APPLIED_SIGN_UPS = Table(
    "applied_sign_ups", dict(email=TEXT, row_no=LONG), key=("email",)
)

# Published dashboard tables. The status page reads flags as 1, 0 or null.

TOP_LEVEL = Table(
    "top_level",
    dict(
        org_id=LONG,
        org_name=TEXT,
        study_id=LONG,
        study_name=TEXT,
        available=INT,
        study_version_id=LONG,
        version_rank=INT,
        current_version_passes_validation=INT,
        current_version_loads_successfully=INT,
        current_version_loaded=INT,
        previous_version_loaded=INT,
    ),
    optional=(
        "available",
        "current_version_passes_validation",
        "current_version_loads_successfully",
        "current_version_loaded",
        "previous_version_loaded",
    ),
)
SECOND_LEVEL = Table(
    "second_level",
    dict(
        study_version_id=LONG,
        study_id=LONG,
        **dict.fromkeys(VERSION_FLAGS, INT),
        validation_id=LONG,
        validation_success=INT,
        validation_status_code=INT,
        validation_time_added=LONG,
        import_id=LONG,
        import_success=INT,
        import_status_code=INT,
        import_time_added=LONG,
    ),
    optional=(
        *VERSION_FLAGS,
        "validation_status_code",
        "validation_time_added",
        "import_id",
        "import_success",
        "import_status_code",
        "import_time_added",
    ),
)

# Publication state of the status site: each report's source outcome, and each published log entry.

PUBLISHED_REPORTS = Table(
    "published_reports", dict(study_version_id=LONG, outcome_id=LONG)
)
PUBLISHED_ENTRIES = Table(
    "published_entries",
    dict(
        study_version_id=LONG,
        outcome_id=LONG,
        run_no=LONG,
        attempt_no=INT,
        publication_no=LONG,
        entry_bytes=LONG,
    ),
    optional=("outcome_id", "run_no", "attempt_no"),
)


def get_declared_tables() -> list[Table]:
    """Return all tables declared in this module."""
    return [value for value in globals().values() if isinstance(value, Table)]
