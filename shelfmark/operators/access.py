"""Access files, which list one email per line, and the log of those registered for each study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    posexplode,
    transform,
)

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_previous_value
from shelfmark.functions.paths import is_access_path
from shelfmark.functions.text import (
    bad_line_count,
    is_email,
    lines,
    strip,
    string_array_literal,
)
from shelfmark.operators.bodies import parse_texts
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import get_stored_paths, with_study_by_name
from shelfmark.operators.versions import get_active_versions
from shelfmark.workspace import materialize


def get_access_file_ids(access_log: DataFrame, version_files: DataFrame) -> DataFrame:
    """Return the distinct IDs of access files that are registered or belong to a version."""
    version_access_files = version_files.filter(is_access_path("file_path"))
    file_ids = access_log.select("file_id").union(
        version_access_files.select("file_id")
    )
    return file_ids.filter("file_id IS NOT NULL").distinct()


def access_lines(texts: DataFrame) -> DataFrame:
    """Explode each (``file_id``, ``text``) row into stripped lines and flag the email addresses."""
    return (
        texts.select("file_id", posexplode(lines("text")))
        .select("file_id", expr("pos + 1 AS line_no"), strip("col").alias("line_text"))
        .withColumn("is_email", is_email("line_text"))
    )


def access_lists(texts: DataFrame) -> DataFrame:
    """Parse each (``file_id``, ``text``) row into distinct, stripped, unvalidated ``emails``."""
    emails = array_remove(array_distinct(transform(lines("text"), strip)), "")
    return texts.select("file_id", emails.alias("emails"))


def validate_access_files(
    file_ids: DataFrame, files: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Classify each of the distinct ``file_ids`` as ``valid``, ``invalid`` or ``unreadable``."""

    def count_lines(texts: DataFrame) -> DataFrame:
        return texts.select(
            "file_id",
            array_size(lines("text")).cast("long").alias("line_count"),
            bad_line_count("text").cast("long").alias("bad_lines"),
        )

    line_counts = parse_texts(get_stored_paths(file_ids, files), bodies, count_lines)
    return file_ids.join(line_counts, "file_id", "left").selectExpr(
        "*",
        """CASE WHEN bad_lines = 0 THEN 'valid'
                WHEN bad_lines > 0 THEN 'invalid'
                ELSE 'unreadable' END AS verdict""",
    )


def classify_listed_access_files(
    entries: DataFrame, plan: DataFrame, studies: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Classify each listed access file as ``added``, ``known``, ``invalid`` or ``no_body``.

    ``plan`` is the fetch plan for the file ``entries``, which validated the bodies while hashing
    them. ``study_id`` and ``file_id`` are null for studies and files not yet in the catalogue.
    """
    listed_files = (
        entries.filter(is_access_path("file_path"))
        .groupBy(*STUDY_KEY, "content_hash")
        .agg(expr("min(entry_seq) AS first_seq"))
    )
    valid_or_unfetched = plan.filter("is_valid_access OR action = 'fetch'").drop(
        "first_seq"
    )
    with_plan = skew_join(
        with_study_by_name(listed_files, studies),
        valid_or_unfetched,
        "content_hash",
        "left",
    )
    registered = access_log.selectExpr(
        "study_id", "file_id", "true AS registered"
    ).distinct()
    return skew_join(with_plan, registered, ["study_id", "file_id"], "left").selectExpr(
        *listed_files.columns,
        "study_id",
        "file_id",
        """CASE WHEN action = 'fetch' THEN 'no_body'
                WHEN action IS NULL THEN 'invalid'
                WHEN registered THEN 'known'
                ELSE 'added' END AS status""",
    )


def get_latest_access_files(access_log: DataFrame) -> DataFrame:
    """Return each study's active access file, which is the most recently registered one."""
    return access_log.groupBy("study_id").agg(
        expr("max(id) AS access_id"),
        expr("max_by(file_id, id) AS file_id"),
        expr("count(*) AS registrations"),
    )


def with_access_lists(
    studies: DataFrame, latest_files: DataFrame, email_lists: DataFrame
) -> DataFrame:
    """Join each study's ``emails`` on ``study_id``, giving one row per chunk of its access file.

    ``latest_files`` is the result of ``get_latest_access_files``, and ``email_lists`` holds those
    files' emails. A study whose list has null ``emails`` is flagged as ``in_doubt``.
    """
    with_file = studies.join(
        latest_files.select("study_id", "file_id"), "study_id", "left"
    )
    flagged_lists = email_lists.withColumn("in_doubt", isnull("emails"))
    return skew_join(with_file, flagged_lists, "file_id", "left").drop("file_id")


def allowed_emails(study_access: DataFrame, admins: Sequence[str]) -> DataFrame:
    """Return the emails allowed to view each study, including admins, per chunk of its access file.

    ``study_access`` is the result of ``with_access_lists``. Email arrays are exploded only after
    the last join to avoid shuffling one row per user.
    """
    file_emails = coalesce("emails", array())
    admin_emails = string_array_literal(admins)
    return (
        study_access.withColumn(
            "unnamed_admins", array_except(admin_emails, file_emails)
        )
        .withColumn("email", explode(concat(file_emails, "unnamed_admins")))
        .select(
            *study_access.drop("emails", "in_doubt").columns,
            "email",
            array_contains(admin_emails, col("email")).alias("is_admin"),
            expr("NOT array_contains(unnamed_admins, email) AS in_file"),
        )
    )


def access_changes(
    access_log: DataFrame, files: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Return the emails each registered file ``added`` or ``removed`` since the last readable one."""
    email_lists = materialize(
        parse_texts(get_stored_paths(access_log, files), bodies, access_lists)
    )
    readable = skew_join(access_log, email_lists.select("file_id"), "file_id")
    with_previous = add_previous_value(
        readable, ["study_id"], ["id"], col("file_id"), "previous_file_id"
    )
    changed = skew_join(
        with_previous.filter("file_id IS DISTINCT FROM previous_file_id"),
        email_lists,
        "file_id",
    )
    previous_lists = email_lists.selectExpr(
        "file_id AS previous_file_id", "emails AS earlier"
    )
    return (
        skew_join(changed, previous_lists, "previous_file_id", "left")
        .selectExpr(
            "id",
            "study_id",
            """stack(2, 'added', array_except(emails, ifnull(earlier, array())),
                        'removed', array_except(earlier, emails)) AS (change, people)""",
        )
        .selectExpr("id AS access_id", "explode(people) AS email", "study_id", "change")
    )


def versions_with_invalid_access(
    version_files: DataFrame, files: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Return each distinct ``study_version_id`` that has an invalid or unreadable access file."""
    access_files = version_files.filter(is_access_path("file_path"))
    validation_results = validate_access_files(
        access_files.select("file_id").distinct(), files, bodies
    )
    invalid_files = skew_join(
        access_files, validation_results.filter("verdict != 'valid'"), "file_id"
    )
    return invalid_files.select("study_version_id").distinct()


def access_report(
    studies: DataFrame,
    versions: DataFrame,
    access_log: DataFrame,
    meta_files: DataFrame,
    invalid_access: DataFrame,
) -> DataFrame:
    """Report the first issue that blocks user access to each study, or ``ok`` if there is none."""
    active_versions = (
        get_active_versions(versions)
        .join(meta_files, "study_version_id", "left")
        .join(
            invalid_access.selectExpr("*", "true AS invalid"),
            "study_version_id",
            "left",
        )
    )
    registered = access_log.selectExpr("study_id", "true AS registered").distinct()
    return (
        studies.selectExpr("id AS study_id")
        .join(active_versions, "study_id", "left")
        .join(registered, "study_id", "left")
        .selectExpr(
            "study_id",
            "study_version_id AS active_version_id",
            "identifier",
            """CASE WHEN study_version_id IS NULL THEN 'no_active_version'
                    WHEN file_path IS NULL THEN 'no_meta'
                    WHEN identifier IS NULL THEN 'no_identifier'
                    WHEN invalid THEN 'invalid_access'
                    WHEN registered IS NULL THEN 'no_access_file'
                    ELSE 'ok' END AS reason""",
        )
    )
