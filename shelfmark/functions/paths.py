"""Path expressions for the file share, the content store and staged version folders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    rlike,
    sha2,
    startswith,
    substr,
    substring,
    substring_index,
    when,
)

# Permissions are not study content, so files with this name never trigger a new version.
ACCESS_FILE_NAME = "access.txt"


def is_share_path(path: Column | str) -> Column:
    """Check whether a path matches ``/org/study[/path]`` with a non-empty org and study."""
    return rlike(path, lit(r"\A/[^/]+/[^/]"))


def parse_share_path(path: Column | str) -> dict[str, Column]:
    """Split a well-formed share path into ``org_name``, ``study_name`` and ``file_path``.

    A file directly under an organisation is treated as a study with a single, empty file path.
    """
    # Keep the parts non-nullable, or each join on them adds a null filter that re-parses the path.
    path = coalesce(path, lit(""))
    org_folder = substring_index(path, "/", 2)
    study_folder = substring_index(path, "/", 3)
    return {
        "org_name": last_segment(org_folder),
        "study_name": last_segment(study_folder),
        "file_path": substr(path, length(study_folder) + 2),
    }


def last_segment(path: Column | str) -> Column:
    """Return the segment after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def is_access_path(path: Column | str) -> Column:
    """Check whether a path points to an access file, at any depth."""
    return concat(lit("/"), path).endswith(f"/{ACCESS_FILE_NAME}")


def is_meta_path(path: Column | str) -> Column:
    """Match candidate metadata files: ``meta`` appears anywhere in the path, ignoring case."""
    return rlike(path, lit("(?i)meta"))


def content_addressed_path(content_hash: Column | str, download_dir: str) -> Column:
    """Build the storage path of a downloaded file from its content hash."""
    return concat(lit(f"{download_dir}/"), content_hash)


def path_below(stored_path: Column | str, folder: str) -> Column:
    """Return the path relative to ``folder``, or null if it is outside or risks path traversal."""
    prefix = f"{folder}/"
    relative_path = substr(stored_path, lit(len(prefix) + 1))
    is_safe = ~relative_path.rlike(r"(\A|/)\.{0,2}(/|\z)")
    return when(startswith(stored_path, lit(prefix)) & is_safe, relative_path)


def scattered_path(stored_path: Column | str) -> Column:
    """Hash a stored path to a short, safe file name, sharded across 256 folders."""
    path_hash = sha2(coalesce(stored_path, lit("")), 256)
    return concat_ws("/", substring(path_hash, 1, 2), path_hash)


def link_path(
    version_id: Column | str, file_path: Column | str, link_dir: str
) -> Column:
    """Build a file's path in the staged folder of its version."""
    return concat_ws("/", lit(link_dir), version_id, file_path)


def report_link(version_id: Column | str, dashboard_url: str) -> Column:
    """Build the status page URL of a version's validation report."""
    return concat(lit(f"{dashboard_url}/validation/"), version_id, lit(".html"))


def log_link(version_id: Column | str, dashboard_url: str) -> Column:
    """Build the status page URL of a version's import log."""
    return concat(lit(f"{dashboard_url}/import/"), version_id, lit(".txt"))
