"""Interpret exit codes, flags and timestamps, and format them for the status page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    day,
    expr,
    floor,
    isnull,
    lit,
    monthname,
    pmod,
    try_subtract,
    upper,
    when,
    year,
)

# Tool run types.
VALIDATION = "validation"
IMPORT = "import"
REMOVAL = "removal"

# Exit codes of the validator and importer that count as success.
CLEAN_EXIT = 0
WARNING_EXIT = 3

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_YEAR_9999 = 253_402_300_799

# The delimiter around each entry of a human-readable import log, and the command shown in it.
LOG_SEPARATOR = "=" * 35
LOG_COMMAND = "import-study --study_directory"


def is_success(status_code: Column) -> Column:
    """Check whether a tool run succeeded. A null exit code counts as a failure."""
    return status_code.isin(CLEAN_EXIT, WARNING_EXIT).eqNullSafe(True)


def status_label(status_code: Column) -> Column:
    """Map an exit code to SUCCESS or WARNING, or to ERROR for any other code or null."""
    return (
        when(status_code == CLEAN_EXIT, "SUCCESS")
        .when(status_code == WARNING_EXIT, "WARNING")
        .otherwise("ERROR")
    )


def exit_label(status_code: Column) -> Column:
    """Return ``status_label`` for documented codes, or an empty string for crashes and nulls."""
    is_documented = status_code.between(CLEAN_EXIT, WARNING_EXIT)
    return when(is_documented, status_label(status_code)).otherwise("")


def yes_no(flag: Column) -> Column:
    """Format a boolean as ``yes`` or ``no``, preserving nulls."""
    return when(flag, "yes").when(~flag, "no")


def row_class(current_loaded: Column, previous_loaded: Column) -> Column:
    """Return ``positive`` if a version is loaded, null if none was attempted, else ``negative``."""
    attempted = coalesce(current_loaded, previous_loaded).isNotNull()
    return when(current_loaded | previous_loaded, "positive").when(
        attempted, "negative"
    )


def day_start(epoch: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return try_subtract(epoch, pmod(epoch, SECONDS_PER_DAY))


def epoch_label(epoch: Column) -> Column:
    """Epoch seconds as ``7 Mar 2024 8:5:3`` in UTC; null outside the years 1970 to 9999.

    Worked out by arithmetic, because ``date_format`` would go through the session's time zone.
    """
    date = date_from_unix_date(floor(epoch / SECONDS_PER_DAY).cast("int"))
    time_of_day = concat_ws(
        ":", floor(epoch / 3600) % 24, floor(epoch / 60) % 60, epoch % 60
    )
    label = concat_ws(" ", day(date), monthname(date), year(date), time_of_day)
    return when(epoch.between(0, LAST_SECOND_OF_YEAR_9999), label)


def format_log_entry(link_dir: str) -> Column:
    """Build a delimited log entry from ``study_version_id``, ``time_added`` and ``tool_output``."""
    return concat_ws(
        "\n",
        lit(LOG_SEPARATOR),
        expr("coalesce(string(time_added), '')"),
        concat(lit(f"{LOG_COMMAND} {link_dir}/"), "study_version_id"),
        expr("coalesce(tool_output, '')"),
        lit(LOG_SEPARATOR + "\n"),
    )


def authority(identifier: Column | str, prefix: str) -> Column:
    """Build the authority name that the portal uses to grant access to a study."""
    return concat(lit(prefix), upper(identifier))


def change_type(old_col: str, new_col: str) -> Column:
    """Build the ``change`` column from two columns known to differ, treating null as absent."""
    label = (
        when(isnull(old_col), "added")
        .when(isnull(new_col), "removed")
        .otherwise("changed")
    )
    return label.alias("change")
