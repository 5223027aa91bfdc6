"""Select one poll (a full listing of the share) from a table that may contain many."""

from pyspark.sql import DataFrame

from shelfmark.functions.paths import is_share_path, parse_share_path
from shelfmark.operators.listing import (
    STUDY_KEY,
    parse_file_entries,
    filter_allowed_orgs,
    get_latest_poll_time,
    filter_by_poll_time,
)
from shelfmark.settings import Settings


class Poll:
    """The poll taken at ``micros`` (by default the latest), filtered to the allowed organisations.

    Attributes:
        micros: The poll time, in microseconds since the epoch.
        entries: All raw entries in the poll.
        files: The entries that can be catalogued, with parsed paths. May contain duplicates.
        unsettled: The studies that were changing during the poll, if the feed can detect them.
    """

    def __init__(
        self, listing: DataFrame, settings: Settings, micros: int | None = None
    ):
        self.micros = get_latest_poll_time(listing) if micros is None else micros
        self.entries = filter_allowed_orgs(
            filter_by_poll_time(listing, self.micros), settings.allowed_orgs
        )
        self.files = parse_file_entries(self.entries)
        self.unsettled: DataFrame | None = None

    def hold_back(self, entries: DataFrame) -> None:
        """Treat these entries' studies as listed, but skip versioning them in this poll."""
        valid_entries = entries.filter(is_share_path("path_display"))
        studies = valid_entries.withColumns(parse_share_path("path_display")).select(
            *STUDY_KEY
        )
        self.unsettled = (
            studies if self.unsettled is None else self.unsettled.union(studies)
        )
