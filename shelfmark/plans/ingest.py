"""Ingest a folder of listing pages into a cleaned listing of the latest poll."""

from pyspark.sql import DataFrame

from shelfmark.operators.listing import listed_files, find_rejected_entries
from shelfmark.plans.poll import Poll
from shelfmark.plans.site import Site
from shelfmark.schemas import LISTED_FILES, REJECTED_ENTRIES, UNREADABLE_RECORDS
from shelfmark.sources import listing_pages
from shelfmark.workspace import run_in_parallel, materialize


def ingest_pages(site: Site, folder: str) -> DataFrame:
    """Commit and return the cleaned listing, and quarantine malformed or invalid records.

    The JSON is parsed once and materialized, so later steps benefit from column pruning.
    """
    records = materialize(listing_pages.read_pages(site.spark, folder))
    poll = Poll(listing_pages.entries(records), site.settings)
    with site.state.begin() as txn:
        run_in_parallel(
            site.spark,
            lambda: txn.replace(LISTED_FILES, listed_files(poll.files)),
            lambda: txn.replace(REJECTED_ENTRIES, find_rejected_entries(poll.entries)),
            lambda: txn.replace(UNREADABLE_RECORDS, listing_pages.unreadable(records)),
        )
    return txn.read(LISTED_FILES)
