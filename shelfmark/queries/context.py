"""Shared settings and temporary site setup for the built-in queries."""

from dataclasses import replace

from shelfmark.plans.poll import Poll
from shelfmark.plans.site import Site
from shelfmark.schemas import Table
from shelfmark.settings import Settings
from shelfmark.sources.tables import TableFolder
from shelfmark.workspace import new_scratch_folder

SETTINGS = Settings(admins=("admin1@portal.example", "admin2@portal.example"))


def trial_site(source: TableFolder, *tables: Table, **overrides) -> Site:
    """Create a temporary site in shared scratch space, seeded with ``tables`` from ``source``."""
    site = Site(
        source.spark,
        new_scratch_folder(source.spark, "site"),
        replace(SETTINGS, **overrides),
    )
    site.adopt(source, tables)
    return site


def get_latest_poll(source: TableFolder) -> Poll:
    """Return the latest poll in the listing table of ``source``."""
    return Poll(source.listing, SETTINGS)
