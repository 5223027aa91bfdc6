"""Expose a site's tables as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.operators.dashboards import second_level, top_level
from shelfmark.operators.loading import filter_by_kind
from shelfmark.operators.studies import orgs
from shelfmark.schemas import CATALOG_TABLES, get_declared_tables
from shelfmark.sources.store import Snapshot


def create_views(snapshot: Snapshot) -> list[str]:
    """Register a snapshot's tables and the derived views as temp views, and return their names.

    Slashes in table names become underscores, as in ``quarantine_listing_entries``.
    """
    tables = [
        table
        for table in get_declared_tables()
        if snapshot.has(table) or table in CATALOG_TABLES
    ]
    views = {
        table.name.replace("/", "_"): snapshot.read(table) for table in tables
    } | _build_derived_views(snapshot)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def _build_derived_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    outcomes = snapshot.outcomes.withColumn("success", is_success(col("status_code")))
    return {
        "orgs": orgs(snapshot.studies),
        "validations": filter_by_kind(outcomes, VALIDATION).drop("kind"),
        "imports": filter_by_kind(outcomes, IMPORT).drop("kind"),
        "top_level_dashboard": top_level(snapshot.studies, snapshot.versions),
        "second_level_dashboard": second_level(snapshot.versions, snapshot.outcomes),
    }
