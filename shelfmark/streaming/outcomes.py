"""Streaming updates of version flags and daily health metrics from validation and import results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from shelfmark.distributed.joins import lookup_join, prefilter
from shelfmark.functions.labels import IMPORT, VALIDATION, is_success
from shelfmark.operators.outcomes import daily_counts
from shelfmark.plans.site import Site
from shelfmark.schemas import APPLIED_OUTCOMES, DAILY_OUTCOMES, OUTCOMES, VERSIONS
from shelfmark.sources.store import Transaction
from shelfmark.sources.tables import Tables
from shelfmark.streaming.runner import follow
from shelfmark.workspace import run_in_parallel, materialize

# The version flag that each kind of outcome sets.
FLAG_COLUMN_BY_KIND = {VALIDATION: "passes_validation", IMPORT: "loads_successfully"}

OUTCOME_KEY = ["kind", "id"]


def follow_flags(
    site: Site, outcomes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record incoming outcomes and set each version's flags from its highest outcome ids."""
    return follow(site, "flags", outcomes, merge_outcomes, interval)


def merge_outcomes(site: Site, outcomes: DataFrame) -> None:
    """Append new outcomes and update the affected version flags in one transaction."""
    with site.state.begin() as txn:
        new_outcomes = lookup_join(
            outcomes, txn.outcomes, OUTCOME_KEY, "left_anti"
        ).dropDuplicates(OUTCOME_KEY)
        run_in_parallel(
            site.spark,
            lambda: txn.append(OUTCOMES, new_outcomes),
            lambda: _merge_flags(txn, _get_latest_outcomes(outcomes)),
        )


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per version and kind as ``new_<kind>_id`` and ``<kind>_success``."""
    success = is_success(col("status_code"))
    aggregates = []
    for kind in FLAG_COLUMN_BY_KIND:
        id_of_kind = when(col("kind") == kind, col("id"))
        aggregates.append(F.max(id_of_kind).alias(f"new_{kind}_id"))
        aggregates.append(max_by(success, id_of_kind).alias(f"{kind}_success"))
    return outcomes.groupBy("study_version_id").agg(*aggregates)


def _merge_flags(txn: Transaction, latest_outcomes: DataFrame) -> None:
    """Upsert the flags and ids of outcomes that are newer than those already applied."""
    any_newer, updates = lit(False), {}
    for kind, flag in FLAG_COLUMN_BY_KIND.items():
        new_id = col(f"new_{kind}_id")
        applied_id = col(f"{kind}_id")
        is_newer = new_id.isNotNull() & (applied_id.isNull() | (new_id > applied_id))
        any_newer |= is_newer
        updates[flag] = when(is_newer, col(f"{kind}_success")).otherwise(col(flag))
        updates[f"{kind}_id"] = greatest(new_id, applied_id)

    applied_outcomes = prefilter(
        txn.read(APPLIED_OUTCOMES), latest_outcomes, "study_version_id"
    )
    updated_versions = materialize(
        latest_outcomes.join(txn.versions, expr("id = study_version_id"))
        .join(applied_outcomes, "study_version_id", "left")
        .filter(any_newer)
        .withColumns(updates)
    )
    run_in_parallel(
        txn.spark,
        lambda: txn.upsert(VERSIONS, updated_versions),
        lambda: txn.upsert(APPLIED_OUTCOMES, updated_versions),
    )


def get_flags_with_source_ids(state: Tables) -> DataFrame:
    """Return each version's two result flags with the ids of the streamed outcomes that set them."""
    versions = state.versions.withColumnRenamed("id", "study_version_id")
    return versions.join(
        state.read(APPLIED_OUTCOMES), "study_version_id", "left"
    ).select(
        "study_version_id",
        "validation_id",
        "passes_validation",
        "import_id",
        "loads_successfully",
    )


def follow_daily_counts(
    site: Site, outcomes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps the ``daily_outcomes`` table up to date.

    The aggregation state has one row per kind and day. That is small enough to retain indefinitely,
    so there is no watermark and late rows are never dropped. Each batch emits totals rather than
    increments, so replaying a batch does not double-count.
    """

    def upsert_totals(site: Site, totals: DataFrame) -> None:
        with site.state.begin() as txn:
            txn.upsert(DAILY_OUTCOMES, totals)

    return follow(
        site,
        "daily",
        daily_counts(outcomes),
        upsert_totals,
        interval,
        output_mode="update",
    )
