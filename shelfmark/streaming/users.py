"""Merge a stream of sign-up rows into the portal's users table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.distributed.joins import lookup_join
from shelfmark.operators.users import sign_ups, user_records
from shelfmark.plans.site import Site
from shelfmark.schemas import APPLIED_SIGN_UPS, USERS
from shelfmark.sources.tables import Tables
from shelfmark.streaming.runner import follow
from shelfmark.workspace import run_in_parallel, materialize


def follow_sign_ups(
    site: Site, sheet: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each user from their highest-numbered sheet row, regardless of arrival order."""

    def get_latest_per_email(batch: DataFrame) -> DataFrame:
        return user_records(sign_ups(batch, site.settings.sheet))

    return follow(site, "sign_ups", sheet, merge_users, interval, get_latest_per_email)


def merge_users(site: Site, records: DataFrame) -> None:
    """Upsert records whose row number is higher than the last one applied for their email."""
    with site.state.begin() as txn:
        applied_sign_ups = txn.read(APPLIED_SIGN_UPS).withColumnRenamed(
            "row_no", "applied_row"
        )
        joined = lookup_join(records, applied_sign_ups, "email", "left")
        newer_records = materialize(
            joined.filter("applied_row IS NULL OR row_no > applied_row")
        )
        run_in_parallel(
            site.spark,
            lambda: txn.upsert(USERS, newer_records),
            lambda: txn.upsert(APPLIED_SIGN_UPS, newer_records),
        )


def get_users_with_source_rows(state: Tables) -> DataFrame:
    """Return each user with the ``row_no`` of the streamed sign-up last applied to them, if any."""
    return state.users.join(state.read(APPLIED_SIGN_UPS), "email", "left")
