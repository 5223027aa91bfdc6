"""Operators for studies and organisations. Organisations are derived from the studies table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from shelfmark.distributed.joins import skew_join
from shelfmark.distributed.ordering import add_row_number
from shelfmark.operators.integrity import select_distinct_values
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.workspace import run_in_parallel


def orgs(studies: DataFrame) -> DataFrame:
    """Return the ``org_name`` and ``org_id`` of every organisation."""
    return studies.groupBy("org_name").agg(expr("min(org_id) AS org_id"))


def find_new_orgs(listed: DataFrame, studies: DataFrame, last_org_id: int) -> DataFrame:
    """Return the new organisations among the listed studies, with ids assigned in name order."""
    study_counts = listed.groupBy("org_name").agg(expr("count(*) AS study_count"))
    new_orgs = study_counts.join(orgs(studies), "org_name", "left_anti")
    return add_row_number(new_orgs, ["org_name"], "org_id", after=last_org_id)


def reconcile_studies(
    listed: DataFrame, studies: DataFrame, retire_vanished_orgs: bool = False
) -> DataFrame:
    """Compare the listed studies with the existing ones and assign an ``action`` to each.

    A study is available while it is listed. If its whole organisation is missing from the listing,
    its availability is unchanged unless ``retire_vanished_orgs`` is set.
    """
    existing = studies.selectExpr(
        "id AS known_id", "org_id", *STUDY_KEY, "available AS was_available"
    )
    joined = existing.join(
        listed.selectExpr(*STUDY_KEY, "true AS listed"), STUDY_KEY, "full"
    )
    listed_orgs = listed.groupBy("org_name").agg(expr("count(*) > 0 AS org_listed"))
    fallback = lit(False) if retire_vanished_orgs else col("was_available")
    available = when(col("org_listed"), isnotnull("listed")).otherwise(fallback)
    return (
        skew_join(joined, listed_orgs, "org_name", "left")
        .withColumn("available", available)
        .selectExpr(
            *STUDY_KEY,
            "known_id",
            "org_id",
            "was_available",
            "available",
            """CASE WHEN known_id IS NULL THEN 'insert'
                    WHEN available <=> was_available THEN 'unchanged'
                    WHEN available THEN 'mark_available'
                    ELSE 'mark_unavailable' END AS action""",
            "org_listed IS NOT NULL AS org_listed",
        )
    )


def get_study_upserts(
    reconciled: DataFrame, studies: DataFrame, last_study_id: int, last_org_id: int
) -> DataFrame:
    """Return the rows to insert or update in the studies table after a reconciliation."""
    new_studies = reconciled.filter("action = 'insert'").select(*STUDY_KEY, "available")
    with_ids, new_orgs = run_in_parallel(
        studies.sparkSession,
        lambda: add_row_number(new_studies, STUDY_KEY, "id", after=last_study_id),
        lambda: find_new_orgs(new_studies, studies, last_org_id).drop("study_count"),
    )
    inserts = skew_join(with_ids, orgs(studies).unionByName(new_orgs), "org_name")
    updates = reconciled.filter("action IN ('mark_available', 'mark_unavailable')")
    return updates.selectExpr(
        "known_id AS id", "org_id", *STUDY_KEY, "available"
    ).unionByName(inserts)


def filter_studies_by_org(
    studies: DataFrame,
    org_names: DataFrame | None = None,
    available: bool | None = None,
) -> DataFrame:
    """Filter studies by organisation and availability. A filter set to ``None`` is skipped."""
    if available is not None:
        studies = studies.filter(col("available") == available)
    if org_names is None:
        return studies
    return skew_join(
        studies, select_distinct_values(org_names, "org_name"), "org_name", "left_semi"
    )


def count_by_org(studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Count versions and total, loaded and empty studies per organisation and availability."""
    per_study = versions.groupBy(col("study_id").alias("id")).agg(
        expr("count(*) AS versions"), expr("bool_or(currently_loaded) AS loaded")
    )
    return (
        studies.join(per_study, "id", "left")
        .groupBy("org_name", "available")
        .agg(
            expr("count(*) AS study_count"),
            expr("coalesce(sum(versions), 0) AS version_count"),
            expr("count_if(loaded) AS loaded_studies"),
            expr("count_if(versions IS NULL) AS empty_studies"),
        )
    )
