"""Parse metadata files and resolve each study's portal identifier."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, substr

from shelfmark.distributed.joins import skew_join
from shelfmark.functions.labels import authority
from shelfmark.functions.paths import is_meta_path
from shelfmark.functions.text import lines, parse_meta_line
from shelfmark.operators.bodies import parse_texts
from shelfmark.operators.listing import STUDY_KEY
from shelfmark.operators.lookups import get_stored_paths
from shelfmark.operators.versions import loaded_studies, get_latest_versions
from shelfmark.workspace import materialize


def meta_entries(
    version_files: DataFrame, files: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Return one row per metadata file and key, keeping the last value of a duplicate key."""

    def parse_fields(texts: DataFrame) -> DataFrame:
        exploded = texts.select(
            "file_id", posexplode(lines("text")).alias("line_no", "line")
        )
        return exploded.withColumns(parse_meta_line("line")).drop("line")

    meta_paths = get_stored_paths(
        version_files.filter(is_meta_path("file_path")), files
    )
    return (
        parse_texts(meta_paths, bodies, parse_fields)
        .groupBy("file_id", "meta_key")
        .agg(
            expr("max_by(value_full, line_no) AS value_full"),
            expr("max_by(value_short, line_no) AS value_short"),
            expr("count(*) AS line_count"),
        )
    )


def get_version_meta_files(
    version_files: DataFrame, files: DataFrame, get_facts: Callable[..., DataFrame]
) -> DataFrame:
    """Return each version's first study metadata file in path order, with its ``identifier``.

    ``get_facts`` is :meth:`shelfmark.sources.content.Content.facts_of`. It is called only for
    files at metadata paths.
    """
    meta_files = version_files.filter(is_meta_path("file_path"))
    facts = get_facts(
        get_stored_paths(meta_files, files), "is_study_meta", "identifier"
    )
    identifiers = skew_join(
        files, facts.filter("is_study_meta"), "stored_path"
    ).selectExpr("id AS file_id", "identifier")
    return (
        skew_join(meta_files, identifiers, "file_id")
        .groupBy("study_version_id")
        .agg(expr("min(struct(file_path, file_id, identifier)) AS chosen"))
        .select("study_version_id", "chosen.*")
    )


def with_authority(
    versions: DataFrame, meta_files: DataFrame, prefix: str
) -> DataFrame:
    """Add ``identifier`` and ``authority`` by ``study_version_id``, dropping rows without them."""
    authorities = meta_files.filter("identifier IS NOT NULL").select(
        "study_version_id",
        "identifier",
        authority("identifier", prefix).alias("authority"),
    )
    return versions.join(authorities, "study_version_id")


def identifier_conflicts(
    studies: DataFrame, versions: DataFrame, meta_files: DataFrame, prefix: str
) -> DataFrame:
    """Return studies whose latest versions share an authority and would overwrite each other."""
    latest = studies.selectExpr("id AS study_id", *STUDY_KEY).join(
        get_latest_versions(versions), "study_id"
    )
    columns = ["study_id", *STUDY_KEY, "identifier", "authority"]
    authorities = materialize(
        with_authority(latest, meta_files, prefix).select(*columns)
    )
    counts = authorities.groupBy("authority").agg(expr("count(*) AS claimants"))
    return skew_join(authorities, counts.filter("claimants > 1"), "authority").select(
        *columns, "claimants"
    )


def reconcile_with_portal(
    studies: DataFrame,
    versions: DataFrame,
    meta_files: DataFrame,
    portal_studies: DataFrame,
    grants: DataFrame,
    prefix: str,
) -> DataFrame:
    """Reconcile each upper-cased ``identifier`` found in the portal or declared by a loaded study.

    ``status`` is the first that applies: ``missing`` (not in the portal), ``withdrawn`` (none of
    its loaded studies is still on the share), ``ok``, ``left_behind`` (declared only by versions
    that aren't loaded) or ``foreign`` (not in the catalogue). ``grant_holders`` is the number of
    users with a grant for it.

    The inputs are unioned into one aggregation, so hot keys are pre-aggregated before the shuffle.
    """
    loaded_versions = loaded_studies(studies, versions).selectExpr(
        "study_version_id", "available IS NOT FALSE AS still_shared"
    )
    version_identifiers = (
        meta_files.join(
            versions.selectExpr("id AS study_version_id"), "study_version_id"
        )
        .join(loaded_versions, "study_version_id", "left")
        .selectExpr(
            "upper(identifier) AS identifier", "'version' AS source", "still_shared"
        )
    )
    portal_identifiers = portal_studies.selectExpr(
        "upper(cancer_study_identifier)", "'portal'", "NULL"
    )
    grant_identifiers = (
        grants.filter(col("authority").startswith(prefix))
        .select("email", substr("authority", lit(len(prefix) + 1)).alias("identifier"))
        .distinct()
        .selectExpr("identifier", "'grant'", "NULL")
    )
    return (
        version_identifiers.union(portal_identifiers)
        .union(grant_identifiers)
        .groupBy("identifier")
        .agg(
            expr("count_if(source = 'portal') AS portal_rows"),
            expr("count(still_shared) AS loaded_studies"),
            expr("count_if(source = 'grant') AS grant_holders"),
            expr("""CASE WHEN NOT bool_or(source = 'portal') THEN 'missing'
                        WHEN NOT bool_or(still_shared) THEN 'withdrawn'
                        WHEN bool_or(still_shared) THEN 'ok'
                        WHEN bool_or(source = 'version') THEN 'left_behind'
                        ELSE 'foreign' END AS status"""),
        )
        .filter("identifier IS NOT NULL AND portal_rows + loaded_studies > 0")
    )
