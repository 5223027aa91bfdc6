"""Reports on metadata files and the study identifiers they declare."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import metadata
from shelfmark.queries.context import SETTINGS
from shelfmark.sources.content import TableContent
from shelfmark.sources.tables import TableFolder

FILE_TEXTS_SQL = """
SELECT id AS file_id, text
FROM catalog_files
JOIN (SELECT stored_path, try(decode(body)) AS text FROM stored_bodies) USING (stored_path)
WHERE text IS NOT NULL
"""

LINES_SQL = r"regexp_extract_all(text, '[^\r\n]+')"

EDGE_SPACE_SQL = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"

# DuckDB's case mapping is one-to-one, so handle the common exception (sharp s to SS) explicitly.
AUTHORITY_SQL = "'portal:' || upper(replace(identifier, 'ß', 'ss'))"


def meta_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all metadata files into key-value pairs.

    For values containing colons, ``value_full`` concatenates all colon-separated parts and
    ``value_short`` keeps only the first.
    """
    tables = TableFolder(spark, folder)
    return metadata.meta_entries(tables.version_files, tables.files, tables.bodies)


META_ENTRIES_SQL = f"""
WITH meta_files AS (
    SELECT file_id, {LINES_SQL} AS lines FROM ({FILE_TEXTS_SQL})
    WHERE file_id IN (
        SELECT file_id FROM study_version_files WHERE lower(file_path) LIKE '%meta%')),
split AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no,
           string_split(unnest(lines), ':') AS parts
    FROM meta_files)
SELECT file_id, parts[1] AS meta_key,
       CASE WHEN len(parts) > 1 THEN list_aggregate(parts[2:], 'string_agg', '') END AS value_full,
       parts[2] AS value_short,
       count(*) OVER same_key AS line_count
FROM split
WINDOW same_key AS (PARTITION BY file_id, parts[1])
QUALIFY line_no = max(line_no) OVER same_key
"""


def version_meta_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's study metadata file and the identifier it declares."""
    tables = TableFolder(spark, folder)
    version_ids = tables.versions.selectExpr("id AS study_version_id")
    return get_all_meta_files(tables).join(version_ids, "study_version_id")


def get_all_meta_files(tables: TableFolder) -> DataFrame:
    """Return the study metadata file for every version ID that has files."""
    return metadata.get_version_meta_files(
        tables.version_files, tables.files, TableContent(tables.bodies).facts_of
    )


VERSION_META_FILE_SQL = f"""
WITH entries AS ({META_ENTRIES_SQL}),
described AS (
    SELECT file_id, nullif(regexp_replace(value_short, {EDGE_SPACE_SQL}, '', 'g'), '') AS identifier
    FROM entries
    WHERE meta_key = 'cancer_study_identifier'
      AND file_id IN (SELECT file_id FROM entries WHERE meta_key = 'type_of_cancer'))
SELECT study_version_id, file_path, file_id, identifier
FROM study_version_files JOIN described USING (file_id)
WHERE lower(file_path) LIKE '%meta%' AND study_version_id IN (SELECT id FROM study_versions)
QUALIFY row_number() OVER (PARTITION BY study_version_id ORDER BY file_path) = 1
"""


def identifier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find studies that declare the same portal identifier and so would share data and grants."""
    tables = TableFolder(spark, folder)
    return metadata.identifier_conflicts(
        tables.studies,
        tables.versions,
        get_all_meta_files(tables),
        SETTINGS.authority_prefix,
    )


IDENTIFIER_CONFLICTS_SQL = f"""
SELECT s.id AS study_id, org_name, study_name, identifier, {AUTHORITY_SQL} AS authority,
       count(*) OVER (PARTITION BY {AUTHORITY_SQL}) AS claimants
FROM studies s
JOIN (SELECT study_id, max(id) AS study_version_id FROM study_versions GROUP BY ALL) newest
    ON newest.study_id = s.id
JOIN ({VERSION_META_FILE_SQL}) USING (study_version_id)
WHERE identifier IS NOT NULL
QUALIFY claimants > 1
"""
