"""Jobs and reports on the portal's users and grants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfmark.distributed.joins import skew_join
from shelfmark.operators import grants, metadata, users
from shelfmark.operators.grants import GRANT
from shelfmark.plans import portal_sync
from shelfmark.queries.access import ALLOWED_EMAILS_SQL
from shelfmark.queries.catalog import LOADED_STUDIES_SQL
from shelfmark.queries.context import SETTINGS, trial_site
from shelfmark.queries.metadata import (
    AUTHORITY_SQL,
    VERSION_META_FILE_SQL,
    get_all_meta_files,
)
from shelfmark.schemas import (
    ACCESS_LOG,
    APPROVAL_MARKS,
    FILES,
    GRANTS,
    PORTAL_TABLES,
    STUDIES,
    USERS,
    VERSION_FILES,
    VERSIONS,
)
from shelfmark.sources.content import TableContent
from shelfmark.sources.tables import TableFolder
from shelfmark.workspace import materialize

LOADED_AUTHORITIES_SQL = f"""
SELECT study_id, available, {AUTHORITY_SQL} AS authority
FROM ({LOADED_STUDIES_SQL}) JOIN ({VERSION_META_FILE_SQL}) USING (study_version_id)
WHERE identifier IS NOT NULL
"""

WANTED_GRANTS_SQL = f"""
SELECT DISTINCT email, authority
FROM ({LOADED_AUTHORITIES_SQL}) JOIN ({ALLOWED_EMAILS_SQL}) USING (study_id)
"""

PORTAL_AUTHORITIES_SQL = f"""
SELECT DISTINCT {AUTHORITY_SQL} AS authority, user_groups
FROM (SELECT cancer_study_identifier AS identifier, user_groups FROM portal_studies)
WHERE identifier IS NOT NULL
"""

PUBLIC_AUTHORITIES_SQL = f"""
SELECT list(authority) FROM ({PORTAL_AUTHORITIES_SQL}) WHERE user_groups = 'PUBLIC'
"""


def auth_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Grant each loaded study to the administrators and all users in its latest access file."""
    return _sync_grants(TableFolder(spark, folder))


AUTH_SYNC_SQL = f"""
SELECT DISTINCT email, authority, 'kept' AS action FROM portal_authorities
UNION ALL
SELECT *, 'granted' FROM (FROM ({WANTED_GRANTS_SQL}) EXCEPT FROM portal_authorities)
"""


def auth_sync_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild grants for loaded studies, revoking those of users removed from an access file."""
    return _sync_grants(TableFolder(spark, folder), full_refresh=True)


AUTH_SYNC_FULL_REFRESH_SQL = f"""
WITH wanted AS ({WANTED_GRANTS_SQL}),
afterwards AS (
    FROM portal_authorities WHERE authority NOT IN (SELECT authority FROM wanted) UNION FROM wanted)
SELECT *, 'kept' AS action FROM (FROM afterwards INTERSECT FROM portal_authorities)
UNION ALL
SELECT *, 'granted' FROM (FROM afterwards EXCEPT FROM portal_authorities)
UNION ALL
SELECT *, 'revoked' FROM (FROM portal_authorities EXCEPT FROM afterwards)
"""


def _sync_grants(tables: TableFolder, **overrides: bool) -> DataFrame:
    required_tables = FILES, STUDIES, VERSIONS, VERSION_FILES, ACCESS_LOG, GRANTS
    site = trial_site(tables, *required_tables, **overrides)
    portal_sync.sync_portal(site, TableContent(tables.bodies), sheet=None)
    return grants.compare_grants(tables.grants, site.state.read(GRANTS))


def missing_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the grants a sync would add, flagging those a substring check would skip."""
    tables = TableFolder(spark, folder)
    access_lists = portal_sync.authority_lists(
        tables, TableContent(tables.bodies), SETTINGS
    )
    desired_grants = portal_sync.wanted_grants(access_lists, SETTINGS)
    missing = materialize(grants.missing_grants(desired_grants, tables.grants))
    return grants.mark_loosely_held(missing, tables.grants, SETTINGS.authority_prefix)


MISSING_GRANTS_SQL = f"""
SELECT email, authority,
       EXISTS (FROM portal_authorities held
               WHERE held.email = m.email AND held.authority LIKE '%' || m.authority[8:] || '%')
           AS loosely_held
FROM (FROM ({WANTED_GRANTS_SQL}) EXCEPT FROM portal_authorities) m
"""


def auth_sync_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Sync grants, skipping any where the user has an authority containing the study identifier."""
    return _sync_grants(TableFolder(spark, folder), loose_grant_check=True)


AUTH_SYNC_LOOSE_SQL = f"""
SELECT DISTINCT email, authority, 'kept' AS action FROM portal_authorities
UNION ALL
SELECT email, authority, 'granted' FROM ({MISSING_GRANTS_SQL}) WHERE NOT loosely_held
"""


def revoke_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Revoke grants for withdrawn studies, and report others a wildcard delete would match."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, FILES, STUDIES, VERSIONS, VERSION_FILES, GRANTS)
    with site.state.begin() as txn:
        targets = portal_sync.revoke_withdrawn(
            txn, TableContent(tables.bodies), site.settings
        )
    return (
        skew_join(
            tables.grants,
            grants.lookalike_authorities(targets, tables.grants),
            "authority",
        )
        .groupBy(*GRANT, expr("if(exact, 'revoked', 'lookalike') AS action"))
        .agg(expr("count(*) AS copies"))
    )


REVOKE_STUDIES_SQL = f"""
WITH targets AS (SELECT authority AS target FROM ({LOADED_AUTHORITIES_SQL}) WHERE NOT available)
SELECT email, authority,
       CASE WHEN authority IN (FROM targets) THEN 'revoked' ELSE 'lookalike' END AS action,
       count(*) AS copies
FROM portal_authorities
WHERE EXISTS (FROM targets WHERE authority LIKE target)
GROUP BY email, authority
"""


def public_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing public study grants for all enabled portal users, and return the new grants."""
    site = trial_site(TableFolder(spark, folder), *PORTAL_TABLES)
    with site.state.begin() as txn:
        return portal_sync.grant_public_studies(txn, txn.users, site.settings)


PUBLIC_GRANTS_SQL = f"""
SELECT email, unnest(({PUBLIC_AUTHORITIES_SQL})) AS authority FROM portal_users WHERE enabled
EXCEPT FROM portal_authorities
"""


def portal_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each grant is effective, with the reason if it is not."""
    tables = TableFolder(spark, folder)
    return grants.audit_grants(
        tables.grants, tables.users, tables.portal_studies, SETTINGS.authority_prefix
    )


PORTAL_ACCESS_AUDIT_SQL = f"""
SELECT g.email, authority, copies, user_name,
       CASE WHEN u.email IS NULL THEN 'no_user'
            WHEN NOT coalesce(enabled, false) THEN 'disabled'
            WHEN authority NOT IN (SELECT authority FROM ({PORTAL_AUTHORITIES_SQL})) THEN 'no_study'
            ELSE 'effective' END AS status
FROM (SELECT *, count(*) AS copies FROM portal_authorities GROUP BY ALL) g
LEFT JOIN portal_users u ON u.email = g.email
"""


def user_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users from the sign-up sheet and administrator list, and add public study grants."""
    tables = TableFolder(spark, folder)
    site = trial_site(tables, *PORTAL_TABLES)
    with site.state.begin() as txn:
        records = portal_sync.review_sheet(txn, tables.sheet, site.settings)
        new_grants = portal_sync.apply_user_records(txn, records, site.settings)
    new_grant_counts = new_grants.groupBy("email").agg(expr("count(*) AS public_added"))
    return (
        site.state.read(USERS)
        .join(records.select("email", "action"), "email", "left")
        .join(new_grant_counts, "email", "left")
        .fillna({"action": "keep", "public_added": 0})
    )


LAST_SIGN_UPS_SQL = """
SELECT email_address AS email, concat(first_name, ' ', last_name) AS user_name,
       approved IS NOT DISTINCT FROM 'Yes' AS enabled, row_no
FROM user_sheet WHERE email_address <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY email_address)
"""

USER_RECORDS_SQL = f"""
SELECT email, user_name, enabled FROM ({LAST_SIGN_UPS_SQL})
UNION ALL
SELECT email, email, true FROM (SELECT unnest({list(SETTINGS.admins)}) AS email)
WHERE NOT EXISTS (FROM user_sheet WHERE email_address = email)
"""

DUE_PUBLIC_GRANTS_SQL = f"""
SELECT email, unnest(({PUBLIC_AUTHORITIES_SQL})) AS authority
FROM ({USER_RECORDS_SQL}) WHERE enabled
"""

USER_SYNC_SQL = f"""
WITH records AS ({USER_RECORDS_SQL}),
added AS (FROM ({DUE_PUBLIC_GRANTS_SQL}) EXCEPT FROM portal_authorities)
SELECT r.*,
       CASE WHEN u.email IS NULL THEN 'insert'
            WHEN u.user_name = r.user_name AND u.enabled = r.enabled THEN 'same'
            ELSE 'update' END AS action,
       (SELECT count(*) FROM added WHERE added.email = r.email) AS public_added
FROM records r LEFT JOIN portal_users u ON u.email = r.email
UNION ALL
SELECT *, 'keep', 0 FROM portal_users ANTI JOIN records USING (email)
"""


def approval_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the sign-up sheet cell updates that mark each email as processed."""
    tables = TableFolder(spark, folder)
    signups = users.sign_ups(tables.sheet, SETTINGS.sheet)
    with trial_site(tables).state.begin() as txn:
        return txn.replace(
            APPROVAL_MARKS, users.approval_marks(signups, SETTINGS.sheet.true_value)
        )


APPROVAL_MARKS_SQL = """
SELECT email_address AS email, row_no, 'Yes' AS mark,
       approved_in_portal IS NOT DISTINCT FROM 'Yes' AS already_marked,
       count(*) OVER (PARTITION BY email_address) AS sheet_rows
FROM user_sheet WHERE email_address <> ''
QUALIFY row_no = min(row_no) OVER (PARTITION BY email_address)
"""


def portal_study_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the portal's studies with those flagged as loaded in the catalogue."""
    tables = TableFolder(spark, folder)
    catalog_dfs = tables.studies, tables.versions, get_all_meta_files(tables)
    portal_dfs = tables.portal_studies, tables.grants
    return metadata.reconcile_with_portal(
        *catalog_dfs, *portal_dfs, SETTINGS.authority_prefix
    )


PORTAL_STUDY_RECONCILE_SQL = f"""
WITH claims AS ({LOADED_AUTHORITIES_SQL}),
held AS (
    SELECT {AUTHORITY_SQL} AS authority
    FROM (SELECT cancer_study_identifier AS identifier FROM portal_studies)),
declared AS (SELECT {AUTHORITY_SQL} AS authority FROM ({VERSION_META_FILE_SQL}))
SELECT n.authority[8:] AS identifier,
       (SELECT count(*) FROM held h WHERE h.authority = n.authority) AS portal_rows,
       (SELECT count(*) FROM claims c WHERE c.authority = n.authority) AS loaded_studies,
       (SELECT count(DISTINCT email) FROM portal_authorities g WHERE g.authority = n.authority)
           AS grant_holders,
       CASE WHEN NOT EXISTS (FROM held h WHERE h.authority = n.authority) THEN 'missing'
            WHEN n.authority IN (SELECT authority FROM claims WHERE available IS NOT FALSE)
                THEN 'ok'
            WHEN n.authority IN (SELECT authority FROM claims) THEN 'withdrawn'
            WHEN n.authority IN (FROM declared) THEN 'left_behind'
            ELSE 'foreign' END AS status
FROM (SELECT authority FROM claims UNION FROM held) n
WHERE n.authority IS NOT NULL
"""
