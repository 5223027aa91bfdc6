"""JDBC access to the tables in the portal's SQL database."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.schemas import GRANTS, PORTAL_STUDIES, USERS, Table
from shelfmark.sources.tables import Tables
from shelfmark.workspace import materialize

# Table names in the portal database, and the column names that differ from our schemas.
DATABASE_TABLES = {
    USERS: "users",
    GRANTS: "authorities",
    PORTAL_STUDIES: "cancer_study",
}
DATABASE_COLUMNS = {"user_name": "name", "user_groups": "groups"}

# A retried task may stage its rows twice, so all of these statements tolerate duplicates.
APPLY_STAGED_SQL = (
    """UPDATE users
       SET name = (SELECT MAX(s.user_name) FROM {staged} s WHERE s.email = users.email),
           enabled = (SELECT MAX(s.enabled) FROM {staged} s WHERE s.email = users.email)
       WHERE email IN (SELECT email FROM {staged} WHERE kind = 'user')""",
    """INSERT INTO users (email, name, enabled)
       SELECT DISTINCT email, user_name, enabled FROM {staged} s
       WHERE kind = 'user' AND NOT EXISTS (SELECT 1 FROM users u WHERE u.email = s.email)""",
    """DELETE FROM authorities
       WHERE (email, authority) IN (
           SELECT email, authority FROM {staged} WHERE kind = 'revoked')""",
    """INSERT INTO authorities (email, authority)
       SELECT DISTINCT email, authority FROM {staged} s
       WHERE kind = 'granted' AND NOT EXISTS (
           SELECT 1 FROM authorities a WHERE a.email = s.email AND a.authority = s.authority)""",
)


class PortalDatabase(Tables):
    """Reads the three portal tables with their declared schemas, and writes changes back.

    Args:
        url: JDBC URL. The JDBC driver jar must be on Spark's classpath.
        properties: Connection properties, such as user and password.
        connections: Number of parallel tasks used to read or write a table.
        hash_function: SQL function that hashes text to a non-negative integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        hash_function: str = "CRC32",
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.hash_function = hash_function

    def read(self, table: Table) -> DataFrame:
        # Partition grants by both columns to avoid skew, since an administrator holds many of them.
        partition_columns = ", ".join(
            map(_to_database_column, table.required or list(table.columns)[:1])
        )
        bucket_expr = f"MOD({self.hash_function}(CONCAT_WS(':', {partition_columns})), {self.connections})"
        predicates = [
            f"{bucket_expr} = {bucket_id}" for bucket_id in range(self.connections)
        ]
        return self._select(DATABASE_TABLES[table], predicates).select(
            [
                col(_to_database_column(name)).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            ]
        )

    def apply(self, users: DataFrame, granted: DataFrame, revoked: DataFrame) -> None:
        """Upsert users and insert and delete grants in a single database transaction.

        Executors write the changes to a staging table in parallel, then the database merges them.
        """
        changes = users.selectExpr(
            "'user' AS kind", "email", "user_name", "int(enabled) AS enabled"
        )
        for kind, grants in (("granted", granted), ("revoked", revoked)):
            grant_changes = grants.selectExpr(f"'{kind}' AS kind", "email", "authority")
            changes = changes.unionByName(grant_changes, allowMissingColumns=True)
        staging_table = f"shelfmark_staged_{uuid.uuid4().hex}"
        try:
            self._create(staging_table, materialize(changes))
            self._execute(
                [f"CREATE INDEX {staging_table}_email ON {staging_table} (email)"]
            )
            self._execute(
                statement.format(staged=staging_table) for statement in APPLY_STAGED_SQL
            )
        finally:
            self._execute([f"DROP TABLE IF EXISTS {staging_table}"])

    def _select(self, table_name: str, predicates: list[str]) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=self.properties
        )

    def _create(self, table_name: str, df: DataFrame) -> None:
        writer = df.write.options(
            numPartitions=self.connections, createTableColumnTypes=key_column_types(df)
        )
        writer.jdbc(self.url, table_name, properties=self.properties)

    def _execute(self, statements: Iterable[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def key_column_types(changes: DataFrame) -> str:
    """Return VARCHAR types that fit the longest email and authority, as TEXT can't be indexed."""
    key_columns = "email", "authority"
    max_lengths = changes.select(
        [F.max(F.length(name)) for name in key_columns]
    ).first()
    return ", ".join(
        f"{name} VARCHAR({length or 1})"
        for name, length in zip(key_columns, max_lengths)
    )


def _to_database_column(column: str) -> str:
    return DATABASE_COLUMNS.get(column, column)
