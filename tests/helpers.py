"""Test data builders and pure-Python reference implementations of the hashes."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.plans.site import Site
from shelfmark.schemas import (
    BODIES,
    CATALOG_TABLES,
    LISTING,
    PORTAL_TABLES,
    SHEET,
    Table,
)

INPUT_TABLES = (LISTING, BODIES, SHEET, *CATALOG_TABLES, *PORTAL_TABLES)


def block_hash(body: bytes, block_bytes: int = 4 * 1024 * 1024) -> str:
    hasher = hashlib.sha256()
    for start in range(0, len(body), block_bytes):
        hasher.update(hashlib.sha256(body[start : start + block_bytes]).digest())
    return hasher.hexdigest()


def fingerprint(files: Mapping[str, bytes]) -> str:
    versioned_paths = [path for path in files if path.split("/")[-1] != "access.txt"]
    entries = sorted(
        (path + block_hash(files[path])).encode() for path in versioned_paths
    )
    return hashlib.sha256(b"".join(entries)).hexdigest()


def get_stored_path(body: bytes) -> str:
    return f"/importer/files/{block_hash(body)}"


def timestamp_for_day(day_offset: int) -> datetime:
    return datetime(2024, 3, 8, 5, 45, 0, 123456, tzinfo=UTC) + timedelta(
        days=day_offset
    )


def meta(identifier: str) -> bytes:
    return f"type_of_cancer: test\ncancer_study_identifier: {identifier}\n".encode()


def make_poll_rows(
    poll: int, files: Mapping[str, bytes] | Iterable[tuple[str, bytes]]
) -> list[tuple]:
    """Build the listing rows for poll number ``poll`` from share paths and their file bodies."""
    pairs = files.items() if isinstance(files, Mapping) else files
    return [
        (
            1000 * poll + n,
            timestamp_for_day(poll),
            "file",
            path,
            block_hash(body),
            timestamp_for_day(0),
            len(body),
        )
        for n, (path, body) in enumerate(pairs)
    ]


def make_body_rows(bodies: Iterable[bytes]) -> list[tuple]:
    return [(get_stored_path(body), body) for body in dict.fromkeys(bodies)]


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, values: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL schema string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, values), schema)


def populate_site(site: Site, tables: Mapping[Table, Iterable[tuple]]) -> None:
    """Overwrite the given tables in a site's state in one transaction."""
    with site.state.begin() as txn:
        for table, values in tables.items():
            txn.replace(table, make_df(site.spark, table, values))


def write_tables(folder: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table.schema, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def _to_arrow_table(schema: StructType, values: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for table in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))
    assert (
        list(actual_counts - expected_counts),
        list(expected_counts - actual_counts),
    ) == ([], [])


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_files(df: DataFrame, column: str) -> int:
    """Count the files that remain after pruning in the scans that read ``column``."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if column in scan.schema().fieldNames()
    )
