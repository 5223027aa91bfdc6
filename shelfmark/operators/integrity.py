"""Table-level integrity checks for unique, foreign key and not-null constraints.

Each check takes a mapping from table to DataFrame and skips constraints on tables not in it.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfmark.distributed.groups import count_by_key
from shelfmark.distributed.joins import prefilter
from shelfmark.schemas import (
    ACCESS_LOG,
    FILES,
    GRANTS,
    MIGRATED_ORGS,
    OUTCOMES,
    STUDIES,
    VERSION_FILES,
    VERSIONS,
    Table,
)

TableFrames = Mapping[Table, DataFrame]


class KeyConstraint(NamedTuple):
    """A unique constraint or, if ``parent`` is set, a foreign key referencing the parent's id."""

    table: Table
    columns: tuple[str, ...]
    parent: Table | None = None

    @property
    def kind(self) -> str:
        return "foreign_key" if self.parent else "unique"

    @property
    def key_columns(self) -> str:
        return ",".join(self.columns)


_CORE_KEYS = (
    KeyConstraint(FILES, ("id",)),
    KeyConstraint(FILES, ("content_hash",)),
    KeyConstraint(STUDIES, ("id",)),
    KeyConstraint(VERSIONS, ("id",)),
    KeyConstraint(VERSIONS, ("study_id", "aggregate_hash")),
    KeyConstraint(VERSION_FILES, ("study_version_id", "file_path")),
    KeyConstraint(ACCESS_LOG, ("id",)),
    KeyConstraint(ACCESS_LOG, ("study_id", "file_id")),
    KeyConstraint(OUTCOMES, ("kind", "id")),
)

# Unique keys enforced on every commit. The share identifies a study by org name and study name.
ENFORCED_KEYS = (*_CORE_KEYS, KeyConstraint(STUDIES, ("org_name", "study_name")))

# Unique keys included in reports. Duplicates in the last three can be harmless: an imported
# catalogue may map two names to one organisation, the same content can exist at two paths, and
# the grants table has external writers.
REPORTED_KEYS = (
    *_CORE_KEYS,
    KeyConstraint(STUDIES, ("org_id", "study_name")),
    KeyConstraint(VERSION_FILES, ("study_version_id", "file_id")),
    KeyConstraint(GRANTS, ("email", "authority")),
)

FOREIGN_KEYS = (
    KeyConstraint(VERSIONS, ("study_id",), parent=STUDIES),
    KeyConstraint(ACCESS_LOG, ("study_id",), parent=STUDIES),
    KeyConstraint(VERSION_FILES, ("study_version_id",), parent=VERSIONS),
    KeyConstraint(OUTCOMES, ("study_version_id",), parent=VERSIONS),
    KeyConstraint(VERSION_FILES, ("file_id",), parent=FILES),
    KeyConstraint(ACCESS_LOG, ("file_id",), parent=FILES),
)

# Organisations only have their own table while a catalogue is being migrated.
_ORG_CONSTRAINTS = (
    KeyConstraint(MIGRATED_ORGS, ("id",)),
    KeyConstraint(STUDIES, ("org_id",), parent=MIGRATED_ORGS),
)


def unique_violations(tables: TableFrames) -> DataFrame:
    """Return key values that appear in more than one row."""
    keys = [key for key in REPORTED_KEYS if key.table in tables]
    return _union(_find_duplicate_keys(key, tables[key.table]) for key in keys)


def _find_duplicate_keys(key: KeyConstraint, df: DataFrame) -> DataFrame:
    duplicates = count_by_key(df, key.columns).filter("count > 1")
    first, second = _value(key.columns)
    return duplicates.selectExpr(
        f"'{key.table.name}' AS table_name",
        f"'{key.key_columns}' AS key_columns",
        f"{first} AS value_1",
        f"{second} AS value_2",
        "count AS row_count",
    )


def fk_violations(tables: TableFrames) -> DataFrame:
    """Return foreign key values that are missing from the parent table."""
    keys = [key for key in FOREIGN_KEYS if key.table in tables and key.parent in tables]
    references = _union(
        tables[key.table].select(
            lit(key.table.name).alias("child_table"),
            lit(key.key_columns).alias("child_column"),
            lit(key.parent.name).alias("parent"),
            col(key.key_columns).alias("id"),
        )
        for key in keys
    )
    parent_ids = _union(
        tables[parent].select(lit(parent.name).alias("parent"), "id")
        for parent in dict.fromkeys(key.parent for key in keys)
    )
    return (
        _count_by(references, references.columns)
        .join(parent_ids, ["parent", "id"], "left_anti")
        .selectExpr("child_table", "child_column", "id AS missing_id", "row_count")
    )


def find_null_violations(tables: TableFrames) -> DataFrame:
    """Return the required columns that contain nulls, with their null counts."""
    nulls = _union(_find_null_cells(table, df) for table, df in tables.items())
    return _count_by(nulls, nulls.columns)


def _find_null_cells(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per null value in a required column.

    The filter is pushed down, so the scan can use Parquet null counts to skip a clean table.
    """
    name_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in table.required
    )
    return df.filter(
        " OR ".join(f"{name} IS NULL" for name in table.required)
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"explode(array_compact(array({name_exprs}))) AS column_name",
    )


def find_new_row_violations(added: TableFrames, earlier: TableFrames) -> DataFrame:
    """Return violations of enforced constraints caused by appending ``added`` to ``earlier``.

    Violations among existing rows alone are ignored, or one bad row would block all later writes.
    """
    null_violations = find_null_violations(added).selectExpr(
        "'required' AS rule",
        "table_name",
        "column_name AS key_columns",
        "'' AS value_1",
        "'' AS value_2",
        "row_count",
    )
    return null_violations.unionByName(_find_key_violations(added, earlier))


def _find_key_violations(added: TableFrames, earlier: TableFrames) -> DataFrame:
    """Check all unique and foreign key constraints together.

    ``claims`` marks the values to check for a new row: its unique keys must occur only once, and
    its foreign keys must exist in the parent table. Existing rows are only shuffled if they may
    match one of those values. Large tables are first aggregated on the numeric key ``number``, so
    string values are only shuffled for potential violations.
    """
    rules = [rule for rule in ENFORCED_KEYS + FOREIGN_KEYS if rule.table in added]
    rules += _ORG_CONSTRAINTS if MIGRATED_ORGS in added else ()
    rule_no = col("rule_no")
    value_columns = ["rule_no", "value_1", "value_2"]
    key_values = _explode_key_values(rules, added, are_new=True)
    earlier_rule_nos = [
        i for i, rule in enumerate(rules) if (rule.parent or rule.table) in earlier
    ]
    if earlier_rule_nos:
        values_to_check = key_values.filter("claims").filter(
            rule_no.isin(earlier_rule_nos)
        )
        existing_values = _explode_key_values(rules, earlier, are_new=False)
        key_values = key_values.unionByName(
            prefilter(existing_values, values_to_check, "number")
        )
    key_values = key_values.filter("value_1 IS NOT NULL")

    rule_columns = {
        "rule": lit([rule.kind for rule in rules])[rule_no],
        "table_name": lit([rule.table.name for rule in rules])[rule_no],
        "key_columns": lit([rule.key_columns for rule in rules])[rule_no],
    }

    def find_violations(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(
                expr("count_if(holds) AS holders"),
                expr("count_if(claims) AS claimants"),
            )
            .filter("claimants > 0 AND holders != 1")
            .withColumns(rule_columns)
            .filter("rule = 'unique' OR holders = 0")
            .withColumn("row_count", greatest("holders", "claimants"))
            .drop("rule_no", "holders", "claimants")
        )

    return find_violations(
        prefilter(
            key_values, find_violations(key_values, "rule_no", "number"), "number"
        ),
        *value_columns,
    )


def _explode_key_values(
    rules: Sequence[KeyConstraint], tables: TableFrames, are_new: bool
) -> DataFrame:
    """Unpivot each row into one key value per applicable rule, scanning each table once.

    ``holds`` marks a row's own unique key or id, and ``claims`` marks a value to check.
    ``number`` is a hash for unique keys, where a collision can't hide a duplicate. For foreign
    keys it is the id itself, since a collision with another parent id could hide an orphan.
    """
    dfs = []
    for table, df in tables.items():
        stack_rows = []
        for rule_no, rule in enumerate(rules):
            if rule.parent is table:
                stack_rows.append((rule_no, *_value(["id"]), True, False))
            elif rule.table is table and not rule.parent:
                stack_rows.append((rule_no, *_value(rule.columns), True, are_new))
            elif rule.table is table and are_new:
                stack_rows.append((rule_no, *_value(rule.columns), False, True))
        if stack_rows:
            stack_args = ", ".join(str(cell) for row in stack_rows for cell in row)
            stacked = df.selectExpr(f"stack({len(stack_rows)}, {stack_args})")
            dfs.append(stacked.toDF("rule_no", "value_1", "value_2", "holds", "claims"))
    is_foreign_key = col("rule_no").isin(
        [i for i, rule in enumerate(rules) if rule.parent]
    )
    parent_id = when(is_foreign_key, col("value_1").try_cast("long"))
    key_hash = xxhash64("rule_no", "value_1", "value_2")
    return _union(dfs).withColumn("number", coalesce(parent_id, key_hash))


def column_profile(tables: TableFrames) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in one pass per table."""
    profiles = _union(_profile_table(table, df) for table, df in tables.items())
    return profiles.selectExpr("*", "required AND null_count > 0 AS violated")


def _profile_table(table: Table, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
            lit(name in table.required).alias("required"),
        )
        for name in table.columns
    ]
    aggregated = df.agg(array(column_stats).alias("profile"))
    return aggregated.select(lit(table.name).alias("table_name"), inline("profile"))


def select_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct values as a DataFrame for joining, without collecting them."""
    return df.select(column).distinct()


def get_max_ids(tables: TableFrames) -> dict[str, int]:
    """Return the maximum id in use for each table name and for ``orgs``, or 0 if there is none.

    Dangling foreign keys are included so that a new row can't reuse an id that orphans reference.
    """
    id_sources = [
        (table, "id", table.name) for table in (FILES, STUDIES, VERSIONS, ACCESS_LOG)
    ]
    id_sources += [
        (key.table, key.key_columns, key.parent.name) for key in FOREIGN_KEYS
    ]
    id_sources += [(STUDIES, "org_id", "orgs"), (MIGRATED_ORGS, "id", "orgs")]
    ids = _union(
        df.selectExpr(
            [
                f"{column} AS {entity}"
                for source, column, entity in id_sources
                if source is table
            ]
        )
        for table, df in tables.items()
    )
    max_ids = dict(zip(ids.columns, ids.groupBy().max().first()))
    return {entity: max_ids.get(entity) or 0 for _, _, entity in id_sources}


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(expr("count(*) AS row_count"))


def _value(columns: Sequence[str]) -> tuple[str, str]:
    """Return two SQL string expressions for a key. The second is ``''`` for a single column."""
    first, *rest = (f"string({column})" for column in columns)
    return first, rest[0] if rest else "''"


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
