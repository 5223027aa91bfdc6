"""The files table, which maps each content hash to the single path where its body is stored.

``body_metadata`` always means the result of :func:`shelfmark.operators.bodies.body_facts`.
"""

from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from shelfmark.distributed.joins import (
    broadcast_join_in_batches,
    join_and_transform_wide,
    skew_join,
)
from shelfmark.distributed.ordering import add_row_number
from shelfmark.errors import CorruptContentError
from shelfmark.functions.hashing import pack_hash, unpack_hash
from shelfmark.functions.paths import content_addressed_path, last_segment
from shelfmark.operators.bodies import body_facts
from shelfmark.operators.integrity import select_distinct_values
from shelfmark.workspace import materialize


def get_file_sizes(files: DataFrame, body_metadata: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``size_bytes`` for each file that has a stored body."""
    return skew_join(files, body_metadata, "stored_path").selectExpr(
        "id AS file_id", "size_bytes"
    )


def verify_files(
    files: DataFrame, body_metadata: DataFrame, strict: bool = False
) -> DataFrame:
    """Verify each catalogued file's hash against its body: ``ok``, ``mismatch`` or ``missing``.

    With ``strict``, the first mismatch raises :class:`~shelfmark.errors.CorruptContentError`.
    """
    if strict:
        body_metadata = _join_catalogued_metadata(files, body_metadata)
    return classify_hashed_files(skew_join(files, body_metadata, "stored_path", "left"))


def classify_hashed_files(hashed: DataFrame) -> DataFrame:
    """Build the ``verify_files`` result from files that already have ``actual_hash`` and a size."""
    return hashed.selectExpr(
        "id AS file_id",
        "content_hash",
        "actual_hash",
        "size_bytes",
        """CASE WHEN actual_hash IS NULL THEN 'missing'
                WHEN actual_hash = content_hash THEN 'ok'
                ELSE 'mismatch' END AS status""",
    )


def materialize_sound(hashed: DataFrame) -> DataFrame:
    """Materialize hashed files, verifying each ``actual_hash`` in the task that computes it.

    A mismatch fails the job early, without scanning the rest of the store, and raises
    :class:`~shelfmark.errors.CorruptContentError`. A missing body doesn't count as a mismatch.
    """
    error_message = concat(
        lit("The body of file "), "id", lit(" doesn't have its hash.")
    )
    is_valid = coalesce("actual_hash", "content_hash").eqNullSafe(col("content_hash"))
    assertion = assert_true(is_valid, error_message).isNull()
    try:
        return materialize(hashed.withColumn("holds", assertion)).drop("holds")
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise CorruptContentError(
            error.getMessageParameters()["errorMessage"]
        ) from error


def _join_catalogued_metadata(files: DataFrame, body_metadata: DataFrame) -> DataFrame:
    """Return verified metadata for catalogued bodies, using broadcast joins to avoid a shuffle."""
    body_hashes = body_metadata.select("stored_path", "actual_hash", "size_bytes")
    batches = map(
        materialize_sound, broadcast_join_in_batches(body_hashes, files, "stored_path")
    )
    return reduce(DataFrame.union, batches).select(*body_hashes.columns).distinct()


def fetch_plan(
    entries: DataFrame, files: DataFrame, body_metadata: DataFrame, download_dir: str
) -> DataFrame:
    """Decide for each hash among a poll's file entries whether to keep, adopt or fetch its body.

    A body is kept if it is intact at its catalogued path, and adopted if an intact copy already
    exists at its content-addressed path in ``download_dir``. ``file_id`` and ``stored_path`` are the
    current catalogue values, and ``is_valid_access`` flags content that is a valid access file.

    The three inputs are unioned and aggregated instead of joined, so partial aggregation merges
    the rows of a hot hash key before any shuffle.
    """
    default_path = content_addressed_path("content_hash", download_dir)
    listed_hashes = entries.select(
        pack_hash("content_hash").alias("key"), "entry_seq", "path_display"
    )
    hashes = (
        listed_hashes.unionByName(
            _locate_content(files, body_metadata, default_path),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            expr("max_by(path_display, entry_seq) AS remote_path"),
            expr("min(entry_seq) AS first_seq"),
            expr("min(file_id) AS file_id"),
            expr("min_by(away_path, file_id) AS away_path"),
            expr("min_by(sound, file_id) AS sound_in_place"),
            expr("bool_or(sound AND away_path IS NULL) AS sound_at_home"),
            expr("bool_or(is_valid_access) AS is_valid_access"),
        )
        .filter("first_seq IS NOT NULL")
        .withColumn("content_hash", unpack_hash(col("key")))
    )
    stored_path = when(isnotnull("file_id"), coalesce("away_path", default_path))
    return hashes.select(
        "content_hash",
        "remote_path",
        expr(
            "if(sound_in_place, 'keep', if(sound_at_home, 'adopt', 'fetch')) AS action"
        ),
        when(col("sound_in_place"), stored_path)
        .otherwise(default_path)
        .alias("target_path"),
        "first_seq",
        "file_id",
        stored_path.alias("stored_path"),
        "is_valid_access",
    )


def get_candidate_paths(
    entries: DataFrame, files: DataFrame, download_dir: str
) -> DataFrame:
    """Return every ``stored_path`` that ``fetch_plan`` checks for each listed ``content_hash``."""
    listed_hashes = entries.select("content_hash").distinct()
    candidate_paths = array_distinct(
        array("stored_path", content_addressed_path("content_hash", download_dir))
    )
    joined = listed_hashes.join(files, "content_hash", "left")
    return joined.select(
        "content_hash", explode(array_compact(candidate_paths)).alias("stored_path")
    )


def _locate_content(
    files: DataFrame, body_metadata: DataFrame, default_path: Column
) -> DataFrame:
    """Return each hash's catalogued and actual locations, flagging intact bodies as ``sound``.

    Nearly all locations are the hash's ``default_path``, so ``away_path`` is set only for the rest.
    """
    catalogued = files.selectExpr(
        "content_hash", "stored_path", "id AS file_id", "false AS sound"
    )
    stored = body_metadata.selectExpr(
        "actual_hash AS content_hash", "stored_path", "is_valid_access", "true AS sound"
    )
    return (
        catalogued.unionByName(stored, allowMissingColumns=True)
        .withColumn("key", pack_hash("content_hash"))
        .groupBy("key", nullif("stored_path", default_path).alias("away_path"))
        .agg(
            expr("min(file_id) AS file_id"),
            expr("bool_or(sound) AS sound"),
            expr("bool_or(is_valid_access) AS is_valid_access"),
        )
    )


def get_file_upserts(plan: DataFrame, last_file_id: int) -> DataFrame:
    """Return the rows that a fetch plan inserts into the files table or updates with a new path.

    New content is assigned IDs in listing order. Moved content keeps its ID, so references from
    existing versions stay valid.
    """
    file_columns = ["content_hash", "target_path AS stored_path"]
    new_files = plan.filter("file_id IS NULL").selectExpr("first_seq", *file_columns)
    inserts = add_row_number(
        new_files, ["first_seq", "content_hash"], "id", after=last_file_id
    )
    updates = plan.filter("target_path != stored_path").selectExpr(
        "file_id AS id", *file_columns
    )
    return updates.unionByName(inserts.drop("first_seq"))


def find_unused_files(
    files: DataFrame, used_ids: DataFrame, used_hashes: DataFrame
) -> DataFrame:
    """Return files not referenced by a ``file_id`` in ``used_ids`` or a hash in ``used_hashes``."""
    return files.join(
        used_ids.selectExpr("file_id AS id").distinct(), "id", "left_anti"
    ).join(used_hashes.select("content_hash").distinct(), "content_hash", "left_anti")


def uncatalogued_bodies(
    bodies: DataFrame, files: DataFrame, poll: DataFrame
) -> DataFrame:
    """Classify uncatalogued bodies as ``damaged``, ``duplicate``, ``wanted`` or ``orphan``.

    An anti join on the path runs first, so the rest of the store is never hashed.
    """
    catalogued_paths = select_distinct_values(files, "stored_path")
    uncatalogued_paths = select_distinct_values(bodies, "stored_path").join(
        catalogued_paths, "stored_path", "left_anti"
    )
    uncatalogued_metadata = join_and_transform_wide(
        bodies, uncatalogued_paths, "stored_path", body_facts
    )
    known_hashes = (
        files.selectExpr("content_hash AS actual_hash", "true AS catalogued")
        .union(poll.selectExpr("content_hash", "false"))
        .groupBy("actual_hash")
        .agg(expr("bool_or(catalogued) AS catalogued"))
    )
    status = (
        when(last_segment("stored_path") != col("actual_hash"), "damaged")
        .when(isnull("catalogued"), "orphan")
        .when(col("catalogued"), "duplicate")
        .otherwise("wanted")
    )
    return skew_join(uncatalogued_metadata, known_hashes, "actual_hash", "left").select(
        "stored_path", "size_bytes", "actual_hash", status.alias("status")
    )


def storage_by_org(org_files: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute each organisation's logical, deduplicated and exclusive (unshared) storage in bytes.

    ``org_files`` has an (``org_name``, ``file_id``) row for each copy; ``sizes`` is the result of
    ``get_file_sizes``.
    """
    copy_counts = org_files.groupBy("org_name", "file_id").count()
    org_file_sizes = materialize(
        skew_join(copy_counts, sizes, "file_id", "left").fillna({"size_bytes": 0})
    )
    org_counts = org_file_sizes.groupBy("file_id").agg(expr("count(*) AS holders"))
    return (
        skew_join(org_file_sizes, org_counts, "file_id")
        .groupBy("org_name")
        .agg(
            expr("sum(count) AS file_rows"),
            expr("sum(count * size_bytes) AS logical_bytes"),
            expr("count(*) AS distinct_files"),
            expr("sum(size_bytes) AS stored_bytes"),
            expr("sum(if(holders = 1, size_bytes, 0)) AS exclusive_bytes"),
        )
    )
