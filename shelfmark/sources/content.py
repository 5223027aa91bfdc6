"""Content stores that give jobs access to downloaded file bodies."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit

from shelfmark.distributed.joins import (
    broadcast_join_in_batches,
    join_and_transform_wide,
)
from shelfmark.functions.paths import scattered_path
from shelfmark.operators.access import access_lists
from shelfmark.operators.bodies import body_facts, parse_texts
from shelfmark.operators.content import materialize_sound, verify_files
from shelfmark.sources.folders import mounted_path, write_files
from shelfmark.workspace import materialize


class ContentStore(ABC):
    """File bodies keyed by ``stored_path``, and their metadata, which is all that most jobs need.

    The metadata columns ("facts") are defined by :func:`shelfmark.operators.bodies.body_facts`.
    """

    @abstractmethod
    def facts_of(self, requested: DataFrame, *columns: str) -> DataFrame:
        """Return ``stored_path`` and the given metadata for at least the requested paths."""

    @abstractmethod
    def access_lists(self, requested: DataFrame) -> DataFrame:
        """Return the ``emails`` in each requested (``file_id``, ``stored_path``) readable as text.

        A large file may span several rows. A store that detects a missing or corrupt file returns
        a row with null emails instead.
        """

    @abstractmethod
    def as_files(self, requested: DataFrame, scratch_dir: str) -> Column:
        """Expose the requested bodies as files; return a path expression over ``stored_path``."""

    @abstractmethod
    def fresh_facts(self) -> DataFrame:
        """Recompute all metadata by rereading every body."""

    @abstractmethod
    def verify(self, files: DataFrame, strict: bool = False) -> DataFrame:
        """Run :func:`shelfmark.operators.content.verify_files`, hashing only the given files."""


class TableContent(ContentStore):
    """A table-backed store, suited to large numbers of small bodies. Each must fit in a row.

    Without ``recorded`` metadata, the requested columns are computed for the requested paths only.
    """

    def __init__(self, bodies: DataFrame, recorded: DataFrame | None = None):
        self.bodies = bodies
        self.recorded = recorded

    def indexed(self) -> "TableContent":
        """Return a store with precomputed metadata, so a series of jobs hashes each body once."""
        return TableContent(self.bodies, materialize(self.fresh_facts()))

    def facts_of(self, requested: DataFrame, *columns: str) -> DataFrame:
        if self.recorded is not None:
            return self.recorded.select("stored_path", *columns)
        return join_and_transform_wide(
            self.bodies,
            requested.select("stored_path").distinct(),
            "stored_path",
            lambda matched: body_facts(matched).select("stored_path", *columns),
        )

    def access_lists(self, requested: DataFrame) -> DataFrame:
        return parse_texts(requested, self.bodies, access_lists)

    def as_files(self, requested: DataFrame, scratch_dir: str) -> Column:
        relative_path = scattered_path("stored_path")
        for batch in broadcast_join_in_batches(
            self.bodies, requested.select("stored_path").distinct(), "stored_path"
        ):
            write_files(batch.withColumn("relative_path", relative_path), scratch_dir)
        return concat_ws("/", lit(mounted_path(scratch_dir)), relative_path)

    def fresh_facts(self) -> DataFrame:
        return body_facts(self.bodies)

    def verify(self, files: DataFrame, strict: bool = False) -> DataFrame:
        materialize_fn = materialize_sound if strict else materialize
        cols = ["stored_path", "actual_hash", "size_bytes"]
        batches = (
            materialize_fn(
                body_facts(df, "id", "content_hash").select("id", "content_hash", *cols)
            )
            for df in broadcast_join_in_batches(self.bodies, files, "stored_path")
        )
        return verify_files(
            files, reduce(DataFrame.union, batches).select(*cols).distinct()
        )
