"""Read the static files that a web server serves to the status page.

``data/top_level.json`` and ``data/second_level.json`` contain the dashboards, which link to
``validation/<version>.html`` and ``import/<version>.txt``.
"""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from shelfmark.distributed.tasks import map_rows, spread
from shelfmark.filesystem import Folder
from shelfmark.functions.labels import IMPORT, LOG_COMMAND, LOG_SEPARATOR, VALIDATION
from shelfmark.schemas import SECOND_LEVEL, TOP_LEVEL, Table
from shelfmark.sources.folders import file_blocks, inside, list_files, open_root
from shelfmark.sources.json_arrays import read_json_array

VIEWS = (TOP_LEVEL, SECOND_LEVEL)

# Tool output may contain separator lines too, so match the previous entry's end plus a full header.
_LOG_ENTRY_END = f"\n{LOG_SEPARATOR}\n".encode()
_LOG_ENTRY_BOUNDARY_PATTERN = re.compile(
    _LOG_ENTRY_END + rf"{LOG_SEPARATOR}\n-?\d{{0,19}}\n{LOG_COMMAND}".encode()
)
_MAX_HEADER_BYTES = 256

_PAGE_SCHEMA = "relative_path string, kind string, entries long, size_bytes long, file_digest string"


def get_view_path(view: Table) -> str:
    return f"data/{view.name}.json"


class StatusSite(Folder):
    """Reads the status site's files as they are published to clients."""

    def read(self, view: Table) -> DataFrame:
        """Read one of the ``VIEWS`` with its declared schema."""
        return read_json_array(
            self._spark, self.resolve(get_view_path(view)), view.schema
        )

    def inventory(self, base_url: str) -> DataFrame:
        """List each file's ``site_path`` under ``base_url``, ``kind`` and number of ``entries``.

        Logs have one entry per attempt, dashboards one per version, and reports exactly one. Logs
        and reports also include ``size_bytes`` and a SHA-256 ``file_digest``.
        """
        inventory_df = self.pages()
        for view in VIEWS:
            view_summary = self.read(view).selectExpr(
                f"'{get_view_path(view)}' AS relative_path",
                "'dashboard' AS kind",
                "count(DISTINCT study_version_id) AS entries",
            )
            inventory_df = inventory_df.unionByName(
                view_summary, allowMissingColumns=True
            )
        site_path = concat(lit(f"{base_url}/"), "relative_path").alias("site_path")
        return inventory_df.select(
            site_path, "kind", "entries", "size_bytes", "file_digest"
        )

    def pages(self) -> DataFrame:
        """Return the ``inventory`` rows for reports and logs, keyed by ``relative_path``."""
        filesystem, base = open_root(self.root)

        def summarise_page(row):
            kind = row["relative_path"].partition("/")[0]
            summary = _summarise_file(
                file_blocks(filesystem, inside(base, row["relative_path"]))
            )
            yield row | summary | {"kind": kind} | (
                {"entries": 1} if kind == VALIDATION else {}
            )

        listing = list_files(
            self._spark, self.root, [VALIDATION, IMPORT], names_only=True
        )
        pages = listing.filter(
            "relative_path NOT LIKE '%/.%'"
        )  # Skip temp files from failed tasks.
        # Read in write order to avoid random I/O when the site is too large to stay cached.
        partitioned = spread(pages.select("relative_path"), "relative_path")
        return map_rows(
            partitioned.sortWithinPartitions("relative_path"),
            summarise_page,
            _PAGE_SCHEMA,
        )


def _summarise_file(blocks: Iterable[bytes]) -> dict:
    """Compute a file's size, SHA-256 digest and log entry count in one streaming pass."""
    hasher = hashlib.sha256()
    size_bytes = 0
    entry_count = 0
    tail = _LOG_ENTRY_END
    for block in blocks:
        hasher.update(block)
        size_bytes += len(block)
        *segments, remainder = _LOG_ENTRY_BOUNDARY_PATTERN.split(tail + block)
        entry_count = entry_count + len(segments)
        tail = remainder[-_MAX_HEADER_BYTES:]
    return {
        "entries": entry_count,
        "size_bytes": size_bytes,
        "file_digest": hasher.hexdigest(),
    }
