"""Shares that return file contents as DataFrame rows.

A share is a function that takes requests and yields responses, choosing its own batch size. Each
request has a ``content_hash`` and a ``remote_path``. Its response has the request's columns plus
``body``. Unreachable files produce no response.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.distributed.joins import broadcast_join_in_batches
from shelfmark.functions.paths import content_addressed_path
from shelfmark.operators.bodies import body_facts
from shelfmark.workspace import materialize

Share = Callable[[DataFrame], Iterator[DataFrame]]


def create_mirror_share(bodies: DataFrame, download_dir: str) -> Share:
    """Create a share backed by another installation's bodies table, reading each of its files once."""

    def fetch_bodies(requests: DataFrame) -> Iterator[DataFrame]:
        with_origin = requests.withColumn(
            "_origin", content_addressed_path("content_hash", download_dir)
        )
        return _fetch_bodies_by_origin(with_origin, bodies)

    return fetch_bodies


def create_content_addressed_share(bodies: DataFrame) -> Share:
    """Create a share that looks up bodies by content hash regardless of path, e.g. in a backup.

    All bodies are hashed once, eagerly. Each request then receives one copy with a matching hash.
    """
    by_hash = body_facts(bodies).groupBy(col("actual_hash").alias("content_hash"))
    origins = materialize(by_hash.agg(F.min("stored_path").alias("_origin")))
    return lambda requests: _fetch_bodies_by_origin(
        requests.join(origins, "content_hash"), bodies
    )


def _fetch_bodies_by_origin(
    requests: DataFrame, bodies: DataFrame
) -> Iterator[DataFrame]:
    for batch in broadcast_join_in_batches(
        bodies.withColumnRenamed("stored_path", "_origin"), requests, "_origin"
    ):
        yield batch.drop("_origin")
