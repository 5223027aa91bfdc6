"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before a session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A cycle runs several hundred distinct stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings from ``spark-submit`` or the cluster take precedence over these defaults.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The jobs salt hot keys themselves, and adaptive query execution handles the remaining skew.
    # It measures compressed size, and rows sharing a key compress well, so the skew thresholds
    # must be lower than usual.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer hash joins: most join keys are long hashes and paths, which are expensive to sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Bodies can be megabytes each, and a reader holds a whole batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Lets a download write valid and rejected bodies concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``overrides`` take precedence over all other settings."""
    spark = SparkSession.builder.config(
        map={**STARTUP_CONFIG, **(overrides or {})}
    ).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
