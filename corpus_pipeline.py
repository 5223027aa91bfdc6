"""Five-stage pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to later stages. PII is redacted only after
deduplication and decontamination, since placeholders would hide some matches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory. Every stage
treats null text as empty, never truncates text, and returns an empty result for empty input. Only
the second stage gives duplicate rows special treatment. All stages but the last preserve their
input columns, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfmark.llm import decontamination, packing, pii, quality_rules, simhash
from shelfmark.llm.bpe import load_tokenizer
from shelfmark.llm.pii_examples import generate_synthetic_examples
from shelfmark.llm.queries import read_table
from shelfmark.workspace import materialize, with_spark_conf

# Python workers process a few megabytes of text at a time. Spark's larger default batches would
# only grow off-heap buffers on both sides, which executors retain through all later stages.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def _with_arrow_batch_limit(docs: DataFrame) -> DataFrame:
    configured_limit = docs.sparkSession.conf.get(ARROW_BATCH_SETTING, None)
    return (
        docs
        if configured_limit
        else with_spark_conf(docs, ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return quality_rules.keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster, ordering null ids last."""
    return simhash.drop_near_duplicates(
        _with_arrow_batch_limit(docs), shingle_words=4, radius=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, regardless of id."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, preserving all rows and nulls."""
    return pii.redact_documents(
        _with_arrow_batch_limit(docs),
        pii.train_tagger(generate_synthetic_examples(spark)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into 1024-token sequences, returning checksummed segments."""
    segments = packing.pack_documents(_with_arrow_batch_limit(docs), load_tokenizer())
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor forces
    recomputation of at most the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark)
    return docs
