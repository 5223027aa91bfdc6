"""Query entry points for the corpus operators, each taking ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    log1p,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfmark.llm import (
    conversation_repair,
    decontamination,
    html_extraction,
    lm_scoring,
    packing,
    periodic_runs,
    perplexity_filter,
    pii,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from shelfmark.llm.bpe import load_tokenizer
from shelfmark.llm.page_examples import generate_synthetic_pages
from shelfmark.llm.pieces import load_chunkable_tokenizer
from shelfmark.llm.pii_examples import generate_synthetic_examples
from shelfmark.llm.pii_patterns import PATTERNS

# Maximum number of tokens that fit in the model's context window.
TOKEN_LIMIT = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents for evaluation by ID hash. A null ID is in neither split."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus.

    ``score`` decreases with text length, so use ``perplexity`` to compare documents.
    """
    scores = lm_scoring.score_documents(
        read_table(spark, folder, "documents"), ~is_held_out(10)
    )
    return scores.select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        expr("power(10, -score / n_tokens) AS perplexity"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return decontamination.flag_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = packing.pack_documents(
        read_table(spark, folder, "documents"), load_tokenizer()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the pattern matches."""

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    spans = pii.find_pii_spans(
        "text", pii.train_tagger(generate_synthetic_examples(spark))
    )
    matches = F.filter("spans", lambda span: span.by_pattern)
    counts = (
        expr(
            f"bigint(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERNS
    )
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", spans.alias("spans"))
        .select(
            "doc_id",
            *counts,
            sha2(serialize_spans(matches), 256).alias("base_sha256"),
            serialize_spans("spans").alias("spans"),
            size("spans").cast("long").alias("n_spans"),
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels for 80% of the IDs."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = toxicity.train_model(docs, labels.filter(~is_held_out(5)))
    return docs.select(
        "doc_id", toxicity.toxicity("text", model).alias("found")
    ).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "found.score",
        expr("int(found.score >= 0.5) AS predicted"),
        "found.n_clauses",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extractor = html_extraction.train_extractor(generate_synthetic_pages(spark))
    return (
        read_table(spark, folder, "pages")
        .select(
            "page_id",
            "url",
            html_extraction.extract_main_text("html", extractor).alias("text"),
        )
        .withColumn("n_chars", length("text").cast("long"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and rule results. ``base_failed`` flags short or repetitive text."""
    quality = quality_rules.assess_quality("text", col("lang"))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", inline(array(quality)))
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "arrays_overlap(broken, array('too_short', 'repetitive')) AS base_failed",
            "kept",
            "array_join(broken, ',') AS broken_rules",
        )
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, place, list(word) OVER next_five AS five
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW next_five AS (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
repeated AS (
    SELECT row_no, place FROM windows
    WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, length(concat(array_to_string(words, ''))) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its filter result."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = perplexity_filter.train_on_trusted(docs, labels)
    return perplexity_filter.classify_documents(docs, model)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, partitioning by language, source and size.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard requires
    rebuilding the tree.
    """
    dimensions = ["lang", "source", log1p(octet_length("text"))]
    assignment = sharding.assign_shards(
        read_table(spark, folder, "documents"), dimensions, 16
    )
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    groups = simhash.find_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make it well-formed."""
    repairs = conversation_repair.repair_conversations(
        read_table(spark, folder, "conversations")
    )
    return conversation_repair.build_repair_report(repairs)


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report periodic runs per document: count, longest run, and digests of runs and remainder."""
    return periodic_runs.build_run_report(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over ``TOKEN_LIMIT``."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), load_chunkable_tokenizer()
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )
