"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmark.llm import queries
from shelfmark.llm.cli import main
from shelfmark.llm.perplexity_filter import classify_documents, train_on_trusted
from shelfmark.llm.quality_rules import keep_good_documents
from shelfmark.llm.toxicity import ToxicityModel, toxicity
from shelfmark.workspace import materialize
from tests.helpers import make_df, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def run_corpus_sql(
    folder: str, sql: str, result_df: DataFrame | pa.Table | None = None
) -> list[tuple]:
    """Run SQL in DuckDB over the corpus tables, registering ``result_df`` as ``result`` if given."""
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "benchmark", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        if result_df is not None:
            conn.register(
                "result",
                result_df.toArrow() if isinstance(result_df, DataFrame) else result_df,
            )
        return rows(conn.sql(sql).to_arrow_table())


def test_language_model_beats_baseline_on_held_out_documents(spark, sample):
    scores = rows(queries.language_model_scores(spark, sample))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 10 == 0)
        for doc_id, held_out, *_ in scores
    )
    assert {row[4] for row in scores} == {sum(row[2] for row in scores if not row[1])}
    assert (
        np.mean(
            [
                score > baseline
                for _, held_out, *_, baseline, score, _ in scores
                if held_out
            ]
        )
        > 0.8
    )
    assert all(row[7] == pytest.approx(10 ** (-row[6] / row[2])) for row in scores)


def test_flags_documents_containing_benchmark_text(spark, sample):
    flagged = queries.benchmark_contamination(spark, sample).filter("contaminated")
    expected_sql = """SELECT DISTINCT doc_id
                 FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"""
    assert rows(flagged, "doc_id") == run_corpus_sql(sample, expected_sql) != []


def test_packed_sequences_are_nearly_full_and_checksums_match_token_ids(
    spark, sample, tokenizer_json
):
    encode = Tokenizer.from_str(tokenizer_json).encode
    token_ids = {
        doc_id: np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        for doc_id, text in run_corpus_sql(sample, "SELECT doc_id, text FROM documents")
    }
    segments = rows(queries.packed_sequences(spark, sample))
    for doc_id, start, length, checksum, doc_tokens, _, _ in segments:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(segment[2] for segment in segments)
        == n_tokens
        > 0.97 * 1024 * len({s[5] for s in segments})
    )


def test_pii_spans_are_counted_and_hashed(spark, sample):
    actual = queries.personal_data(spark, sample).toArrow()
    violations_sql = r"""SELECT doc_id FROM result JOIN documents USING (doc_id)
                 WHERE n_email != len(regexp_extract_all(text, '\w@\w'))
                    OR (n_spans = n_email + n_ip + n_card + n_phone)
                       != (sha256(spans) = base_sha256)
                    OR (n_spans > 0 AND NOT regexp_matches(text, '[0-9@]'))
                    OR (n_spans = 0 AND regexp_matches(text, '[0-9]{16}|token = '))"""
    assert (
        run_corpus_sql(sample, violations_sql, actual) == []
        and max(actual["n_spans"].to_pylist()) > 0
    )


def test_detects_held_out_toxic_documents(spark, sample):
    metrics_sql = """SELECT avg(toxic) FILTER (predicted = 1), avg(predicted) FILTER (toxic = 1)
                 FROM result JOIN labels USING (doc_id) WHERE held_out"""
    [(precision, recall)] = run_corpus_sql(
        sample, metrics_sql, queries.toxicity_scores(spark, sample)
    )
    assert precision > 0.8 and recall > 0.8


def test_extracts_article_text_from_every_page(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (page_id, url, extract_article(page))
        for page_id, url, page in run_corpus_sql(sample, "FROM pages")
    ]
    assert rows(queries.page_texts(spark, sample)) == [
        (*page, len(page[2])) for page in pages
    ]


def test_quality_counts_match_sql_and_verdicts_match_labels(spark, sample):
    actual = queries.quality_verdicts(spark, sample).toArrow()
    assert rows(actual.drop(["kept", "broken_rules"])) == run_corpus_sql(
        sample, queries.QUALITY_COUNTS_SQL
    )
    accuracy_sql = """SELECT avg((kept = (quality = 1 AND NOT base_failed))::int)
                   FROM result JOIN labels USING (doc_id)"""
    assert run_corpus_sql(sample, accuracy_sql, actual)[0][0] > 0.99


def test_perplexity_filter_rejects_mostly_low_quality_documents(spark, sample):
    rejection_rate_sql = """SELECT quality, avg((NOT kept)::int)
                  FROM result JOIN labels USING (doc_id) GROUP BY quality"""
    rates = dict(
        run_corpus_sql(
            sample, rejection_rate_sql, queries.perplexity_verdicts(spark, sample)
        )
    )
    assert rates[0] > 0.6 and rates[1] < 0.05


def test_perplexity_filter_keeps_held_out_trusted_documents(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_on_trusted(docs.filter("length(text) % 3 > 0"), labels)
    rejection_rate_sql = """SELECT quality, avg((NOT kept)::int)
                  FROM result JOIN labels USING (doc_id) JOIN documents USING (doc_id)
                  WHERE length(text) % 3 = 0 GROUP BY quality"""
    rates = dict(
        run_corpus_sql(sample, rejection_rate_sql, classify_documents(docs, model))
    )
    assert rates[0] > 0.5 and rates[1] < 0.05


def test_produces_sixteen_shards_balanced_by_bytes(spark, sample):
    totals_sql = "SELECT shard, sum(size)::double, max(slot) + 1 = count(*) FROM result GROUP BY 1"
    shards = run_corpus_sql(sample, totals_sql, queries.document_shards(spark, sample))
    [(target_bytes,)] = run_corpus_sql(
        sample, "SELECT sum(strlen(text) + 1) / 16 FROM documents"
    )
    assert shards == [
        (shard, pytest.approx(target_bytes, rel=0.15), True) for shard in range(16)
    ]


def test_exact_duplicates_share_a_group_and_have_hex_fingerprints(spark, sample):
    violations_sql = """SELECT min(doc_id) FROM result JOIN documents USING (doc_id) GROUP BY text
                HAVING count(DISTINCT component_id) > 1 OR min(component_id) > min(doc_id)
                    OR NOT bool_and(regexp_full_match(fingerprint, '[0-9a-f]{16}'))"""
    assert (
        run_corpus_sql(
            sample, violations_sql, queries.near_duplicate_groups(spark, sample)
        )
        == []
    )


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Return a folder of edge-case rows plus a duplicate, a benchmark leak and a synthetic email."""
    extra_rows = [
        (20, prose(1).upper()),
        (21, f"{prose(21)} {prose(99)}"),
        (22, f"{prose(22)} p@x.org"),
    ]
    documents(spark, EDGE_CASE_ROWS + extra_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark = make_df(spark, "item_id long, text string", [(1, prose(99))])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, planted, tokenizer_json):
    expected_docs = [EDGE_CASE_ROWS[n][:2] for n in (0, 2, 8, 10, 12, 13)] + [
        (22, f"{prose(22)} <EMAIL>")
    ]
    encode = Tokenizer.from_str(tokenizer_json).encode
    expected = [(doc_id, len(encode(text).ids) + 1) for doc_id, text in expected_docs]
    original_conf = spark.conf.getAll
    segments = corpus_pipeline.run(spark, planted).filter("start = 0")
    assert spark.conf.getAll == original_conf and segments.sparkSession is spark
    assert rows(segments, "doc_id", "doc_tokens") == rows(
        make_df(spark, "a long, b long", expected)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.packed_sequences,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, planted, request, query):
    expected = rows(query(spark, planted))
    request.getfixturevalue("losing_executors")
    assert rows(query(spark, planted)) == expected


def test_per_document_functions_support_streaming(spark, tmp_path):
    def filter_and_score(docs: DataFrame) -> DataFrame:
        score = toxicity("text", ToxicityModel())["score"]
        return keep_good_documents(docs).select("doc_id", score.alias("toxicity"))

    docs = documents(spark, EDGE_CASE_ROWS)
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    docs.write.parquet(input_dir)
    writer = filter_and_score(
        spark.readStream.schema(docs.schema).parquet(input_dir)
    ).writeStream
    stream = writer.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{output_dir}-log"
    )
    stream.awaitTermination()
    assert rows(spark.read.parquet(output_dir)) == rows(filter_and_score(docs)) != []


def test_cli_writes_verdicts_sequences_and_shards(spark, planted, tmp_path):
    def run_cli(*command: str) -> DataFrame:
        main([*command, planted, str(tmp_path / command[0])])
        return spark.read.parquet(str(tmp_path / command[0]))

    n_docs = queries.read_table(spark, planted, "documents").count()
    assert run_cli("quality_verdicts").count() == n_docs
    lengths = run_cli("sequences", "--window", "64").selectExpr("size(input_ids)")
    assert set(rows(lengths)) == {(64,)}
    shards = rows(
        run_cli("shards", "--by", "lang", "--target-bytes", "200000"), "_shard"
    )
    assert len(shards) == n_docs and set(shards) == {(0,), (1,)}


def test_cli_writes_repaired_turns_collapsed_texts_and_counts(spark, tmp_path):
    """The chat turn is synthetic."""

    def run_cli(*command: str) -> DataFrame:
        main([*command, str(tmp_path), str(tmp_path / command[0])])
        return spark.read.parquet(str(tmp_path / command[0]))

    documents(spark, [(1, "so on on on")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chat = make_df(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 4, "user", "Hi.")],
    )
    chat.write.parquet(str(tmp_path / "conversations.parquet"))
    assert rows(run_cli("turns")) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "")]
    assert rows(
        run_cli("collapsed", "--min-words", "3", "--min-repeats", "3"), "text"
    ) == [("so on",)]
    assert rows(run_cli("counts"), "n_bytes", "n_tokens") == [(11, 4)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, planted, name, stage
):
    docs = queries.read_table(spark, planted, "documents")
    result = materialize(stage(spark, docs, planted))
    assert not result.isEmpty() and (name == "packing" or result.dtypes == docs.dtypes)
    assert stage(spark, materialize(docs.limit(0)), planted).isEmpty()
