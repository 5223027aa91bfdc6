"""Run a corpus operator over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import packing, queries, sharding
from shelfmark.llm.bpe import load_tokenizer
from shelfmark.llm.conversation_repair import repair_conversations, get_repaired_turns
from shelfmark.llm.periodic_runs import RunRule, collapse_runs
from shelfmark.llm.pieces import load_chunkable_tokenizer
from shelfmark.llm.token_counts import count_tokens
from shelfmark.session import build_session
from shelfmark.workspace import scratch_scope

QUERIES = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.perplexity_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.document_shards,
    queries.conversation_repairs,
    queries.document_runs,
    queries.document_token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m shelfmark.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, run: Callable, about: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        command.add_argument(
            "folder", help="a folder with the tables as <name>.parquet"
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(run=run)
        return command

    for query in QUERIES:
        add(query.__name__, partial(_query, query), query.__doc__)
    sequences = add("sequences", _sequences, _sequences.__doc__)
    sequences.add_argument(
        "--tokenizer", help="a JSON file; by default one in $TOKENIZER_DIR"
    )
    sequences.add_argument("--window", type=int, default=packing.Layout.window)
    sequences.add_argument("--end-id", type=int, default=packing.Layout.end_id)
    shards = add("shards", _shards, _shards.__doc__)
    shards.add_argument("--by", action="append", required=True, metavar="COLUMN")
    shards.add_argument("--target-bytes", type=int, default=sharding.TARGET_BYTES)
    add("turns", _turns, _turns.__doc__)
    collapsed = add("collapsed", _collapsed, _collapsed.__doc__)
    collapsed.add_argument("--min-words", type=int, default=RunRule.min_words)
    collapsed.add_argument("--min-repeats", type=int, default=RunRule.min_repeats)
    collapsed.add_argument(
        "--keep-layout", action="store_true", help="keep other white space"
    )
    counts = add("counts", _counts, _counts.__doc__)
    counts.add_argument("--tokenizer", help="a .model, .json or .tiktoken file")
    return parser


def _query(query: Callable[..., DataFrame], spark: SparkSession, arguments) -> None:
    query(spark, arguments.folder).write.parquet(arguments.output)


def _sequences(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """The documents as padded sequences of token ids, ready for training."""
    docs = queries.read_table(spark, arguments.folder, "documents")
    layout = packing.Layout(arguments.window, arguments.end_id)
    sequences = packing.build_training_sequences(
        docs, load_tokenizer(arguments.tokenizer), layout
    )
    sequences.write.parquet(arguments.output)


def _shards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """The documents as files of near equal size, each with documents alike in the given columns."""
    docs = queries.read_table(spark, arguments.folder, "documents")
    assignment = sharding.assign_shards(
        docs, arguments.by, target_bytes=arguments.target_bytes
    )
    sharding.write_shards(docs, assignment, arguments.output)


def _turns(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """The conversations after their repair, as a table like the given one."""
    turns = queries.read_table(spark, arguments.folder, "conversations")
    get_repaired_turns(repair_conversations(turns)).write.parquet(arguments.output)


def _collapsed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """The documents, with every loop in a text cut down to one period."""
    docs = queries.read_table(spark, arguments.folder, "documents")
    rule = RunRule(arguments.min_words, arguments.min_repeats)
    collapse_runs(docs, rule, arguments.keep_layout).write.parquet(arguments.output)


def _counts(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Every document's bytes and tokens, under a tokenizer of your choice."""
    docs = queries.read_table(spark, arguments.folder, "documents")
    count_tokens(docs, load_chunkable_tokenizer(arguments.tokenizer)).write.parquet(
        arguments.output
    )
