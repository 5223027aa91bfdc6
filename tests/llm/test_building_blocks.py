"""Test the array, batch and token helpers against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import arrays, batches
from shelfmark.llm.tokens import split
from shelfmark.workspace import with_spark_conf

examples = settings(deadline=None, derandomize=True, database=None)


@examples
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert arrays.unpack(arrays.pack(np.array(values, np.uint64))).tolist() == values


@examples
@given(st.lists(st.text("aé😀 \n.\x00", max_size=12), min_size=1))
def test_split_respects_text_boundaries_and_records_byte_offsets(texts):
    tokens = split(pa.array(["left out", *texts])[1:], marks=b".")
    decoded = tokens.vocabulary.take(tokens.codes).to_pylist()
    tokens_by_text = [
        decoded[start:stop] for start, stop in zip(tokens.offsets, tokens.offsets[1:])
    ]
    assert tokens_by_text == [re.findall(r"[^ \n.]+|\.", text) for text in texts]
    data = "".join(texts).encode()
    assert all(
        data.startswith(token.encode(), offset)
        for token, offset in zip(decoded, tokens.starts)
    )


@examples
@given(st.lists(st.integers(0, 300), max_size=30), st.integers(1, 7))
def test_rebatch_is_independent_of_input_batch_size(sizes, input_batch_size):
    table = pa.table({"text": pa.array(["x" * size for size in sizes], pa.string())})
    expected, actual = (
        list(batches.rebatch(table.to_batches(n), 400)) for n in (100, input_batch_size)
    )
    assert [len(batch) for batch in expected] == [len(batch) for batch in actual]
    assert [
        len(text) for batch in actual for text in batch["text"].to_pylist()
    ] == sizes


def test_sorted_groups_can_span_batches():
    table = pa.table({"key": [1, 1, 1, 2, 5, 5]})
    groups = batches.iter_sorted_groups(iter(table.to_batches(2)), "key")
    assert [(key, sum(map(len, rows))) for key, rows in groups] == [
        (1, 3),
        (2, 1),
        (5, 2),
    ]


def test_cloned_session_is_reused_and_syncs_parent_conf(spark, configure):
    def get_cloned_session():
        return with_spark_conf(spark.range(1), "test.own", "1").sparkSession

    configure({"test.shared": "a"})
    cloned_session = get_cloned_session()
    assert (
        cloned_session.conf.get("test.own"),
        cloned_session.conf.get("test.shared"),
    ) == ("1", "a")
    spark.conf.unset("test.shared")
    assert get_cloned_session() is cloned_session
    assert (
        cloned_session.conf.get("test.shared", None)
        is spark.conf.get("test.own", None)
        is None
    )
