"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

from collections import defaultdict
from itertools import cycle, islice, product
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfmark.distributed import joins
from shelfmark.llm import frames
from shelfmark.llm.conversation_repair import (
    PART_BYTES,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from shelfmark.llm.survivors import ViterbiDecoder
from shelfmark.llm.turn_grammar import START, EditCosts, TurnGrammar
from shelfmark.workspace import materialize
from tests.helpers import make_df, rows
from tests.llm import plain
from tests.llm.corpora import CLASHING_NAMES, sort_rows

GRAMMAR = TurnGrammar(EditCosts())
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}

EDGE_CASE_TURNS = [
    (None, 0, "user", "Who has no id?"),
    (None, 2, "assistant", "We two."),
    (-1, None, None, None),
    (-2, 0, "user", "Twice."),
    (-2, 0, "user", "Twice."),
    (-2, 1, "assistant", "Tied b."),
    (-2, 1, "assistant", "Tied a"),
    (-2, None, "system", "First. \t\r\n"),
    (-3, 5, "user", "é😀 " * 200_000 + "?"),
    (-3, 9, "", "\xa0"),
    (-4, -(2**63), "user", "Early."),
    (-4, 2**63 - 1, "assistant", "Late."),
]


def conversations(spark, records) -> DataFrame:
    df = make_df(
        spark, "conv_id long, turn long, role string, text string", records
    ).repartition(3)
    extra_columns = [
        *CLASHING_NAMES,
        "edits",
        "turns",
        "codes",
        "copy",
        "entry",
        "cost",
    ]
    return df.withColumns({name: lit("other") for name in extra_columns})


def generate_random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 1, None]),
            rng.choice([("user", "assistant")[turn % 2]] * 4 + [*ROLES.values(), None]),
            rng.choice([f"Turn {turn}."] * 6 + [f"Turn {turn}", "Again!", " ", None]),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


def group_by_conversation(records) -> dict:
    grouped = defaultdict(list)
    for conv_id, *row in records:
        grouped[conv_id].append(row)
    return grouped


def make_turns(codes: str) -> list[tuple[str, str]]:
    texts = (
        "" if code == "x" else f"{n}" + "." * code.islower()
        for n, code in enumerate(codes)
    )
    return [(ROLES[code.lower()], text) for code, text in zip(codes, texts)]


def letters(*args) -> str:
    return "".join(edit.edit for edit in GRAMMAR.edits(*args))


def test_short_conversations_get_first_min_cost_repair():
    for codes in (c for n in range(5) for c in product("suaoSUAx", repeat=n)):
        cost = sum(edit.cost for edit in GRAMMAR.edits(codes))
        assert (cost, letters(codes)) == plain.find_min_cost_repair(make_turns(codes))[
            :2
        ]


@pytest.mark.parametrize("alphabet", ["u", "o", "ux", "uU", "sx", "uuaasoxUAS"])
def test_tie_breaking_matches_reference_for_long_and_chunked_conversations(alphabet):
    rng = Random(alphabet)
    for length in range(30, 70):
        codes = "".join(rng.choices(alphabet, k=length))
        size = rng.randint(1, 9)
        parts = [codes[start : start + size] for start in range(0, length, size)]
        route = GRAMMAR.route(enumerate(map(GRAMMAR.crossings, parts)))
        merged_edits = "".join(letters(parts[part], *states) for part, *states in route)
        assert (
            letters(codes)
            == merged_edits
            == plain.find_min_cost_repair(make_turns(codes))[1]
        )


def test_decoder_state_stays_bounded_and_edits_are_streamed():
    rng = Random(1)
    decoder = ViterbiDecoder(START, GRAMMAR.beam)
    max_undecided = 0
    for turn in range(50_000):
        code = rng.choice("suaoUAx") if rng.random() < 0.25 else "ua"[turn % 2]
        decoder.advance(GRAMMAR.steps[code])
        max_undecided = max(max_undecided, decoder.undecided)
    assert max_undecided < 40
    assert {edit.edit for edit in islice(GRAMMAR.edits(cycle("ua")), 1000)} == {"K"}


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 500], ids=["whole", "in parts"])
def test_report_and_repaired_turns_match_reference(spark, part_bytes):
    records = generate_random_turns(1, [n % 12 for n in range(150)]) + EDGE_CASE_TURNS
    repairs_df = repair_conversations(
        conversations(spark, records), part_bytes=part_bytes
    )
    grouped = group_by_conversation(records)
    expected = [
        (conv_id, *plain.summarise_repair(turns)) for conv_id, turns in grouped.items()
    ]
    assert rows(build_repair_report(repairs_df)) == sort_rows(expected)
    assert rows(get_repaired_turns(repairs_df)) == sort_rows(
        (conv_id, turn, *message)
        for conv_id, turns in grouped.items()
        for turn, message in enumerate(
            plain.find_min_cost_repair(plain.sort_turns(turns))[2]
        )
    )


def test_skewed_conversation_is_split_and_tolerates_executor_loss(
    spark, monkeypatch, many_partitions, losing_executors
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    records = (
        generate_random_turns(2, [600, 3, 4]) + [(0, 7, "user", "The same row.")] * 400
    )
    repairs_df = materialize(
        repair_conversations(conversations(spark, records), part_bytes=5000)
    )
    assert max(rows(repairs_df.select(F.size("edits")))) < (80,)
    expected = [
        (n, *plain.summarise_repair(turns))
        for n, turns in group_by_conversation(records).items()
    ]
    assert rows(build_repair_report(repairs_df)) == expected


def test_edits_include_diagnostics_and_costs_are_configurable(spark):
    turns_df = conversations(spark, [(1, 0, "user", "Hi."), (1, 3, "user", "Hello, I")])
    ((*_, edits),) = repair_conversations(turns_df).collect()
    assert list(map(tuple, edits)) == [
        ("K", 0, "user", "Hi.", 0, 0, False, None),
        ("R", 6, "assistant", "Hello, I", 3, 2, True, "truncated"),
    ]
    report_df = build_repair_report(
        repair_conversations(turns_df, EditCosts(rerole=9, insert=1, truncated=0))
    )
    assert rows(report_df, "audit", "cost") == [("KIKI", 2)]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_reports_only_expected_conversations(spark):
    repairs_df = repair_conversations(conversations(spark, []))
    assert (
        rows(build_repair_report(repairs_df))
        == rows(get_repaired_turns(repairs_df))
        == []
    )
    report_df = build_repair_report(
        repairs_df, expected=conversations(spark, EDGE_CASE_TURNS[:3])
    )
    assert rows(report_df) == [
        (conv_id, *[0] * 6, "", plain.sha256("")) for conv_id in (None, -1)
    ]
