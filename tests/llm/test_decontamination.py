"""Test leak detection on variants of benchmark questions. All questions and names are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest

from shelfmark.llm import decontamination, frames
from shelfmark.llm.decontamination import drop_contaminated, find_leaks, flag_documents
from shelfmark.llm.expressions import ALL_STOP_WORDS
from tests.helpers import get_final_plan, make_df, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose

QUESTION = (
    "{} buys {} {} of rice and gives {} a bag. How many {} of the {} does {} keep?"
)
PASSAGE = prose(500, 50)
ITEMS = [
    (1, QUESTION.format("Mia", 12, "kg", "Omar", "kg", 12, "Mia")),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "Which river flows through Rome?"),
    (4, "12 + 7 = 19"),
    (5, ""),
    (6, None),
    (7, "What is 17 * 23 + 4?"),
    (8, "Convert 5 miles to km."),
    (9, "Is Paris in France?"),
    (10, "Solve 3x + 5 = 20."),
    (11, "then"),
    (None, "name the largest moon that circles the ringed planet"),
]

# Pairs of (text, expected leak). A leak is (item_id, reparameterised), or None for clean text.
CASES = [
    (ITEMS[0][1], (1, False)),
    (ITEMS[0][1].upper(), (1, False)),
    (ITEMS[0][1].lower().replace(" ", " ,\n"), (1, False)),
    (
        QUESTION.format("Zoë", "1,250.5", "pounds", "Ivo", "pounds", "1,250.5", "Zoë"),
        (1, True),
    ),
    (QUESTION.format("Omar", "nine", "kg", "Mia", "kg", "nine", "Omar"), (1, True)),
    (QUESTION.format("Zoë", 9, "kg", "Ivo", "kg", 9, "Ivo"), None),
    (QUESTION.format("Zoë", 9, "kg", "Zoë", "kg", 9, "Zoë"), None),
    (QUESTION.format("Zoë", 9, "kg", "Ivo", "miles", 9, "Zoë"), None),
    (QUESTION.format("Zoë", 9, "kg", "Ivo", "kg", 4, "Zoë"), None),
    (QUESTION.format("Mia", "some", "sacks", "them", "sacks", "lot", "she"), None),
    (" ".join(PASSAGE.split()[20:36]), (2, False)),
    (" ".join(PASSAGE.split()[20:30]), None),
    (
        " ".join(
            word + " um" * (n % 12 == 11) for n, word in enumerate(PASSAGE.split())
        ),
        (2, False),
    ),
    ("Which river flows through Cairo?", (3, True)),
    ("Which river flows", None),
    ("3 + 4 = 7", None),
    ("What is 17 * 23 + 5?", None),
    (ITEMS[0][1].title(), (1, False)),
    (PASSAGE.title(), (2, False)),
    *(
        (text, (item_id, False))
        for item_id, text in ITEMS
        if item_id in (4, 7, 8, 9, 10)
    ),
    (ITEMS[-1][1], (None, False)),
]


@pytest.fixture
def benchmark(spark):
    return make_df(spark, "item_id long, text string", ITEMS)


@pytest.mark.parametrize("broadcast_rows", [0, 10**6], ids=["shuffled", "broadcast"])
def test_detects_leaked_variants_with_consistent_slot_values(
    spark, benchmark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [
        f"{prose(n)} then {text} {prose(n + 50) * (n % 2)}"
        for n, (text, _) in enumerate(CASES)
    ]
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark)
    expected = [(n, *leak) for n, (_, leak) in enumerate(CASES) if leak]
    assert rows(leaks_df, "doc_id", "item_id", "reparameterised") == expected
    assert not any(
        op in get_final_plan(leaks_df)
        for op in ("Python", "Arrow", "Cartesian", "Nested")
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, benchmark):
    trailing_leak_text = f"{prose(3, 20_000)} {PASSAGE} {ITEMS[0][1]}"
    contaminated = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (9, trailing_leak_text),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated)

    flags = rows(
        flag_documents(docs_df, benchmark),
        "doc_id",
        "contaminated",
        "n_items",
        "coverage",
    )
    clean = [(doc_id, False, 0, 0.0) for doc_id, *_ in EDGE_CASE_ROWS]
    assert flags == sort_rows(
        clean + [(n, True, 2 if n == 9 else 1, 1.0) for n, _ in contaminated]
    )
    assert rows(drop_contaminated(docs_df, benchmark)) == rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_tables(spark, benchmark):
    assert rows(flag_documents(documents(spark, []), benchmark)) == []
    flags_df = flag_documents(documents(spark, [(1, PASSAGE)]), benchmark.limit(0))
    assert rows(flags_df) == [(1, False, 0, None, 0.0, False)]


def test_single_word_item_must_match_whole_document(spark, benchmark):
    leaks_df = find_leaks(documents(spark, [(1, "Then!"), (2, "and then")]), benchmark)
    assert rows(leaks_df, "doc_id", "item_id") == [(1, 11)]


def test_flags_benchmark_dump_but_not_shared_instruction_alone(spark):
    instruction = (
        "read this question with care and then answer it in as few words as you can"
    )
    items = [f"{instruction} {prose(n, 30)}" for n in range(5000)]
    items += [f"{instruction} what is {n} times {n + 1} in base ten" for n in range(50)]
    texts = [
        "\n".join(items),
        f"{instruction} what is 987 times 65 in base ten",
        items[5020],
    ]
    texts += [f"{prose(-n)} {instruction} what a day" for n in range(6000, 6050)]
    benchmark_df = make_df(spark, "item_id long, text string", enumerate(items))
    flags_df = flag_documents(documents(spark, enumerate(texts)), benchmark_df).filter(
        "contaminated"
    )
    assert rows(flags_df, "doc_id", "n_items", "item_id", "reparameterised") == [
        (0, 5050, 5049, False),
        (1, 1, 5000, True),
        (2, 2, 5020, False),
    ]


def build_templates(text: str) -> tuple[tuple, set[tuple]]:
    def mask_token(token: str) -> str:
        if token.isdigit() or token.lower() in decontamination.NUMBER_WORDS:
            return "<number>"
        if token.lower() in decontamination.UNITS:
            return "<unit>"
        is_common = token.lower() in (
            *ALL_STOP_WORDS,
            *decontamination.SENTENCE_STARTERS,
        )
        return (
            "<name>"
            if token.istitle() and len(token) > 1 and not is_common
            else token.lower()
        )

    tokens = re.findall(r"\w+", text)
    values = tuple(map(str.lower, tokens))
    masked = tuple(map(mask_token, tokens))
    with_names = tuple(
        value if kind == "<name>" else kind for kind, value in zip(masked, values)
    )
    return values, {values, masked, with_names}


def build_windows(template: tuple) -> dict[range, tuple]:
    width = min(len(template), 8)
    spans = (range(start, start + width) for start in range(len(template) - width + 1))
    windows = {span: template[span.start : span.stop] for span in spans}
    return {
        s: w for s, w in windows.items() if sum(token[0] != "<" for token in w) >= 3
    }


def find_best_match(text: str, item: str) -> tuple[float, bool] | None:
    """Align the item at every offset and return the best (coverage, is_verbatim), or None."""
    (doc_tokens, doc_templates), (item_tokens, patterns), matches = (
        build_templates(text),
        build_templates(item),
        [],
    )
    for pattern in patterns:
        windows, covered, max_overlap, is_verbatim = (
            build_windows(pattern),
            set(),
            0,
            True,
        )
        for offset in range(-len(pattern), len(doc_tokens)):
            positions = {
                position
                for (span, window), doc_template in product(
                    windows.items(), doc_templates
                )
                if span.start + offset >= 0
                and doc_template[span.start + offset : span.stop + offset] == window
                for position in span
            }
            bindings = {
                (pattern[n], item_tokens[n], doc_tokens[n + offset])
                for n in positions
                if "<" in pattern[n]
            }
            binding_counts = Counter((kind, original) for kind, original, _ in bindings)
            binding_counts += Counter(
                actual for kind, _, actual in bindings if kind == "<name>"
            )
            if max(binding_counts.values(), default=1) == 1:
                covered = covered | positions
                max_overlap = max(max_overlap, len(positions))
                is_verbatim &= all(
                    original == actual for _, original, actual in bindings
                )
        if len(covered) >= 0.7 * len(pattern) or max_overlap >= 13:
            matches.append((len(covered) / len(pattern), is_verbatim))
    return max(matches, default=None)


def test_leaks_match_brute_force_reference(spark):
    def fill_template(template: str) -> str:
        names = rng.sample(["Mia", "Omar", "Ivo", "Zoë", "Chen", "Noor"], 2)
        units = rng.sample(["kg", "miles", "hours", "euros"], 2)
        return template.format(*names, *rng.sample(range(2, 99), 3), *units)

    def make_variants(template: str, item: str) -> dict[str, str]:
        words = item.split()
        split_index = rng.randrange(len(item.split()))
        return {
            "new values": fill_template(template),
            "title case": item.title(),
            "inconsistent": " ".join(map(fill_template, template.split())),
            "interrupted": " ".join([*words[:split_index], "um", *words[split_index:]]),
            "cut": " ".join(fill_template(template).split()[split_index:]),
        }

    rng, templates = Random(0), []
    for n in range(40):
        words = prose(n + 1000, rng.randint(8, 30)).lower().replace(".", "").split()
        tokens = (
            f"{{{rng.randrange(7)}}}" if rng.random() < 0.25 else w for w in words
        )
        templates.append(" ".join(tokens))
    items = list(map(fill_template, templates))
    cases = [
        (n, *case)
        for n in range(40)
        for case in make_variants(templates[n], items[n]).items()
    ]
    texts = [
        f"{prose(n, 5)} {text} {prose(-n, 5)}" for n, (*_, text) in enumerate(cases)
    ]

    benchmark_df = make_df(spark, "item_id long, text string", enumerate(items))
    actual = rows(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df).drop("key")
    )
    matches = (
        (n, m, find_best_match(texts[n], items[m]))
        for n, m in product(range(len(texts)), range(40))
    )
    assert actual == [(n, m, best[0], not best[1]) for n, m, best in matches if best]

    detected = defaultdict(int)
    for doc_id, item_id, *_ in actual:
        detected[cases[doc_id][1]] += cases[doc_id][0] == item_id
    assert (
        detected["new values"] >= 38
        and detected["title case"] == 40 > detected["inconsistent"]
    )
