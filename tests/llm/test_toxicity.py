"""Tests for toxicity grammar rules and model training. All insults and threats are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest

from shelfmark.llm.toxicity import ToxicityModel, toxicity, train_model
from tests.helpers import make_df, rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

LABEL_SCHEMA = "doc_id long, toxic int"
TOKEN_BY_CODE = dict(
    zip('iksyhnro",.', 'I kill stupid you him not said very " , .'.split())
)

CLAUSE_WEIGHTS = {
    "What an idiot": 1,
    "You are an IDIOT.": 2,
    "An idiot is what you are": 2,
    "Thank you. What an idiot I was.": 1,
    "You stupid idiot, you loser!": 5,
    "idiot " * 9: 5,
    "You are not an idiot.": 0.1,
    "You aren’t stupid": 0.1,
    "Not now, you idiot": 2,
    "I will kill you": 4,
    "I will never hurt you": 0.1,
    "Smoking can kill you": 0,
    "He said you are an idiot.": 0.3,
    'She wrote: "Go away. I will kill you." You idiot.': 2.6,
    "The idiot said hello": 1,
    'He said "hello\nyou idiot': 2,
    "An idiotic plan, you know": 0,
    "You idiot…": 2,
    "You\xa0idiot😀": 2,
    "You id\u200biot": 2,
    "I told you I will kill you.": 4,
    "He told me I will kill you.": 0.6,
    "I kill the process.": 0,
    "We will hurt them": 2,
    "Je vais te tuer": 4,
    "": 0,
}


def collect_toxicity_scores(docs, model) -> list[tuple]:
    return rows(
        docs.select("doc_id", toxicity("text", model)["score"].alias("toxicity"))
    )


def test_clause_weights_depend_on_target_negation_and_speaker():
    weights, _, _ = ToxicityModel().weigh_clauses(pa.array(list(CLAUSE_WEIGHTS)))
    assert dict(zip(CLAUSE_WEIGHTS, weights)) == pytest.approx(CLAUSE_WEIGHTS)


def clause_by_clause(line: str) -> float:
    """Compute the reference weight of a line encoded as one ``TOKEN_BY_CODE`` key per token."""
    total, state = 0.0, "own"
    for clause, boundary in re.findall(
        r'([^r",.]*)([r",.])', line.replace("ir", "i,") + "."
    ):
        target_factor = 2 if "y" in clause else 1
        threat_pattern = "(i[^iyhk]{0,3}(?:[yh][^ik]{0,2}(?=k)|k[^iyh]{0,2}(?=[yh])))."
        tagged = re.sub(threat_pattern, r"\1T", clause)
        severity = 0.0
        extra_weight = 0.0
        for pos, code in enumerate(tagged):
            if code in "Ts" and "n" in tagged[max(pos - 4, 0) : pos]:
                severity = max(severity, 0.05)
            elif code == "T":
                severity = 2
            elif code == "s":
                extra_weight += 0.5 * (severity == 2)
                severity = 1 if severity < 1 else min(severity + 0.5, 2)
        total += (severity * target_factor + extra_weight) * (
            1 if state == "own" else 0.15
        )
        transitions = {
            "own r": "report",
            "report .": "own",
            'report "': "quote",
            'quote "': "own",
        }
        state = transitions.get(f"{state} {boundary}", state)
    return total


def test_composed_state_machine_matches_reference():
    rng = Random(0)
    codes = [*TOKEN_BY_CODE, *"iikkyooo"]
    lines = ["".join(rng.choices(codes, k=n % 40)) for n in range(5000)]
    lines.append("".join(rng.choices(codes, k=50_000)))
    texts = [" ".join(map(TOKEN_BY_CODE.get, line)) for line in lines]
    weights, _, _ = ToxicityModel().weigh_clauses(pa.array(texts))
    assert weights == pytest.approx(list(map(clause_by_clause, lines)))


def test_learned_stems_generalize_to_unseen_insults(spark):
    def generate_text(doc_id: int) -> str:
        rng = Random(doc_id)
        words = prose(doc_id, 120).split()
        for _ in range(3 if doc_id % 8 == 0 else 0):
            words.insert(rng.randrange(120), f"grox{rng.randrange(10**6)}")
        return " ".join(words)

    docs = documents(
        spark, [(n, generate_text(n)) for n in range(300)] + EDGE_CASE_ROWS[10:]
    )
    labels = [(n, int(n % 8 == 0)) for n in range(200)] + [(0, 1), (1, None), (None, 1)]
    model = train_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    held_out = collect_toxicity_scores(docs.filter("doc_id BETWEEN 200 AND 299"), model)
    assert [doc_id for doc_id, score in held_out if score >= 0.5] == list(
        range(200, 300, 8)
    )

    texts = ["You groxling!", "You are not a groxling.", "He said you are a groxling."]
    predictions = [
        score >= 0.5
        for _, score in collect_toxicity_scores(
            documents(spark, enumerate(texts)), model
        )
    ]
    assert predictions == [True, False, False]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_edge_case_rows_get_baseline_score_and_long_text_is_fully_scanned(
    spark, labels
):
    toxic_row = (9, prose(3, 30_000).replace("\n", " ") + " I will kill you")
    docs = documents(spark, [*EDGE_CASE_ROWS, toxic_row])
    scores = collect_toxicity_scores(
        docs, train_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    )
    (baseline,) = {score for doc_id, score in scores if doc_id != 9}
    assert (
        len(scores) == len(EDGE_CASE_ROWS) + 1
        and 0 < baseline < 0.5 < dict(scores)[9] < 1
    )


def test_empty_table_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        collect_toxicity_scores(
            docs, train_model(docs, make_df(spark, LABEL_SCHEMA, [(1, 1)]))
        )
        == []
    )
