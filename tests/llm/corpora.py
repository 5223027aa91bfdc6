"""Small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """key _key id count n size hash first root row run block label score kept shard
    slot fingerprint start tokens values words spans part node place weight step language""".split()

_SYLLABLES = "ba ke lo mi nu ra so ti vé zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, num_words: int = 60) -> str:
    """Generate random sentences that mix synthetic words with English stop words."""
    rng, sentences = Random(seed), []
    while num_words > 0:
        words = [
            (
                rng.choice(["the", "of", "and"])
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(min(num_words, rng.randint(3, 14)))
        ]
        num_words -= len(words)
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


# Nulls in every column, empty and very long texts, unusual whitespace, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, prose(1), "en"),
    (1, prose(1), "en"),
    (1, prose(2), "en"),
    (2, prose(1), None),
    (3, None, "en"),
    (4, "", "de"),
    (5, " \t\r\n\x0b\x0c", "de"),
    (6, "É É é A a \xa0 x y \x00 😀\n\n<|endoftext|>  ", "fr"),
    (7, prose(7, 30_000), "en"),
    (8, "x" * 150_000, "en"),
    (None, prose(8), "en"),
    (None, None, None),
    (-(2**63), prose(9), "en"),
    (2**63 - 1, prose(10, 12), "en"),
]


def documents(
    spark: SparkSession, values: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text[, language]) rows, plus the ``CLASHING_NAMES`` columns."""
    df = make_df(
        spark, DOCUMENT_SCHEMA, [(*row, "en")[:3] for row in values]
    ).repartition(partitions)
    return df.withColumns({name: lit("other") for name in CLASHING_NAMES})


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.helpers.rows``."""
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])
