"""A small synthetic labelled dataset for bootstrapping the PII tagger.

All names, numbers and credentials are randomly generated. Add your own rows to train the tagger on
more formats and kinds of PII.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.expressions import ALL_STOP_WORDS

# Template placeholders: 9 is a digit, n a number below 256, w a word, W a capitalised word, U an
# uppercase letter, h eight hex digits and k eight alphanumeric characters. Text between backticks
# is literal.
PII_TEMPLATES = {
    "email": [
        "w@w.w",
        "w.w@w.w",
        "W.99@w9.w.w",
        "w_w@w-w.w",
        "w99@w.w",
        "w.9@w9.w.w",
        "w [at] w [dot] w",
        "w.w (at) w.w",
    ],
    "ip": ["n.n.n.n"],
    "card": [
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "999999999999999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99999999999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "+9-999-999-9999",
        "+99 999 9999999",
    ],
    "id": ["999-99-9999", "UU99999999999999999999", "UU99 9999 9999 9999 9999 99"],
    "secret": [
        "hhhhh",
        "hhhh",
        "kkk",
        "kkkkk",
        "w_kkkk",
        "w-kkk",
        "k",
        "kk",
        "w9",
        "W99",
        "w9999",
        "W9w9w",
        "U@w9w",
    ],
    "name": ["W W", "W W", "W", "W U. W"],
}
NON_PII_TEMPLATES = [
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "9999999",
    "9.9",
    "99.99",
    "9.9.9",
    "9.99.9",
    "9,999,999",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "9999-9999",
    "99-99",
    "(9999)",
    "+9",
    "+99.9",
    "9999 9999",
    "99 99 99",
    "9 999 999",
    "w9",
    "U99",
    "w.w",
    "w-w",
    "w_w",
    "@w",
    "w.w.w",
    "w/w",
    "`https`://w.w/w",
    "`commit` hhhhh",
    "`version` 9.9",
    "`ISBN` 999-9-99-999999-9",
    "UUU",
    "W W",
    "W W W",
    "U. W",
    "w = 99",
    'w = "w"',
    "`the key` w",
    "`a token of` w",
    "`the password` w",
    "`the name of` W",
    "`dear` w",
    "`name is` w",
    "`is` W",
    "`miss` w",
    "`secret` w",
]
# Context that may precede each kind of PII. Names and secrets can't be detected without it.
CONTEXT_PREFIXES = {
    "email": ["", "", "", "email: ", "write to ", "<"],
    "ip": ["", "", "", "ip=", "host ", "("],
    "card": ["", "", "", "card ", "card number: "],
    "phone": ["", "", "", "call ", "Tel. ", "phone: "],
    "id": ["", "", "SSN ", "IBAN: "],
    "secret": [
        'token = "',
        "token: ",
        "TOKEN=",
        "api_key = '",
        "password: ",
        "secret=",
        "Bearer ",
        "Password: ",
        "passwd=",
        "the password is ",
    ],
    "name": [
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Mr ",
        "Herr ",
        "Frau ",
        "Monsieur ",
        "Mme ",
        "Señor ",
        "Señora ",
        "my name is ",
        "My name is ",
        "Name: ",
    ],
}

_SYLLABLES = [
    a + b for a in "b ch d f g k l m n p r s st t v".split() for b in "aeiouéü"
]


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate single-line ``text`` rows with labelled ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    table = pa.Table.from_pylist([example(rng) for _ in range(n_rows)])
    return spark.createDataFrame(table)


def example(rng: random.Random) -> dict:
    """Generate one labelled line of filler words, non-PII values and usually some PII."""
    text = _random_filler(rng, rng.randint(0, 3))
    spans = []
    for _ in range(rng.randint(1, 3)):
        if rng.random() < 0.55:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        else:
            kind = rng.choice(list(PII_TEMPLATES))
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            text += rng.choice(CONTEXT_PREFIXES[kind])
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value.upper() if kind != "name" and rng.random() < 0.1 else value
        text += rng.choice([" ", " ", " ", ". ", ", "]) + _random_filler(
            rng, rng.randint(0, 4)
        )
    return {"text": text, "spans": spans}


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5)))


def _random_filler(rng: random.Random, count: int) -> str:
    def generate_fragment() -> str:
        word = rng.choice(ALL_STOP_WORDS) if rng.random() < 0.4 else _random_word(rng)
        return word + rng.choice([" "] * 6 + [", ", f". {_random_word(rng).title()} "])

    return "".join(generate_fragment() for _ in range(count))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "n": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "w": lambda: _random_word(rng),
        "W": lambda: _random_word(rng).title(),
        "U": lambda: rng.choice(string.ascii_uppercase),
        "h": lambda: f"{rng.getrandbits(32):08x}",
        "k": lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=8)),
    }
    return re.sub(
        r"`(.*?)`|[9nwWUhk]", lambda match: match[1] or generators[match[0]](), template
    )
