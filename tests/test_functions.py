"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import array, col

from shelfmark.functions import hashing, labels, paths, text
from tests.helpers import block_hash, make_df, rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"n int, value {data_type}", enumerate(cases))
        actual = rows(input_df.select("n", expression(col("value")).alias("result")))
        assert dict(zip(cases, (result for _, result in actual))) == cases

    return assert_cases


def test_content_hash_at_block_boundaries(check):
    bodies = [bytes(range(size)) for size in (0, 1, 7, 8, 9, 16, 17)]
    cases = {body: block_hash(body, 8) for body in bodies}
    check(lambda body: hashing.content_hash(body, 8), "binary", {**cases, None: None})


def test_content_hash_uses_4_mib_blocks(spark):
    bodies = [b"\xfe" * (4 * 1024 * 1024 + extra) for extra in (0, 1)]
    input_df = make_df(spark, "body binary", [(body,) for body in bodies])
    assert rows(input_df.select(hashing.content_hash("body"))) == sorted(
        (block_hash(body),) for body in bodies
    )


def test_line_splitting_drops_only_empty_lines(check):
    cases = {
        "": [],
        "\r\n": [],
        "a\rb\r\n\nc": ["a", "b", "c"],
        " \na\x0bb": [" ", "a\x0bb"],
    }
    check(text.lines, "string", {**cases, None: None})


def test_strip_trims_unicode_whitespace(check):
    zero_width = "\N{BYTE ORDER MARK}a\N{ZERO WIDTH SPACE}"
    padded = "\N{NO-BREAK SPACE}\t a b\N{IDEOGRAPHIC SPACE}"
    check(text.strip, "string", {padded: "a b", "\x85": "", zero_width: zero_width})


def test_is_email_requires_full_match(check):
    valid = dict.fromkeys(["a.b+c_d-e@x-y.org", "A@b.c.d."], True)
    invalid = dict.fromkeys(
        ["", "a@x", "a@x.org\n", " a@x.org", "a@x_y.org", "a@x.org b@x.org"], False
    )
    check(text.is_email, "string", {**valid, **invalid})


def test_access_file_is_valid_if_every_stripped_line_is_an_email(check):
    padded = [f"{space}a@x.org{space}".encode() for space in text.WHITE_SPACE]
    valid = dict.fromkeys([b"", b"\r\n", b"\na@x.org\r\nb@x.org", *padded], True)
    special_char_lines = [
        "a@x.org\x1c",
        "a@x.org\x85b@x.org",
        "\N{ZERO WIDTH SPACE}a@x.org",
        "😀\na@x.org",
    ]
    invalid = [
        b" ",
        b"\n \n",
        b"a@x.org\nb",
        b"a@x.org\n\xff",
        *(line.encode() for line in special_char_lines),
    ]
    check(text.is_valid_access, "binary", {**valid, **dict.fromkeys(invalid, False)})
    check(
        text.bad_line_count, "string", {"😀😀\r \na@x.org\n\nb b": 3, "": 0, None: None}
    )


def test_utf8_text_returns_null_for_invalid_utf8(check):
    invalid = dict.fromkeys(
        [b"\xff", b"\xc3", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]
    )
    check(
        text.utf8_text,
        "binary",
        {b"": "", b"\xef\xbb\xbfa": "\N{BYTE ORDER MARK}a", **invalid},
    )


def test_parse_meta_line_returns_key_and_both_value_variants(check):
    cases = {
        "k: a:b:c": ["k", " abc", " a"],
        "k:": ["k", "", ""],
        " k ": [" k ", None, None],
        "::v": ["", "v", ""],
    }
    check(lambda line: array(*text.parse_meta_line(line).values()), "string", cases)


def test_study_identifier_uses_last_matching_line(check):
    key = text.IDENTIFIER_KEY
    cases = {
        f"{key}: a\r{key}:\tb : c": "b",
        f"{key}: a\n{key}": None,
        f"{key}: a\n {key}: b\n{key}s: c": "a",
        "name: x": None,
    }
    check(text.study_identifier, "string", cases)


def test_share_path_validation_and_parsing(check):
    invalid = dict.fromkeys(["", "/", "/o", "/o/", "//s/p", "/o//p", "o/s/p"], False)
    check(paths.is_share_path, "string", {"/o/s": True, "/o/\n": True, **invalid})
    parse_cases = {
        "/o/s": ["o", "s", ""],
        "/o/s/": ["o", "s", ""],
        "/o/s/a//b/": ["o", "s", "a//b/"],
    }
    check(
        lambda path: array(*paths.parse_share_path(path).values()),
        "string",
        parse_cases,
    )


def test_is_access_path_requires_exact_filename(check):
    non_matching = dict.fromkeys(["Access.txt", "my_access.txt", "access.txt/x"], False)
    check(
        paths.is_access_path,
        "string",
        {"access.txt": True, "a/b/access.txt": True, **non_matching},
    )


def test_exit_codes(check):
    check(
        labels.is_success, "int", {0: True, 3: True, 1: False, -9: False, None: False}
    )
    check(
        labels.status_label,
        "int",
        {0: "SUCCESS", 3: "WARNING", 7: "ERROR", None: "ERROR"},
    )
    check(labels.exit_label, "int", {0: "SUCCESS", 2: "ERROR", 7: "", -9: "", None: ""})


def test_timestamps_are_formatted_in_utc_without_zero_padding(check):
    cases = {
        0: "1 Jan 1970 0:0:0",
        1_709_798_703: "7 Mar 2024 8:5:3",
        1_710_037_800: "10 Mar 2024 2:30:0",  # Falls in a DST gap in the session time zone.
        253_402_300_799: "31 Dec 9999 23:59:59",
        **dict.fromkeys([253_402_300_800, -1, 2**63 - 1, -(2**63), None]),
    }
    check(labels.epoch_label, "bigint", cases)
    check(
        labels.day_start, "bigint", {-1: -86_400, 86_399: 0, 86_400: 86_400, None: None}
    )
