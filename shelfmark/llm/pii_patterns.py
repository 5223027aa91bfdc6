"""Regex patterns and validators for fixed-format PII."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled text span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


# Skip an entire run of letters or digits when it fails to match. Retrying from each character
# would take quadratic time and could not produce any more matches.
_SKIP = "(*SKIP)(*FAIL)"
PATTERNS = {
    "email": (
        rf"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|{_SKIP})",
        bool,
    ),
    "ip": (rf"[0-9]++(?:(?:\.[0-9]+){{3}}|{_SKIP})", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
# Every match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return validated matches sorted by start offset, then by their order in ``PATTERNS``.

    Each pattern yields its leftmost non-overlapping matches, but matches of different kinds may
    overlap. A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
