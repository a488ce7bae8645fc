"""Regex detection of definite PII spans and lower-confidence candidates. All scans run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban", "birth_date", "address", "name")

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NUMERIC_CANDIDATES = (
    ("ip", re.compile(r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b")),
    (
        "phone",
        re.compile(
            r"[(0-9](?<![0-9(].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
        ),
    ),
    ("ssn", re.compile(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])")),
    (
        "iban",
        re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "birth_date",
        re.compile(
            r"[0-9](?<![0-9.].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
    ),
    (
        "address",
        re.compile(r"[0-9](?<![0-9.-].)[0-9]{0,4}(?: [A-Z][a-z]{1,20}){2,3}\b"),
    ),
)
_OBFUSCATED_AT = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.])[\w.]{1,64} ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++){1,8}"
)
# Match the second word with a lookahead so that it can also start the next pair.
_CAPITALISED_PAIR = re.compile(
    r"[A-Z][a-zà-ÿ]{1,20}+(?= ((?:[A-Z]\. )?[A-Z][a-zà-ÿ]{1,20})\b)"
)


class Span(NamedTuple):
    """A text span with code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by the order of `KINDS`."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_candidates(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield `(span, certain)` for every candidate PII span.

    Matches marked certain are email addresses, IPv4 addresses with octets up to 255, numbers of 14 to 19 digits that
    pass the Luhn check, and international phone numbers of 10 to 15 digits. Each kind is scanned independently for
    leftmost, non-overlapping matches.
    """
    if "@" in text:
        yield from ((span, True) for span in _find_emails(text))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            yield Span("ip", *match.span()), is_dotted_quad(match[0])
        for match in _CARD.finditer(text):
            if 12 <= len(digits := extract_digits(match[0])) <= 19:
                yield Span("card", *match.span()), len(digits) >= 14 and passes_luhn(
                    digits
                )
        for match in _PHONE.finditer(text):
            if 7 <= len(digits := extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span()), len(digits) >= 10
        for kind, pattern in _NUMERIC_CANDIDATES:
            yield from (
                (Span(kind, *match.span()), False) for match in pattern.finditer(text)
            )
    if ("[" in text or "(" in text) and _OBFUSCATED_AT.search(text):
        yield from (
            (Span("email", *match.span()), False)
            for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    yield from (
        (Span("name", match.start(), match.end(1)), False)
        for match in _CAPITALISED_PAIR.finditer(text)
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a value."""
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_dotted_quad(value: str) -> bool:
    """Return whether every octet of an IPv4 candidate is at most 255, ignoring leading zeros."""
    return all(
        len(part) < 3 or len(part) == 3 and part <= "255"
        for part in (n.lstrip("0") for n in value.split("."))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, as a forward search is quadratic on long words."""
    offset = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = offset + len(
            text[offset : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        offset = domain.end() if start < domain.start() else domain.start()
