"""Heuristic labeling functions for candidate PII spans. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

from __future__ import annotations

import re
from typing import NamedTuple

from batchgauge.llm.pii.patterns import (
    Span,
    extract_digits,
    is_dotted_quad,
    passes_luhn,
)

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """james john robert michael william david richard joseph thomas charles daniel paul george peter mary patricia
    jennifer linda elizabeth barbara susan jessica sarah karen emma olivia jane alice anna hans klaus jürgen stefan
    andreas ursula monika petra sabine jean pierre michel philippe jacques marie nathalie isabelle sophie josé juan
    antonio carlos manuel luis maría maria carmen ana laura""".split()
)
SURNAMES = frozenset(
    """smith johnson williams brown jones miller davis wilson anderson taylor moore jackson thompson harris clark
    müller schmidt schneider fischer weber meyer wagner becker martin bernard dubois durand leroy moreau dupont
    garcía garcia rodríguez rodriguez martínez martinez lópez lopez gonzález pérez sánchez""".split()
)
STREET_TYPES = frozenset(
    "street st avenue ave road rd boulevard blvd lane ln drive court place way terrace".split()
)

# Capitalised words that name things and places rather than people.
NON_NAME_WORDS = STREET_TYPES.union(
    """the this all new north south east west united general public national international university institute
    company foundation license version chapter city river""".split()
)

# Known prefixes per PII kind: card issuers, country calling codes and trunk prefixes, and IBAN country codes.
KNOWN_PREFIXES = {
    "card": re.compile(r"4|5[1-5]|2[2-7]|3[04-8]|6[025]"),
    "phone": re.compile(
        r"\+(?:1|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-8])|\(|0"
    ),
    "iban": re.compile(r"AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"),
}
EMAIL_TLDS = frozenset("com org net edu gov info io de fr es uk eu".split())

# Expected format per PII kind.
FORMATS = {
    "email": re.compile(r".*[\W_][A-Za-z]{2,}"),
    "ip": re.compile(r"[23fF][0-9A-Fa-f]{3}:.*"),
    "phone": re.compile(
        r"(?:\([2-9]\d\d\) |[2-9]\d\d[.-])\d{3}[.-]\d{4}|\(?0\d{2,4}\)?[ /-][\d -]{6,9}"
    ),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "iban": re.compile(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}"),
}

# Keywords that, shortly before a value, indicate either its PII kind or that it is not PII.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach",
    "ip": "ip host server client address login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren né née nacido nacida",
    "address": "lives live living resides address ship deliver",
    "name": "mr mrs ms dr prof dear name named signed regards herr frau madame monsieur señor señora",
}
NON_PII_KEYWORDS = frozenset(
    "version release build order invoice isbn serial sku tracking model section page".split()
)

_WORD = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate PII value with its surrounding context. Word lists are lowercased."""

    kind: str
    value: str
    certain: bool
    words: list[str]
    before: list[str]
    after: list[str]
    glued: bool

    @classmethod
    def of(cls, text: str, span: Span, certain: bool) -> Mention:
        """Build a mention from a span and its source text."""
        value = text[span.start : span.end]
        before = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start]
        after = text[span.end : span.end + CONTEXT_CHARACTERS]
        words, left_words, right_words = (
            _WORD.findall(part.lower()) for part in (value, before, after)
        )
        is_embedded = before[-1:].isalnum() or after[:1].isalnum()
        return cls(
            span.kind,
            value,
            certain,
            words,
            left_words[-CONTEXT_WORDS:],
            right_words[:CONTEXT_WORDS],
            is_embedded,
        )


def regex_format(mention: Mention) -> int:
    """Vote on whether the value matches the expected format for its kind."""
    if mention.certain or mention.kind == "card":
        return _vote(mention.certain)
    return (
        _vote(FORMATS[mention.kind].fullmatch(mention.value))
        if mention.kind in FORMATS
        else 0
    )


def regex_checksum(mention: Mention) -> int:
    """Vote on numeric validity: the Luhn check for cards, mod-97 for IBANs and octet ranges for IPv4 addresses."""
    if mention.kind == "card":
        return _vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return (
        _vote(is_dotted_quad(mention.value))
        if mention.kind == "ip" and "." in mention.value
        else 0
    )


def regex_placeholder(mention: Mention) -> int:
    """Vote against placeholder numbers made of identical or sequential digits."""
    digits = extract_digits(mention.value)
    return -int(
        len(digits) >= 7 and (len(set(digits)) == 1 or digits in "01234567890123456789")
    )


def gazetteer_start(mention: Mention) -> int:
    """Vote on whether the value starts with a known given name, issuer prefix or country code."""
    if mention.kind == "name":
        return _vote(mention.words[0] in GIVEN_NAMES)
    return (
        _vote(KNOWN_PREFIXES[mention.kind].match(mention.value))
        if mention.kind in KNOWN_PREFIXES
        else 0
    )


def gazetteer_end(mention: Mention) -> int:
    """Vote on whether the value ends with a known surname, street type or email TLD."""
    if mention.kind == "address":
        return _vote(STREET_TYPES.intersection(mention.words[1:]))
    gazetteer = {"name": SURNAMES, "email": EMAIL_TLDS}.get(mention.kind, frozenset())
    return int(not gazetteer.isdisjoint(mention.words[-1:]))


def gazetteer_impersonal(mention: Mention) -> int:
    """Vote against name candidates that contain a word from `NON_NAME_WORDS`."""
    return -int(mention.kind == "name" and not NON_NAME_WORDS.isdisjoint(mention.words))


def context_cue(mention: Mention) -> int:
    """Vote for values preceded by a keyword for their kind, and against birth dates without one."""
    context_words = mention.before[-2:] if mention.kind == "name" else mention.before
    has_keyword = not set(context_words).isdisjoint(
        CONTEXT_KEYWORDS[mention.kind].split()
    )
    return _vote(has_keyword) if mention.kind == "birth_date" else int(has_keyword)


def context_harmless(mention: Mention) -> int:
    """Vote against values preceded by a non-PII keyword."""
    return -int(not NON_PII_KEYWORDS.isdisjoint(mention.before[-2:]))


def context_glued(mention: Mention) -> int:
    """Vote against values embedded in a longer word or number."""
    return -int(mention.glued)


LABELERS = (
    regex_format,
    regex_checksum,
    regex_placeholder,
    gazetteer_start,
    gazetteer_end,
    gazetteer_impersonal,
    context_cue,
    context_harmless,
    context_glued,
)


def _vote(condition: object) -> int:
    return 1 if condition else -1
