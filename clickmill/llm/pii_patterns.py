"""PII kinds, regexes for their standard formats, and validation of detected spans."""

import re
import string
import sys
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_PATTERNS = {
    # The lookbehind skips starts inside a digit run, keeping the search linear on long runs without changing matches.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Every standard format contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# Non-standard formats: addresses obfuscated against scraping, and phone numbers without a country code.
OBFUSCATED_AT_PATTERN = re.compile(r" ?[\[({]at[\])}] ?| at ", re.IGNORECASE)
OBFUSCATED_DOT_PATTERN = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)
GROUPED_DIGITS_PATTERN = re.compile(r"[+(]?[0-9]++(?:[ ()./-]++[0-9]++)+")

ANY_AT_PATTERN = rf"(?:@|{OBFUSCATED_AT_PATTERN.pattern})"
ANY_DOT_PATTERN = rf"(?:\.|{OBFUSCATED_DOT_PATTERN.pattern})"
UNICODE_DIGITS = "".join(filter(str.isdigit, map(chr, range(sys.maxunicode + 1))))
# Prefilter for ``PII_KINDS`` in any format: an email domain, four dot-separated numbers, or ten grouped digits.
# It must match within every value that ``find_pattern_spans`` finds or ``is_plausible`` accepts, and be compatible
# with Arrow's linear-time regex engine.
PII_CANDIDATE_PATTERN = (
    rf"(?i){ANY_AT_PATTERN}[a-z0-9-]+{ANY_DOT_PATTERN}[a-z0-9-]"
    rf"|[0-9](?:{ANY_DOT_PATTERN}[0-9]+){{3}}"
    rf"|[0-9](?:[{UNICODE_DIGITS} ()./-]*[0-9]){{9}}"
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. Spans sort by start, then by kind in ``PII_KINDS`` order."""

    start: int
    kind: int
    end: int
    learned: bool = False


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid_number(kind: str, value: str) -> bool:
    if kind == "ip":
        return _is_ip(value)
    digits = [int(character) for character in value if character in string.digits]
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email offsets. Scanning outward from each ``@`` keeps the search linear."""
    last_end = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def find_pattern_spans(text: str) -> list[Span]:
    """Return standard-format PII spans, leftmost and non-overlapping within each kind. Invalid matches are dropped."""
    spans = [
        Span(start, PII_KINDS.index("email"), end) for start, end in _find_emails(text)
    ]
    for kind, pattern in NUMBER_PATTERNS.items():
        matches = (
            match
            for match in pattern.finditer(text)
            if _is_valid_number(kind, match[0])
        )
        spans += (
            Span(match.start(), PII_KINDS.index(kind), match.end()) for match in matches
        )
    return sorted(spans)


def is_plausible(text: str, span: Span) -> bool:
    """Check that a predicted span does not split a word and is valid once normalised to the standard format.

    The model relies on character patterns and context, so it cannot verify check digits or numeric ranges. Kinds
    outside ``PII_KINDS`` have no format rules and only need to contain a letter or digit.
    """
    value = text[span.start : span.end]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    if span.kind >= len(PII_KINDS):
        return any(map(str.isalnum, value))
    kind = PII_KINDS[span.kind]
    if kind in ("card", "phone"):
        # Without separators, only a check digit distinguishes PII from any other long number.
        is_number = GROUPED_DIGITS_PATTERN.fullmatch(value) or (
            kind == "card" and value.isdigit()
        )
        return bool(is_number) and _is_valid_number(kind, value)
    normalised = OBFUSCATED_DOT_PATTERN.sub(".", OBFUSCATED_AT_PATTERN.sub("@", value))
    if kind == "ip":
        return bool(NUMBER_PATTERNS[kind].fullmatch(normalised)) and _is_ip(normalised)
    return list(_find_emails(normalised)) == [(0, len(normalised))]
