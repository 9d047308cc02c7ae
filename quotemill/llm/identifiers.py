"""Rule-based PII detection within a single text, and extraction of candidate identifiers that the rules miss."""

import re
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a digit or an at sign, which may be obfuscated as "[at]" or "(at)".
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

EMAIL_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TOKEN_CHARACTER_CLASS = r"[\w.%+@()\[\]-]"
# Matches a number written in short digit groups, or a whole token containing a PREFILTER_PATTERN match.
CANDIDATE_PATTERN = re.compile(
    rf"(?<!{TOKEN_CHARACTER_CLASS})(?:\+?\(?[0-9]{{1,5}}\)?(?:[ .-]\(?[0-9]{{1,5}}\)?)+(?![\w@])|{TOKEN_CHARACTER_CLASS}*?(?:{PREFILTER_PATTERN}){TOKEN_CHARACTER_CLASS}*)"
)
MIN_CANDIDATE_LENGTH = 6
CONTEXT_CHARACTERS = 64
NUMBER_PATTERN = re.compile("[0-9]+")


class Span(NamedTuple):
    """A half-open range of code points, [``start``, ``end``). ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Find email addresses, IP addresses, card numbers and phone numbers in linear time, ordered by kind and start.

    Each rule takes the leftmost non-overlapping matches and drops those that fail validation, without retrying their
    substrings. IP octets must be at most 255, cards need 13 to 19 digits and a valid Luhn checksum, and phone numbers
    need 9 to 15 digits.
    """
    rules = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def find_candidate_spans(text: str, known_spans: Iterable[Span]) -> Iterator[Span]:
    """Yield identifier-like spans that do not overlap any of ``known_spans``."""
    covered = bytearray(len(text))
    for span in known_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in CANDIDATE_PATTERN.finditer(text):
        value = match[0].rstrip(".%+@()[]-")
        end = match.start() + len(value)
        start = end - len(value.lstrip(".%-[" if ")" in value else ".%-[("))
        if end - start >= MIN_CANDIDATE_LENGTH and covered.find(1, start, end) < 0:
            yield Span(None, start, end)


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the context patterns around a span, with ``_`` as its placeholder.

    The patterns cover one word before, two before, one on each side, and two after. Intervening punctuation and numbers
    are included but do not count as words, so the one-word pattern ``phone = "_`` still includes ``phone``.
    """
    tokens_before = _tokenize_context(
        text[max(0, span.start - CONTEXT_CHARACTERS) : span.start]
    )
    one_before, two_before = (
        reversed_tokens[::-1]
        for reversed_tokens in _get_context_prefixes(tokens_before[::-1], "^")
    )
    one_after, two_after = _get_context_prefixes(
        _tokenize_context(text[span.end : span.end + CONTEXT_CHARACTERS]), "$"
    )
    contexts = (
        [*one_before, "_"],
        [*two_before, "_"],
        [*one_before, "_", *one_after],
        ["_", *two_after],
    )
    return [
        pattern for pattern in map(" ".join, contexts) if any(map(str.isalpha, pattern))
    ]


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[Span]:
    """Scan backwards from each domain, because a regex that starts at the local part is quadratic on long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character in digits]


def _is_ip(found: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in found.split("."))
    )


def _is_card(found: str) -> bool:
    card_digits = _extract_digits(found)
    checksum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return 13 <= len(card_digits) <= 19 and checksum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _tokenize_context(window: str) -> list[str]:
    return NUMBER_PATTERN.sub("0", window.lower()).split()


def _get_context_prefixes(tokens: list[str], boundary_marker: str) -> list[list[str]]:
    """Return the prefixes of ``tokens`` that end at the first and the second token containing a letter.

    If there is no such token, the prefix is all tokens followed by ``boundary_marker``.
    """
    prefix_ends = (
        end for end, token in enumerate(tokens, 1) if any(map(str.isalpha, token))
    )
    return [[*tokens, boundary_marker][: next(prefix_ends, None)] for _ in range(2)]
