"""Regex detection of fixed-format PII: email addresses, IP addresses, card numbers and international phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and its substrings are
not retried. All searches run in linear time, even on text with long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the spans of all valid matches, sorted by kind (in ``PATTERN_KINDS`` order), then start."""
    spans = list(_find_emails(text))
    numeric_runs = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        matches = (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then scanning backwards for the local part."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
