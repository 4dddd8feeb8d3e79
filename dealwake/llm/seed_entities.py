"""Rule-based detection of personal data: email addresses, IP addresses, card numbers and phone numbers.

For each entity type, the leftmost non-overlapping matches are found and those that fail validation are dropped.
Every search runs in linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

SEED_ENTITY_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the type, start and exclusive end of each entity. Spans of different types may overlap."""
    return [
        *(("email", *span) for span in _find_email_spans(text)),
        *(
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ipv4_address(match[0])
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain and extend the span left to include the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
