"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Identifier(NamedTuple):
    """A detected identifier. `start` and `end` are code point offsets, and `value` is its normalised form."""

    kind: str
    start: int
    end: int
    value: str


# The first two patterns also consume incomplete matches, so the search doesn't restart at each of their characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
PREFILTER_PATTERN = "[0-9@]"
"""Text with no match for this pattern can't contain an identifier."""


def find_identifiers(text: str) -> Iterator[Identifier]:
    """Yield the leftmost matches of each kind that pass validation. Matches of different kinds may overlap."""
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield Identifier("email", *match.span(), match[0].lower())
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if match[1] and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Identifier("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Identifier("card", *match.span(), digits)
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 10 <= len(digits) <= 15:
            yield Identifier("phone", *match.span(), digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0
