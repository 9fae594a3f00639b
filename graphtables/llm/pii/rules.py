"""Strict PII rules. Their matches count as PII regardless of the model's prediction.

Each kind is matched independently, leftmost first and without overlap. A match that fails
validation is dropped without retrying its substrings. All searches are linear in the text length.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# (start, kind, exclusive end), with offsets in code points. Spans sort by start, then kind.
Span = tuple[int, int, int]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def find_strict_spans(text: str) -> list[Span]:
    """Return all spans matched by the strict rules, sorted."""
    spans = list(_find_emails(text))
    numeric_rules = [
        (IP, _IP, is_ipv4),
        (CARD, _CARD, is_card),
        (PHONE, _PHONE, is_phone),
    ]
    for kind, pattern, is_valid in numeric_rules:
        spans += [
            (match.start(), kind, match.end())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans)


def extract_digits(value: str) -> str:
    """Return the ASCII digits in `value`."""
    return _NOT_DIGITS.sub("", value)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def is_ipv4(value: str) -> bool:
    """Check whether `value` is four dot-separated numbers up to 255, allowing leading zeros."""
    octets = [
        part.lstrip("0").zfill(3) for part in value.split(".") if part.isdecimal()
    ]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def is_card(value: str) -> bool:
    """Check whether `value` has 14 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and luhn_checksum(digits) == 0


def is_phone(value: str) -> bool:
    """Check whether `value` has the 10 to 15 digits of a full phone number."""
    return 10 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from `@` to avoid quadratic time on long words."""
    last_end = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield start, EMAIL, last_end
