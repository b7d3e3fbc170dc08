"""Linear-time detection of e-mail addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every match of the IP, card and phone patterns lies within one match of this pattern.
_NUMERIC_CANDIDATE = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in a text, ordered by kind as in ``KINDS``, then by start offset.

    Each kind is matched independently, left to right and without overlap. A match that fails
    validation is dropped without retrying a shorter one.
    """
    spans = list(_find_emails(text))
    candidate_ranges = [
        candidate.span() for candidate in _NUMERIC_CANDIDATE.finditer(text)
    ]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        matches = (
            match
            for bounds in candidate_ranges
            for match in pattern.finditer(text, *bounds)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans, anchoring on each ``@`` to avoid a quadratic scan of long words."""
    scan_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            scan_start = domain.end()


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
