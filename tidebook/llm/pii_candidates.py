"""Find candidate PII spans in a single text. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Callable, Iterator

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def regex_finder(pattern: str, validator: Callable[[str], bool] = bool) -> SpanFinder:
    """Build a finder for leftmost, non-overlapping matches that pass `validator`, using the captured group if any."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(match.lastindex or 0)
        for match in compiled.finditer(text)
        if validator(match[0])
    )


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain. A forward search would be quadratic on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield start, domain.end()
        min_start = domain.end() if start < at_index else at_index + 1


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return re.sub("[^0-9]", "", text)


def is_ip_address(text: str) -> bool:
    """Return whether every octet of a dotted-decimal string is at most 255."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def is_card_number(text: str) -> bool:
    """Return whether `text` has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def is_phone_number(text: str) -> bool:
    """Return whether `text` has 10 to 15 digits."""
    return 10 <= len(extract_digits(text)) <= 15


def is_iban(text: str) -> bool:
    """Return whether an account number passes the ISO 13616 (mod-97) checksum."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )
