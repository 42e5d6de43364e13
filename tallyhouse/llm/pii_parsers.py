"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and `floor`, the earliest offset at
which a span may start. It returns (start, end, is_valid), or None if the format doesn't match.
"""

from __future__ import annotations

import ipaddress
from string import ascii_letters, ascii_uppercase, digits, hexdigits

ParseResult = tuple[int, int, bool] | None

_DIGITS = frozenset(digits)
_DOMAIN_LABEL_CHARS = frozenset(ascii_letters + digits + "-")
_LOCAL_PART_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_PHONE_CHARS = frozenset(digits + " ().-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_IBAN_CHARS = frozenset(ascii_uppercase + digits)
_SECRET_CHARS = _LOCAL_PART_CHARS | frozenset("/=~!#$&*@^")
_AUTHORITY_CHARS = _LOCAL_PART_CHARS | frozenset(":@~!$&*=")
_CUE_SEPARATORS = frozenset(" \t:=#.\"'")
_NUMBER_WORDS = ("number", "no", "nr", "is")
# Maximum IBAN length, plus its spaces and one lookahead character to find the last group's end.
_MAX_IBAN_SCAN_CHARS = 34 + 8 + 1


def email(text: str, at: int, after: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, `@`, and two or more dot-separated domain labels."""
    start = _scan_backward(text, at, _LOCAL_PART_CHARS, floor)
    end, n_labels = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at and n_labels > 1 else None


def ipv4(text: str, dot: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    start = _scan_backward(text, dot, _DIGITS, floor)
    end, n_octets = _scan_groups(text, start, _DIGITS, ".", limit=4)
    if n_octets < 4:
        return None
    octets = [octet.lstrip("0") for octet in text[start:end].split(".")]
    return start, end, all((len(octet), octet) <= (3, "255") for octet in octets)


def card(text: str, start: int, after: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 16 to 19 digits, allowing single spaces or dashes."""
    end, _ = _scan_groups(text, start, _DIGITS, " -")
    number = _extract_digits(text[start:end])
    if not 16 <= len(number) <= 19:
        return start, end, False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return start, end, (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def phone(text: str, plus: int, after: int, floor: int) -> ParseResult:
    """Parse a phone number: `+` and 8 to 15 digits, allowing spaces, parentheses, dots or dashes."""
    number = text[plus : _scan_forward(text, after, _PHONE_CHARS)].rstrip(" ().-")
    return plus, plus + len(number), 8 <= len(_extract_digits(number)) <= 15


def local_phone(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, without a country code, after a cue like `tel:`."""
    start = _find_value_start(text, after)
    number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start, start + len(number), 7 <= len(_extract_digits(number)) <= 15


def ipv6(text: str, colon: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv6 address, requiring at least three groups to exclude `::` scopes in code."""
    start = _scan_backward(text, colon, _IPV6_CHARS, floor)
    end = _scan_forward(text, colon, _IPV6_CHARS)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    is_delimited = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    return (
        start,
        end,
        is_delimited and len(text[start:end].replace(":", " ").split()) >= 3,
    )


def login(text: str, scheme: int, start: int, floor: int) -> ParseResult:
    """Parse URL credentials: the username and password between the scheme and `@`."""
    end = text.rfind("@", start, _scan_forward(text, start, _AUTHORITY_CHARS))
    return (start, end, True) if end > start else None


def street(text: str, cue: int, end: int, floor: int) -> ParseResult:
    """Parse an address: a house number, one to three capitalized words and a street suffix."""
    start = cue
    for n_words in range(4):
        space_index = start - 1
        if space_index <= floor or text[space_index] != " ":
            break
        start = _scan_backward(text, space_index, _DOMAIN_LABEL_CHARS, floor)
        if text[start:space_index].isdigit():
            return start, end, n_words > 0 and space_index - start <= 5
        if not text[start:space_index].istitle():
            break
    return None


def iban(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse the longest IBAN after the cue: whole groups, 15 to 34 characters, valid checksum."""
    start = _find_value_start(text, after)
    lookahead = text[start : start + _MAX_IBAN_SCAN_CHARS]
    end, _ = _scan_groups(lookahead, 0, _IBAN_CHARS, " ", limit=9)
    while end > 0:
        candidate = lookahead[:end].replace(" ", "")
        if 15 <= len(candidate) <= 34 and candidate[:2].isalpha():
            if (
                int(
                    "".join(
                        str(int(char, 36)) for char in candidate[4:] + candidate[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, start + end, True
        end = lookahead.rfind(" ", 0, end)
    return None


def ssn(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse a structurally valid nine-digit US Social Security number after the cue."""
    start = _find_value_start(text, after)
    end, _ = _scan_groups(text, start, _DIGITS, " -", limit=3)
    number = _extract_digits(text[start:end])
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    has_valid_parts = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return start, end, len(number) == 9 and has_valid_parts


def account(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse an account number of 8 to 17 digits after the cue."""
    start = _find_value_start(text, after)
    end = _scan_forward(text, start, _DIGITS)
    return start, end, 8 <= end - start <= 17


def secret(text: str, cue: int, after: int, floor: int) -> ParseResult:
    """Parse a secret assigned to the cue by `=` or `:`: 8 or more characters including a digit."""
    start = _scan_forward(text, after, _CUE_SEPARATORS)
    if frozenset("=:").isdisjoint(text[after:start]):
        return None
    value = text[start : _scan_forward(text, start, _SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 8 and not _DIGITS.isdisjoint(value)


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while text[position : position + 1] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    separators: str,
    limit: int | None = None,
) -> tuple[int, int]:
    """Scan groups of allowed characters joined by single separators; return (end, group count)."""
    end = _scan_forward(text, start, allowed)
    count = int(end > start)
    while (
        0 < count != limit
        and text[end + 1 : end + 2] in allowed
        and text[end] in separators
    ):
        end = _scan_forward(text, end + 1, allowed)
        count = count + 1
    return end, count


def _find_value_start(text: str, position: int) -> int:
    """Return the offset of the value after a cue, skipping punctuation and words like "number"."""
    position = _scan_forward(text, position, _CUE_SEPARATORS)
    for word in _NUMBER_WORDS:
        end = position + len(word)
        if (
            text[position:end].lower() == word
            and text[end : end + 1] in _CUE_SEPARATORS
        ):
            position = _scan_forward(text, end, _CUE_SEPARATORS)
    return position


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))
