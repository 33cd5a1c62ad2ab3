"""Local parsers that expand an anchor into a PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and a ``cursor`` marking the input it has already
consumed. It returns the updated cursor and any spans found. Parsers never backtrack past the cursor, so each parser's
candidates are leftmost and non-overlapping, and scanning is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

MAILBOX_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.IGNORECASE
)
DIGITS = re.compile(r"[0-9]+")
DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]+")
DIGIT_RUN = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
CARD_LAYOUT = re.compile(
    r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"
)
DIALLED_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LABELLED_PHONE_NUMBER = re.compile(r" ?(\(?[0-9][ ().0-9-]{5,18}[0-9])(?![0-9])")
USER_INFO = re.compile(r"([^\s/:@]{1,64}:[^\s/@]{1,128})@")
ASSIGNED_VALUE = re.compile(
    r"[\"']?[ \t]{0,2}[=:][ \t]{0,2}[\"']?([^\s\"',;\[\]]{8,}+)"
)
ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])[A-Z]{4}[A-Z0-9]{16}(?![A-Za-z0-9])")
CUE_GAP = r"(?i:[ \t]number|[ \t]no\b\.?)?(?i:[ \t]is\b)?[ \t:#=]{1,4}"
IBAN = re.compile(
    CUE_GAP + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
SOCIAL_SECURITY = re.compile(
    CUE_GAP + r"((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})\b"
)
ACCOUNT_NUMBER = re.compile(CUE_GAP + r"([0-9](?:-?[0-9]){7,16})\b")
HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][\w'.]*|[0-9]+(?:st|nd|rd|th)) ){1,4}\Z"
)
ADDRESS_LOOKBACK_CHARS = 80


def _extract_digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def _extend_left(
    text: str, start: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def email(text: str, start: int, end: int, cursor: int) -> ParseResult:
    """Parse an email address around an at-sign: a local part on the left and a dotted domain on the right."""
    left = _extend_left(text, start, cursor, MAILBOX_CHARS)
    domain = DOMAIN.match(text, end)
    return (
        (domain.end(), [Span("email", left, domain.end())])
        if left < start and domain
        else (end, [])
    )


def spelled_email(text: str, start: int, end: int, cursor: int) -> ParseResult:
    """Parse an obfuscated email address around a bracketed "at", as in ``ann [at] example [dot] org``."""
    local_end = start - 1 if text[start - 1 : start] == " " else start
    left = _extend_left(text, local_end, cursor, MAILBOX_CHARS)
    domain = SPELLED_DOMAIN.match(text, end)
    return (
        (domain.end(), [Span("spelled_email", left, domain.end())])
        if left < local_end and domain
        else (end, [])
    )


def ipv4(text: str, start: int, _end: int, _cursor: int) -> ParseResult:
    """Parse an IPv4 address starting at a digit: four dot-separated octets of at most 255."""
    if not (match := DOTTED_QUAD.match(text, start)):
        return DIGITS.match(text, start).end(), []
    return match.end(), (
        [Span("ip", *match.span())] if all(map(_is_octet, match[0].split("."))) else []
    )


def ipv6(text: str, start: int, _end: int, cursor: int) -> ParseResult:
    """Parse a standalone IPv6 address of at least three groups, anchored on a double colon or a common prefix."""
    match = HEX_GROUPS.match(text, _extend_left(text, start, cursor, IPV6_CHARS))
    adjacent_chars = (
        text[match.start() - 1 : match.start()],
        text[match.end() : match.end() + 1],
    )
    if (
        any(map(str.isalnum, adjacent_chars))
        or len(match[0].replace(":", " ").split()) < 3
    ):
        return match.end(), []
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return match.end(), []
    return match.end(), [Span("ipv6", *match.span())]


def card(text: str, start: int, _end: int, _cursor: int) -> ParseResult:
    """Parse a run of digit groups as a card number, falling back to card numbers embedded in the run."""
    match = DIGIT_RUN.match(text, start)
    if _is_card_number(_extract_digits(match[0])):
        return match.end(), [Span("card", *match.span())]
    candidates = CARD_LAYOUT.finditer(text, *match.span())
    return match.end(), [
        Span("embedded_card", *m.span())
        for m in candidates
        if _is_card_number(_extract_digits(m[0]))
    ]


def phone(text: str, start: int, end: int, _cursor: int) -> ParseResult:
    """Parse a phone number of 9 to 15 digits after a plus sign. For longer runs, use the leading groups that fit."""
    if not (match := DIALLED_RUN.match(text, start)):
        return end, []
    digit_count, stop = 0, None
    for group in DIGITS.finditer(text, *match.span()):
        digit_count += len(group[0])
        stop = group.end() if 9 <= digit_count <= 15 else stop
    return match.end(), (
        [Span("phone" if stop == match.end() else "other_phone", start, stop)]
        if stop
        else []
    )


def access_key(text: str, start: int, end: int, _cursor: int) -> ParseResult:
    """Parse a cloud access key of 20 uppercase letters and digits, starting at its prefix."""
    match = ACCESS_KEY.match(text, start)
    return (match.end(), [Span("secret", *match.span())]) if match else (end, [])


def street_address(text: str, start: int, end: int, cursor: int) -> ParseResult:
    """Parse an address by looking back from a street suffix for a house number and a capitalised name."""
    match = HOUSE_NUMBER_AND_STREET.search(
        text, max(cursor, start - ADDRESS_LOOKBACK_CHARS), start
    )
    is_address = match and not text[end : end + 1].isalnum()
    return (
        (end, [Span("street_address", match.start(), end)])
        if is_address
        else (cursor, [])
    )


def url_credentials(text: str, _start: int, end: int, _cursor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and host."""
    match = USER_INFO.match(text, end)
    return (
        (match.end(), [Span("url_credentials", *match.span(1))]) if match else (end, [])
    )


def value_after_cue(
    kind: str, value: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that captures group 1 of ``value`` right after a cue, ignoring cues that start mid-word."""

    def parse(text: str, start: int, end: int, _cursor: int) -> ParseResult:
        match = not text[start - 1 : start].isalpha() and value.match(text, end)
        if not match:
            return end, []
        return match.end(), [Span(kind, *match.span(1))] if is_valid(match[1]) else []

    return parse


def _case_variants(*cues: str) -> list[str]:
    return sorted(
        {
            variant
            for cue in cues
            for variant in (cue, cue.upper(), cue.title(), cue.capitalize())
        }
    )


# Registry of parsers and the anchors that trigger them.
PARSERS: list[tuple[Parser, list[str]]] = [
    (email, ["@"]),
    (ipv4, list(string.digits)),
    (card, list(string.digits)),
    (phone, [f"+{digit}" for digit in string.digits]),
    (spelled_email, _case_variants("[at]", "(at)")),
    (ipv6, _case_variants("::", "2001:", "fe80:")),
    (url_credentials, ["://"]),
    (access_key, ["AKIA", "ASIA"]),
    (
        street_address,
        [
            "Street",
            "Avenue",
            "Road",
            "Boulevard",
            "Lane",
            "Drive",
            "St.",
            "Ave.",
            "Rd.",
            "Blvd.",
        ],
    ),
    (
        value_after_cue(
            "other_phone",
            LABELLED_PHONE_NUMBER,
            lambda number: 7 <= len(_extract_digits(number)) <= 15,
        ),
        _case_variants("tel:", "sms:", "fax:", "phone:", "mobile:"),
    ),
    (
        value_after_cue(
            "secret", ASSIGNED_VALUE, lambda value: not value.rstrip(".!?").isalpha()
        ),
        _case_variants(
            "password", "passwd", "secret", "token", "api_key", "apikey", "access_key"
        ),
    ),
    (value_after_cue("iban", IBAN, _is_iban), _case_variants("iban")),
    (
        value_after_cue("national_id", SOCIAL_SECURITY),
        _case_variants("ssn", "social security"),
    ),
    (value_after_cue("account", ACCOUNT_NUMBER), _case_variants("account", "acct")),
]
