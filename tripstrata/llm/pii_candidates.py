"""Rule-based PII matching, candidate span generation and feature extraction for the PII classifier."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("loose_email", "ipv6", "loose_card", "loose_phone", "ssn", "iban")
KINDS = BASE_KINDS + LEARNED_KINDS


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Anchor matches to the start of a run of leading characters or the end of the previous match to keep search linear.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[0-9][0-9]*+(?:(?:[ ./-]| - |\)[ -]?| ?\()[0-9]++)*+")
_EMAIL_MARKER = re.compile(r"[@ \[({](?:(?<=@)|(?i:dot[ \])}]|at[\])}]))")
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?@ ?| at | ?[\[({]at[\])}] ?)"
    r"[\w-]{1,63}+(?:(?:\.| dot | ?[\[({]dot[\])}] ?)[\w-]{1,63}+){1,6}",
    re.IGNORECASE,
)
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_IBAN = re.compile(r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")

# Allowed digit counts per kind, and the maximum number of digit groups in a candidate.
_DIGIT_COUNTS = {
    "loose_phone": range(7, 16),
    "loose_card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_DIGIT_GROUPS = 6

# Context keyword prefixes for each PII kind, in English, German, French and Spanish.
_CONTEXT_PATTERNS = {
    "loose_email": re.compile(
        r"\b(?:e-?mail|mail|write|contact|reach|kontakt|courriel|correo)"
    ),
    "ipv6": re.compile(r"\b(?:ip|host|client|address|adresse|login|direcci)"),
    "loose_card": re.compile(
        r"\b(?:card|visa|mastercard|amex|credit|debit|karte|kredit|carte|tarjeta)"
    ),
    "loose_phone": re.compile(
        r"\b(?:phone|t[eé]l|call|mobil|cell|fax|whatsapp|handy|m[oó]vil|llam|appel)"
    ),
    "ssn": re.compile(r"\b(?:ssn|social|taxpayer)"),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer|konto|compte|cuenta)"),
}
# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_CONTEXT = re.compile(
    r"\b(?:order|invoice|tracking|serial|isbn|sku|part|ticket|version|build|commit|timestamp|date|total|price"
    r"|population|ref|barcode|id\b|bestell|rechnung|commande|facture|pedido|factura)"
)
_UNIT = re.compile(
    r" ?(?:[€£]|(?:usd|eur|dollars|euros|bytes|km|kg|ms|seconds|people|units|rows)\b)"
)
_CONTEXT_CHARS = 40
_SEPARATORS = (" ", "-", ".", "/", ":", "@", "(", ")", "[", " at ", "dot")


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each strict pattern, excluding those that fail format validation."""
    has_digits = _DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if is_well_formed(kind, match[0])
    ]


def proposals(text: str) -> Iterator[Span]:
    """Yield candidate PII spans from the loose patterns. Candidates may overlap, and most are false positives."""
    if _EMAIL_MARKER.search(text):
        yield from (
            Span("loose_email", *match.span()) for match in _LOOSE_EMAIL.finditer(text)
        )
    if text.count(":") > 1:
        yield from (Span("ipv6", *match.span()) for match in _IPV6.finditer(text))
    if not _DIGIT.search(text):
        return
    for match in _IBAN.finditer(text):
        ends = (word.end() for word in re.finditer(r"\w+", match[0]))
        yield from (
            Span("iban", match.start(), match.start() + end)
            for end in ends
            if end >= 15
        )
    for number in _NUMBER.finditer(text):
        yield from _generate_number_candidates(
            text, [group.span() for group in _DIGITS.finditer(text, *number.span())]
        )


def _generate_number_candidates(
    text: str, groups: list[tuple[int, int]]
) -> Iterator[Span]:
    """Yield candidates from sliding windows of digit groups, since separate numbers are often adjacent."""
    for index, (start, _) in enumerate(groups):
        start -= text[start - 1 : start] in ("+", "(")
        digit_count = 0
        for group_start, end in groups[index : index + _MAX_DIGIT_GROUPS]:
            digit_count += end - group_start
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if digit_count in counts
            )


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing the format and surrounding context of ``span``."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS].lower()
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    return [
        *(span.kind == kind for kind in LEARNED_KINDS),
        is_well_formed(span.kind, value),
        len(value),
        sum(map(str.isalpha, value)),
        sum(group_lengths),
        len(group_lengths),
        *(group_lengths + [0, 0])[:3],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        min(ord(value[0]), ord("A")),
        value.isascii(),
        *map(value.lower().count, _SEPARATORS),
        *map(
            _character_class,
            (
                left_context[-2:-1],
                left_context[-1:],
                right_context[:1],
                right_context[1:2],
            ),
        ),
        _distance_to_keyword(_CONTEXT_PATTERNS[span.kind], left_context),
        _distance_to_keyword(_NON_PII_CONTEXT, left_context),
        bool(_UNIT.match(right_context)),
    ]


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the range and checksum validation for ``kind``."""
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "email":
            return True
        case "loose_email":
            return bool(re.search(r"\W[A-Za-z]{2,6}$", value))
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card" | "loose_card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone" | "loose_phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case _:
            return _is_ipv6(value)


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _character_class(character: str) -> int:
    """Return 0 for whitespace or a text boundary, 1 for punctuation, 2 for ``+-/()``, 3 for letters, 4 for digits."""
    if not character.strip():
        return 0
    return (
        4
        if character.isdigit()
        else 3 if character.isalpha() else 2 if character in "+-/()" else 1
    )


def _distance_to_keyword(pattern: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - match.end() for match in pattern.finditer(left_context)),
        default=_CONTEXT_CHARS,
    )
