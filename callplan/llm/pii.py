"""Detect personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass over the text finds anchors: at-signs, digits, URL schemes and identifier keywords.
A small parser for each kind of PII then inspects only the text around an anchor, determines the span
boundaries and validates the match.

=======  ===========================================================================================
email    a local part, an at-sign and a domain of two or more labels
ip       four dot-separated numbers, each at most 255
card     13 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check
phone    a plus sign and 9 to 15 digits, optionally separated by spaces, parentheses, dots or hyphens
url      a URL with a scheme that contains credentials, or a user or secret query parameter
account  after a keyword: an IBAN with a valid checksum, a social security number or an account number
secret   an access key in a known format, or a value assigned to a keyword such as ``password``
=======  ===========================================================================================
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from callplan.llm.columns import text_or_empty, expand_struct
from callplan.llm.spans import Span, merge_spans, split_around_spans
from callplan.llm.tasks import WorkerSingleton, document_udf

LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED_NUMBERS_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
GROUPED_DIGITS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_PATTERN = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
PERSONAL_URL_PATTERN = re.compile(
    r"^[^/?#@]+@|[?&](?:user(?:name)?|e?mail|token|key|password|session)=[^&]",
    re.IGNORECASE,
)
KEYWORD_SUFFIX_PATTERN = re.compile(
    r"(?: (?:number|no\.?|id))?(?: is)?[ \t:#=]{1,4}", re.IGNORECASE
)
IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT_NUMBER_PATTERN = re.compile(r"[0-9](?:-?[0-9]){5,16}(?![0-9A-Za-z])")
ASSIGNED_VALUE_PATTERN = re.compile(
    r"""["']?[ \t]{0,2}[:=][ \t]{0,2}["']?([^\s"']{8,})"""
)
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "ghs_")
ACCESS_KEY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[pos]_[A-Za-z0-9]{36,})(?![A-Za-z0-9])"
)

# The span a parser consumed around an anchor, and whether that span is PII.
ParseResult = tuple[Span, bool]


def _parse_email(text: str, anchor: Span, floor: int) -> ParseResult:
    start = anchor[0]
    while start > floor and text[start - 1] in LOCAL_PART_CHARS:
        start -= 1
    domain = DOMAIN_PATTERN.match(text, anchor[1])
    return (
        ((start, domain.end()), True)
        if domain and start < anchor[0]
        else (anchor, False)
    )


def _parse_ip(text: str, anchor: Span, floor: int) -> ParseResult:
    address = DOTTED_NUMBERS_PATTERN.match(text, anchor[0])
    octets = [octet.lstrip("0") for octet in address[0].split(".")]
    return address.span(), len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _parse_card(text: str, anchor: Span, floor: int) -> ParseResult:
    number = GROUPED_DIGITS_PATTERN.match(text, anchor[0])
    digits = [int(character) for character in number[0] if character.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return number.span(), 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, anchor: Span, floor: int) -> ParseResult:
    number = PHONE_PATTERN.match(text, anchor[0])
    return (
        (number.span(), 9 <= sum(map(str.isdigit, number[0])) <= 15)
        if number
        else (anchor, False)
    )


def _parse_url(text: str, anchor: Span, floor: int) -> ParseResult:
    address = URL_PATTERN.match(text, anchor[1])
    return (
        ((anchor[0], address.end()), bool(PERSONAL_URL_PATTERN.search(address[0])))
        if address
        else (anchor, False)
    )


def _parse_account(text: str, anchor: Span, floor: int) -> ParseResult:
    suffix = KEYWORD_SUFFIX_PATTERN.match(text, anchor[1])
    if not suffix or text[anchor[0] - 1 : anchor[0]].isalpha():
        return anchor, False
    if iban := IBAN_PATTERN.match(text, suffix.end()):
        # Uppercase text after an IBAN also matches the pattern, so use the checksum to find where it ends.
        for end in range(iban.end(), iban.start() + 14, -1):
            if not text[end : end + 1].isalnum() and _has_valid_iban_checksum(
                text[iban.start() : end].replace(" ", "")
            ):
                return (iban.start(), end), True
    number = ACCOUNT_NUMBER_PATTERN.match(text, suffix.end())
    return (number.span(), True) if number else (anchor, False)


def _has_valid_iban_checksum(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _parse_secret(text: str, anchor: Span, floor: int) -> ParseResult:
    if key := ACCESS_KEY_PATTERN.match(text, anchor[0]):
        return key.span(), True
    value = ASSIGNED_VALUE_PATTERN.match(text, anchor[1])
    return (
        (value.span(1), any(map(str.isdigit, value[1]))) if value else (anchor, False)
    )


class Detector(NamedTuple):
    """Anchors and parser for one kind of PII. ``parse`` takes the text, an anchor span and the minimum start offset."""

    anchors: Sequence[str]
    parse: Callable[[str, Span, int], ParseResult]


DETECTORS = {
    "email": Detector(["@"], _parse_email),
    "ip": Detector(string.digits, _parse_ip),
    "card": Detector(string.digits, _parse_card),
    "phone": Detector(["+"], _parse_phone),
    "url": Detector(
        [
            "http://",
            "https://",
            "ftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
            "mongodb://",
        ],
        _parse_url,
    ),
    "account": Detector(
        ["iban", "ssn", "social security", "account", "acct"], _parse_account
    ),
    "secret": Detector(
        [*KEY_PREFIXES, "password", "passwd", "secret", "token", "key"], _parse_secret
    ),
}


class PiiScanner:
    """Aho-Corasick matcher for all anchors in their original, uppercase, capitalised and title-case forms."""

    def __init__(self):
        kinds_by_variant = defaultdict(list)
        for kind, detector in DETECTORS.items():
            for anchor in detector.anchors:
                for variant in {
                    anchor,
                    anchor.upper(),
                    anchor.capitalize(),
                    anchor.title(),
                }:
                    kinds_by_variant[variant].append(kind)
        self._automaton = ahocorasick.Automaton()
        for variant, kinds in kinds_by_variant.items():
            self._automaton.add_word(variant, (len(variant), kinds))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) tuples ordered by kind, then start. Each parser skips text it has already consumed."""
        spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in DETECTORS}
        cursors = dict.fromkeys(DETECTORS, 0)
        for last_index, (length, kinds) in self._automaton.iter(text):
            anchor = last_index + 1 - length, last_index + 1
            for kind in kinds:
                if anchor[0] >= cursors[kind]:
                    span, is_pii = DETECTORS[kind].parse(text, anchor, cursors[kind])
                    cursors[kind] = span[1]
                    if is_pii:
                        spans_by_kind[kind].append(span)
        return [
            (kind, *span) for kind, spans in spans_by_kind.items() for span in spans
        ]


def detect_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``pii_spans`` and ``redacted``, the text with each span replaced by a tag such as ``<EMAIL>``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are ordered by kind, then
    start. Spans of the same kind never overlap; overlapping spans are redacted together with the leftmost tag.

    Each row is scanned independently and in full, without a shuffle, so ids and duplicate rows have no effect.
    Null text is treated as empty and has no spans. Existing output columns are overwritten; others are preserved.
    """
    scanner = WorkerSingleton(documents.sparkSession, PiiScanner)

    def scan_and_redact(text: str) -> tuple[list, str]:
        spans = scanner.get().find(text)
        kind_by_start = {start: kind for kind, start, _ in reversed(spans)}
        merged_spans = merge_spans(span[1:] for span in spans)
        tags = [f"<{kind_by_start[start].upper()}>" for start, _ in merged_spans]
        return spans, "".join(
            segment + tag
            for segment, tag in zip(split_around_spans(text, merged_spans), [*tags, ""])
        )

    result_schema = (
        "pii_spans array<struct<kind: string, start: int, end: int>>, redacted string"
    )
    return expand_struct(
        documents,
        document_udf(scan_and_redact, result_schema)(text_or_empty(text_column)),
    )
