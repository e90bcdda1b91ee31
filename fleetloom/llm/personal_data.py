"""Detect personal data (PII) by expanding anchor matches.

A single Aho-Corasick pass over the text finds everything that could belong to an identifier:
at-signs, digits, URL schemes and cue words. From each anchor, a small parser scans outwards to the
identifier's boundaries and validates it. A parser never scans the same span twice, so run time is
linear in the text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.batches import as_strings, add_arrow_columns
from fleetloom.llm.joins import unique_column_name
from fleetloom.llm.spans import SPANS_SCHEMA, replace_spans

FORMAT_BASED_KINDS = ("email", "ip", "card", "phone")

# A parser takes the text, its anchor's bounds and the end of its previous scan (``floor``). It
# returns the bounds of the span it scanned, and whether that span is a valid identifier.
ParseResult = tuple[int, int, bool]

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_DECIMAL = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[ ().0-9-]*")
_HEXTETS = re.compile(r"[0-9A-Fa-f:]*")
_URL_USERINFO = re.compile(r"[^\s/?#@]++(?=@)")
_AFTER_CUE = re.compile(r"(?i)(?: ?(?:number|no\b|nr\b))?[ .:#=]{0,4}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}\b")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4} \Z"
)
_MAX_STREET_NAME_LENGTH = 80


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _scan_backward(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    local_start = _scan_backward(text, start, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        (local_start, domain.end(), True)
        if domain and local_start < start
        else (start, end, False)
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _DOTTED_DECIMAL.match(text, start)
    parts = match[0].split(".")
    if len(parts) < 4:
        return start, match.end(), False
    octets = [part.lstrip("0").zfill(3) for part in parts]
    return (
        start,
        match.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return start, match.end(), 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _match_phone_number(text: str, start: int) -> str:
    return _PHONE_NUMBER.match(text, start)[0].rstrip(" ().-")


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    number = _match_phone_number(text, start + 1)
    return start, start + 1 + len(number), 9 <= len(_extract_digits(number)) <= 15


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    start = _scan_backward(text, start, floor, _IPV6_CHARS)
    end = _HEXTETS.match(text, end).end()
    address = text[start:end]
    # With fewer than three groups, or no digit, this is more likely a slice or scope operator in code.
    if sum(map(bool, address.split(":"))) < 3 or not _extract_digits(address):
        return start, end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return start, end, False
    return start, end, _has_word_boundaries(text, start, end)


def _parse_url_userinfo(text: str, start: int, end: int, floor: int) -> ParseResult:
    userinfo = _URL_USERINFO.match(text, end)
    return (end, userinfo.end(), True) if userinfo else (start, end, False)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    prefix = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    if prefix and _has_word_boundaries(text, start, end):
        return prefix.start(), end, True
    return floor, floor, False


def _match_iban(text: str, start: int) -> str:
    match = _IBAN.match(text, start)
    number = match[0] if match else ""
    # The match may include a trailing upper-case word, so drop groups until the mod-97 checksum passes.
    while len(compact := number.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return number
        number = number.rpartition(" ")[0]
    return ""


def _match_ssn(text: str, start: int) -> str:
    match = _SSN.match(text, start)
    return match[0] if match else ""


def _match_account_number(text: str, start: int) -> str:
    match = _GROUPED_DIGITS.match(text, start)
    return match[0] if match and 6 <= len(_extract_digits(match[0])) <= 20 else ""


def _match_local_phone(text: str, start: int) -> str:
    number = _match_phone_number(text, start)
    return number if 7 <= len(_extract_digits(number)) <= 15 else ""


def _make_cue_parser(
    match_value: Callable[[str, int], str],
) -> Callable[[str, int, int, int], ParseResult]:
    """Build a parser for a value that must follow a cue word, as in ``account no. 1234567``."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        value_start = _AFTER_CUE.match(text, end).end()
        value = _has_word_boundaries(text, start, end) and match_value(
            text, value_start
        )
        return (
            (value_start, value_start + len(value), True)
            if value
            else (floor, floor, False)
        )

    return parse


def _case_variants(words: str) -> set[str]:
    return {
        convert_case(word)
        for word in words.split()
        for convert_case in (str.lower, str.upper, str.title)
    }


# (kind, anchors, parser) per detector. The order breaks ties between spans with the same start.
_DETECTORS = (
    ("email", {"@"}, _parse_email),
    ("ip", set(string.digits), _parse_ipv4),
    ("card", set(string.digits), _parse_card),
    ("phone", {f"+{digit}" for digit in string.digits}, _parse_phone),
    ("ipv6", {f":{char}" for char in _IPV6_CHARS}, _parse_ipv6),
    ("url_login", {"://"}, _parse_url_userinfo),
    (
        "street",
        _case_variants("street st avenue ave road rd lane boulevard blvd drive"),
        _parse_street_address,
    ),
    (
        "iban",
        _case_variants("iban account acct konto compte cuenta"),
        _make_cue_parser(_match_iban),
    ),
    (
        "account",
        _case_variants("account acct konto compte cuenta"),
        _make_cue_parser(_match_account_number),
    ),
    (
        "ssn",
        _case_variants("ssn") | {"social security", "Social Security"},
        _make_cue_parser(_match_ssn),
    ),
    (
        "local_phone",
        _case_variants("tel phone telephone mobile fax"),
        _make_cue_parser(_match_local_phone),
    ),
)


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that yields each anchor's length and the indices of its detectors."""
    detectors_by_anchor = defaultdict(list)
    for detector_index, (_, anchors, _) in enumerate(_DETECTORS):
        for anchor in anchors:
            detectors_by_anchor[anchor].append(detector_index)
    automaton = ahocorasick.Automaton()
    for anchor, detector_indices in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detector_indices))
    automaton.make_automaton()
    return automaton


def find_identifier_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each identifier in the text, sorted by start, then detector order."""
    scanned_to, spans = [0] * len(_DETECTORS), []
    for anchor_last, (length, detector_indices) in automaton.iter(text):
        anchor_start = anchor_last + 1 - length
        for index in detector_indices:
            if anchor_start >= scanned_to[index]:
                start, scanned_to[index], is_valid = _DETECTORS[index][2](
                    text, anchor_start, anchor_last + 1, scanned_to[index]
                )
                if is_valid:
                    spans.append((start, index, scanned_to[index]))
    return [(_DETECTORS[index][0], start, end) for start, index, end in sorted(spans)]


def find_personal_data(
    docs: DataFrame, *, text: str = "text", into: str = "personal_data"
) -> DataFrame:
    """Add the column ``into`` with the identifier spans (kind, start, end) in each document's full text.

    The kinds in ``FORMAT_BASED_KINDS`` and ``ipv6`` are detected by format alone. ``url_login``,
    ``street``, ``iban``, ``account``, ``ssn`` and ``local_phone`` need a URL scheme or a cue word.
    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has
    no spans, duplicate rows get the same spans, and empty input yields empty output. No shuffle is
    needed.
    """

    def make_scanner() -> Callable[[pa.Array], list]:
        automaton = build_anchor_automaton()
        return lambda texts: [
            [
                find_identifier_spans(doc_text, automaton)
                for doc_text in as_strings(texts)
            ]
        ]

    return add_arrow_columns(docs, [text], f"{into} {SPANS_SCHEMA}", make_scanner)


def redact_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Replace each identifier with a placeholder such as ``<EMAIL>``, preserving all rows and nulls."""

    def make_placeholder(kind: Column) -> Column:
        return F.concat(F.lit("<"), F.upper(kind), F.lit(">"))

    spans_col = unique_column_name(docs, "_spans")
    annotated = find_personal_data(docs, text=text, into=spans_col)
    return annotated.withColumn(
        text, replace_spans(F.col(text), F.col(spans_col), make_placeholder)
    ).drop(spans_col)
