"""PII candidate span extraction and labeling functions. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
EXTENDED_KINDS = (
    "spelled_email",
    "national_id",
    "local_phone",
    "account_number",
    "address",
    "person",
)

# The lookbehinds do not affect the matches. They avoid rescanning a long run of letters or digits from every offset.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_PATTERN = re.compile(r"[0-9]")
_NUMBER_PATTERN = re.compile(r"[(0-9](?<!\w.)(?:[ ()./-]{0,2}[0-9]){6,}+")
_NAME_WORD_PATTERN = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++"
_PERSON_PATTERN = re.compile(
    rf"({_NAME_WORD_PATTERN}) (?!\1\b)(?=({_NAME_WORD_PATTERN})\b)"
)
_ADDRESS_PATTERN = re.compile(
    rf"[0-9](?<!\S.)[0-9]{{0,4}}(?: {_NAME_WORD_PATTERN}){{2,4}}\b"
)
_AT = r"(?: at | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_SPELLED_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
)
_SPELLED_EMAIL_MARKERS = (" dot ", "[at]", "(at)", "[dot]", "(dot)")

# Standard formats per kind, and non-PII numbers: dates, years, ISBNs, amounts and a single repeated digit.
_STANDARD_FORMATS = {
    "email": re.compile(r"\w[\w.+-]{0,63}@[\w.-]{1,200}\.[A-Za-z]{2,}"),
    "ip": re.compile(r"[1-9]\d{0,2}(\.(0|[1-9]\d{0,2})){3}"),
    "card": re.compile(r"\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    "phone": re.compile(r"\+\d{1,3} ?(\(\d{1,4}\))?([ .-]?\d){6,12}"),
    "spelled_email": re.compile(r"\S+ ?[\[(]at[\])].+"),
    "national_id": re.compile(r"\d{3}-\d{2}-\d{4}"),
    "local_phone": re.compile(
        r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}|0\d{2,4}[ /]\d{3,4} ?\d{3,4}"
    ),
}
_NON_PII_NUMBER_PATTERN = re.compile(
    r"(\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})( \d\d?)?|\(?((19|20)\d\d[ /-]*)+|97[89](-?\d){10}"
    r"|\d+\.\d+|\d{1,3}([ .]\d{3})+|(?P<digit>\d)(\D*(?P=digit))+"
)

# Gazetteers: common given names and surnames, street types, top-level domains and payment card prefixes.
_GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna antonio barbara bob carlos carmen charles claire daniel david elena elizabeth emily
    emma fatima hans james jane jean jennifer john jose josé joseph juan julia laura linda luis manuel maria maría
    marie mary michael mohammed olga patricia paul peter pierre priya richard robert sarah sophie stefan susan thomas
    ursula wei william""".split()
)
_SURNAMES = frozenset(
    """anderson becker bernard brown chen davis doe dubois dupont durand fernandez fischer garcia garcía gonzalez
    ivanov johnson jones khan kim kumar lee lopez martin martinez meyer miller moreau müller nguyen patel perez
    rodriguez rossi sanchez schmidt schneider silva singh smith taylor wagner wang weber williams wilson
    zhang""".split()
)
_STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
_TOP_LEVEL_DOMAINS = frozenset("ca com de edu es eu fr gov info io net org uk".split())
_CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Capitalized words that are not part of a person's name, and prefixes of reserved IP ranges.
_NAME_STOPWORDS = frozenset(
    """airport an and at bank call city college company contact county dear dr for from general hello hi in inc
    institute license ltd mr mrs ms national new of on park public software states the this to united
    university""".split()
)
_RESERVED_IP_PREFIXES = ("0.", "127.", "255.")

# Context cues: words shortly before a span that indicate its kind, or that it is not PII.
_EMAIL_CUES = frozenset("contact email mail reach write".split())
_PHONE_CUES = frozenset(
    "call cell contact fax mobile phone tel telefon teléfono téléphone".split()
)
_ACCOUNT_CUES = frozenset("account amex card credit debit iban mastercard visa".split())
_CUES_BY_KIND = {
    "email": _EMAIL_CUES,
    "ip": frozenset("address client host ip login".split()),
    "card": _ACCOUNT_CUES,
    "phone": _PHONE_CUES,
    "spelled_email": _EMAIL_CUES,
    "national_id": frozenset("security social ssn taxpayer".split()),
    "local_phone": _PHONE_CUES,
    "account_number": _ACCOUNT_CUES,
    "address": frozenset("address deliver live lives resides ship".split()),
    "person": frozenset(
        "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed".split()
    ),
}
_NON_PII_CUES = frozenset(
    "build doi invoice isbn issue model order page release serial sku total version".split()
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3


class Candidate(NamedTuple):
    """A candidate span with its text, its words and the context words on each side. All words are lowercased."""

    kind: str
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidates of the base kinds, then those of the extended kinds that do not overlap a base span."""
    has_digits = bool(_DIGIT_PATTERN.search(text))
    base_span_mask = bytearray(len(text))
    for kind, start, end in _find_base_spans(text, has_digits):
        base_span_mask[start:end] = b"\1" * (end - start)
        yield _build_candidate(text, kind, start, end)
    for kind, start, end in _find_extended_spans(text, has_digits):
        if not any(base_span_mask[start:end]):
            yield _build_candidate(text, kind, start, end)


def usual_form(span: Candidate) -> int:
    """Regex labeler: vote 1 if the span matches the standard format for its kind."""
    return int(
        span.kind in _STANDARD_FORMATS
        and bool(_STANDARD_FORMATS[span.kind].fullmatch(span.value))
    )


def other_number(span: Candidate) -> int:
    """Regex labeler: vote -1 if a non-IP span is too long or looks like a date, ISBN, amount or placeholder."""
    return -int(
        span.kind != "ip"
        and (
            len(span.value) > 256 or bool(_NON_PII_NUMBER_PATTERN.fullmatch(span.value))
        )
    )


def valid_digits(span: Candidate) -> int:
    """Regex labeler: vote on whether the digits are valid for the span's kind. Base kinds are already validated."""
    if span.kind == "national_id":
        return -1 if re.search(r"^(000|666|9)|-00-|0000$", span.value) else 1
    return int(span.kind in ("ip", "card", "phone"))


def known_start(span: Candidate) -> int:
    """Gazetteer labeler: vote 1 if the span starts with a known given name or card issuer prefix."""
    if span.kind == "person":
        return int(span.words[0] in _GIVEN_NAMES)
    return int(span.kind == "card" and span.value.startswith(_CARD_PREFIXES))


def known_end(span: Candidate) -> int:
    """Gazetteer labeler: vote 1 if the span ends in a known surname or top-level domain, or contains a street type."""
    if span.kind == "address":
        return int(not _STREET_TYPES.isdisjoint(span.words[1:]))
    suffixes_by_kind = {
        "person": _SURNAMES,
        "email": _TOP_LEVEL_DOMAINS,
        "spelled_email": _TOP_LEVEL_DOMAINS,
    }
    return int(
        span.kind in suffixes_by_kind
        and not suffixes_by_kind[span.kind].isdisjoint(span.words[-1:])
    )


def known_impersonal(span: Candidate) -> int:
    """Gazetteer labeler: vote -1 for names containing a stopword or street type, and for reserved IP addresses."""
    if span.kind == "person":
        return -int(
            any(word in _NAME_STOPWORDS or word in _STREET_TYPES for word in span.words)
        )
    return -int(span.kind == "ip" and span.value.startswith(_RESERVED_IP_PREFIXES))


def personal_cue(span: Candidate) -> int:
    """Context labeler: vote 1 if the span is preceded by a cue word for its kind."""
    return int(not _CUES_BY_KIND[span.kind].isdisjoint(span.before))


def impersonal_cue(span: Candidate) -> int:
    """Context labeler: vote -1 if the span is preceded by a non-PII cue word, such as "version" or "order"."""
    return -int(not _NON_PII_CUES.isdisjoint(span.before))


LABELERS = (
    usual_form,
    other_number,
    valid_digits,
    known_start,
    known_end,
    known_impersonal,
    personal_cue,
    impersonal_cue,
)


def passes_luhn(digits: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def _find_base_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each base kind that pass validation."""
    if "@" in text:
        yield from (("email", *match.span()) for match in _EMAIL_PATTERN.finditer(text))
    if not has_digits:
        return
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_extended_spans(text: str, has_digits: bool) -> Iterator[tuple[str, int, int]]:
    yield from (
        ("person", match.start(), match.end(2))
        for match in _PERSON_PATTERN.finditer(text)
    )
    if any(marker in text for marker in _SPELLED_EMAIL_MARKERS):
        for match in _SPELLED_EMAIL_PATTERN.finditer(text):
            if any(marker in match[0] for marker in _SPELLED_EMAIL_MARKERS):
                yield "spelled_email", *match.span()
    if has_digits:
        yield from (
            ("address", *match.span()) for match in _ADDRESS_PATTERN.finditer(text)
        )
        for match in _NUMBER_PATTERN.finditer(text):
            default_kind = (
                "local_phone"
                if len(_extract_digits(match[0])) < 12
                else "account_number"
            )
            yield (
                "national_id"
                if _STANDARD_FORMATS["national_id"].fullmatch(match[0])
                else default_kind
            ), *match.span()


def _build_candidate(text: str, kind: str, start: int, end: int) -> Candidate:
    value = text[start:end]
    words_before = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )[-_CONTEXT_WORDS:]
    words_after = _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())[
        :_CONTEXT_WORDS
    ]
    return Candidate(
        kind,
        start,
        end,
        value,
        _WORD_PATTERN.findall(value.lower()),
        words_before,
        words_after,
    )
