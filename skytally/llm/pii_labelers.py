"""PII candidate span extraction and labeling functions for weak supervision.

Strict patterns find the base spans. Looser patterns generate more candidates, on which each labeler
votes 1 (PII), -1 (not PII) or 0 (abstain). Every search runs in time linear in the text length.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_KINDS, "ssn", "name", "secret")
FEATURE_BUCKETS = 1 << 16
CONTEXT_CHARS = 40

# Gazetteers: common given names, surnames, email providers, card number and access key prefixes,
# and nouns that indicate a capitalized phrase is not a person's name.
GIVEN_NAMES = frozenset(
    """ahmed alice ana andrea anna anne antonio barbara bob carlos carmen chen claire daniel david
    elena elizabeth emily emma fatima francisco hans james jane javier jean jennifer john jose juan
    julia klaus laura linda lucia luis manuel maria marie mary michael michel mohammed olga patricia
    paul peter pierre priya richard robert sarah sophie stefan susan thomas wei william""".split()
)
SURNAMES = frozenset(
    """becker bernard brown davis doe dubois dupont fernandez fischer garcia gonzalez johnson jones
    khan kim lee lopez martin martinez meyer miller moreau müller nguyen patel perez rodriguez
    sanchez schmidt schneider singh smith taylor wang weber williams wilson zhang""".split()
)
MAIL_HOSTS = frozenset("aol gmail gmx hotmail icloud mail outlook proton yahoo".split())
KNOWN_PREFIXES = {
    "card": (
        "30",
        "34",
        "35",
        "36",
        "37",
        "38",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
        "65",
    ),
    "secret": ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-"),
}
NON_PERSON_WORDS = frozenset(
    """agreement avenue bank city college company foundation hotel inc institute licence license
    ltd park policy public river road school service states street university version""".split()
)
# English words that are often capitalized only because they start a sentence.
SENTENCE_STARTS = frozenset(
    """after also an and are as at be before both but by for from has he her his however if in is it
    its my not of on or our she since so than that the their then there these they this those to
    today was we what when where while why with yesterday you your""".split()
)
# Common placeholders for real values.
PLACEHOLDER_VALUES = frozenset(
    "changeme dummy false none null placeholder redacted required true".split()
)

# Context words that precede each kind of PII, and those that precede a non-PII number.
CUES = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client from host ip server",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone whatsapp",
    "ssn": "security social ssn taxpayer",
    "name": """applicant ask asked author by client colleague contact customer dear doctor dr
        employee frau friend hello herr hi madame meet met monsieur mr mrs ms name named nurse
        patient prof professor regards señor señora sincerely student thank thanks told""",
    "secret": "apikey key passwd password pwd secret token",
}
NON_PII_CUES = frozenset(
    "build invoice isbn model order part ref serial sku version".split()
)
# Words that follow a person's name, and words that precede the name of a place or other entity.
WORDS_AFTER_PERSON = frozenset(
    "aged asked born explained replied said says signed told who wrote".split()
)
WORDS_BEFORE_NON_PERSON = frozenset("a across an at in inside near the".split())

_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITAL = "[A-ZÀ-Þ]"
_SMALL = "[a-zß-ÿ]{1,20}+"
_SECRET_NAME_PATTERN = "(?i:passw(?:or)?d|pwd|secret|token|key)"
_SECRET_PREFIXES = KNOWN_PREFIXES["secret"]
# Entries are (kind, prefilter substrings, pattern). A pattern runs only if the text contains one of
# the substrings. The span extends from the first capture group to the last.
_LOOSE_PATTERNS = [
    (kind, prefilters, re.compile(pattern))
    for kind, prefilters, pattern in [
        (
            "email",
            ("[at]", "(at)"),
            rf"(?<![\w.+-])([\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)",
        ),
        (
            "ip",
            ":",
            r"(?<![\w:])([0-9a-fA-F]{1,4}(?::{1,2}[0-9a-fA-F]{1,4}){2,7})(?![\w:])",
        ),
        (
            "card",
            string.digits,
            r"(?<![\w+-])(?<!\d )(\d(?:[ -]?\d){12,18})(?![\w-]| \d)",
        ),
        (
            "phone",
            string.digits,
            r"(?<![\w+.-])(\(?\d{2,4}\)?(?:[ ./-]\d{2,8}){1,4})(?![\w-])",
        ),
        ("ssn", string.digits, r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
        ("name", " ", rf"({_CAPITAL}(?<!\w.){_SMALL})(?= ({_CAPITAL}{_SMALL})\b)"),
        (
            "secret",
            _SECRET_PREFIXES,
            rf"\b((?:{'|'.join(_SECRET_PREFIXES)})[\w-]{{16,}})",
        ),
        (
            "secret",
            "=:",
            rf"""{_SECRET_NAME_PATTERN}"? ?[=:] ?["']?([^\s"',;]{{6,}})""",
        ),
    ]
]
_STANDARD_FORMAT_PATTERNS = {
    "email": re.compile(r".*[a-zA-Z]{2}"),
    "ip": re.compile(r"[0-9.]+|(?:\w+:){7}\w+|.*::.*"),
    "card": re.compile(r"\d+|\d{4}(?:[ -]\d{3,6}){2,4}"),
    "phone": re.compile(r"\+.*|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}|\(?0[1-9].{8,}"),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"),
    "secret": re.compile(r"(?=.*\d)(?=.*[a-zA-Z]).{8,}|[A-Z0-9]{16,}"),
}


class Span(NamedTuple):
    """A candidate span with code point offsets and lowercased context words on either side."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: list[str]
    after: list[str]


def candidates(text: str) -> Iterator[Span]:
    """Yield the base spans, then the loose matches that do not overlap a base span."""
    base_mask = bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        base_mask[start:end] = b"\1" * (end - start)
        yield _build_span(text, kind, start, end, True)
    loose_matches = {
        (kind, match.start(1), match.end(pattern.groups))
        for kind, prefilters, pattern in _LOOSE_PATTERNS
        if any(substring in text for substring in prefilters)
        for match in pattern.finditer(text)
    }
    for kind, start, end in sorted(loose_matches):
        if base_mask.find(1, start, end) < 0:
            yield _build_span(text, kind, start, end, False)


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    # Scan outward from the @ to avoid rescanning a long run of letters from every position.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
    if any(digit in text for digit in string.digits):
        for kind, pattern in _STRICT_PATTERNS.items():
            for match in pattern.finditer(text):
                if _is_valid_match(kind, match[0]):
                    yield kind, *match.span()


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = _extract_digits(value)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and _passes_luhn_check(digits)
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn_check(digits: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    ]
    return sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0


def _build_span(text: str, kind: str, start: int, end: int, is_base: bool) -> Span:
    before = _extract_words(text[max(0, start - CONTEXT_CHARS) : start])[-3:]
    after = _extract_words(text[end : end + CONTEXT_CHARS])[:2]
    return Span(kind, start, end, is_base, text[start:end], before, after)


def _is_non_card_number(span: Span) -> bool:
    """Return whether a card candidate fails the Luhn check and has no context cue.

    Any digit sequence can resemble a card, so format alone is not enough evidence.
    """
    return (
        span.kind == "card"
        and not _passes_luhn_check(_extract_digits(span.value))
        and not context_personal(span)
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def regex_form(span: Span) -> int:
    """Vote on whether the value matches the standard format for its kind."""
    if span.kind not in _STANDARD_FORMAT_PATTERNS or _is_non_card_number(span):
        return 0
    return 1 if _STANDARD_FORMAT_PATTERNS[span.kind].fullmatch(span.value) else -1


def regex_validity(span: Span) -> int:
    """Vote on checksum and digit count to rule out dates and amounts. Base spans always pass."""
    if span.base:
        return 1
    if span.kind == "card":
        return (
            1
            if _passes_luhn_check(_extract_digits(span.value))
            else -_is_non_card_number(span)
        )
    if span.kind == "phone" and not 9 <= len(_extract_digits(span.value)) <= 13:
        return -1
    return 0


def gazetteer_personal(span: Span) -> int:
    """Vote PII if the value has a known given name, email provider or issuer prefix."""
    if span.kind == "name":
        return int(_extract_words(span.value)[0] in GIVEN_NAMES)
    if span.kind == "email":
        return int(not MAIL_HOSTS.isdisjoint(_extract_words(span.value)))
    has_prefix = span.value.startswith(KNOWN_PREFIXES.get(span.kind, ()))
    return int(has_prefix and not _is_non_card_number(span))


def gazetteer_surname(span: Span) -> int:
    """Vote PII if a name ends in a known surname. Abstain otherwise, as the list is incomplete."""
    return int(span.kind == "name" and _extract_words(span.value)[-1] in SURNAMES)


def gazetteer_harmless(span: Span) -> int:
    """Vote non-PII for non-person entities, repeated or common words, and placeholders."""
    if span.kind == "name":
        words = _extract_words(span.value)
        is_cue = words[0] in CUES["name"].split()
        is_common = not (
            NON_PERSON_WORDS.isdisjoint(words) and SENTENCE_STARTS.isdisjoint(words)
        )
        return -(is_cue or is_common or words[0] == words[-1])
    return -(span.value.lower() in PLACEHOLDER_VALUES)


def context_personal(span: Span) -> int:
    """Vote PII if a cue for the span's kind precedes it. A name must directly follow its cue."""
    words = span.before[-1:] if span.kind == "name" else span.before
    return int(not set(CUES[span.kind].split()).isdisjoint(words))


def context_speaker(span: Span) -> int:
    """Vote PII if a name is followed by a word that implies a person, such as "said" or "born"."""
    return int(
        span.kind == "name" and not WORDS_AFTER_PERSON.isdisjoint(span.after[:1])
    )


def context_harmless(span: Span) -> int:
    """Vote non-PII if the preceding words indicate a version, order number, place or similar."""
    if span.kind == "name":
        return -(not WORDS_BEFORE_NON_PERSON.isdisjoint(span.before[-1:]))
    return -(not NON_PII_CUES.isdisjoint(span.before[-2:]))


LABELERS: tuple[Callable[[Span], int], ...] = (
    regex_form,
    regex_validity,
    gazetteer_personal,
    gazetteer_surname,
    gazetteer_harmless,
    context_personal,
    context_speaker,
    context_harmless,
)


def features(span: Span) -> tuple[list[int], list[int]]:
    """Return hashed value and context features for the classifier. Labeler votes are excluded."""
    if span.kind == "name":
        words = [f"<{word}>" for word in _extract_words(span.value)]
        value_features = words + [
            word[i : i + 4] for word in words for i in range(len(word) - 3)
        ]
    else:
        shape = re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", span.value))
        value_features = ["", f"shape {shape}", f"length {len(span.value) // 4}"]
        value_features.append(
            f"sum {_passes_luhn_check(_extract_digits(span.value))}"
            if span.kind == "card"
            else span.value[:4]
        )
    context_features = [
        f"after {span.before[-size:]}" for size in (1, 2) if len(span.before) >= size
    ]
    context_features += [
        f"before {span.after[:size]}" for size in (1, 2) if len(span.after) >= size
    ]

    def hash_features(names: list[str]) -> list[int]:
        return [
            zlib.crc32(f"{span.kind} {name}".encode()) % FEATURE_BUCKETS
            for name in names
        ]

    return hash_features(value_features), hash_features(context_features)
