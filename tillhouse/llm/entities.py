"""Detect PII in text: email and IP addresses, phone, ID and account numbers, secrets and person names."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

from tillhouse.llm.names import (
    FAMILY_ENDINGS,
    FEMALE,
    GENDER_OF_NAME,
    GENDER_OF_TITLE,
    INTRODUCTIONS,
    MALE,
    NEUTRAL,
    PARTICLES,
    script_of,
)

# Prefixes of AWS access key IDs and GitHub personal access tokens.
KEY_PREFIXES = ("AKIA", "ghp_")
# Phone numbers are normalized to this many trailing digits, so they match with or without a country code.
NATIONAL_DIGITS = 10

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"(?::[0-9a-f]{1,4})"
_GAP = r"[^\w\n(]{0,4}"
# Entity kind -> (prefilter, pattern). Lines that fail the prefilter are skipped. Earlier kinds take priority on overlap.
_PATTERNS = {
    "email": (
        "@",
        r"(?u)(?<![\w.%+-])([\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})\b",
    ),
    "secret": (
        "[=:]",
        r"(?i)(?:password|passwd|secret|token|api_?key)\b[^\w\n=:]{0,4}[=:][^\w\n]{0,6}((?=[\w+/-]*\d)[\w+/-]{8,})",
    ),
    "access_key": (
        "|".join(KEY_PREFIXES),
        r"\b(AKIA[0-9A-Z]{16}|ghp_[0-9A-Za-z]{36})\b",
    ),
    "iban": (
        r"[A-Z][A-Z]\d\d",
        r"\b([A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)\b",
    ),
    "card": (
        r"\d{4}",
        r"(?<![\w+])([2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))\b",
    ),
    "ssn": (r"-\d\d-", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
    "ipv4": (r"\.\d", rf"(?<!\w)(?<!\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)"),
    "ipv6": (
        ":",
        rf"(?i)(?<![\w:])([0-9a-f]{{4}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}}))\b",
    ),
    "phone": (
        r"\d\d",
        rf"(?<![\w+])((?:\+\d{{1,3}}{_GAP})?\(\d{{3}}\){_GAP}\d{{3}}[ .-]\d{{4}}"
        r"|\+\d(?:[ .-]?\d){7,14}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    ),
}
_COMPILED_PATTERNS = {
    kind: (
        re.compile(prefilter),
        re.compile(pattern, 0 if pattern.startswith("(?u)") else re.ASCII),
    )
    for kind, (prefilter, pattern) in _PATTERNS.items()
}
_INTRODUCTION_PATTERN = f"(?i:{'|'.join(INTRODUCTIONS)})"
_INTRODUCTION_RE = re.compile(rf"\b{_INTRODUCTION_PATTERN} ")
_NAME_PREFILTER_PATTERN = (
    f"(?:{'|'.join([*GENDER_OF_NAME, *GENDER_OF_TITLE, _INTRODUCTION_PATTERN])})[. ]"
)
_NAME_PREFILTER_RE = re.compile(_NAME_PREFILTER_PATTERN)
_WORD_RE = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+|'[A-Z][^\W\d_]+)*")

# Skips clean texts quickly, with no false negatives and few false positives. Compatible with linear-time regex engines.
PREFILTER_PATTERN = rf"@|\d|{'|'.join(KEY_PREFIXES)}|[a-fA-F]{{4}}:|{_NAME_PREFILTER_PATTERN} ?(?:(?:{'|'.join(PARTICLES)}) )*\p{{Lu}}"


class Mention(NamedTuple):
    """The character span [`start`, `end`) of an entity. Mentions with equal `kind` and `value` are the same entity."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in the text, sorted by position."""
    covered = bytearray(len(text))
    mentions = []
    structured = list(_find_structured_mentions(text))
    for mention in (
        *structured,
        *_find_name_mentions(text, (m.value for m in structured if m.kind == "email")),
    ):
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    offset = 0
    for line in text.split("\n"):
        for kind, (prefilter, pattern) in _COMPILED_PATTERNS.items():
            for match in pattern.finditer(line) if prefilter.search(line) else ():
                if value := _canonicalize(kind, match[1]):
                    yield Mention(
                        offset + match.start(1), offset + match.end(1), kind, value
                    )
        offset += len(line) + 1


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of an entity, or None if it fails checksum validation."""
    alphanumeric = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "card":
            return alphanumeric if luhn_remainder(alphanumeric) == 0 else None
        case "iban":
            return alphanumeric if iban_remainder(alphanumeric) == 1 else None
        case "phone" | "ssn":
            return alphanumeric[-NATIONAL_DIGITS:]
        case "email" | "ipv6":
            return raw_value.lower()
    return raw_value


def _find_name_mentions(text: str, emails: Iterable[str]) -> Iterator[Mention]:
    """Detect person names, then yield every capitalized or all-caps occurrence of them in the text."""
    email_bigrams = {
        pair
        for email in emails
        for pair in pairwise(_WORD_RE.findall(email.partition("@")[0]))
    }
    if not email_bigrams and not _NAME_PREFILTER_RE.search(text):
        return
    words = list(_WORD_RE.finditer(text))
    entity_by_name = {}
    for names, gender in _detect_people(text, words, email_bigrams):
        for name in names:
            # Treat every name except the last as a given name.
            is_unknown_given = name != names[-1] and name not in GENDER_OF_NAME
            entity_by_name.setdefault(
                name.upper(),
                (
                    (
                        f"{gender}_given_name"
                        if is_unknown_given
                        else _classify_name(name)
                    ),
                    name,
                ),
            )
    for word in words:
        if word[0][0].isupper() and word[0].upper() in entity_by_name:
            yield Mention(word.start(), word.end(), *entity_by_name[word[0].upper()])


def _detect_people(
    text: str, words: list[re.Match], email_bigrams: set[tuple[str, str]]
) -> Iterator[tuple[list[str], str]]:
    """Yield (names, gender) for each person identified by a title, introduction, known given name or email address."""
    intro_ends = {phrase.end() for phrase in _INTRODUCTION_RE.finditer(text)}
    email_tokens = {token for pair in email_bigrams for token in pair}
    successors = defaultdict(set)
    scan_end = 0
    for token, next_token in email_bigrams:
        successors[token] |= {next_token} - {token}
    for i, word in enumerate(words):
        is_title = word[0] in GENDER_OF_TITLE
        is_trigger = (
            is_title
            or word.start() in intro_ends
            or word[0] in GENDER_OF_NAME
            or word[0].lower() in email_tokens
        )
        # Scan each span only once, so a long span with many trigger words still takes linear time.
        if not is_trigger or i < scan_end:
            continue
        span = _scan_name_tokens(text, words, i)
        scan_end = i + len(span)
        if is_title:
            yield _distinct_name_words(span[1:]), GENDER_OF_TITLE[word[0]] or NEUTRAL
        elif name_tokens := _confirm_name_tokens(span, intro_ends, successors):
            yield _distinct_name_words(name_tokens), GENDER_OF_NAME.get(
                name_tokens[0][0], NEUTRAL
            )


def _scan_name_tokens(
    text: str, words: list[re.Match], start_idx: int
) -> list[re.Match]:
    """Return the candidate name span at `start_idx`: consecutive capitalized words, initials and particles."""
    span = []
    end = words[start_idx].start()
    separators = ("",)
    for i in range(start_idx, len(words)):
        word, name = words[i], words[i][0]
        is_initial = (
            len(name) == 1 and name.isupper() and text.startswith(".", word.end())
        )
        if text[end : word.start()] not in separators or (
            span and name in GENDER_OF_TITLE
        ):
            break
        if not (_is_capitalized(name) or is_initial or name in PARTICLES):
            break
        span.append(word)
        end = word.end()
        separators = (
            (" ", ". ", ".") if is_initial or name in GENDER_OF_TITLE else (" ",)
        )
    return span


def _confirm_name_tokens(
    span: list[re.Match], intro_ends: set[int], successors: dict[str, set[str]]
) -> list[re.Match]:
    """Return `span` if two of its names form an email bigram, else its suffix from an introduction or given name."""
    names = [word for word in span if _is_capitalized(word[0])]
    tokens = {name[0].lower() for name in names}
    if any(not tokens.isdisjoint(successors.get(token, ())) for token in tokens):
        return span
    given_name_starts = {
        name.start()
        for name, next_name in pairwise(names)
        if name[0] in GENDER_OF_NAME and name[0] != next_name[0]
    }
    return next(
        (
            span[i:]
            for i, word in enumerate(span)
            if word.start() in intro_ends or word.start() in given_name_starts
        ),
        [],
    )


def _distinct_name_words(span: list[re.Match]) -> list[str]:
    """Return the distinct names in a span, skipping initials and particles."""
    return list(dict.fromkeys(word[0] for word in span if _is_capitalized(word[0])))


def _is_capitalized(word: str) -> bool:
    return word[0].isupper() and not word.isupper()


def _classify_name(name: str) -> str:
    """Return a name's entity kind. Family names are gendered only by suffix, so relatives still share a surname."""
    if name in GENDER_OF_NAME:
        return f"{GENDER_OF_NAME[name]}_given_name"
    female_suffix = FAMILY_ENDINGS.get((script_of(name[0]), FEMALE))
    if female_suffix is None:
        return "family_name"
    return f"{FEMALE if name.endswith(female_suffix) else MALE}_family_name"
