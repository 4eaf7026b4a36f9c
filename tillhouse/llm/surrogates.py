"""Generate surrogates that preserve entity type, gender, script and format and are unpredictable without the key."""

import hmac
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

from tillhouse.llm.entities import KEY_PREFIXES, iban_remainder, luhn_remainder
from tillhouse.llm.names import (
    FAMILY_ENDINGS,
    FAMILY_STEMS,
    GIVEN_NAMES,
    PHONEMES,
    script_of,
)

# Number of collisions before a small surrogate space, such as the predefined names, is expanded.
NARROW_ATTEMPTS = 16
_FORMATTED_KINDS = ("card", "iban", "phone", "ssn")


class _KeyedRandom:
    """HMAC-based pseudorandom generator whose output is reproducible only with `key`."""

    def __init__(self, key: bytes, *context: object):
        seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        blocks = (
            hmac.digest(seed, counter.to_bytes(8), "sha512") for counter in count()
        )
        self._numbers = (
            int.from_bytes(block[offset : offset + 4])
            for block in blocks
            for offset in range(0, 64, 4)
        )

    def pick(self, options: Sequence):
        return options[next(self._numbers) % len(options)]

    def like(self, text: str) -> str:
        """Replace each digit with a random digit and each letter with a random letter of the same script and case."""
        is_hex = set(text) <= set(string.hexdigits + ":")
        return "".join(self.pick(_alphabet(char, is_hex)) for char in text)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's surrogate for the given zero-based `attempt`, in the same format as `value`."""
    rng = _KeyedRandom(key, kind, value, attempt)
    expansion = attempt // NARROW_ATTEMPTS
    match kind:
        case "email":
            # Addresses that share a domain get the same surrogate domain.
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            return f"{rng.like(local_part + '0' * expansion)}@{_KeyedRandom(key, 'domain', domain).like(host)}.{tld}"
        case "card":
            payload = value[0] + rng.like(value[1:-1])
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            account = rng.like(value[4:])
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case "phone" | "ssn":
            return ("0" if value[0] == "0" else rng.pick("234578")) + rng.like(
                value[1:]
            )
        case "ipv4":
            octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
            return ".".join(
                str(rng.pick(range(1, 255) if expansion else octet_ranges[len(octet)]))
                for octet in value.split(".")
            )
        case "access_key":
            prefix = next(prefix for prefix in KEY_PREFIXES if value.startswith(prefix))
            return prefix + rng.like(value.removeprefix(prefix))
        case "secret" | "ipv6":
            return rng.like(value)
    return _generate_name(rng, kind, value, expansion)


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format `surrogate` to match the original `mention`: its separators and country code, or its capitalization."""
    if kind in _FORMATTED_KINDS:
        remaining = list(surrogate)
        reversed_chars = [
            remaining.pop() if remaining and char.isalnum() else char
            for char in reversed(mention)
        ]
        return "".join(reversed(reversed_chars))
    if kind in ("secret", "access_key"):
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind == "email" and len(mention) == len(surrogate):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(mention, surrogate)
        )
    return surrogate


def _generate_name(rng: _KeyedRandom, kind: str, value: str, expansion: int) -> str:
    script = script_of(value[0])
    gender = kind.partition("_")[0]
    is_given_name = kind.endswith("given_name")
    if script not in PHONEMES:
        return rng.like(value + value[-1] * expansion)
    consonants, vowels, given_endings, stem_ending = PHONEMES[script]
    syllables = "".join(
        rng.pick(consonants) + rng.pick(vowels) for _ in range(expansion + 1)
    ).capitalize()
    if is_given_name:
        names = GIVEN_NAMES.get((script, gender))
        return (
            rng.pick(names)
            if names and not expansion
            else syllables + given_endings.get(gender, consonants[-1])
        )
    stem = syllables + stem_ending if expansion else rng.pick(FAMILY_STEMS[script])
    return stem + FAMILY_ENDINGS.get((script, gender), "")


def _alphabet(char: str, is_hex: bool) -> Sequence[str]:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet[:6] if is_hex and char.isalpha() else alphabet
    if not char.isalpha():
        return char
    nearby_chars = map(chr, range(max(ord(char) - 32, 0), ord(char) + 32))
    char_class = (script_of(char), unicodedata.category(char))
    return [
        other
        for other in nearby_chars
        if (script_of(other), unicodedata.category(other)) == char_class
    ]
