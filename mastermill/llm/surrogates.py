"""Generate keyed PII surrogates that preserve entity type, gender, script and format."""

import hmac
import ipaddress
import random
import string
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

import regex

from mastermill.llm.entities import (
    FEMALE,
    MALE,
    STREET_WORDS,
    iban_remainder,
    luhn_remainder,
)

# After this many collisions, treat the format's value space as exhausted and use longer surrogates.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_HEX_DIGITS = ("0123456789abcdef", "0123456789ABCDEF")
# Consonants, vowels and given-name suffixes used to generate synthetic names in each script.
_PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {FEMALE: "na", MALE: "ro"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {FEMALE: "на", MALE: "мир"}),
    "GREEK": ("βγδκλμνπρστ", "αειο", {FEMALE: "να", MALE: "νος"}),
}
# Gendered family-name suffixes that surrogates preserve, longest first.
_FAMILY_ENDINGS = "ская ский ова ева ина ов ев ин ος ου ης ας".split()
# Matches the house number and names in a street address, excluding the street type.
_STREET_PARTS = regex.compile(
    rf"[0-9]+|\b(?!(?:{STREET_WORDS['after']}|{STREET_WORDS['before']})\b)"
    rf"\p{{Lu}}\p{{L}}+?(?=(?:{STREET_WORDS['joined']})?\b)"
)


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates that cannot be reproduced or reversed without ``key``."""

    key: bytes = field(repr=False)
    given_names: Mapping[str, list[str]]

    def propose(self, entity_type: str, value: str, attempt: int) -> str:
        """Generate a candidate surrogate. ``attempt`` is the number of previous collisions."""
        rng = random.Random(self._digest(f"{entity_type}\0{attempt}\0{value}"))
        extra_length = max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
        if entity_type.endswith("_name"):
            return self._name(entity_type.removesuffix("_name"), value, attempt, rng)
        if entity_type == "street":
            return _STREET_PARTS.sub(
                lambda match: self._in_street(match[0], attempt, rng), value
            )
        if entity_type == "ipv4":
            return _random_ipv4(value, extra_length, rng)
        if entity_type == "ipv6":
            return _random_ipv6(value, extra_length, rng)
        for digits in (
            _HEX_DIGITS if entity_type == "secret" and not value.isdigit() else ()
        ):
            if set(value) <= set(digits):
                return "".join(rng.choices(digits, k=len(value) + extra_length))
        randomized = "".join(
            _random_char_like(char, rng) for char in "0" * extra_length + value
        )
        if entity_type == "card":
            body = value[0] + randomized[1:-1]
            return f"{body}{(luhn_remainder(value) - luhn_remainder(body + '0')) % 10}"
        if entity_type == "iban":
            country, account = value[:2], randomized[4:]
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        if entity_type in ("phone", "ssn"):
            return ("0" if value[0] == "0" else rng.choice("2345678")) + randomized[1:]
        return randomized

    def _digest(self, message: str) -> bytes:
        return hmac.digest(self.key, message.encode(), "sha256")

    def _in_street(self, part: str, attempt: int, rng: random.Random) -> str:
        if not part.isdigit():
            return self._name("street", part, attempt, rng)
        n_digits = len(part) + max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
        return str(rng.randrange(10 ** (n_digits - 1), 10**n_digits))

    def _name(self, name_type: str, name: str, attempt: int, rng: random.Random) -> str:
        """Map a known name to one of the same gender and script using a keyed cyclic permutation.

        Falls back to a synthetic name for unknown names and after a collision.
        """
        script = _unicode_script(name[0])
        candidates = {
            n
            for n in self.given_names.get(name_type, ())
            if _unicode_script(n[0]) == script
        }
        if name in candidates and attempt == 0:
            cycle = sorted(candidates, key=self._digest)
            return cycle[cycle.index(name) - 1]
        if script not in _PHONEMES_BY_SCRIPT:
            return "".join(
                _random_char_like(char, rng) for char in name + name[-1] * attempt
            )
        consonants, vowels, suffixes = _PHONEMES_BY_SCRIPT[script]
        suffix = suffixes.get(name_type) or next(
            filter(name.endswith, _FAMILY_ENDINGS), ""
        )
        n_syllables = max(2, (len(name) - len(suffix)) // 2) + attempt // 2
        stem = "".join(
            rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
        )
        return (
            stem + ("" if name_type in suffixes else rng.choice(consonants)) + suffix
        ).capitalize()


def match_formatting(entity_type: str, surrogate: str, mention: str) -> str:
    """Apply the separators and letter case of the original ``mention`` to ``surrogate``."""
    if entity_type in ("phone", "ssn", "card", "iban"):
        chars = iter(surrogate)
        return "".join(
            next(chars) if old.isalnum() else old for old in mention
        ) + "".join(chars)
    if entity_type in ("email", "ipv6"):
        pairs = zip(surrogate, mention.ljust(len(surrogate)))
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    return (
        surrogate.upper()
        if entity_type.endswith("_name") and mention.isupper()
        else surrogate
    )


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _random_char_like(char: str, rng: random.Random) -> str:
    """Return a random letter or digit of the same script and case; leave other characters as is."""
    if not char.isalnum():
        return char
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return rng.choice(alphabet)
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    char_class = (unicodedata.category(char), _unicode_script(char))
    return rng.choice(
        [
            c
            for c in block
            if (unicodedata.category(c), _unicode_script(c)) == char_class
        ]
    )


def _random_ipv4(address: str, extra_attempts: int, rng: random.Random) -> str:
    """Randomize octets, preserving their lengths. Fall back to any length, then to IPv6."""
    if extra_attempts > MAX_FORMAT_PRESERVING_ATTEMPTS:
        return _random_ipv6(address, extra_attempts, rng)
    octets_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(
            rng.choice(
                range(1, 255) if extra_attempts else octets_by_length[len(octet)]
            )
        )
        for octet in address.split(".")
    )


def _random_ipv6(address: str, extra_attempts: int, rng: random.Random) -> str:
    """Randomize groups without making them longer. Fall back to any IPv6 address."""
    if extra_attempts:
        return str(ipaddress.IPv6Address(rng.getrandbits(128)))
    groups = (
        group and f"{rng.randrange(1, 16 ** len(group)):x}"
        for group in address.split(":")
    )
    return str(ipaddress.IPv6Address(":".join(groups)))
