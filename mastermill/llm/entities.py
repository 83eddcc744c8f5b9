"""Detect personally identifiable information (PII) and secrets in text."""

import ipaddress
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

FEMALE, MALE = "female", "male"

# Common given names by gender. Callers can pass a more complete list to ``Detector``.
GIVEN_NAMES = {
    FEMALE: """Alice Ana Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Hannah
        Isabel Jane Jennifer Jessica Julia Katrin Laura Linda Lisa Lucía Maria María Marie Mary
        Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна
        Άννα Ελένη Κατερίνα Μαρία Σοφία""".split(),
    MALE: """Andreas Antonio Bob Carlos Charles Daniel David Diego François George Jacques James
        Javier John José Joseph Juan Jürgen Klaus Luis Lukas Matthew Michael Miguel Nicolas Paul
        Peter Pierre Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей
        Γιάννης Γιώργος Δημήτρης Κώστας Νίκος""".split(),
}
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta Госпожа Κυρία".split(),
    MALE: "Mr Sir Herr Herrn Monsieur Sr Señor Господин Κύριος".split(),
    "": ["Dr", "Prof"],
}
INTRODUCTIONS = [
    "My name is",
    "Mein Name ist",
    "Je m'appelle",
    "Me llamo",
    "Меня зовут",
]
# Street types, keyed by position: after the street name, joined to it, or before it.
STREET_WORDS = {
    "after": "Street|Avenue|Road|Lane|Boulevard|St|Ave|Rd",
    "joined": "straße|strasse|gasse|allee",
    "before": "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida",
}

_SECRET_NAME = (
    r"(?i:token|secret|passw(?:or)?d|pwd|(?:api|access|private|secret)[_-]?key)"
)
_KEY_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|sk-|[sp]k_(?:live|test)_|Bearer )"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"
_PARTICLES = "(?:(?:da|de|del|den|der|des|di|du|la|le|van|von) ){0,2}"
_PHONE_LABEL = (
    r"(?i:tel|tél|telefon|teléfono|téléphone|telephone|phone|mobile|fax)\.?:? ?"
)

# (entity kind, cheap prefilter that must match, full pattern). Earlier entries take precedence
# when matches overlap.
_DETECTORS = (
    ("secret", "@", r"://[^\s:/@]++:\K[^\s/@]++(?=@)"),
    ("email", "@", r"(?<![\w.%+-])(?:[Oo]')?[\w.%+-]++@(?:[\w-]++\.)+(?=\p{L}{2})"),
    (
        "secret",
        rf"""{_SECRET_NAME}["']?\s*[:=]""",
        rf"""{_SECRET_NAME}["']?\s*[:=]\s*"""
        r"""(?:["']\K[^\s"']{6,}|\K(?=\S{0,256}[0-9])[\w+/=!@#$%^&*-]{8,})""",
    ),
    (
        "secret",
        _KEY_PREFIX,
        rf"\b{_KEY_PREFIX}\K(?=[\w-]{{0,256}}[0-9A-Z])[0-9A-Za-z_-]{{16,}}(?:\.[\w-]{{8,}})*",
    ),
    ("secret", "eyJ", r"(?<![\w-])eyJ\K[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    (
        "secret",
        "PRIVATE KEY-----",
        r"BEGIN [A-Z ]*PRIVATE KEY-----\s*\K[0-9A-Za-z+/=\s]{16,}",
    ),
    (
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    (
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.[0-9])",
    ),
    (
        "ipv6",
        "[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])[1-9a-f][0-9a-f]{3}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?![\w:])",
    ),
    ("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    (
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<!\w)(?:\([0-9]{3}\)[ -]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w|-[0-9])",
    ),
    (
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[17]|[0-9]{2})[ .-]?\K\(?[0-9](?:\)?[ .-]?[0-9]){6,12}(?!\w)",
    ),
    (
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<!\w|[0-9]\.)(?:[0-9]{13,19}"
        r"|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?!\w)",
    ),
    (
        "phone",
        "[0-9]{3}-[0-9]{4}",
        r"(?<=\([0-9]{3}\)\W{1,8})[0-9]{3}-[0-9]{4}(?![\w-])",
    ),
    (
        "phone",
        "0[1-9][ .][0-9]{2}",
        r"(?<![\w.])0[1-9]([ .])[0-9]{2}(?:\1[0-9]{2}){3}(?!\w)",
    ),
    (
        "phone",
        "0[1-9][0-9]+[ /-][0-9]{3}",
        r"(?<![\w.,/-]|[0-9] )0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{4}(?![\w-])",
    ),
    (
        "phone",
        f"{_PHONE_LABEL}[0-9]",
        rf"\b{_PHONE_LABEL}\K[0-9](?:[ .-]?[0-9]){{6,12}}(?!\w)",
    ),
    (
        "street",
        f" (?:{STREET_WORDS['after']})\\b",
        rf"\b[0-9]{{1,5}}[A-Za-z]? (?:{_NAME} ){{1,3}}(?:{STREET_WORDS['after']})\b",
    ),
    (
        "street",
        f"(?:{STREET_WORDS['joined']}) [0-9]",
        rf"\b\p{{Lu}}\p{{Ll}}+(?:{STREET_WORDS['joined']}) [0-9]{{1,4}}[a-z]?\b",
    ),
    (
        "street",
        f"(?:{STREET_WORDS['before']}) ",
        rf"\b([0-9]{{1,4}},? )?(?:{STREET_WORDS['before']}) {_PARTICLES}{_NAME}(?: {_NAME})?"
        r"(?(1)|,? [0-9]{1,4}\b)",
    ),
)
_NAME_IN_ANY_CASE = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}++(?:['-]\p{{Lu}}++)?\b)")
_LETTERS = regex.compile(r"\p{L}+")
_YEARS = regex.compile("(?:(?:19|20)[0-9]{2}(?:[ -]|$)){4}")


class Mention(NamedTuple):
    """An entity mention at code points ``start:stop``, with its kind and canonical value."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of ``digits``, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of ``iban``, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


class Detector:
    """Detects PII and secrets using regular expressions.

    Covers email and IP addresses, phone, card, account and social security numbers, secrets,
    street addresses with a house number, and names that follow a title, an introduction or one of
    ``given_names``.

    Top-level domains, country calling codes and vendor key prefixes are excluded from mentions
    because they are not identifying.
    """

    def __init__(self, given_names: Mapping[str, list[str]] = GIVEN_NAMES) -> None:
        self._genders = {
            name: gender for gender, names in given_names.items() for name in names
        }
        self._titles = {
            title: gender for gender, titles in TITLES.items() for title in titles
        }
        self._titles |= dict.fromkeys(INTRODUCTIONS, "")
        self._patterns = [
            (kind, regex.compile(pattern)) for kind, _, pattern in _DETECTORS
        ]
        self._names = regex.compile(
            rf"\b(?:(?:(?<title>\L<titles>)\.? )+(?:(?<given>{_NAME}) )?|(?:(?<given>\L<names>) )+)"
            rf"(?:\p{{Lu}}\. )?{_PARTICLES}(?<family>{_NAME})"
            rf"(?: (?!(?:\L<titles>|\L<names>)\b)(?<family>{_NAME}))?",
            titles=list(self._titles),
            names=list(self._genders),
        )
        name_prefixes = "|".join(map(regex.escape, [*self._titles, *self._genders]))
        self._cues = [
            *(prefilter for _, prefilter, _ in _DETECTORS),
            rf"(?:{name_prefixes})\.? ",
        ]

    def find_all(self, texts: pa.Array) -> dict[int, list[Mention]]:
        """Return sorted, non-overlapping mentions by row index, omitting rows with none."""
        row_indices = np.flatnonzero(_matches(texts, "|".join(self._cues)))
        candidates = texts.take(row_indices)
        prefilter_hits = np.array(
            [_matches(candidates, prefilter) for prefilter in self._cues]
        ).T
        results = map(self._find, candidates.to_pylist(), prefilter_hits)
        return {
            row: mentions
            for row, mentions in zip(row_indices.tolist(), results, strict=True)
            if mentions
        }

    def _find(self, text: str, prefilter_hits: np.ndarray) -> list[Mention]:
        candidates = [
            Mention(*match.span(), kind, value)
            for (kind, pattern), is_hit in zip(
                self._patterns, prefilter_hits[:-1], strict=True
            )
            if is_hit
            for match in pattern.finditer(text)
            if (value := _canonicalize(kind, match[0]))
        ]
        covered, mentions = bytearray(len(text)), []
        for mention in [
            *candidates,
            *(self._people(text) if prefilter_hits[-1] else ()),
        ]:
            if 1 not in covered[mention.start : mention.stop]:
                covered[mention.start : mention.stop] = b"\1" * (
                    mention.stop - mention.start
                )
                mentions.append(mention)
        return sorted(mentions)

    def _people(self, text: str) -> Iterator[Mention]:
        """Yield mentions of each part of a full or titled name.

        Also matches those parts on their own, in uppercase, or within a compound name.
        """
        kind_by_name = {}
        for match in self._names.finditer(text):
            title_gender = max(
                (self._titles[title] for title in match.captures("title")), default=""
            )
            for given in match.captures("given"):
                gender = self._genders.get(given, title_gender)
                kind_by_name.setdefault(given, f"{gender or 'given'}_name")
            for family in match.captures("family"):
                kind_by_name.setdefault(family, "family_name")
        names = {
            variant: name for name in kind_by_name for variant in (name, name.upper())
        }
        for word in _NAME_IN_ANY_CASE.finditer(text) if names else ():
            for part in (
                [word] if word[0] in names else _LETTERS.finditer(text, *word.span())
            ):
                if name := names.get(part[0]):
                    yield Mention(*part.span(), kind_by_name[name], name)


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of an entity, or a falsy value for a false positive."""
    alnum = "".join(filter(str.isalnum, raw_value))
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    if kind == "card":
        has_standard_format = len(alnum) == 16 and not _YEARS.match(raw_value)
        return alnum if has_standard_format or luhn_remainder(alnum) == 0 else None
    if kind == "iban":
        return alnum if iban_remainder(alnum) == 1 else None
    if kind in ("phone", "ssn") or not alnum:
        return alnum
    return raw_value.lower() if kind == "email" else raw_value
