"""Parse source strings into typed values. Invalid input yields null, never an error."""

from collections.abc import Sequence
from functools import reduce

from mastermill.functions.predicates import any_of
from mastermill.functions.sql import first_matching_label, literal

KILOGRAMS_PER_UNIT = {"KG": 1.0, "G": 0.001, "LB": 0.45359237}

_COMPACT_DATE = literal(r"\A(?!0000)\d{8}\z")
_ISO_DATE = literal(r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)")
_NUMBER = literal(r"\A *-?\d{1,12}(?:[.,]\d{1,6})? *\z")
_BARCODE = literal(r"\A(?:\d{8}|\d{12,14})\z")


def empty_to_null(text: str) -> str:
    """Convert an empty string to null."""
    return f"IF({text} = '', NULL, {text})"


def parse_date(text: str) -> str:
    """Parse a date from ``yyyyMMdd``, or from ``yyyy-MM-dd`` with any time part ignored."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    )
    return (
        f"try_cast(CASE WHEN {text} RLIKE {_ISO_DATE} THEN left({text}, 10) "
        f"WHEN {text} RLIKE {_COMPACT_DATE} THEN {iso_date} END AS DATE)"
    )


def is_invalid_date(text: str) -> str:
    """Check whether ``text`` is non-null but cannot be parsed as a date."""
    return f"({text} IS NOT NULL AND {parse_date(text)} IS NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal with up to 12 integer and 6 fractional digits, split by a point or comma."""
    normalized = f"replace(trim({text}), ',', '.')"
    return f"CAST(IF({text} RLIKE {_NUMBER}, {normalized}, NULL) AS DECIMAL(18, 6))"


def positive_number(text: str) -> str:
    """Return the result of ``parse_number`` as a double, or null if it is not positive."""
    return f"nullif(greatest(CAST({parse_number(text)} AS DOUBLE), 0D), 0D)"


def kilograms(amount: str, unit: str) -> str:
    """Convert ``amount`` to kilograms, or null for an unknown weight unit."""
    factors = " ".join(
        f"WHEN {literal(u)} THEN {kg}D" for u, kg in KILOGRAMS_PER_UNIT.items()
    )
    return f"(CAST({amount} AS DOUBLE) * CASE {unit} {factors} END)"


def checked_product(counts: Sequence[str]) -> str:
    """Multiply ``counts`` as 64-bit integers, returning null on overflow."""
    product = reduce(lambda acc, x: f"try_multiply({acc}, {x})", counts, "1L")
    return f"IF({any_of(f'{count} = 0' for count in counts)}, 0L, {product})"


def hash_to_unit_interval(value: str) -> str:
    """Hash ``value`` to a deterministic pseudo-random number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({value}), 11) / pow(2, 53))"


def ascii_upper(text: str) -> str:
    """Upper-case ASCII letters only, so non-ASCII characters are never case-folded to ASCII."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def words(text: str) -> str:
    """Split ``text`` into sorted, distinct, upper-case ASCII alphanumeric tokens."""
    return f"sort_array(array_distinct(regexp_extract_all({ascii_upper(text)}, '[A-Z0-9]+', 0)))"


def is_barcode(text: str) -> str:
    """Check that ``text`` is a digit string of GTIN length and is not all zeros."""
    return f"({text} RLIKE {_BARCODE} AND {text} RLIKE '[1-9]')"


def barcode_status(text: str) -> str:
    """Classify as ``malformed``, ``placeholder`` (all zeros), ``bad_check_digit`` or ``valid``."""
    checksum = " + ".join(
        f"{3 if position % 2 else 1} * (ascii(substr(lpad({text}, 14, '0'), {position}, 1)) - 48)"
        for position in range(1, 15)
    )
    return first_matching_label(
        {
            "malformed": f"{text} NOT RLIKE {_BARCODE}",
            "placeholder": f"NOT {is_barcode(text)}",
            "bad_check_digit": f"({checksum}) % 10 != 0",
        },
        otherwise="valid",
    )
