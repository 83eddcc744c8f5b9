"""Null-safe predicates that always evaluate to true or false.

Plain ``!=`` and ``NOT IN`` drop rows with null values, which the load's exclusion filters must keep.
"""

from collections.abc import Iterable

from mastermill.functions.sql import literal


def one_of(value: str, codes: Iterable[str]) -> str:
    """Check that ``value`` exactly matches one of ``codes``; false for null."""
    in_list = ", ".join(literal(code) for code in codes)
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def none_of(value: str, codes: Iterable[str]) -> str:
    """Check that ``value`` is not in ``codes``; true for null."""
    return f"(NOT {one_of(value, codes)})"


def is_distinct_from(value: str, text: str) -> str:
    """Check that ``value`` differs from the literal ``text``; true for null."""
    return f"({value} IS DISTINCT FROM {literal(text)})"


def is_filled(value: str) -> str:
    """Check that ``value`` is neither null nor empty."""
    return f"({value} IS NOT NULL AND {value} != '')"


def is_flagged(value: str) -> str:
    """Check that a string flag is exactly ``true``."""
    return f"({value} <=> 'true')"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_not_null(values: Iterable[str]) -> str:
    """Check that every value is non-null."""
    return all_of(f"{value} IS NOT NULL" for value in values)
