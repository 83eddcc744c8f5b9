"""Helpers for safely building SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote ``text`` as a string literal. Braces are escaped so ``${...}`` is not substituted."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_select_exprs(named_exprs: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to arguments for ``selectExpr``."""
    return [f"{expr} AS {quoted(name)}" for name, expr in named_exprs.items()]


def columns(**named_exprs: str) -> list[Column]:
    """Convert ``name=expression`` pairs to arguments for ``agg`` or ``groupBy``."""
    return [F.expr(text) for text in to_select_exprs(named_exprs)]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct with one field per ``{name: expression}`` pair."""
    return f"struct({', '.join(to_select_exprs(fields))})"


def row_of(exprs: Iterable[str]) -> str:
    """Build a struct of the given columns. Structs compare and sort field by field, nulls first."""
    return f"struct({', '.join(exprs)})"


def compute_once(named_exprs: Mapping[str, str]) -> str:
    """Build a ``selectExpr`` argument that evaluates expensive columns only once.

    Predicate pushdown copies a column's expression into every pushed filter. Spark does not push
    these filters through a generator, so a single-row generator produces the columns.
    """
    return f"inline(array({struct_of(named_exprs)}))"


def first_matching_label(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` that returns the first matching label in ``{label: condition}``."""
    fallback = "CAST(NULL AS STRING)" if otherwise is None else literal(otherwise)
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in cases.items()
    )
    return f"CASE {branches} ELSE {fallback} END" if cases else fallback
