"""Translate market rules into SQL expressions over a document.

``prefix`` qualifies the document's fields. It is empty for top-level columns, or a lambda
variable followed by a dot when the document is an array element.
"""

from mastermill.functions.lists import flatten_entries
from mastermill.functions.predicates import (
    all_of,
    any_of,
    is_distinct_from,
    none_of,
    one_of,
)
from mastermill.functions.sql import first_matching_label, literal
from mastermill.model.market import CodeFilter, Market
from mastermill.model.staging import (
    CHAINS,
    CHARACTERISTICS,
    CLASSES,
    DESCRIPTIONS,
    SALES_ORGS,
    ChildEntity,
)

# Maps each child entity to the market's allowlist and the column checked against it.
LISTED_CODES = {
    CLASSES: ("class_name", "clsfic_name"),
    CHARACTERISTICS: ("char_name", "clsfic_char_name"),
    SALES_ORGS: ("sales_org", "salesorg"),
    CHAINS: ("channel", "distributionchannel"),
    DESCRIPTIONS: ("language", "material_language"),
}

# An empty string in these columns excludes the record in every market. Nulls are allowed.
_REQUIRED_COLUMNS = {
    CLASSES: ("clsfic_type", "clsfic_status"),
    CHARACTERISTICS: ("clsfic_char_desc",),
    CHAINS: ("materialgroupfive",),
}


def in_scope(market: Market, prefix: str = "") -> str:
    """Build a predicate for documents that pass all scope filters of their source system."""
    return any_of(
        all_of(
            [
                one_of(f"{prefix}source", [rule.source]),
                *(_code_filter_expr(check, prefix) for check in rule.tests),
            ]
        )
        for rule in market.scope
    )


def scope_failure_reason_expr(market: Market) -> str:
    """Build an expression for the first failed scope filter's reason, or null if in scope."""
    when_clauses = " ".join(
        f"WHEN source = {literal(rule.source)} "
        f"THEN {first_matching_label({check.reason: f'NOT {_code_filter_expr(check)}' for check in rule.tests})}"
        for rule in market.scope
    )
    return f"CASE {when_clauses} ELSE 'source' END"


def is_complete(entity: ChildEntity, record: str) -> str:
    """Build a predicate for child records that pass the market-independent checks."""
    return all_of(
        is_distinct_from(f"{record}.{column}", "")
        for column in _REQUIRED_COLUMNS.get(entity, ())
    )


def is_accepted(entity: ChildEntity, market: Market, record: str) -> str:
    """Build a predicate for complete child records whose code is in the market's allowlist."""
    list_name, column = LISTED_CODES[entity]
    in_allowlist = one_of(f"{record}.{column}", market.codes.get(list_name, ()))
    return all_of([in_allowlist, is_complete(entity, record)])


def child_records_expr(entity: ChildEntity, prefix: str = "") -> str:
    """Flatten a document's ``entity`` records across all parents, using staging column names."""
    root_field, *nested_fields = entity.path
    return flatten_entries([prefix + root_field, *nested_fields], entity.columns)


def accepted_records_expr(entity: ChildEntity, market: Market, prefix: str = "") -> str:
    """Build an array of accepted child records. Entities without an allowlist are not filtered."""
    if entity not in LISTED_CODES:
        return child_records_expr(entity, prefix)
    return f"filter({child_records_expr(entity, prefix)}, record -> {is_accepted(entity, market, 'record')})"


def has_accepted_records(entity: ChildEntity, market: Market) -> str:
    """Build a predicate for documents with at least one accepted ``entity`` record."""
    return f"exists({child_records_expr(entity)}, record -> {is_accepted(entity, market, 'record')})"


def is_classified(market: Market) -> str:
    """Build a predicate requiring an accepted classification and an accepted characteristic."""
    return all_of(
        has_accepted_records(entity, market) for entity in (CLASSES, CHARACTERISTICS)
    )


def _code_filter_expr(check: CodeFilter, prefix: str = "") -> str:
    return (none_of if check.excludes else one_of)(
        f"{prefix}generaldata.{check.field}", check.codes
    )
