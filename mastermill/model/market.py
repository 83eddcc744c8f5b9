"""Per-market feed filters. Adding a market requires only configuration, not code changes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self


@dataclass(frozen=True)
class CodeFilter:
    """An allowlist of ``codes`` for a general-data field, or a denylist if ``excludes`` is set.

    A missing value fails an allowlist and passes a denylist.
    ``reason`` is the rejection reason shown in reports.
    """

    reason: str
    field: str
    codes: tuple[str, ...]
    excludes: bool = False


@dataclass(frozen=True)
class SourceRule:
    """Filters for one source system. A document must pass all of them to be in scope."""

    source: str
    tests: tuple[CodeFilter, ...]


# Material groups excluded from the load for source system 08.
_EXCLUDED_GROUPS = (
    "F0000014",
    "F0000015",
    "70141702",
    "GS010",
    "GI010",
    "GU010",
    "GFP50",
    "GF010",
    "GT010",
    "GCP50",
)

# Default scope filters for the two source systems.
DEFAULT_SCOPE = (
    SourceRule(
        "08",
        (
            CodeFilter("material_type", "materialtype", ("FERT",)),
            CodeFilter(
                "material_group", "materialgroup", _EXCLUDED_GROUPS, excludes=True
            ),
        ),
    ),
    SourceRule(
        "BC",
        (
            CodeFilter("material_type", "materialtype", ("YBIO", "YK", "YV")),
            CodeFilter(
                "plant_status", "crossplantmaterialstatus", ("4", "7", "8", "9")
            ),
            CodeFilter("base_unit", "baseunitofmeasure", ("ST",), excludes=True),
            CodeFilter(
                "hierarchy", "producthierarchylevel5", ("5800", "0128"), excludes=True
            ),
        ),
    ),
)


@dataclass(frozen=True)
class Market:
    """Market configuration: a country and its allowed codes.

    ``codes`` uses the same keys as the rule table: ``sales_org``, ``channel``, ``language``,
    ``class_name`` and ``char_name``. An omitted key allows no codes.
    """

    country: str
    codes: Mapping[str, tuple[str, ...]]
    scope: tuple[SourceRule, ...] = DEFAULT_SCOPE

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build a market from parsed JSON; ``scope`` is optional and maps sources to filters."""
        scope = DEFAULT_SCOPE
        if "scope" in settings:
            scope = tuple(
                SourceRule(
                    source,
                    tuple(_make_code_filter(**config) for config in filter_configs),
                )
                for source, filter_configs in settings["scope"].items()
            )
        codes = {
            name: tuple(allowed_codes)
            for name, allowed_codes in settings["codes"].items()
        }
        return cls(settings["country"], codes, scope)


def _make_code_filter(
    reason: str, field: str, codes: list[str], excludes: bool = False
) -> CodeFilter:
    return CodeFilter(reason, field, tuple(codes), excludes)


# Used when no market is specified.
DEFAULT_MARKET = Market(
    country="IN",
    codes={
        "sales_org": ("IN01", "IN07", "IN09", "IN81"),
        "channel": ("91", "84", "27", "50", "80"),
        "language": ("EN",),
        "class_name": (
            "YCS_SMT",
            "YCS_BRAND_REPORT",
            "Z09_MATERIAL_IN",
            "SG_CORN",
            "CROP_CHEM_PRODUCTS",
        ),
        "char_name": (
            "YCS_BRAND",
            "YCS_SMT_BRAND_NAME",
            "Z09_IN_MATERIAL_GROUP",
            "SG_PACKAGESIZE",
            "SG_BRAND",
            "SG_ACRONYMNAME",
            "CROP_PRIMARY_PACKAGE_CONTENTS",
            "CROP_PRODUCT_NAME",
            "SG_PACKAGETYPE",
            "CROP_PRIMARY_PACKAGE_TYPE",
        ),
    },
)
