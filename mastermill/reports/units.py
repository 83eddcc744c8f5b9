"""Reports on the units of measure in each material's latest document."""

from pyspark.sql import DataFrame

from mastermill.functions.lists import deduplicate_by_field, select_fields
from mastermill.functions.predicates import is_filled, one_of
from mastermill.functions.sql import (
    columns,
    compute_once,
    first_matching_label,
    literal,
)
from mastermill.functions.values import parse_number
from mastermill.model.documents import MATERIAL_KEY
from mastermill.plans.current import get_latest_per_material

# Sentinel positions for a unit's lower-level unit: either it has none, or it references a code
# that is not in the document. Actual unit positions are 1-based.
_INNERMOST, _UNLISTED = -1, 0


def packaging_levels(documents: DataFrame) -> DataFrame:
    """Resolve each unit's packaging path down to its innermost unit.

    Paths never span documents, so they are traversed within the row. A path that has not
    terminated after as many steps as there are units contains a cycle.
    """
    lower_positions = (
        f"transform(units, unit -> IF({is_filled('unit.value')}, "
        f"int(array_position(units.code, unit.value)), {_INNERMOST}))"
    )
    next_pos = "element_at(lower, element_at(path, -1))"
    path = (
        "aggregate(units, array(place + 1), "
        f"(path, _) -> IF({next_pos} > 0, concat(path, array({next_pos})), path))"
    )
    codes = f"IF({next_pos} = {_INNERMOST}, transform(path, at -> element_at(units, at).code), NULL)"
    outcome = first_matching_label(
        {
            "resolved": f"{next_pos} = {_INNERMOST}",
            "dangling": f"{next_pos} = {_UNLISTED}",
        },
        "cycle",
    )
    return (
        _get_current_units(documents, "lowerlevelunitofmeasure")
        .selectExpr("*", compute_once({"lower": lower_positions}))
        .selectExpr("*", "posexplode(units.code) AS (place, alternateunitofmeasure)")
        .selectExpr("*", f"{path} AS path")
        .selectExpr(
            *MATERIAL_KEY,
            "alternateunitofmeasure",
            f"{outcome} AS outcome",
            f"{codes} AS codes",
        )
        .selectExpr(
            "* EXCEPT (codes)",
            "element_at(codes, -1) AS innermost_unit",
            "array_size(codes) - 1 AS depth",
            "array_join(codes, '>') AS unit_path",
        )
    )


def find_unit_conflicts(
    documents: DataFrame, sources: tuple[str, str] = ("08", "BC")
) -> DataFrame:
    """Compare conversion factors per unit for material numbers present in both ``sources``."""
    suffix_a, suffix_b = (source.lower() for source in sources)
    units_by_source = {
        f"units_{side}": f"first(units) FILTER (WHERE source = {literal(source)})"
        for side, source in zip("ab", sources)
    }
    match_status = first_matching_label(
        {
            f"only_{suffix_a}": "b IS NULL",
            f"only_{suffix_b}": "a IS NULL",
            "same": f"{parse_number('a.value')} = {parse_number('b.value')}",
            "different": f"{parse_number('a.value')} != {parse_number('b.value')}",
        },
        otherwise="unknown",
    )
    return (
        _get_current_units(
            documents.filter(one_of("source", sources)), "conversionfactor"
        )
        .groupBy("materialnumber")
        .agg(*columns(**units_by_source))
        .filter("units_a IS NOT NULL AND units_b IS NOT NULL")
        .selectExpr("*", "explode(array_union(units_a.code, units_b.code)) AS code")
        .selectExpr(
            "*",
            *(
                f"get(filter(units_{s}, unit -> unit.code = code), 0) AS {s}"
                for s in "ab"
            ),
        )
        .selectExpr(
            "materialnumber",
            "code AS alternateunitofmeasure",
            f"a.value AS factor_{suffix_a}",
            f"b.value AS factor_{suffix_b}",
            f"{match_status} AS verdict",
        )
    )


def _get_current_units(documents: DataFrame, field: str) -> DataFrame:
    """Return each material's latest units as structs of ``code`` and the ``value`` of ``field``.

    Units are deduplicated by code, keeping the first entry.
    """
    unit_entries = select_fields(
        "unitsofmeasure", {"code": "alternateunitofmeasure", "value": field}
    )
    return get_latest_per_material(documents, {"listed": unit_entries}).selectExpr(
        *MATERIAL_KEY, compute_once({"units": deduplicate_by_field("listed", "code")})
    )
