"""Rank materials by how anomalous they are for their product family.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Feature values are
categorical codes or log-scale bins of numeric fields. Each value is scored as the negative log of
its relative frequency in the family. A material's score sums over only the rarest value of each
feature, so a long list alone does not inflate it, and every score is explainable.
"""

from pyspark.sql import DataFrame

from mastermill.functions.lists import select_fields
from mastermill.functions.sql import columns, literal
from mastermill.functions.values import kilograms, positive_number
from mastermill.model.documents import MATERIAL_KEY
from mastermill.operators.joins import join_summary
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.lineage import sales_areas_by_parent_expr
from mastermill.sources.scratch import materialize, temporary_folder


def rank_material_outliers(
    documents: DataFrame, family_field: str = "generaldata.producthierarchylevel2"
) -> DataFrame:
    """Return each material's ``score``, 1-based ``review_rank`` and rarest feature values.

    ``family_field`` is the document field that groups materials for comparison.
    """
    with temporary_folder(documents.sparkSession) as temp_dir:
        scores = materialize(
            _compute_outlier_scores(
                materialize(_extract_features(documents, family_field), temp_dir)
            )
        )
    ranking = RangePartitionedGroups.of(scores, [], ["-score", *MATERIAL_KEY])
    return ranking.with_position("review_rank").rows


def _extract_features(documents: DataFrame, family_field: str) -> DataFrame:
    """Return each material's family and a map from feature name to feature values."""
    units_expr = select_fields(
        "unitsofmeasure",
        {"code": "alternateunitofmeasure", "factor": "conversionfactor"},
    )
    fields = {
        "family": family_field,
        "net": "dimensions.weightnet",
        "gross": "dimensions.weightgross",
        "weight_unit": "dimensions.weightunit",
        "packaging": "companydata.packing.packagingcode",
        "units": units_expr,
        "classes": "classifications.name",
        "areas": sales_areas_by_parent_expr(),
    }
    net_kg_bin = _size_class(kilograms(positive_number("net"), "weight_unit"), 10)
    gross_to_net_bin = _size_class(
        f"{positive_number('gross')} / {positive_number('net')}", 2
    )
    factor_bin = _size_class(positive_number("unit.factor"), 10)
    feature_exprs = {
        "net weight": f"array(concat('about ', {net_kg_bin}, ' kg'))",
        "gross weight": f"array(concat('about ', {gross_to_net_bin}, ' x net'))",
        "packaging": f"array(concat(nullif(packaging, ''), ' of about ', {net_kg_bin}, ' kg'))",
        "unit": f"transform(units, unit -> concat_ws(' of about ', unit.code, {factor_bin}))",
        "classification": "classes",
        "sales area": "transform(areas, a -> concat_ws('/', a.salesorg, a.distributionchannel))",
    }
    map_entries = ", ".join(
        f"{literal(name)}, array_distinct({expr})"
        for name, expr in feature_exprs.items()
    )
    return get_latest_per_material(documents, fields).selectExpr(
        *MATERIAL_KEY, "family", f"map({map_entries}) AS traits"
    )


def _compute_outlier_scores(materials: DataFrame) -> DataFrame:
    features = materials.selectExpr(
        *MATERIAL_KEY, "family", "explode(traits) AS (aspect, traits)"
    )
    features = features.selectExpr(
        "* EXCEPT (traits)", "explode_outer(traits) AS trait"
    )
    features = features.selectExpr("*", "struct(family, aspect, trait) AS holding")
    value_counts = features.groupBy("holding").count()
    frequencies = join_summary(
        value_counts.selectExpr("holding", "holding.family", "count AS holders"),
        materials.groupBy("family").agg(*columns(family_size="count(*)")),
        ["family"],
    ).drop("family")
    reason_expr = (
        "format_string('%s: %s (%d of %d)', aspect, coalesce(rarest.trait, 'none'), "
        "rarest.holders, family_size)"
    )
    group_key = (*MATERIAL_KEY, "family", "family_size")
    return (
        join_salted(
            features,
            frequencies,
            "holding",
            "materialnumber",
            find_hot_keys(value_counts, "holding"),
        )
        .groupBy(*group_key, "aspect")
        .agg(*columns(rarest="min(struct(holders, trait))"))
        .groupBy(*group_key)
        .agg(
            *columns(
                found=f"sort_array(collect_list(struct(rarest.holders, {reason_expr} AS reason)))"
            )
        )
        .selectExpr(
            *group_key,
            "aggregate(found.holders, 0D, (sum, n) -> sum + ln(family_size / n)) AS score",
            "array_join(found.reason, '; ') AS reasons",
        )
    )


def _size_class(value_expr: str, base: int) -> str:
    """Return SQL that bins a positive value by the nearest power of ``base`` on a log scale.

    The bin is cast to a string.
    """
    return f"CAST(pow({base}, round(log({base}, {value_expr}))) AS STRING)"
