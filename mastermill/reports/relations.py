"""Relationships between materials: successor chains, shared identifiers and fuzzy name matches."""

from fractions import Fraction

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_filled, one_of
from mastermill.functions.sql import columns, first_matching_label, literal, struct_of
from mastermill.functions.values import is_barcode, words
from mastermill.model.documents import MATERIAL_KEY
from mastermill.operators.graphs import connected_components, resolve_chains
from mastermill.operators.groups import with_group_total
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.operators.similarity import find_similar_sets
from mastermill.plans.current import get_latest_per_material
from mastermill.sources.scratch import keeping_only_its_result, materialize


@keeping_only_its_result
def successor_chains(documents: DataFrame) -> DataFrame:
    """Resolve each material's successor chain to its final material number and hop count.

    The outcome is ``none`` if there is no successor, ``resolved`` if the chain ends at a known
    material, ``dangling`` if it ends at a number that was never delivered, or ``cycle``.
    """
    materials = materialize(
        get_latest_per_material(
            documents, {"successor": "companydata.general.successormaterial"}
        )
    ).selectExpr("*", f"{_node_expr('materialnumber')} AS node")
    edges = materials.filter(is_filled("successor")).selectExpr(
        "node", f"{_node_expr('successor')} AS target"
    )
    outcome = first_matching_label(
        {
            "none": f"NOT {is_filled('successor')}",
            "cycle": "hops IS NULL",
            "resolved": "delivered",
        },
        otherwise="dangling",
    )
    delivered_nodes = materials.selectExpr("node AS last", "true AS delivered")
    terminal_nodes = join_salted(
        resolve_chains(edges), delivered_nodes, "last", "node", how="left"
    )
    return (
        materials.join(terminal_nodes, "node", "left")
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            *MATERIAL_KEY,
            "outcome",
            "IF(outcome = 'none', materialnumber, last.number) AS final_number",
            "IF(outcome = 'none', 0, hops) AS hops",
        )
    )


@keeping_only_its_result
def identity_groups(documents: DataFrame) -> DataFrame:
    """Group materials into connected components by shared material number or barcode.

    Nodes are material numbers. Each is linked only to the smallest number sharing the barcode,
    which keeps the edge count linear: a barcode on a million materials produces a million edges.
    """
    barcodes = f"filter(unitsofmeasure.eaninfo.internationalarticlenumber, b -> {is_barcode('b')})"
    materials = materialize(
        get_latest_per_material(documents, {"barcodes": f"array_distinct({barcodes})"})
    )
    node_barcodes = materials.selectExpr(
        "materialnumber AS node", "explode(barcodes) AS barcode"
    )
    edges = with_group_total(
        node_barcodes, ["barcode"], "min", "node", "other", salt_by=["node"]
    )
    components = connected_components(edges).withColumnRenamed("node", "materialnumber")
    members = materials.join(components, "materialnumber", "left").selectExpr(
        *MATERIAL_KEY, "coalesce(root, materialnumber) AS group_number"
    )
    groups = members.groupBy("group_number").agg(
        *columns(
            group_source="min(struct(materialnumber, source)).source",
            group_size="count(*)",
        )
    )
    component_sizes = (
        components.selectExpr("root AS group_number").groupBy("group_number").count()
    )
    hot_keys = find_hot_keys(component_sizes, "group_number")
    return join_salted(
        members, groups, "group_number", "materialnumber", hot_keys
    ).selectExpr(*MATERIAL_KEY, "group_number", "group_source", "group_size")


def match_across_sources(
    materials: DataFrame,
    sources: tuple[str, str] = ("08", "BC"),
    threshold: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Return all same-country material pairs across two ``sources`` with similar descriptions.

    Descriptions are compared as sets of word tokens.
    """
    tokenized = materials.filter(one_of("source", sources)).selectExpr(
        "countrycode",
        "materialnumber",
        f"source = {literal(sources[0])} AS is_left",
        f"{words('materialdescription')} AS tokens",
    )
    pairs = find_similar_sets(tokenized, ["countrycode"], threshold)
    number_cols = [f"number_{source.lower()}" for source in sources]
    for side, number_col in zip(("left", "right"), number_cols):
        side_materials = tokenized.filter(
            "is_left" if side == "left" else "NOT is_left"
        ).selectExpr(
            "countrycode", f"tokens AS {side}_tokens", f"materialnumber AS {number_col}"
        )
        pairs = pairs.join(side_materials, ["countrycode", f"{side}_tokens"])
    return pairs.selectExpr("countrycode", *number_cols, "similarity")


def _node_expr(number_col: str) -> str:
    return struct_of({"number": number_col, "source": "source"})
