import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from mastermill.operators import nested, projection
from mastermill.operators.combinations import explode_combinations
from mastermill.operators.graphs import connected_components, resolve_chains
from mastermill.operators.groups import get_latest_per_key, with_group_total
from mastermill.operators.joins import join_on_key
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.operators.parallel import run_concurrently
from mastermill.operators.similarity import find_similar_sets
from mastermill.operators.upsert import upsert
from tests.helpers import create_df, collect_dicts, collect_sorted_tuples

NESTED_SCHEMA = (
    "id INT, head STRUCT<`a.b`: STRUCT<c: INT>>, limbs ARRAY<STRUCT<twigs: ARRAY<INT>>>"
)


@pytest.fixture
def trees(spark):
    nested_items = [{"twigs": [7, 8]}, None, {"twigs": []}]
    return create_df(
        spark, [(1, {"a.b": {"c": 5}}, nested_items), (2, None, None)], NESTED_SCHEMA
    )


def test_structs_flatten_to_dotted_names(trees):
    assert nested.flatten_structs(trees).columns == ["id", "head.a.b.c", "limbs"]


def test_explodes_every_array_along_path(trees):
    assert collect_sorted_tuples(
        nested.explode_path(trees, ["limbs", "twigs"], ["id"])
    ) == [(1, 7), (1, 8)]


def test_explode_can_keep_parents_without_children(trees):
    exploded_df = nested.explode_with_parents(
        trees, {"limb": "limbs", "twig": "twigs"}, keep_childless=True
    )
    positions = collect_sorted_tuples(exploded_df, "limb_index", "twig_index", "twig")
    assert positions == [(0, 0, 7), (0, 1, 8), (1, None, None), (2, None, None)]


def test_groups_array_elements_within_each_row(spark):
    items = [{"k": "b", "n": 0}, {"n": 1}, {"k": "", "n": 2}, {"k": "b", "n": 3}, None]
    schema = "id INT, items ARRAY<STRUCT<k: STRING, n: INT>>"
    df = create_df(spark, [(1, items), (2, items[:1]), (3, []), (4, None)], schema)
    groups = collect_sorted_tuples(
        nested.explode_groups(df, "items", ["k"], ["id"]), "id", "members.n"
    )
    assert groups == [
        (1, [0, 3]),
        (1, [1, None]),
        (1, [2]),
        (2, [0]),
        (3, None),
        (4, None),
    ]


def test_explode_combinations_treats_empty_array_as_single_null(spark):
    arrays = [{"x": 1}, {"x": 1}], [], [{"z": z} for z in range(2500)]
    schema = "id INT, " + ", ".join(f"{c}s ARRAY<STRUCT<{c}: INT>>" for c in "xyz")
    exploded_df = explode_combinations(
        create_df(spark, [(9, *arrays)], schema), ["id"], ["xs", "ys", "zs"]
    )
    assert collect_sorted_tuples(exploded_df) == sorted(
        (9, x, None, z) for x in (1, 1) for z in range(2500)
    )


def test_conform_to_schema_adds_and_orders_columns_and_nullifies_empty_strings(spark):
    df = create_df(
        spark, [("", " ", 1, "gone")], "a STRING, b STRING, n INT, extra STRING"
    )
    result_df = projection.conform_to_schema(
        df, ["n", "b", "a", "absent", "fixed"], {"fixed": "IN"}
    )
    assert collect_sorted_tuples(result_df) == [(1, " ", None, None, "IN")]


def test_drop_columns_strict_reports_missing_column(trees):
    assert projection.drop_columns_strict(trees, ["head"]).columns == ["id", "limbs"]
    with pytest.raises(KeyError, match="tail"):
        projection.drop_columns_strict(trees, ["head", "tail"])


def test_union_matches_columns_by_name(spark):
    dfs = create_df(spark, [(1, 2)], "a INT, b INT"), create_df(
        spark, [(3, 4)], "c INT, a INT"
    )
    assert collect_sorted_tuples(projection.union_by_name(dfs)) == [
        (1, 2, None),
        (4, None, 3),
    ]


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [("l", 3, None)]),
        ("full", [("l", 3, None), ("r", None, 6)]),
    ],
)
def test_join_on_key_is_null_safe(spark, how, unmatched):
    left_df = create_df(spark, [(None, 1), (None, 2), ("l", 3)], "k STRING, n INT")
    right_df = create_df(spark, [(None, 5), ("r", 6)], "k STRING, n INT")
    joined_df = join_on_key(left_df, right_df, ["k"], how)
    assert joined_df.columns == ["k", "n_x", "n_y"]
    assert collect_sorted_tuples(joined_df) == [(None, 1, 5), (None, 2, 5), *unmatched]


def test_upsert(spark):
    schema = "k STRING, value INT, created STRING"
    existing = [
        ("twice", 1, "old"),
        ("twice", 2, "older"),
        ("alone", 3, "old"),
        (None, 4, "old"),
    ]
    changes = [("twice", None, "new"), ("added", 8, "new"), (None, 4, "new")]
    result_df = upsert(
        create_df(spark, existing, schema),
        create_df(spark, changes, schema),
        ["k"],
        ["value"],
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(
        [("twice", None, "old"), ("twice", None, "older"), *existing[2:], *changes[1:]]
    )


def test_upsert_respects_update_condition(spark):
    target_df, changes_df = (
        create_df(spark, rows, "k INT, v INT")
        for rows in ([(1, 5), (2, 5)], [(1, 4), (2, 6)])
    )
    assert collect_sorted_tuples(
        upsert(target_df, changes_df, ["k"], ["v"], "incoming.v > v")
    ) == [(1, 5), (2, 6)]


def test_get_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_df(
        spark, [("a", 1, "old"), ("a", 2, None)], "k STRING, at INT, v STRING"
    )
    assert collect_sorted_tuples(
        get_latest_per_key(df, ["k"], "at", {"v": "v"}, n="count(*)")
    ) == [("a", None, 2)]


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, about a third of which have key 0."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 50) AS k",
        "id % 7 AS tie",
        "nullif(hash(id) % 9, 0) AS v",
    )


def test_salted_group_totals_match_window_function(skewed):
    df = skewed.selectExpr("id", "nullif(k, 1) AS k", "v")
    expected_df = df.selectExpr("*", "sum(v) OVER (PARTITION BY k)")
    assert collect_sorted_tuples(
        with_group_total(df, ["k"], "sum", "v", "t", ["id"])
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("key", [["k"], []])
@pytest.mark.parametrize("size", [0, 1, 40, 3000])
def test_range_partitioned_groups_match_window_functions(skewed, key, size):
    df = skewed.filter(f"id < {size}")
    partitioned = (
        RangePartitionedGroups.of(df, key, ["tie", "-id"])
        .with_next("following", "id")
        .with_running("total", "sum", "v")
        .with_running("lowest", "min", "v * id")
    )
    over = f"OVER ({'PARTITION BY k' if key else ''} ORDER BY tie, -id)"
    expected = collect_sorted_tuples(
        df, "id", f"lead(id) {over}", f"sum(v) {over}", f"min(v * id) {over}"
    )
    assert (
        collect_sorted_tuples(partitioned.rows, "id", "following", "total", "lowest")
        == expected
    )


def test_resolves_chains_of_any_length(spark):
    rng = random.Random(3)
    edges = {n: n + 1 for n in range(300)} | {400: 400, 401: 402, 402: 403, 403: 402}
    edges |= {n: rng.randrange(700) for n in range(500, 650)}
    expected = []
    for start in sorted(edges):
        node, visited = start, set()
        while node in edges and node not in visited:
            visited.add(node)
            node = edges[node]
        if node not in visited:
            expected.append((start, node, len(visited)))
    assert (
        collect_sorted_tuples(
            resolve_chains(create_df(spark, edges.items(), "node INT, target INT"))
        )
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:])) + [(350, n) for n in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, edges, "node INT, other INT"))
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(7, 10), Fraction(1)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    token_sets = [
        (
            block,
            is_left,
            sorted(rng.sample([f"w{n}" for n in range(size + size // 4 + 1)], size)),
        )
        for block, is_left, _ in product("ab", (True, False), range(4))
        for size in (0, 1, 2, 3, 7, 10, 18, 24, 25, 34, 36, 50)
    ]
    expected = {
        (
            block,
            tuple(left),
            tuple(right),
            len({*left} & {*right}) / len({*left, *right}),
        )
        for (block, is_left, left), (other_block, other_is_left, right) in product(
            token_sets, token_sets
        )
        if block == other_block and is_left and not other_is_left and left
        if Fraction(len({*left} & {*right}), len({*left, *right})) >= threshold
    }
    df = create_df(
        spark, token_sets, "block STRING, is_left BOOLEAN, tokens ARRAY<STRING>"
    )
    actual = collect_sorted_tuples(find_similar_sets(df, ["block"], threshold))
    assert [
        (b, tuple(left), tuple(right), s) for b, left, right, s in actual
    ] == sorted(expected)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: results.extend(collect_dicts(spark.range(1)))],
        )
    assert results == [{"id": 0}]
