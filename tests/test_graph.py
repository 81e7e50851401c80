from collections import Counter, defaultdict
from statistics import fmean

import pytest

from halfstar.operators.entities import union_sides, filter_valid_ratings
from halfstar.operators.graph import component_stats, dense_core
from halfstar.queries import connectivity
from tests.comparison import assert_rows_equal, to_tuples
from tests.samples import HIGHEST, LOWEST, make_ratings_df


def reference_connected_components(rows):
    rows_by_user = defaultdict(list)
    users_by_item = defaultdict(set)
    for row in rows:
        rows_by_user[row[0]].append(row)
        users_by_item[row[1]].add(row[0])
    components = []
    while rows_by_user:
        stack = [next(iter(rows_by_user))]
        component_rows = []
        while stack:
            for row in rows_by_user.pop(stack.pop(), []):
                component_rows.append(row)
                stack += users_by_item.pop(row[1], [])
        users, items, ratings = zip(*component_rows, strict=True)
        components.append(
            (min(users), len(set(users)), len(set(items)), len(ratings), fmean(ratings))
        )
    return components


def reference_k_core(rows, min_degree):
    edges = {(("user", user), ("item", item)) for user, item, _ in rows}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if min(degrees[node] for node in edge) >= min_degree
        }
        if remaining_edges == edges:
            return [(*node, degree) for node, degree in degrees.items()]
        edges = remaining_edges


@pytest.mark.parametrize("name", ["small", "awkward"])
def test_graph_queries_match_reference_implementations(request, spark, name):
    tables = request.getfixturevalue(name)
    rows = to_tuples(
        filter_valid_ratings(tables.ratings).select("user_id", "item_id", "rating")
    )
    assert_rows_equal(
        connectivity.rating_components(spark, tables.folder),
        reference_connected_components(rows),
    )
    assert_rows_equal(
        connectivity.dense_rating_core(spark, tables.folder), reference_k_core(rows, 5)
    )


def test_components_handle_long_chains_and_overlapping_user_and_item_ids(spark):
    chain = [
        (user, user + offset, 2.0) for user in range(100, 20_000) for offset in (0, 1)
    ]
    rows = chain + [
        (1, 2, 1.0),
        (2, 1, 5.0),
        (LOWEST, HIGHEST, 3.0),
        (HIGHEST, HIGHEST, 4.0),
    ]
    assert_rows_equal(
        component_stats(make_ratings_df(spark, rows)),
        reference_connected_components(rows),
    )


def test_k_core_iteratively_prunes_dangling_chain(spark):
    biclique = [(user, item, 3.0) for user in (-1, -2) for item in (-1, 0)]
    chain = [(user, user + offset, 3.0) for user in range(150) for offset in (0, 1)]
    cycle = [
        (1000 + user, 1000 + (user + offset) % 9, 3.0)
        for user in range(9)
        for offset in (0, 1)
    ]
    rows = biclique + chain + cycle + [(5000, 0, 3.0)] * 4
    ratings = make_ratings_df(spark, rows)
    core = dense_core(ratings, min_partners=2)
    assert_rows_equal(
        union_sides(core.users.frame, core.items.frame), reference_k_core(rows, 2)
    )
    assert_rows_equal(
        core.restrict(ratings).select("user_id", "item_id", "rating"), biclique + cycle
    )
