"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from halfstar.queries import effects, profiling, splitting, titles, trends


@pytest.fixture
def plan_of(spark, small_folder, capsys):
    def explain(query):
        query(spark, small_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns_read"),
    [
        (profiling.count_by_user, {"user_id:bigint"}),
        (trends.rating_by_hour, {"rating:double,ts:bigint"}),
        (
            titles.top_titles,
            {"item_id:bigint,rating:double", "item_id:bigint,title:string"},
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns_read):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))) == columns_read


def test_top_titles_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(titles.top_titles)


def test_scoring_pushes_down_filters_and_does_not_shuffle_small_models(plan_of):
    plan = plan_of(effects.residuals)
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\).*LessThan\(rating", plan)
    assert not re.search(r"\bExchange|Python|Cartesian|NestedLoop", plan)


def test_stratified_split_has_no_shuffle_sort_or_join(plan_of):
    assert not re.search("Exchange|Sort|Join", plan_of(splitting.stratified_split))
