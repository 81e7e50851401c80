import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.mixing import MomentConstraint, plan_mix, repeat_rows, allocate_budget
from halfstar.session import create_small_dataframe
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, tokens BIGINT"
TARGETS_SCHEMA = "source STRING, target DOUBLE"


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(0)
    sources = rng.choice(["big", "big", "mid", "low", None], 1500)
    rows = [
        (i, source, "en" if rng.random() < 0.5 else "fr", int(rng.integers(0, 200)))
        for i, source in enumerate(sources)
    ]
    return create_small_dataframe(spark, rows, DOCS_SCHEMA)


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [("a", 10, 5), ("b", 30, 4), ("c", 100, 1), ("empty", 0, 9)]
    sources = create_small_dataframe(
        spark, rows, "source STRING, source_size BIGINT, weight INT"
    )
    targets = dict(
        allocate_budget(sources, 150, 2).select("source", "target").collect()
    )
    assert targets == {"a": 20, "b": 60, "c": 70, "empty": 0}
    assert allocate_budget(sources, 1000, 2).agg(F.sum("target")).first()[0] == 280


def test_source_totals_are_within_half_a_document_of_target(spark, docs):
    target_tokens = {"big": 20_000.0, "mid": 55_000.0, "low": 10.0**9, None: 31_000.0}
    targets = create_small_dataframe(spark, target_tokens.items(), TARGETS_SCHEMA)
    plan = plan_mix(docs, F.col("tokens"), targets, 2).toPandas().sort_values("doc_id")
    for source, group in plan.fillna({"source": ""}).groupby("source"):
        target = min(target_tokens[source or None], 2 * group.tokens.sum())
        assert group.rate.to_numpy() == pytest.approx(
            target / group.tokens.sum(), rel=1e-5
        )
        assert abs(group.tokens @ group.copies - target) <= group.tokens.max() / 2
    assert (abs(plan.copies - plan.rate) < 1).all()

    repartitioned_plan = plan_mix(
        docs.repartition(7), F.col("tokens"), targets, 2
    ).toPandas()
    assert (
        repartitioned_plan.sort_values("doc_id").copies.tolist() == plan.copies.tolist()
    )


def test_moment_constrained_rates_match_iterative_proportional_fitting(spark, docs):
    target_tokens = {"big": 40_000.0, "mid": 45_000.0, "low": 20_000.0}
    english_constraint = MomentConstraint(F.col("lang") == "en", 0.7)
    plan = plan_mix(
        docs.dropna(),
        F.col("tokens"),
        create_small_dataframe(spark, target_tokens.items(), TARGETS_SCHEMA),
        2,
        [english_constraint],
    ).toPandas()

    marginals = [
        (plan.source == source, target) for source, target in target_tokens.items()
    ]
    marginals += [(plan.lang == "en", 0.7 * sum(target_tokens.values()))]
    rates = np.ones(len(plan))
    tokens = plan.tokens.to_numpy()
    for mask, target in marginals * 500:
        rates[mask] *= target / (tokens[mask] @ rates[mask].clip(max=2))
    assert rates.max() > 2
    assert plan.rate.to_numpy() == pytest.approx(rates.clip(max=2), rel=1e-4)


def test_plan_includes_all_edge_case_rows(spark):
    rows = [
        (1, "a", None, 5),
        (1, "a", None, 5),
        (None, "a", None, None),
        (2, "unwanted", None, 9),
    ]
    rows += [(3, "wordless", None, 0)]
    targets = create_small_dataframe(
        spark, [("a", 20.0), ("wordless", 5.0), ("absent", 5.0)], TARGETS_SCHEMA
    )
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), "copies", "target"
    )
    plan = plan_mix(docs, F.col("tokens"), targets, 2)
    assert_columns_preserved(plan.collect())
    assert sorted((row.source, row.copies) for row in plan.collect()) == [
        *[("a", 2)] * 3,
        ("unwanted", 0),
        ("wordless", 0),
    ]
    assert sorted(row.copy for row in repeat_rows(plan).collect()) == [1, 1, 1, 2, 2, 2]
