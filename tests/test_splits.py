import math
from fractions import Fraction

import numpy as np
import pytest
from halfstar.queries import splitting
from tests.comparison import run_sql


def assign_strata(ratings):
    bin_edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return np.searchsorted(bin_edges, ratings).clip(min=1)


def assert_exact_stratified_sample(ratings, sample_mask, fraction):
    strata = assign_strata(ratings)
    for stratum in np.unique(strata):
        stratum_mask = strata == stratum
        assert sample_mask[stratum_mask].sum() == math.ceil(
            fraction * int(stratum_mask.sum())
        )


def is_warm(pdf, train_pdf):
    return pdf["user_id"].isin(train_pdf["user_id"]) & pdf["item_id"].isin(
        train_pdf["item_id"]
    )


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_stratified_split_samples_ten_percent_of_each_quartile(request, spark, tables):
    folder = request.getfixturevalue(tables)
    pdf = splitting.stratified_split(spark, folder).toPandas()
    finite_rows = run_sql("SELECT row_id FROM ratings WHERE isfinite(rating)", folder)
    assert sorted(pdf["row_id"]) == sorted(finite_rows["row_id"].to_pylist())
    assert (pdf["stratum"] == assign_strata(pdf["rating"])).all()
    assert_exact_stratified_sample(pdf["rating"], pdf["drawn"], Fraction(1, 10))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_holdout_split_reassigns_cold_start_rows_to_dev(request, session, small_folder):
    pdf = splitting.holdout_split(
        request.getfixturevalue(session), small_folder
    ).toPandas()
    valid_rows_sql = (
        "SELECT row_id FROM ratings WHERE isfinite(rating + user_id + item_id)"
    )
    assert sorted(pdf["row_id"]) == sorted(
        run_sql(valid_rows_sql, small_folder)["row_id"].to_pylist()
    )
    assert_exact_stratified_sample(pdf["rating"], pdf["drawn"], Fraction(1, 10))
    warm_mask = is_warm(pdf, pdf[~pdf["drawn"]])
    assert (pdf["drawn"] & ~warm_mask).any()
    assert (
        pdf["subset"] == np.where(pdf["drawn"] & warm_mask, "validation", "dev")
    ).all()


def test_train_test_split_drops_cold_start_rows(spark, small_folder):
    pdf = splitting.train_test_split(spark, small_folder).toPandas()
    sample_mask = pdf["subset"] != "train"
    assert_exact_stratified_sample(pdf["rating"], sample_mask, Fraction(1, 5))
    warm_mask = is_warm(pdf[sample_mask], pdf[~sample_mask])
    assert not warm_mask.all()
    assert (pdf[sample_mask]["subset"] == np.where(warm_mask, "test", "dropped")).all()


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
def test_study_sets_use_two_nested_exact_stratified_splits(request, spark, tables):
    pdf = splitting.prepare_study_sets(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert pdf["line_no"].is_unique
    assert_exact_stratified_sample(pdf["rating"], pdf["first_draw"], Fraction(1, 10))
    validation_mask = pdf["first_draw"] & is_warm(pdf, pdf[~pdf["first_draw"]])
    assert ((pdf["subset"] == "validation") == validation_mask).all()

    dev_pdf = pdf[~validation_mask]
    sample_mask = dev_pdf["subset"] != "train"
    assert_exact_stratified_sample(dev_pdf["rating"], sample_mask, Fraction(1, 5))
    test_mask = sample_mask & is_warm(dev_pdf, dev_pdf[~sample_mask])
    assert ((dev_pdf["subset"] == "test") == test_mask).all()
