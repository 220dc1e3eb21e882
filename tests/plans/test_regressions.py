import math

import numpy as np
import pytest

from cohortkit.plans import regressions
from cohortkit.plans.extract import LAPSE_PREDICTORS
from tests.brute_force import (
    trace_gradient_descent,
    least_squares,
    fit_logistic_newton,
    standardise_features,
)
from tests.support import assert_rows_equal, to_indexed_pandas

PREDICTORS = list(LAPSE_PREDICTORS)
RIDGE_PENALTIES = [1.0] * len(PREDICTORS) + [0.0]


def build_design_matrix(df):
    return df[PREDICTORS].fillna(0).assign(intercept=1.0)


def test_linear_models(spark, data_dir, records):
    actual = to_indexed_pandas(
        regressions.linear_regression_inference(spark, data_dir), "model", "term"
    )
    for name, (response, predictors, intercept) in regressions.LINEAR_MODELS.items():
        rows = records.dropna(subset=[response])
        terms = [*predictors, *["intercept"] * intercept]
        coefficients, std_errors, _ = least_squares(
            build_design_matrix(rows)[terms].to_numpy(), rows[response]
        )
        model = actual.loc[name].loc[terms]
        assert set(model.n) == {len(rows)} and len(actual.loc[name]) == len(terms)
        assert model.coefficient.tolist() == pytest.approx(coefficients)
        assert model.t_value.tolist() == pytest.approx(coefficients / std_errors)


def test_odds_ratios(spark, data_dir, labelled):
    x = build_design_matrix(labelled)
    weights, _ = fit_logistic_newton(x.to_numpy(), labelled.lapsed, RIDGE_PENALTIES)
    expected = [
        (term, len(x), weight, math.exp(weight)) for term, weight in zip(x, weights)
    ]
    assert_rows_equal(regressions.logistic_odds_ratios(spark, data_dir), expected)


def test_wald_tests(spark, data_dir, labelled):
    expected = []
    x = labelled[PREDICTORS].fillna(0).to_numpy()
    for name, weight, std_error in zip(
        PREDICTORS, *fit_logistic_newton(x, labelled.lapsed, [0.0] * len(PREDICTORS))
    ):
        p_value = math.erfc(abs(weight / std_error) / math.sqrt(2))
        expected.append(
            (name, weight, std_error, weight / std_error, p_value, p_value <= 0.05)
        )
    assert_rows_equal(
        regressions.logit_significance(spark, data_dir), expected, rel=1e-6
    )


def test_logistic_score_check_trains_only_on_prior_years(
    spark, data_dir, records, labelled
):
    train = labelled[labelled.plan_year == 2018]
    test = records[records.plan_year == 2019]
    margin = (
        build_design_matrix(test)
        @ fit_logistic_newton(
            build_design_matrix(train).to_numpy(), train.lapsed, RIDGE_PENALTIES
        )[0]
    )
    actual = regressions.logistic_score_check(spark, data_dir, year=2019)
    assert_rows_equal(
        actual.select("record_id", "probability"), (1 / (1 + np.exp(-margin))).items()
    )


def test_gradient_descent_trace(spark, data_dir, labelled):
    features = standardise_features(labelled[list(regressions.DESCENT_FEATURES)])
    expected = trace_gradient_descent(features, labelled.lapsed, 0.01, 500)
    assert_rows_equal(regressions.logistic_descent_trace(spark, data_dir), expected)
