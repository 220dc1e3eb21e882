import numpy as np
import pandas as pd
import pytest

from cohortkit.operators.bayes import fit_naive_bayes
from cohortkit.operators.regression import (
    Estimate,
    fit_linear,
    fit_logistic,
    trace_logistic_gradient_descent,
)
from tests.brute_force import trace_gradient_descent, least_squares, fit_logistic_newton
from tests.support import assert_rows_equal

FEATURES = ["age", "cost"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(7)
    age = rng.normal(70, 8, 600)
    cost = rng.exponential(2_000, 600)
    amount = 3 * age + cost / 100 + rng.normal(0, 30, 600)
    return pd.DataFrame(
        {
            "age": age,
            "cost": cost,
            "amount": amount,
            "label": (amount > 250).astype(int),
        }
    )


def build_design_matrix(df, add_intercept):
    return (
        df[FEATURES].assign(intercept=1.0) if add_intercept else df[FEATURES]
    ).to_numpy()


def get_coefficients_and_std_errors(fit):
    return np.array([estimate[:2] for estimate in fit.terms.values()]).T


@pytest.mark.parametrize("intercept", [True, False])
def test_linear_fit_matches_numpy(spark, table, intercept):
    fit = fit_linear(spark.createDataFrame(table), FEATURES, "amount", intercept)
    coefficients, std_errors, rss = least_squares(
        build_design_matrix(table, intercept), table.amount
    )
    assert get_coefficients_and_std_errors(fit) == pytest.approx(
        np.array([coefficients, std_errors])
    )
    assert fit.r_squared == pytest.approx(
        1 - rss / ((table.amount - intercept * table.amount.mean()) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("features", "label"), [(["age", "months"], "amount"), (["age"], "months")]
)
def test_linear_fit_returns_empty_estimates_for_collinearity_or_perfect_fit(
    spark, table, features, label
):
    fit = fit_linear(
        spark.createDataFrame(table.assign(months=12 * table.age)), features, label
    )
    assert (fit.n, set(fit.terms.values()), fit.r_squared) == (600, {Estimate()}, None)


@pytest.mark.parametrize(
    ("intercept", "penalty"), [(False, 0.0), (True, 0.0), (True, 50.0)]
)
def test_logistic_fit_matches_reference_newton_solver(spark, table, intercept, penalty):
    fit = fit_logistic(
        spark.createDataFrame(table), FEATURES, "label", intercept, penalty
    )
    l2_penalties = [penalty, penalty, 0.0][: 2 + intercept]
    assert get_coefficients_and_std_errors(fit) == pytest.approx(
        np.array(
            fit_logistic_newton(
                build_design_matrix(table, intercept), table.label, l2_penalties
            )
        )
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(-2, 0), (-1, 0), (1, 1), (2, 1)],
        [(0, 0), (0, 1), (0, 0), (1, 1), (1, 1)],
        [(1, 1), (2, 1), (3, 1)],
        [],
    ],
    ids=["separated", "partly separated", "one class", "empty"],
)
def test_logistic_fit_returns_empty_estimates_without_finite_solution(frame, rows):
    fit = fit_logistic(frame(rows, "x int, label int"), ["x"], "label")
    assert (fit.n, set(fit.terms.values())) == (len(rows), {Estimate()})


@pytest.mark.parametrize(("rate", "steps"), [(0.01, 500), (2.0, 60)])
def test_gradient_descent_trace_matches_sequential_reference(spark, table, rate, steps):
    scaled = ((table[FEATURES] - table[FEATURES].mean()) / table[FEATURES].std()).round(
        1
    )
    trace = trace_logistic_gradient_descent(
        spark.createDataFrame(scaled.assign(label=table.label)),
        FEATURES,
        "label",
        rate,
        steps,
    )
    assert_rows_equal(trace, trace_gradient_descent(scaled, table.label, rate, steps))


def test_naive_bayes_is_numerically_stable_for_outliers(frame):
    train_df = frame(
        [(-1, 1, 0), (1, 1, 0), (3, 1, 1), (5, 1, 1), (99, 1, None)],
        "x int, constant int, label int",
    )
    model = fit_naive_bayes(train_df, ["x", "constant"], "label")
    test_df = frame(
        [(2.0, 1), (None, 1), (1e6, 1), (-1e6, 1)], "x double, constant int"
    )
    expected = [(2.0, 0.5), (None, 1 / (1 + np.exp(8))), (1e6, 1.0), (-1e6, 0.0)]
    assert_rows_equal(model.score(test_df).drop("constant"), expected, rel=1e-6)
    single_class_model = fit_naive_bayes(train_df.where("label = 0"), ["x"], "label")
    assert {row.probability for row in single_class_model.score(test_df).collect()} == {
        0.0
    }


def test_logistic_fit_scans_input_once(spark, table):
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame(table).coalesce(2)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit = fit_logistic(df.mapInArrow(count_rows, df.schema), FEATURES, "label")
    assert rows_read.value == fit.n == len(table)
    assert get_coefficients_and_std_errors(fit) == pytest.approx(
        get_coefficients_and_std_errors(fit_logistic(df, FEATURES, "label"))
    )
