"""Linear and logistic regression on the extract, for interpretable coefficients and significance tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.numeric import log_odds, sigmoid
from cohortkit.functions.rowwise import row_sum
from cohortkit.operators.regression import (
    INTERCEPT,
    RegressionResult,
    fit_linear,
    fit_logistic,
    trace_logistic_gradient_descent,
)
from cohortkit.operators.scaling import Scaler
from cohortkit.plans.extract import (
    KEY,
    LAPSE_PREDICTORS,
    all_records,
    load_labelled_records,
    is_plan_year,
)
from cohortkit.plans.periods import CURRENT_YEAR
from cohortkit.runtime import map_concurrently, local_frame


class LinearModelSpec(NamedTuple):
    """The response, predictors and intercept setting of a least-squares model."""

    response: str
    predictors: Sequence[str]
    intercept: bool = True


LINEAR_MODELS = {
    "simple": LinearModelSpec("capitation", ("risk_score",)),
    "multiple": LinearModelSpec("capitation", LAPSE_PREDICTORS),
    "origin": LinearModelSpec("lapsed", LAPSE_PREDICTORS, intercept=False),
}
DESCENT_FEATURES = ("tenure_months", "call_count", "market_share")


def linear_regression_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Mapping[str, LinearModelSpec] = LINEAR_MODELS,
) -> DataFrame:
    """Fit the named least-squares models and return coefficients, standard errors, t-tests and R-squared."""
    records = all_records(spark, data_dir)

    def fit_model(spec: LinearModelSpec) -> RegressionResult:
        response, predictors, intercept = spec
        return fit_linear(records, predictors, response, intercept)

    rows = [
        (name, term, result.n, *estimate, result.r_squared)
        for name, result in zip(
            models, map_concurrently(spark, fit_model, models.values())
        )
        for term, estimate in result.terms.items()
    ]
    return local_frame(
        spark,
        rows,
        "model string, term string, n bigint, coefficient double, std_error double, t_value double,"
        " p_value double, r_squared double",
    )


def logistic_odds_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = LAPSE_PREDICTORS,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a regularized logistic regression for ``lapsed`` and return the odds ratio per unit of each predictor."""
    result = fit_logistic(
        load_labelled_records(spark, data_dir), predictors, "lapsed", penalty=penalty
    )
    rows = [
        (term, result.n, estimate.coefficient)
        for term, estimate in result.terms.items()
    ]
    coefficients_df = local_frame(
        spark, rows, "term string, n bigint, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def logit_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = LAPSE_PREDICTORS,
    level: float = 0.05,
) -> DataFrame:
    """Run Wald tests on the predictors of an unregularized, no-intercept logistic regression for ``lapsed``."""
    result = fit_logistic(
        load_labelled_records(spark, data_dir), predictors, "lapsed", intercept=False
    )
    wald_tests = local_frame(
        spark,
        [(name, *estimate) for name, estimate in result.terms.items()],
        "feature string, coefficient double, std_error double, z_value double, p_value double",
    )
    return wald_tests.withColumn("significant", F.col("p_value") <= level)


def logistic_score_check(
    spark: SparkSession,
    data_dir: str,
    *,
    predictors: Sequence[str] = LAPSE_PREDICTORS,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Score a plan year with a logistic model trained on earlier years, as a cross-check on ``prior_score``.

    ``log_odds_gap`` is positive when ``prior_score`` indicates a higher lapse risk than the model predicts.
    """
    records = all_records(spark, data_dir)
    terms = fit_logistic(
        records.where(F.col("plan_year") < year), predictors, "lapsed", penalty=1.0
    ).terms
    weights = {
        name: F.lit(estimate.coefficient).cast("double")
        for name, estimate in terms.items()
    }
    margin = weights[INTERCEPT] + row_sum(
        predictors, [weights[name] for name in predictors]
    )
    return records.where(is_plan_year(year)).select(
        KEY,
        "prior_score",
        sigmoid(margin).alias("probability"),
        (log_odds("prior_score") - margin).alias("log_odds_gap"),
    )


def logistic_descent_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = DESCENT_FEATURES,
    rate: float = 0.01,
    steps: int = 500,
) -> DataFrame:
    """Run gradient descent on standardized features and return the per-step loss and weights to monitor convergence."""
    records = load_labelled_records(spark, data_dir)
    return trace_logistic_gradient_descent(
        Scaler.fit(records, features).standardize(records),
        features,
        "lapsed",
        rate,
        steps,
    )
