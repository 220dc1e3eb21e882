"""Baselines to compare with the ensembles: decision tree, neural network, naive Bayes, k-NN and a cost band model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.numeric import safe_ratio
from cohortkit.functions.rowwise import flag
from cohortkit.operators import neighbours
from cohortkit.operators.bayes import fit_naive_bayes
from cohortkit.operators.checks import check_no_leakage
from cohortkit.operators.evaluation import accuracy_by
from cohortkit.operators.joins import union_all
from cohortkit.operators.models import (
    feature_importance,
    fit,
    model_sizes,
    neural_network,
    probability_tree,
    random_forest,
    materialize_training_table,
)
from cohortkit.operators.quantiles import bin_quantile
from cohortkit.operators.sampling import SEED, stratified_folds
from cohortkit.operators.scaling import Scaler
from cohortkit.operators.tuning import CrossValidation
from cohortkit.plans.extract import (
    FEATURES,
    KEY,
    LAPSE_PREDICTORS,
    SIMILARITY_FEATURES,
    all_records,
    is_train,
    load_labelled_records,
    is_plan_year,
    split_by_year,
)
from cohortkit.plans.periods import TRAINING_YEAR
from cohortkit.runtime import map_concurrently, local_frame, materialize
from cohortkit.sources.workspace import Workspace

NETWORK_LAYOUTS = ((20,), (10, 10, 10), (20, 20, 20))
NETWORK_ITERATIONS = (8, 16, 32, 64, 128, 256, 512, 1_000)

# These columns would leak the target: the cost being binned and the total that includes it.
COST_SOURCES = ("medical_cost", "total_cost")
COST_FEATURES = tuple(name for name in FEATURES if name not in COST_SOURCES)


def decision_tree_lapse(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = 6,
    min_leaf: int = 50,
    output: str | None = None,
) -> DataFrame:
    """Fit an interpretable decision tree on the training year and assign every labelled record to a leaf.

    Reports the tree's rules, feature importances, and train and test accuracy.
    """
    records = load_labelled_records(spark, data_dir).withColumn(
        "split", split_by_year()
    )
    train = materialize_training_table(
        records.where(is_train()), KEY, [*FEATURES, "lapsed"]
    )
    tree = fit(probability_tree(depth, min_leaf), train, FEATURES, "lapsed")
    scored = tree.score(records, "probability", leaf="leaf")
    predictions = _add_predicted_label(
        scored.select(KEY, "split", "lapsed", "leaf", "probability")
    )
    Workspace(spark, output).report(
        accuracy=accuracy_by(predictions, "predicted", "lapsed"),
        feature_importance=feature_importance(spark, {"tree": tree}),
        rules=local_frame(
            spark, enumerate(tree.rules(), start=1), "line int, rule string"
        ),
    )
    return predictions


def forest_cost_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = COST_FEATURES,
    bands: int = 5,
    trees: int = 50,
    max_depth: int = 0,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict each record's medical cost band (quintile by default) with a random forest fit on the training year.

    A ``max_depth`` of 0 means no limit. Reports feature importances, fitted depth, and train and test accuracy.
    """
    check_no_leakage(features, COST_SOURCES)
    records_with_cost = (
        all_records(spark, data_dir)
        .dropna(subset=["medical_cost"])
        .withColumn("split", split_by_year())
    )
    records = bin_quantile(
        records_with_cost, "medical_cost", bands, "band", merge_repeats=False
    )
    train = materialize_training_table(
        records.where(is_train()), KEY, [*features, "band"]
    )
    forest = fit(
        random_forest(trees, max_depth),
        train,
        features,
        "band",
        classes=bands,
        seed=seed,
    )
    predictions = materialize(
        forest.predict(records, confidence="confidence").select(
            KEY, "split", "band", "predicted", "confidence"
        )
    )
    Workspace(spark, output).report(
        accuracy=accuracy_by(predictions, "predicted", "band"),
        feature_importance=feature_importance(spark, {"forest": forest}),
        model_sizes=model_sizes(spark, {"forest": forest.size}),
    )
    return predictions


def neural_lapse_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Sequence[int]] = NETWORK_LAYOUTS,
    iterations: Sequence[int] = NETWORK_ITERATIONS,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Predict lapse probabilities with the neural network layout that scores best on a training-year holdout set.

    MLlib's networks have no weight regularisation, so early stopping is used instead: each layout gets the value
    in ``iterations`` with the lowest validation loss. Reports each layout's iteration count and validation
    accuracy, and train and test accuracy. The ``layers`` column holds the selected hidden layer sizes.
    """
    records = load_labelled_records(spark, data_dir).withColumn(
        "split", split_by_year()
    )
    scaled = Scaler.fit(records.where(is_train()), FEATURES).standardize(records)
    train = materialize_training_table(
        scaled.where(is_train()), KEY, [*FEATURES, "lapsed"]
    )
    validator = CrossValidation(train, KEY, FEATURES, "lapsed", held_out=1, seed=seed)
    network_factories = [partial(neural_network, layout) for layout in layouts]
    best_iterations = map_concurrently(
        spark, partial(validator.stopping_point, steps=iterations), network_factories
    )
    candidates = [
        {"hidden": layout, "iterations": max_iter}
        for layout, max_iter in zip(layouts, best_iterations)
    ]
    search = validator.search(neural_network, candidates)
    layout_names = ["-".join(map(str, layout)) for layout in layouts]
    best_layout = F.lit(layout_names[search.trials.index(search.best)]).alias("layers")
    scored = search.model.score(scaled, "probability").select(
        KEY, "split", "lapsed", best_layout, "probability"
    )
    scored = _add_predicted_label(materialize(scored))
    validation_rows = zip(
        layout_names, best_iterations, (trial.mean for trial in search.trials)
    )
    Workspace(spark, output).report(
        layouts=local_frame(
            spark,
            validation_rows,
            "layers string, iterations int, validation_accuracy double",
        ),
        accuracy=accuracy_by(scored, "predicted", "lapsed"),
    )
    return scored


def naive_bayes_lapse(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = LAPSE_PREDICTORS,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Score the year after the training year with Gaussian naive Bayes. Probabilities below 1e-12 are set to 0."""
    model = fit_naive_bayes(
        load_labelled_records(spark, data_dir).where(is_plan_year(training_year)),
        features,
        "lapsed",
    )
    scored = model.score(
        all_records(spark, data_dir).where(is_plan_year(training_year + 1)), "posterior"
    )
    probability = F.when(F.col("posterior") < 1e-12, 0.0).otherwise(F.col("posterior"))
    return _add_predicted_label(
        scored.select(KEY, "lapsed", probability.alias("probability"))
    )


def knn_lapse_votes(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = SIMILARITY_FEATURES,
    k: int = 5,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Classify each record in the following year by majority vote of its ``k`` nearest training-year neighbours."""
    train = load_labelled_records(spark, data_dir).where(is_plan_year(training_year))
    records = (
        all_records(spark, data_dir)
        .where(is_plan_year(training_year + 1))
        .select(KEY, *features)
    )
    predictions = neighbours.knn_classify(records, train, KEY, features, "lapsed", k)
    return predictions.where(F.array_size("neighbours") > 0).select(
        KEY,
        F.get("neighbours.neighbour_id", 0).alias("nearest_id"),
        F.array_max("neighbours.distance").alias("last_distance"),
        F.array_size(F.array_remove("neighbours.lapsed", 0)).alias("votes"),
        "predicted",
    )


def knn_accuracy_by_k(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = SIMILARITY_FEATURES,
    max_k: int = 20,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Compute k-NN accuracy on the following year for every k up to ``max_k``, using a single neighbour search."""
    records = load_labelled_records(spark, data_dir)
    train = records.where(is_plan_year(training_year))
    test = records.where(is_plan_year(training_year + 1))
    return _accuracy_by_k(train, test, features, max_k)


def knn_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = SIMILARITY_FEATURES,
    max_k: int = 20,
    folds: int = 5,
    training_year: int = TRAINING_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate k-NN within the training year, so that k can be chosen without using later outcomes.

    Returns the mean and population standard deviation of accuracy across the stratified folds for each k.
    """
    train = materialize_training_table(
        load_labelled_records(spark, data_dir).where(is_plan_year(training_year)),
        KEY,
        [*features, "lapsed"],
    )
    fold = stratified_folds(train, "lapsed", folds, KEY, seed)

    def evaluate_fold(fold_index: int) -> DataFrame:
        return _accuracy_by_k(
            train.where(fold != fold_index),
            train.where(fold == fold_index),
            features,
            max_k,
        )

    return (
        union_all(map_concurrently(spark, evaluate_fold, range(folds)))
        .groupBy("k")
        .agg(
            F.sum("tested").alias("tested"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.stddev_pop("accuracy").alias("accuracy_deviation"),
        )
    )


def approximate_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    k: int = 5,
    training_year: int = TRAINING_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours in the training year for each record in the following year.

    Distances are computed on standardised features.
    """
    records = all_records(spark, data_dir)
    scaled = Scaler.fit(
        records.where(is_plan_year(training_year)), features
    ).standardize(records)
    train, queries = (
        scaled.where(is_plan_year(year)).select(KEY, *features)
        for year in (training_year, training_year + 1)
    )
    matches = neighbours.approximate_neighbours(
        queries, train, KEY, features, k, seed=seed
    )
    return matches.select(
        KEY, F.posexplode("neighbours").alias("place", "neighbour")
    ).select(
        KEY,
        (F.col("place") + 1).alias("neighbour_rank"),
        "neighbour.neighbour_id",
        "neighbour.distance",
    )


def _accuracy_by_k(
    train: DataFrame, test: DataFrame, features: Sequence[str], max_k: int
) -> DataFrame:
    queries = test.select(KEY, "lapsed", *features)
    matches = neighbours.nearest_neighbours(
        queries, train, KEY, features, max_k, carry=["lapsed"], only="lapsed"
    )
    k_values = F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")
    top_k_labels = F.slice("labels", 1, F.col("k"))
    counts = (
        matches.select("lapsed", F.col("neighbours").alias("labels"))
        .select("*", k_values)
        .withColumn(
            "predicted",
            flag(
                2 * F.array_size(F.array_remove(top_k_labels, 0))
                > F.array_size(top_k_labels)
            ),
        )
        .groupBy("k")
        .agg(
            F.count("*").alias("tested"),
            F.sum("predicted").alias("flagged"),
            F.count_if(F.col("predicted") == F.col("lapsed")).alias("correct"),
        )
    )
    filled_counts = (
        train.sparkSession.range(1).select(k_values).join(counts, "k", "left").fillna(0)
    )
    return filled_counts.withColumn("accuracy", safe_ratio("correct", "tested"))


def _add_predicted_label(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", flag(F.col("probability") > 0.5))
