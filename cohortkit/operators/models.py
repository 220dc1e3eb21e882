"""Model training and scoring by feature name. Null features are filled with 0 in both training and scoring."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import as_column, zero_filled_columns_sql, quoted
from cohortkit.functions.rowwise import recode
from cohortkit.operators.boosters import Booster
from cohortkit.operators.checks import DataCheckError, check_no_leakage
from cohortkit.operators.cleaning import require_columns
from cohortkit.operators.forests import Forest, Resampling, grow_forest
from cohortkit.operators.networks import NetworkOptimizer
from cohortkit.operators.pruning import PrunableForest
from cohortkit.operators.sampling import SEED, class_sizes
from cohortkit.operators.splits import SplitRule
from cohortkit.runtime import (
    CONCURRENT_JOBS,
    fit_task_count,
    local_frame,
    materialize,
    model_memory,
    run_concurrently,
)
from cohortkit.sources.files import StoragePath

logger = logging.getLogger(__name__)

# MLlib's maximum tree depth. Used in place of "no limit"; a fit that reaches it logs a warning.
MAX_TREE_DEPTH = 30
MAX_ROUNDS = 400

# MLlib plans and stores every node in one process. Forests that may exceed this limit use the distributed trainer.
MAX_MLLIB_NODES = 100_000
# MLlib also runs one job per level and ships all trees with each job. Regression trees are the deepest, so unless the
# table is small or the forest is tiny, this is many times slower than the distributed trainer.
MAX_MLLIB_REGRESSION_ROWS = 2_000
MAX_MLLIB_REGRESSION_NODES = 5_000
# Above these row and feature value counts, a pass over array blocks is faster than MLlib's row-by-row pass.
MAX_MLLIB_NETWORK_ROWS = 20_000
MAX_MLLIB_BOOSTED_VALUES = 2_000_000

# Boosting stops at the first round whose relative loss improvement on a 20% holdout is below the tolerance. A very
# early stop may be noise, so twice the recheck rounds are then run and the fewest with a near-best loss are used.
_EARLY_STOPPING_TOLERANCE = 1e-4
_EARLY_STOP_RECHECK_ROUNDS = 15
_BEST_LOSS_TOLERANCE_FACTOR = 1.01
_HOLDOUT_BUCKETS = 5

# Conservative size estimates for a tree grown until its leaves are pure.
_NODES_PER_ROW = 0.5
_BYTES_PER_NODE = 250


@dataclass(frozen=True)
class Learner:
    """An MLlib estimator and its hyperparameters. ``balanced`` weights each class by n / (classes x class size)."""

    estimator: type[Estimator]
    settings: Mapping[str, Any]
    balanced: bool = False
    stop_early: bool = False
    split_share: float = 0.0

    def is_large_forest(self, rows: int) -> bool:
        """Return whether a forest trained on this many rows may have too many nodes for MLlib."""
        max_nodes = MAX_MLLIB_NODES
        if self.estimator is RandomForestRegressor and rows > MAX_MLLIB_REGRESSION_ROWS:
            max_nodes = min(max_nodes, MAX_MLLIB_REGRESSION_NODES)
        return "numTrees" in self.settings and self._nodes(rows) > max_nodes

    def is_large_boosting(self, rows: int, features: int) -> bool:
        """Return whether this is a boosting learner and the table is large enough to train on array blocks."""
        return (
            self.estimator is GBTClassifier
            and rows * features > MAX_MLLIB_BOOSTED_VALUES
        )

    def fits_at_once(self, spark: SparkSession, rows: int) -> int:
        """Return how many fits of this size can run concurrently in half of the heap that holds MLlib's tree nodes."""
        if "numTrees" not in self.settings:
            return CONCURRENT_JOBS
        required_bytes = 2 * self._nodes(rows) * _BYTES_PER_NODE
        return max(1, min(CONCURRENT_JOBS, int(model_memory(spark) / required_bytes)))

    def _nodes(self, rows: int) -> float:
        nodes = min(
            _NODES_PER_ROW * rows / self.settings["minInstancesPerNode"],
            2 ** (self.settings["maxDepth"] + 1),
        )
        return self.settings["numTrees"] * (nodes + 1)


class ModelSize(NamedTuple):
    """A model's number of trees (rounds, for boosting) and maximum tree depth."""

    trees: int
    depth: int


def boosted_trees(
    trees: int = MAX_ROUNDS,
    depth: int = 3,
    rate: float = 0.1,
    min_leaf: int = 4,
    balanced: bool = False,
    stop_early: bool = False,
) -> Learner:
    """Configure gradient boosting with log loss. With ``stop_early``, ``trees`` caps :func:`tune_boosting_rounds`."""
    settings = {
        "maxIter": trees,
        "maxDepth": depth,
        "stepSize": rate,
        "minInstancesPerNode": min_leaf,
    }
    return Learner(GBTClassifier, settings, balanced, stop_early)


def random_forest(
    trees: int = 100,
    max_depth: int = 0,
    criterion: str = "gini",
    feature_share: float | int | str = "sqrt",
    split_share: float = 0.0,
    min_leaf: int = 1,
    bootstrap: bool = True,
    balanced: bool = False,
) -> Learner:
    """Configure a binary or multiclass random forest; a ``max_depth`` of 0 means no limit.

    ``feature_share`` is the fraction, count or strategy (``sqrt``, ``log2``, ``all``) for sampling features per split.
    ``split_share`` is the minimum fraction of training rows needed to split a node. It does not limit child node size.
    """
    settings = {
        "numTrees": trees,
        "maxDepth": max_depth or MAX_TREE_DEPTH,
        "impurity": criterion,
        "featureSubsetStrategy": str(feature_share),
        "minInstancesPerNode": min_leaf,
        "bootstrap": bootstrap,
        # Caching each row's node ID for every tree uses memory and only pays off for deep trees.
        "cacheNodeIds": not max_depth,
    }
    return Learner(RandomForestClassifier, settings, balanced, split_share=split_share)


def regression_forest(
    trees: int = 500,
    features_per_split: int | str = "onethird",
    node_size: int = 5,
    row_share: float = 1.0,
) -> Learner:
    """Configure a random forest regressor that trains each tree on a ``row_share`` fraction of the rows."""
    settings = {
        "numTrees": trees,
        "maxDepth": MAX_TREE_DEPTH,
        "featureSubsetStrategy": str(features_per_split),
        "minInstancesPerNode": node_size,
        "subsamplingRate": row_share,
        "cacheNodeIds": True,
    }
    return Learner(RandomForestRegressor, settings)


def decision_tree(
    depth: int = 6, min_leaf: int = 1, criterion: str = "gini"
) -> Learner:
    """Configure a binary or multiclass decision tree."""
    return Learner(
        DecisionTreeClassifier,
        {"maxDepth": depth, "minInstancesPerNode": min_leaf, "impurity": criterion},
    )


def probability_tree(depth: int = 6, min_leaf: int = 1) -> Learner:
    """Configure a regression tree whose leaves predict the positive rate of a 0/1 label.

    The splits are identical to a Gini tree's. MLlib's classifier would merge sibling leaves with the same
    majority class, which prunes most of the tree when the label is rare.
    """
    return Learner(
        DecisionTreeRegressor,
        {"maxDepth": depth, "minInstancesPerNode": min_leaf, "leafCol": "_leaf"},
    )


def neural_network(hidden: Sequence[int], iterations: int = 100) -> Learner:
    """Configure a feed-forward network with sigmoid hidden layers of the given sizes. Scale the features first."""
    return Learner(
        MultilayerPerceptronClassifier, {"layers": list(hidden), "maxIter": iterations}
    )


@dataclass(frozen=True)
class Model:
    """A fitted model with its feature names."""

    pipeline: PipelineModel | None

    @classmethod
    def load(cls, path: str) -> Model:
        """Load a model written by :meth:`save`."""
        spark = SparkSession.active()
        if (StoragePath(spark, path) / "crown").exists():
            return ForestModel(None, Forest.load(spark, path))
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its feature list to a new directory as a standard MLlib pipeline."""
        self.pipeline.save(path)

    @property
    def features(self) -> list[str]:
        """The model's input column names."""
        return self.pipeline.stages[0].getInputCols()

    @cached_property
    def size(self) -> ModelSize:
        """The number of trees and maximum depth. Both are 0 for non-tree models."""
        fitted = self.pipeline.stages[-1]
        if not fitted.hasParam("maxDepth"):
            return ModelSize(0, 0)
        if not hasattr(fitted, "getNumTrees"):
            return ModelSize(1, fitted.depth)
        # Use the Java objects directly: a Python wrapper per tree would copy all its params and be much slower.
        depths = [tree.depth() for tree in fitted._java_obj.trees()]
        return ModelSize(len(depths), max(depths))

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of a tree model's total impurity decrease."""
        return dict(
            zip(
                self.features,
                self.pipeline.stages[-1].featureImportances.toArray().tolist(),
            )
        )

    def rules(self) -> list[str]:
        """Return a tree model's decision rules as indented lines, with feature names in place of indices."""
        text = self.pipeline.stages[-1].toDebugString
        for index, name in enumerate(self.features):
            text = text.replace(f"(feature {index} ", f"({name} ")
        return text.splitlines()[1:]

    def score(
        self, df: DataFrame, name: str = "score", leaf: str | None = None
    ) -> DataFrame:
        """Add the class 1 probability or regression prediction, and optionally a probability tree's leaf index."""
        value = self._probabilities[1] if self._is_classifier else F.col("_prediction")
        return self._apply(
            df, {name: value, **({leaf: F.col("_leaf").cast("int")} if leaf else {})}
        )

    def predict(
        self, df: DataFrame, name: str = "predicted", confidence: str | None = None
    ) -> DataFrame:
        """Add a classifier's most probable class, and optionally that class's probability."""
        extra_outputs = (
            {confidence: F.array_max(self._probabilities)} if confidence else {}
        )
        return self._apply(
            df, {name: F.col("_prediction").cast("int"), **extra_outputs}
        )

    @property
    def _is_classifier(self) -> bool:
        return self.pipeline.stages[-1].hasParam("probabilityCol")

    @property
    def _probabilities(self) -> Column:
        return vector_to_array("_probability")

    def _apply(self, df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
        require_columns(df, self.features)
        inputs = df.selectExpr(
            "struct(*) AS _row", *zero_filled_columns_sql(self.features)
        )
        return self.pipeline.transform(inputs).select(
            "_row.*", *(value.alias(name) for name, value in outputs.items())
        )


@dataclass(frozen=True)
class ForestModel(Model):
    """A random forest or boosted ensemble trained on array blocks. It has no MLlib pipeline."""

    forest: Forest

    def save(self, path: str) -> None:
        """Save the forest and its feature list to a new directory as Parquet tables."""
        self.forest.save(SparkSession.active(), path)

    @property
    def features(self) -> list[str]:
        """The model's input column names."""
        return list(self.forest.features)

    @property
    def size(self) -> ModelSize:
        """The number of trees and maximum depth."""
        return ModelSize(self.forest.trees, self.forest.depth)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity decrease."""
        return dict(zip(self.features, self.forest.importances()))

    def rules(self) -> list[str]:
        """Raise ``ValueError``, since a large forest's rules would not fit in a single process's memory."""
        raise ValueError("only trees that MLlib has grown can be listed")

    @property
    def _is_classifier(self) -> bool:
        return self.forest.is_classifier

    @property
    def _probabilities(self) -> Column:
        return F.col("_votes")

    def _apply(self, df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
        require_columns(df, self.features)
        prediction_sql = (
            "array_position(_votes, array_max(_votes)) - 1"
            if self._is_classifier
            else "_votes[0]"
        )
        scored = self.forest.vote(df, "_votes")
        if self.forest.is_boosted:
            probability = 1 / (1 + F.exp(-2 * F.col("_votes")[0]))
            scored = scored.withColumn("_votes", F.array(1 - probability, probability))
        scored = scored.withColumn("_prediction", F.expr(prediction_sql))
        return scored.select(
            *map(as_column, df.columns),
            *(value.alias(name) for name, value in outputs.items()),
        )


def materialize_training_table(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize the key and training columns for repeated fits, evenly partitioned and sorted by key."""
    projected = materialize(df.select(*map(as_column, dict.fromkeys([key, *columns]))))
    return materialize(
        projected.repartition(
            fit_task_count(projected.count()), key
        ).sortWithinPartitions(key)
    )


def tune_boosting_rounds(
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int = SEED,
) -> Learner:
    """Return the learner with its number of boosting rounds chosen by early stopping on a 20% holdout of ``df``.

    Learners without ``stop_early`` are returned unchanged. If there are too few rows for a holdout, one round is used.
    """
    if not learner.stop_early:
        return learner
    flagged = _add_holdout_flag(df, seed)
    rounds = 1
    max_rounds = learner.settings["maxIter"]
    split_sizes = class_sizes(flagged, "_held_out")
    if len(split_sizes) == 2 and learner.is_large_boosting(
        sum(split_sizes.values()), len(features)
    ):
        with closing(
            _create_booster(
                learner,
                flagged,
                sum(split_sizes.values()),
                features,
                label,
                seed,
                "_held_out",
            )
        ) as booster:
            rounds = _find_early_stopping_round(booster, max_rounds)
    elif len(split_sizes) == 2:
        _, booster, rows = _prepare_fit(
            learner, flagged, features, label, 2, seed, carry=["_held_out"]
        )
        validation_params = {
            booster.validationIndicatorCol: "_held_out",
            booster.validationTol: _EARLY_STOPPING_TOLERANCE,
        }
        rounds = booster.fit(rows, validation_params).getNumTrees
        if rounds < min(_EARLY_STOP_RECHECK_ROUNDS, max_rounds):
            recheck_model = booster.fit(
                rows.where("NOT _held_out"),
                {booster.maxIter: min(2 * _EARLY_STOP_RECHECK_ROUNDS, max_rounds)},
            )
            rounds = _min_rounds_within_tolerance(
                list(recheck_model.evaluateEachIteration(rows.where("_held_out")))
            )
    return replace(
        learner, settings={**learner.settings, "maxIter": rounds}, stop_early=False
    )


def fit(
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int = 2,
    seed: int = SEED,
) -> Model:
    """Fit a model on all rows of ``df``. Class labels must range from 0 to ``classes - 1``."""
    return fit_family([learner], df, features, label, classes, seed)[0]


def refit(
    model: Model | None,
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int = SEED,
) -> Model:
    """Refit ``model`` on a subset of its features, as :func:`fit` would. Other arguments must match the original fit.

    Boosted trees are identical up to the first one that used a dropped feature, so large tables warm-start from there.
    """
    if (
        isinstance(model, ForestModel)
        and not learner.stop_early
        and set(features) <= set(model.features)
    ):
        if learner.is_large_boosting(count := df.count(), len(features)):
            return ForestModel(
                None,
                _fit_boosted_trees(
                    learner, df, count, features, label, seed, model.forest
                ),
            )
    return fit(learner, df, features, label, seed=seed)


def families(learners: Sequence[Learner], feature_count: int) -> list[list[int]]:
    """Group learner indices into families that can share a single fit.

    Forests with a ``split_share`` belong to the same family if they differ only in that value and the number of trees.
    """
    groups: dict[Any, list[int]] = {}
    for index, learner in enumerate(learners):
        group_key: Any = index
        if learner.split_share:
            strategy = learner.settings["featureSubsetStrategy"]
            resolved_strategy = (
                str(math.ceil(float(strategy) * feature_count))
                if "." in strategy
                else strategy
            )
            group_key = (
                learner.balanced,
                *{
                    **learner.settings,
                    "numTrees": 0,
                    "featureSubsetStrategy": resolved_strategy,
                }.items(),
            )
        groups.setdefault(group_key, []).append(index)
    return list(groups.values())


def fit_family(
    family: Sequence[Learner],
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int = 2,
    seed: int = SEED,
    optimizer_cache: dict[tuple, NetworkOptimizer] | None = None,
) -> list[Model]:
    """Return one model per learner in a :func:`families` group by fitting the largest and pruning it for each.

    Calls on the same rows may share ``optimizer_cache`` to warm-start networks with the same layer sizes.
    """
    check_no_leakage(features, [label])
    require_columns(df, [*features, label])
    if not (count := df.count()):
        raise DataCheckError(f"there are no rows to learn {label} from")
    largest = max(family, key=lambda learner: learner.settings.get("numTrees", 0))
    if largest.is_large_forest(count):
        split_shares = tuple(
            min(
                learner.split_share
                for learner in family
                if learner.settings["numTrees"] > tree_index
            )
            for tree_index in range(largest.settings["numTrees"])
        )
        forest = _fit_distributed_forest(
            largest, split_shares, df, count, features, label, classes, seed
        )
        models = [
            ForestModel(
                None, forest.cut(learner.settings["numTrees"], learner.split_share)
            )
            for learner in family
        ]
    elif largest.is_large_boosting(count, len(features)):
        fit_fn = _fit_with_early_stopping if largest.stop_early else _fit_boosted_trees
        models = [ForestModel(None, fit_fn(largest, df, count, features, label, seed))]
    else:
        largest = tune_boosting_rounds(largest, df, features, label, seed)
        assembler, estimator, rows = _prepare_fit(
            largest, df, features, label, classes, seed
        )
        if estimator.hasParam("layers") and count > MAX_MLLIB_NETWORK_ROWS:
            fitted = [
                _fit_distributed_network(
                    estimator,
                    rows,
                    features,
                    {} if optimizer_cache is None else optimizer_cache,
                )
            ]
        else:
            fitted = [estimator.fit(rows)]
        if largest.split_share:
            full_forest = PrunableForest(df.sparkSession, fitted.pop())
            fitted = [
                full_forest.cut(learner.settings["numTrees"], learner.split_share)
                for learner in family
            ]
        models = [Model(PipelineModel([assembler, stage])) for stage in fitted]
    if largest.settings.get("maxDepth") == MAX_TREE_DEPTH and any(
        model.size.depth == MAX_TREE_DEPTH for model in models
    ):
        logger.warning(
            "trees for %s reached depth %d, beyond which MLlib doesn't grow them",
            label,
            MAX_TREE_DEPTH,
        )
    return models


def model_sizes(spark: SparkSession, sizes: Mapping[str, ModelSize]) -> DataFrame:
    """Return each model's number of trees, its depth and whether it reached MLlib's depth limit."""
    rows = [(name, *size, size.depth == MAX_TREE_DEPTH) for name, size in sizes.items()]
    return local_frame(
        spark, rows, "model string, trees int, depth int, at_depth_limit boolean"
    )


def feature_importance(
    spark: SparkSession, models: Mapping[str, Model], top: int | None = None
) -> DataFrame:
    """Return each tree model's feature importances in descending order."""
    rows = [
        (name, *entry)
        for name, model in models.items()
        for entry in sorted(model.importances().items(), key=lambda entry: -entry[1])[
            :top
        ]
    ]
    return local_frame(spark, rows, "model string, feature string, importance double")


def _fit_distributed_forest(
    learner: Learner,
    split_shares: tuple[float, ...],
    df: DataFrame,
    count: int,
    features: Sequence[str],
    label: str,
    classes: int,
    seed: int,
) -> Forest:
    """Train a forest across the cluster with a minimum split fraction per tree. Settings follow MLlib semantics."""
    estimator = learner.estimator(**learner.settings)
    weights = ()
    if estimator.hasParam("probabilityCol"):
        weight_by_class = _class_weights(df, label) if learner.balanced else {}
        weights = tuple(
            weight_by_class.get(class_label, 1.0) for class_label in range(classes)
        )
    strategy = estimator.getFeatureSubsetStrategy().lower()
    num_trees = estimator.getNumTrees()
    num_features = len(features)
    size_by_strategy = {
        "all": num_features,
        "sqrt": math.sqrt(num_features),
        "log2": max(math.log2(num_features), 1),
        "onethird": num_features / 3,
    }
    size_by_strategy["auto"] = size_by_strategy[
        "all" if num_trees == 1 else "sqrt" if weights else "onethird"
    ]
    subset_size = size_by_strategy.get(strategy) or (
        int(strategy) if strategy.isdigit() else float(strategy) * num_features
    )
    impurity = estimator.getImpurity().lower()
    if subset_size <= 0 or impurity not in estimator.supportedImpurities:
        raise ValueError(f"a forest cannot split by {impurity} on {strategy} features")
    limits = estimator.getMaxDepth(), estimator.getMinInstancesPerNode(), split_shares
    rule = SplitRule(
        impurity, weights, min(math.ceil(subset_size), num_features), *limits
    )
    sampling = Resampling(
        estimator.getSubsamplingRate(), estimator.getBootstrap(), seed
    )
    return grow_forest(df, count, features, label, num_trees, rule, sampling)


def _create_booster(
    learner: Learner,
    df: DataFrame,
    count: int,
    features: Sequence[str],
    label: str,
    seed: int,
    held_out: str = "false",
    earlier: Forest | None = None,
) -> Booster:
    estimator = learner.estimator(**learner.settings)
    weight_by_class = _class_weights(df, label) if learner.balanced else {}
    rule = SplitRule(
        "variance",
        (),
        len(features),
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
        (),
    )
    weights = [weight_by_class.get(class_label, 1.0) for class_label in (0, 1)]
    return Booster(
        df,
        count,
        features,
        label,
        rule,
        estimator.getStepSize(),
        weights,
        seed,
        held_out,
        earlier,
    )


def _add_holdout_flag(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn(
        "_held_out", F.pmod(F.xxhash64(F.lit(seed), "*"), F.lit(_HOLDOUT_BUCKETS)) == 0
    )


def _fit_boosted_trees(
    learner: Learner,
    df: DataFrame,
    count: int,
    features: Sequence[str],
    label: str,
    seed: int,
    earlier: Forest | None = None,
) -> Forest:
    with closing(
        _create_booster(learner, df, count, features, label, seed, earlier=earlier)
    ) as booster:
        while booster.rounds < learner.settings["maxIter"]:
            booster.advance()
        return booster.forest()


def _fit_with_early_stopping(
    learner: Learner,
    df: DataFrame,
    count: int,
    features: Sequence[str],
    label: str,
    seed: int,
) -> Forest:
    """Train on all rows while a concurrent holdout run tunes the number of rounds. Both share one table scan."""
    rounds = max_rounds = learner.settings["maxIter"]

    def tune_rounds() -> None:
        nonlocal rounds
        try:
            rounds = _find_early_stopping_round(tuning_booster, max_rounds)
        finally:
            rounds = min(rounds, tuning_booster.rounds)

    def train_on_all_rows() -> None:
        while full_booster.rounds < rounds:
            full_booster.advance()

    tuning_booster = _create_booster(
        learner, _add_holdout_flag(df, seed), count, features, label, seed, "_held_out"
    )
    with closing(tuning_booster), closing(tuning_booster.on_all_rows()) as full_booster:
        run_concurrently(df.sparkSession, tune_rounds, train_on_all_rows)
        return full_booster.forest(rounds)


def _find_early_stopping_round(booster: Booster, max_rounds: int) -> int:
    """Choose the number of rounds with MLlib's early stopping rule, rechecking very early stops over more rounds."""
    losses, rounds = [booster.advance()], 1
    while rounds < max_rounds:
        losses.append(booster.advance())
        if losses[-2] - losses[-1] < _EARLY_STOPPING_TOLERANCE * max(losses[-1], 0.01):
            break
        rounds += 1
    if rounds >= min(_EARLY_STOP_RECHECK_ROUNDS, max_rounds):
        return rounds
    losses += [
        booster.advance()
        for _ in range(len(losses), min(2 * _EARLY_STOP_RECHECK_ROUNDS, max_rounds))
    ]
    return _min_rounds_within_tolerance(losses)


def _min_rounds_within_tolerance(losses: Sequence[float]) -> int:
    return next(
        rounds
        for rounds, loss in enumerate(losses, start=1)
        if loss <= _BEST_LOSS_TOLERANCE_FACTOR * min(losses)
    )


def _fit_distributed_network(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[str],
    optimizer_cache: dict[tuple, NetworkOptimizer],
) -> Transformer:
    """Train a network on all ``rows``. Zero-iteration MLlib fits initialise the weights and wrap the trained ones."""
    layers = tuple(estimator.getLayers())
    dummy_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0.0).alias("_label"),
        array_to_vector(F.lit([0.0] * len(features))).alias("_features"),
    )
    zero_iter_estimator = estimator.copy({estimator.maxIter: 0})
    if layers not in optimizer_cache:
        optimizer_cache[layers] = NetworkOptimizer(
            rows,
            features,
            "_label",
            layers,
            zero_iter_estimator.fit(dummy_df).weights.toArray(),
        )
    return zero_iter_estimator.setInitialWeights(
        optimizer_cache[layers].weights(estimator.getMaxIter())
    ).fit(dummy_df)


def _class_weights(df: DataFrame, label: str) -> dict[Any, float]:
    sizes = class_sizes(df, label)
    return {
        class_label: sum(sizes.values()) / (len(sizes) * size)
        for class_label, size in sizes.items()
    }


def _prepare_fit(
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    seed: int,
    carry: Sequence[str] = (),
) -> tuple[VectorAssembler, Estimator, DataFrame]:
    """Return the vector assembler, the configured estimator and the assembled training DataFrame."""
    estimator = learner.estimator(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_prediction",
        seed=seed,
        **learner.settings,
    )
    rows = df.selectExpr(
        f"double({quoted(label)}) AS _label", *carry, *zero_filled_columns_sql(features)
    )
    if estimator.hasParam("probabilityCol"):
        estimator.setProbabilityCol("_probability").setRawPredictionCol("_raw")
        rows = rows.withMetadata(
            "_label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
        )
    if estimator.hasParam("layers"):
        estimator.setLayers([len(features), *learner.settings["layers"], classes])
    if learner.balanced:
        rows = rows.withColumn(
            "_weight", recode("_label", _class_weights(rows, "_label"))
        )
        estimator.setWeightCol("_weight")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    return assembler, estimator, assembler.transform(rows)
