"""Classifiers fitted with MLlib, except for forests and boosted trees on large datasets.

``c`` is the inverse regularization strength: the objective is ``c`` times the summed loss plus half
the squared L2 norm of the weights. Features are used as is; scale them during preprocessing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import sql
from tablewright.functions.columns import column
from tablewright.ml.boosting import MAX_DEPTH, BoostedModel, boost, staged_scores
from tablewright.ml.forest import StoredForest, grow_forest
from tablewright.ml.kernel import RandomFourierFeatures
from tablewright.ml.stages import FEATURES, Stage, param
from tablewright.ml.training import (
    Classifier,
    TrainingSet,
    score_separately,
    training_tasks,
)
from tablewright.runtime import (
    MLLIB_BOOSTING_ROWS,
    MLLIB_FOREST_ROWS,
    ROWS_PER_TASK,
    checkpoint,
    map_concurrently,
    get_fit_semaphore,
    setting,
)

UNLIMITED_DEPTH = 30
TREES_PER_FIT = 50
PARTITIONS_PER_TASK = 8

# With more features than this, computing the covariance matrix costs more than PCA rotation saves.
MAX_ROTATED_WIDTH = 512

_PCA_COL = "_axes"
_OUTPUT_COL = "_output"
_PROBABILITY_ONLY = {
    "probabilityCol": _OUTPUT_COL,
    "rawPredictionCol": "",
    "predictionCol": "",
}


def _positive_class_probability(output_cols: Sequence[str]) -> Column:
    """Sum the output vectors and return the normalized value of the positive (second) class."""
    votes = [vector_to_array(name) for name in output_cols]
    negative, positive = (
        reduce(add, [vote[class_index] for vote in votes]) for class_index in (0, 1)
    )
    return positive / (negative + positive)


class PredictionExtractor(Stage, Transformer, HasInputCols):
    """Replaces MLlib's output vectors with scalar ``score`` and ``prediction`` columns."""

    rule = param(
        "rule",
        "'chance' for the second class's share of the summed vectors, 'margin' for its raw value, "
        "or 'top' for the highest class probability",
    )
    classes = param("classes", "the label of each class index")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = [vector_to_array(name) for name in self.getInputCols()]
        score = F.col("score")
        if self.value("rule") == "top":
            score_expr = F.array_max(outputs[0])
            class_index = F.array_position(outputs[0], score) - 1
        elif self.value("rule") == "margin":
            score_expr, class_index = outputs[0][1], score > 0
        else:
            score_expr = _positive_class_probability(self.getInputCols())
            class_index = score > 0.5
        prediction = F.get(F.lit(self.value("classes")), class_index.cast("int"))
        scored_df = dataset.withColumn("score", score_expr).withColumn(
            "prediction", prediction
        )
        return scored_df.drop(*self.getInputCols())


class ConstantPredictor(Stage, Transformer):
    """Adds the same ``score`` and ``prediction`` to every row; either may be NULL."""

    score = param("score", "the score")
    prediction = param("prediction", "the predicted label")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.value("prediction")
        prediction = F.lit(None).cast("int") if label is None else F.lit(label)
        score = F.lit(self.value("score")).cast("double")
        return dataset.withColumns({"score": score, "prediction": prediction})


def _require_two_classes(training: TrainingSet) -> None:
    if len(training.classes) != 2:
        raise ValueError(
            f"this classifier needs two classes, not {list(training.classes)}"
        )


def _build_prediction_extractor(
    training: TrainingSet, rule: str, output_cols: Sequence[str] = (_OUTPUT_COL,)
) -> PredictionExtractor:
    if rule != "top":
        _require_two_classes(training)
    return PredictionExtractor(
        inputCols=list(output_cols), rule=rule, classes=list(training.classes)
    )


def _fit(learner: Estimator, training: TrainingSet) -> Model:
    """Fit an MLlib estimator and drop the model's training summary.

    The summary references the session and would be serialized with the model for every task,
    which fails if the session has used an ``Observation``.
    """
    spark = training.frame.sparkSession
    with get_fit_semaphore(spark):
        model = learner.fit(training.frame)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


class _LinearClassifier(Classifier):
    """Base class for linear models. Single-class data has no finite optimum, so scores are NULL."""

    def without_choice(self, classes: Sequence[Any]) -> Transformer:
        return ConstantPredictor(prediction=next(iter(classes), None))


@dataclass(frozen=True)
class Logistic(_LinearClassifier):
    """Binary logistic regression; the score is the probability of the positive (second) class."""

    c: float = 1.0
    tolerance: float = 1e-12

    def fit(self, training: TrainingSet) -> list[Transformer]:
        extractor = _build_prediction_extractor(training, "chance")
        return [_fit_logistic(training, "binomial", self.c, self.tolerance), extractor]


@dataclass(frozen=True)
class MultinomialLogistic(Classifier):
    """Multinomial logistic regression; the score is the highest class probability."""

    c: float = 1.0
    tolerance: float = 1e-12

    def fit(self, training: TrainingSet) -> list[Transformer]:
        if pca_model := _fit_pca_rotation(training, self.c):
            rotated_df = checkpoint(pca_model.transform(training.frame).drop(FEATURES))
            rotated_training = replace(training, frame=rotated_df)
            model = _fit_logistic(
                rotated_training, "multinomial", self.c, self.tolerance, _PCA_COL
            )
            return [
                pca_model,
                model,
                _build_prediction_extractor(training, "top", [_OUTPUT_COL, _PCA_COL]),
            ]
        model = _fit_logistic(training, "multinomial", self.c, self.tolerance)
        return [model, _build_prediction_extractor(training, "top")]

    def without_choice(self, classes: Sequence[Any]) -> Transformer:
        return ConstantPredictor()


def _fit_pca_rotation(training: TrainingSet, c: float) -> PCAModel | None:
    """Fit a PCA rotation that decorrelates the features so a linear model converges faster.

    Rotation preserves both the loss and the L2 penalty, so the optimal model is unchanged.
    Components whose variance is only rounding error would get no weight and are dropped.

    Returns ``None`` if rotation would not help, such as on small datasets or when the penalty
    dominates the loss along a component. In the latter case, MLlib's scaling of each feature by
    its standard deviation would hurt convergence.
    """
    df = training.frame
    if training.rows <= setting(df.sparkSession, ROWS_PER_TASK):
        return None
    [(variances,)] = df.select(Summarizer.variance(F.col(FEATURES))).collect()
    total_variance = variances.toArray().sum()
    if len(variances) > MAX_ROTATED_WIDTH or not 0 < total_variance < math.inf:
        return None
    pca = PCA(k=len(variances), inputCol=FEATURES, outputCol=_PCA_COL)
    pca_model = pca.fit(df)
    variance_ratios = [
        ratio for ratio in pca_model.explainedVariance.toArray() if ratio > 1e-14
    ]
    if c * training.rows * total_variance * min(variance_ratios) < 1e-3:
        return None
    return (
        pca_model
        if len(variance_ratios) == len(variances)
        else pca.setK(len(variance_ratios)).fit(df)
    )


def _fit_logistic(
    training: TrainingSet,
    family: str,
    c: float,
    tolerance: float,
    features: str = FEATURES,
) -> Model:
    learner = LogisticRegression(
        featuresCol=features,
        family=family,
        regParam=1 / (c * training.rows),
        standardization=False,
        tol=tolerance,
        maxIter=1000,
        **_PROBABILITY_ONLY,
    )
    return _fit(learner, training)


@dataclass(frozen=True)
class ElasticNetLogistic(_LinearClassifier):
    """Logistic regression with an elastic net (L1 and L2) ``penalty`` on standardized weights."""

    penalty: float
    l1_share: float

    def fit(self, training: TrainingSet) -> list[Transformer]:
        learner = LogisticRegression(
            regParam=self.penalty, elasticNetParam=self.l1_share, **_PROBABILITY_ONLY
        )
        extractor = _build_prediction_extractor(training, "chance")
        return [_fit(learner, training), extractor]


@dataclass(frozen=True)
class LinearSvm(_LinearClassifier):
    """A linear support vector machine; the score is the signed margin."""

    threshold: ClassVar[float] = 0.0
    c: float = 1.0

    def fit(self, training: TrainingSet) -> list[Transformer]:
        learner = LinearSVC(
            regParam=1 / (self.c * training.rows),
            standardization=False,
            tol=1e-4,
            rawPredictionCol=_OUTPUT_COL,
            predictionCol="",
        )
        extractor = _build_prediction_extractor(training, "margin")
        return [_fit(learner, _coalesce_training_set(training)), extractor]


def _coalesce_training_set(training: TrainingSet) -> TrainingSet:
    """Coalesce partitions into full task waves, as every task returns a result per iteration."""
    df = training.frame
    n_partitions = training.frame.rdd.getNumPartitions()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_partitions <= max(n_cores, PARTITIONS_PER_TASK):
        return training
    n_waves = math.ceil(n_partitions / (n_cores * PARTITIONS_PER_TASK))
    return replace(training, frame=df.coalesce(n_waves * n_cores))


@dataclass(frozen=True)
class RbfSvm(_LinearClassifier):
    """An RBF-kernel SVM, approximated by a linear SVM on random Fourier features.

    The kernel's gamma is ``1 / (n_features * variance)``, using the variance of all feature values.
    """

    threshold: ClassVar[float] = 0.0
    c: float = 1.0
    frequencies: int = 256
    seed: int = 42

    def fit(self, training: TrainingSet) -> list[Transformer]:
        feature_map, expanded_training = self._expand(training)
        return [feature_map, *LinearSvm(self.c).fit(expanded_training)]

    def _expand(self, training: TrainingSet) -> tuple[Transformer, TrainingSet]:
        values_df = training.frame.select(F.posexplode(vector_to_array(FEATURES)))
        [(n_features, variance)] = values_df.selectExpr(
            "max(pos) + 1", "var_pop(col)"
        ).collect()
        feature_map = RandomFourierFeatures(
            inputWidth=n_features,
            frequencies=self.frequencies,
            gamma=1 / (n_features * variance or 1),
            seed=self.seed,
        )
        # Repartition while the rows are still narrow, but size partitions for the expanded features.
        repartitioned_df = training.frame.repartition(
            training_tasks(training.rows, 2 * self.frequencies)
        )
        return feature_map, replace(
            training, frame=feature_map.transform(repartitioned_df)
        )

    @property
    def kin(self) -> Hashable:
        return replace(self, c=1.0)

    @classmethod
    def score_together(
        cls, configs: Sequence[Self], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        feature_map, expanded_training = configs[0]._expand(training)
        if len(configs) > 1:
            expanded_training = replace(
                expanded_training, frame=checkpoint(expanded_training.frame)
            )
        linear_svms = [LinearSvm(config.c) for config in configs]
        return score_separately(
            linear_svms, expanded_training, feature_map.transform(df)
        )


class _TreeClassifier(Classifier):
    """Base class for tree models with labels 0 and 1; the score is the probability of class 1."""

    def without_choice(self, classes: Sequence[Any]) -> Transformer:
        label = next(iter(classes), 0)
        return ConstantPredictor(score=float(label), prediction=label)


@dataclass(frozen=True)
class DecisionTree(_TreeClassifier):
    """A decision tree using Gini impurity; the score is the class 1 fraction in the row's leaf."""

    depth: int = UNLIMITED_DEPTH
    seed: int = 42

    def fit(self, training: TrainingSet) -> list[Transformer]:
        learner = DecisionTreeClassifier(
            maxDepth=self.depth, seed=self.seed, **_PROBABILITY_ONLY
        )
        extractor = _build_prediction_extractor(training, "chance")
        return [_fit(learner, training), extractor]

    @property
    def kin(self) -> Hashable:
        return self


def _needs_distributed_forest(training: TrainingSet) -> bool:
    return training.rows > setting(training.frame.sparkSession, MLLIB_FOREST_ROWS)


@dataclass(frozen=True)
class RandomForest(_TreeClassifier):
    """A random forest. Its trees are independent, so they are fitted with MLlib in batches.

    If the row count exceeds ``mllibForestRows``, the forest is trained and stored on the executors.
    """

    trees: int = 100
    depth: int = UNLIMITED_DEPTH
    seed: int = 42

    def _batches(self) -> dict[str, RandomForestClassifier]:
        """Return one estimator per batch of trees, keyed by its raw prediction column."""
        learners = {}
        for start in range(0, self.trees, TREES_PER_FIT):
            n_trees = min(TREES_PER_FIT, self.trees - start)
            output_col = f"{_OUTPUT_COL}_{self.depth}_{start}_{n_trees}"
            learners[output_col] = RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=self.depth,
                featureSubsetStrategy="sqrt",
                # Without this, all trees built so far are sent to every task at every level.
                cacheNodeIds=True,
                seed=self.seed + (start << 24),
                rawPredictionCol=output_col,
                probabilityCol="",
                predictionCol="",
            )
        return learners

    def _stored(self, training: TrainingSet) -> StoredForest:
        _require_two_classes(training)
        with get_fit_semaphore(training.frame.sparkSession):
            return grow_forest(training, self.trees, self.depth, self.seed)

    def fit(self, training: TrainingSet) -> list[Transformer]:
        if _needs_distributed_forest(training):
            return [self._stored(training)]
        spark = training.frame.sparkSession
        learners = self._batches()
        extractor = _build_prediction_extractor(training, "chance", list(learners))
        return [
            *map_concurrently(
                spark, lambda learner: _fit(learner, training), learners.values()
            ),
            extractor,
        ]

    @property
    def passes(self) -> int:
        return self.depth * math.ceil(self.trees / TREES_PER_FIT)

    @property
    def kin(self) -> Hashable:
        return replace(self, trees=1, depth=1)

    @classmethod
    def score_together(
        cls, configs: Sequence[Self], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Score all configurations, reusing the trees they have in common.

        A smaller forest shares the first batches of a larger one of the same depth. Each batch's
        votes are checkpointed before the next is fitted, so only one batch is in memory at a time.
        A ``StoredForest`` also contains every shallower forest, so one fit covers all of them.
        """
        if _needs_distributed_forest(training):
            sizes = [(config.trees, config.depth) for config in configs]
            max_trees, max_depth = map(max, zip(*sizes))
            largest_forest = replace(
                configs[0], trees=max_trees, depth=max_depth
            )._stored(training)
            return largest_forest.with_scores(df, sizes, "scores")
        learners = {
            name: learner
            for config in configs
            for name, learner in config._batches().items()
        }
        for learner in learners.values():
            df = checkpoint(_fit(learner, training).transform(df))
        scores = [
            _positive_class_probability(list(config._batches())) for config in configs
        ]
        return df.withColumn("scores", F.array(*scores)).drop(*learners)


def _needs_shared_passes(
    training: TrainingSet, configs: Sequence[BoostedTrees]
) -> bool:
    exceeds_row_limit = training.rows > setting(
        training.frame.sparkSession, MLLIB_BOOSTING_ROWS
    )
    return exceeds_row_limit and all(config.can_share_passes for config in configs)


@dataclass(frozen=True)
class BoostedTrees(_TreeClassifier):
    """Gradient-boosted trees with logistic loss.

    If the row count exceeds ``mllibBoostingRows``, shallow trees are trained on binned blocks, and
    all configurations in a hyperparameter search share each pass over the data.
    """

    rounds: int = 100
    depth: int = 3
    step: float = 0.1
    seed: int = 42

    @property
    def can_share_passes(self) -> bool:
        return 0 < self.depth <= MAX_DEPTH

    @staticmethod
    def _boosted(
        configs: Sequence[BoostedTrees], training: TrainingSet
    ) -> list[BoostedModel]:
        _require_two_classes(training)
        hyperparams = [(config.rounds, config.depth, config.step) for config in configs]
        with get_fit_semaphore(training.frame.sparkSession):
            return boost(training, hyperparams, configs[0].seed)

    def fit(self, training: TrainingSet) -> list[Transformer]:
        if _needs_shared_passes(training, [self]):
            return [*self._boosted([self], training)]
        learner = GBTClassifier(
            maxIter=self.rounds, maxDepth=self.depth, stepSize=self.step, seed=self.seed
        )
        learner.setProbabilityCol(_OUTPUT_COL).setRawPredictionCol("").setPredictionCol(
            ""
        )
        extractor = _build_prediction_extractor(training, "chance")
        return [_fit(learner, training), extractor]

    @property
    def passes(self) -> int:
        return self.rounds * self.depth

    @property
    def kin(self) -> Hashable:
        base_config = replace(self, rounds=1)
        return (
            replace(base_config, depth=1, step=1.0)
            if self.can_share_passes
            else base_config
        )

    @classmethod
    def score_together(
        cls, configs: Sequence[Self], training: TrainingSet, df: DataFrame
    ) -> DataFrame:
        """Score all configurations with one training run per depth and step size.

        A model with fewer rounds is a prefix of a longer run, so only the longest is fitted.
        """
        runs = defaultdict(dict)
        for config in configs:
            runs[replace(config, rounds=1)][config.rounds] = (
                f"_score_{configs.index(config)}"
            )
        longest_runs = [
            replace(run, rounds=max(col_by_rounds))
            for run, col_by_rounds in runs.items()
        ]
        if _needs_shared_passes(training, configs):
            models = dict(zip(runs, cls._boosted(longest_runs, training)))
            stages = [
                (models[replace(config, rounds=1)], config.rounds) for config in configs
            ]
            return df.withColumn("scores", staged_scores(stages))
        mllib_models = map_concurrently(
            df.sparkSession, lambda run: run.fit(training)[0], longest_runs
        )
        for model, col_by_rounds in zip(mllib_models, runs.values()):
            df = checkpoint(_with_round_scores(df, model, col_by_rounds))
        score_cols = [f"_score_{configs.index(config)}" for config in configs]
        return df.withColumn("scores", F.array(*score_cols)).drop(*score_cols)


def _with_round_scores(
    df: DataFrame, model: Model, col_by_rounds: Mapping[int, str]
) -> DataFrame:
    """Add a score column for each number of boosting rounds; the largest uses the full model."""
    *earlier_rounds, max_rounds = sorted(col_by_rounds)
    scored_df, terms = model.transform(df), []
    for tree, weight in zip(
        model.trees[: max(earlier_rounds, default=0)], model.treeWeights
    ):
        scored_df = tree.setPredictionCol(f"_tree_{len(terms)}").transform(scored_df)
        terms.append(f"_tree_{len(terms)} * {sql.number(weight)}")
    scores = {
        n: F.expr(f"1 / (1 + exp(-2 * ({' + '.join(terms[:n])})))")
        for n in earlier_rounds
    }
    scores[max_rounds] = _positive_class_probability([_OUTPUT_COL])
    return scored_df.select(
        *map(column, df.columns),
        *[scores[n].alias(col_by_rounds[n]) for n in col_by_rounds],
    )
