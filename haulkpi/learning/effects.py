"""Linear models over target-encoded ids, fitted with MLlib.

Each id is encoded as its effect: the mean deviation of its training labels from the global mean,
shrunk towards zero for ids with few examples. Effects are aggregated and joined back, so every id
gets its own encoding regardless of cardinality, and the model needs only one weight per feature.
Null and unseen ids are encoded as zero.
"""

import warnings
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.operators.relational import join_dimension
from haulkpi.scratch import materialize

# Smoothing strength: the number of pseudo-examples at the global mean added to each id.
PRIOR_EXAMPLES = 10.0

# Training examples are encoded out-of-fold to prevent target leakage.
FOLDS = 10

# A fit converges when its relative loss improvement falls below the tolerance. The iteration limit
# only guards against non-convergence, and reaching it emits a warning.
TOLERANCE = 1e-6
MAX_ITERATIONS = 1000

# L2 regularization strength, relative to the contribution of one training example.
CLASSIFIER_PRIOR = 2.0
REGRESSOR_PRIOR = 10.0


class NotConverged(RuntimeWarning):
    """A fit reached ``MAX_ITERATIONS`` before converging within ``TOLERANCE``."""


def predict_probability(
    examples: DataFrame, features: Mapping[str, Column], label: Column, is_past: Column
) -> DataFrame:
    """Train a binary classifier on past examples; return the rest with a ``prediction`` in [0, 1].

    String features are treated as categorical and numeric features as continuous.
    """

    def build_classifier(train_count: int) -> Estimator:
        return LogisticRegression(
            regParam=CLASSIFIER_PRIOR / train_count, family="binomial"
        )

    probability = vector_to_array(F.col("probability"))[1]
    return _fit_and_predict(
        examples, features, label, is_past, build_classifier, probability, 0.5
    )


def predict_value(
    examples: DataFrame, features: Mapping[str, Column], label: Column, is_past: Column
) -> DataFrame:
    """Like ``predict_probability``, but fit a linear regression on a numeric label."""

    def build_regressor(train_count: int) -> Estimator:
        return LinearRegression(regParam=REGRESSOR_PRIOR / train_count, solver="l-bfgs")

    return _fit_and_predict(
        examples, features, label, is_past, build_regressor, F.col("prediction"), 0.0
    )


def _fit_and_predict(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    is_past: Column,
    build_estimator: Callable[[int], Estimator],
    prediction: Column,
    default_prediction: float,
) -> DataFrame:
    inputs = {f"feature_{name}": value for name, value in features.items()}
    target = F.when(is_past, label.cast("double"))
    fold = F.when(is_past, F.pmod(F.xxhash64(*examples.columns), FOLDS)).otherwise(
        FOLDS
    )
    prepared = materialize(
        examples.withColumns(
            {**inputs, "label": target, "is_past": is_past, "fold": fold}
        )
    )
    train_count, min_label, max_label, mean_label = prepared.select(
        F.count("label"), F.min("label"), F.max("label"), F.avg("label")
    ).first()
    if min_label == max_label:
        constant = F.lit(min_label if train_count else default_prediction)
        return prepared.filter("NOT is_past").select(
            *examples.columns, constant.alias("prediction")
        )

    categorical_columns = [
        name for name, dtype in prepared.dtypes if name in inputs and dtype == "string"
    ]
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    encoded = assembler.transform(
        materialize(_target_encode(prepared, categorical_columns, mean_label))
    )
    estimator = (
        build_estimator(train_count).setTol(TOLERANCE).setMaxIter(MAX_ITERATIONS)
    )
    model = estimator.fit(encoded.filter(F.isnotnull("label")))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(
            f"no optimum within {MAX_ITERATIONS} iterations", NotConverged, stacklevel=3
        )
    scored = model.transform(encoded.filter("NOT is_past"))
    return scored.select(*examples.columns, prediction.alias("prediction"))


def _target_encode(
    examples: DataFrame, categorical_columns: Sequence[str], mean_label: float
) -> DataFrame:
    """Target-encode each categorical column, excluding the example's own ``fold``."""

    def compute_effect(held_out_fold: int) -> Column:
        deviation = F.when(F.col("fold") != held_out_fold, F.col("label") - mean_label)
        return F.sum(deviation) / (F.count(deviation) + PRIOR_EXAMPLES)

    effects = materialize(
        examples.filter(F.isnotnull("label"))
        .unpivot(["fold", "label"], list(categorical_columns), "category", "value")
        .groupBy("category", "value")
        .agg(F.array(*map(compute_effect, range(FOLDS + 1))).alias("effects"))
    )
    for name in categorical_columns:
        lookup = effects.filter(F.col("category") == name).select(
            F.col("value").alias(name), "effects"
        )
        fold_effect = or_zero(F.col("effects")[F.col("fold")])
        examples = (
            join_dimension(examples, lookup, name)
            .withColumn(name, fold_effect)
            .drop("effects")
        )
    return examples
