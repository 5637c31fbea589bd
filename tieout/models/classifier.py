"""Regularised logistic regression shared by the binary classification models.

The loss is strictly convex and there is no sampling, so training is reproducible regardless of
row order or partitioning. Categorical features are hashed to avoid collecting a vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    exp,
    from_json,
    lit,
    log10,
    unwrap_udt,
    when,
    zip_with,
)

_NUM_HASH_FEATURES = 4096
# Regularisation strength as an equivalent row count, so it stabilises small samples and has little
# effect on large ones. The minimum penalty keeps the problem well conditioned.
_PRIOR_ROWS = 10.0
_MIN_PENALTY = 1e-3
# Each iteration is a pass over the data, and a tighter tolerance does not change the ranking.
_TOLERANCE = 1e-4


def log10_ratio(amount: Column | str, typical: float) -> Column:
    """Return ``log10((abs(amount) + 1) / typical)``, or 0 if the amount is null."""
    return coalesce(log10((F.abs(amount).cast("double") + 1) / typical), lit(0.0))


def clamp(value: Column, max_value: int) -> Column:
    """Clamp ``value`` between 0 and ``max_value``, preserving nulls."""
    return when(value > max_value, max_value).when(value < 0, 0).otherwise(value)


@dataclass(frozen=True)
class Features:
    """Named feature expressions. Numeric features must be non-null and roughly unit scale."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    @property
    def names(self) -> list[str]:
        """The names of the columns that ``columns`` produces."""
        return [f"feature_{name}" for name in (*self.numbers, *self.categories)]

    def columns(self) -> list[Column]:
        """Return the feature columns, encoding null categorical values as a separate category."""
        values = [numeric.cast("double") for numeric in self.numbers.values()]
        values += [
            coalesce(c.cast("string"), lit("?")) for c in self.categories.values()
        ]
        return [value.alias(name) for value, name in zip(values, self.names)]


def fit_and_score(
    training: DataFrame,
    to_score: DataFrame,
    features: Features,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit the boolean ``label_col`` on ``training`` and add its probability to ``to_score``.

    Both DataFrames must contain ``features.columns()``. If the training data lacks either class,
    no model is fitted and every row gets the smoothed base rate.
    """
    num_rows, num_positives = training.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return to_score.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )

    hasher = FeatureHasher(
        inputCols=features.names, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    estimator = LogisticRegression(
        labelCol="outcome",
        regParam=max(_PRIOR_ROWS / num_rows, _MIN_PENALTY),
        standardization=False,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        hasher.transform(training.withColumn("outcome", col(label_col).cast("int")))
    )
    return hasher.transform(to_score).select(
        *to_score.columns, _probability(model).alias(output_col)
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the predicted probability from the hashed sparse vector.

    ``model.transform`` would serialize the training summary, including its session, to every task.
    That fails in any session in which an ``Observation`` has been used.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")
    terms = zip_with(vector["indices"], vector["values"], lambda i, x: weights[i] * x)
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
    return 1 / (1 + exp(-log_odds))
