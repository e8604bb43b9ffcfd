"""Shared model-fitting helpers."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit

from shelfline.operators.joins import lookup
from shelfline.sources.scratch import materialize


def fit_probability(
    examples: DataFrame, label: Column, features: Mapping[str, Column]
) -> Column:
    """Fit a logistic regression on rows with a non-null label and return a probability expression.

    Null features are imputed as 0. If the training data does not contain both classes, return the
    smoothed base rate instead.
    """
    feature_cols = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features.values()
    ]
    training = examples.filter(label.isNotNull()).select(
        label.cast("double").alias("label"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    num_examples, num_positives = training.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=1 / num_examples, maxIter=25, tol=1e-4).fit(
        training
    )
    margin = sum(
        feature * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-(margin + model.intercept)))


def with_group_effect(
    examples: DataFrame, key: str, residual: Column, output_col: str, prior_count: float
) -> DataFrame:
    """Add each group's mean non-null residual, shrunk towards 0 by pseudo-count ``prior_count``.

    This is a ridge estimate with one parameter per group. The parameters are stored in a table, so
    the number of groups can scale with the data. Groups with no residuals get 0.
    """
    effect = F.sum(residual) / (count(residual) + prior_count)
    effects = materialize(examples.groupBy(key).agg(effect.alias(output_col)))
    return lookup(examples, effects, key).fillna({output_col: 0.0})
