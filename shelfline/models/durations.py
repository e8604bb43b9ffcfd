"""Visit duration prediction.

Durations scale with store size and agent speed, so log duration is modelled additively: a
regression on store and time features, which also covers unseen stores, plus per-agent and
per-store effects. Exponentiating the sum estimates the median duration, which keeps the absolute
error low.
"""

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    hour,
    lit,
    log,
    to_date,
    weekday,
    when,
)

from shelfline.functions.clock import timestamp_literal
from shelfline.marts.sales_force import positive_duration
from shelfline.models.fitting import with_group_effect
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.sources.scratch import materialize

# Longer visits are treated as missed check-outs and excluded from training.
MAX_PLAUSIBLE_MIN = 120
# Default prediction when there is no training data.
FALLBACK_MIN = 15.0
STORE_FEATURES = ("size_1", "size_2", "doors", "business_type")
AGENT_PRIOR_VISITS = 3
STORE_PRIOR_VISITS = 6


def _with_baseline(examples: DataFrame) -> DataFrame:
    training = filter_not_null(examples, "log_minutes")
    num_examples, min_label, max_label = training.select(
        count("*"), F.min("log_minutes"), F.max("log_minutes")
    ).first()
    if min_label == max_label:
        return examples.withColumn(
            "baseline", lit(min_label if num_examples else math.log(FALLBACK_MIN))
        )
    feature_cols = [*STORE_FEATURES, "hour", "weekday"]
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=256,
    )
    regression = LinearRegression(
        labelCol="log_minutes", predictionCol="baseline", regParam=0.01, solver="normal"
    )
    model = regression.fit(hasher.transform(training))
    return model.transform(hasher.transform(examples)).drop("features")


def predict_durations(
    visits: DataFrame, stores: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the duration of visits that start at or after the cutoff, in local time."""
    is_before_cutoff = col("created_at_ts") < timestamp_literal(cutoff)
    use_for_training = is_before_cutoff & (col("duration_min") <= MAX_PLAUSIBLE_MIN)
    started_visits = filter_not_null(visits, "created_at_ts")
    examples = lookup(
        started_visits, stores.select("store_id", *STORE_FEATURES), "store_id"
    ).withColumns(
        {
            "hour": hour("created_at_ts"),
            "weekday": weekday(to_date("created_at_ts")),
            "log_minutes": when(use_for_training, log(positive_duration())),
        }
    )
    examples = _with_baseline(materialize(examples))
    log_prediction = col("baseline")
    for key, prior_count in (
        ("user_id", AGENT_PRIOR_VISITS),
        ("store_id", STORE_PRIOR_VISITS),
    ):
        effect_col = f"{key}_effect"
        examples = with_group_effect(
            examples, key, col("log_minutes") - log_prediction, effect_col, prior_count
        )
        log_prediction += col(effect_col)
    prediction = exp(log_prediction).alias("predicted_min")
    return examples.filter(~is_before_cutoff).select(
        "visit_id", "duration_min", prediction
    )
