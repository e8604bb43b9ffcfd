"""Model training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.assortment.affinities import collect_assortments
from shelfline.marts.graph import Source, open_marts
from shelfline.marts.jobs import eligible_auto_answers
from shelfline.models import durations, forecast, segments, verdicts


def photo_approval_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each new photo's approval probability, to prioritize low-scoring photos for review.

    Fits a logistic regression on detection count and confidence, using the approval labels of
    photos received before the cutoff. Returns one row per photo received at or after the cutoff.
    """
    marts = open_marts(spark, source)
    recognition_runs = marts.raw["rec_recognitions"]
    return verdicts.predict_approval_probabilities(
        recognition_runs, marts.detections, marts.settings.cutoff
    )


def answer_override_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of an agent overriding each new automatic count, reviewed or not.

    Fits a logistic regression on the question, the count and the visit's detections, using visits
    before the cutoff. ``overridden`` is the actual outcome, and is null if the agent did not enter
    a whole number.
    """
    marts = open_marts(spark, source)
    return verdicts.predict_override_probabilities(
        eligible_auto_answers(spark, marts),
        marts.raw["app_responses"],
        marts.visits,
        verdicts.aggregate_visit_confidence(marts.detections, marts.photos),
        marts.settings.cutoff,
    )


def visit_duration_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each new visit's duration in minutes from its store and agent, for route planning.

    Trains on visits of at most two hours that start before the cutoff. Returns one row per visit
    starting at or after the cutoff, with its actual and predicted duration.
    """
    marts = open_marts(spark, source)
    return durations.predict_durations(
        marts.visits, marts.stores, marts.settings.cutoff
    )


def store_assortment_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster stores into six segments by the objects ever detected on their shelves.

    Runs k-means on one binary vector per store. ``distance`` is the squared distance to the
    segment's centroid, so a large value indicates an outlier.
    """
    return segments.segment_assortments(
        collect_assortments(open_marts(spark, source).sightings)
    )


def store_product_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend five objects that each store lacks and similar stores carry, for the next visit.

    Trains on visits before the cutoff. ``affinity`` approximates the share of the store's peers
    that carry the object; ``Settings.peer_groups`` sets the number of store clusters.
    """
    marts = open_marts(spark, source)
    history = marts.sightings.filter(col("visit_date") < marts.settings.cutoff.date())
    return segments.recommend_objects(
        collect_assortments(history), marts.settings.peer_groups
    )


def weekly_facings_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return four weeks of forecast and actual facings per distribution centre and object.

    Starts with the week containing the cutoff. Applies exponential smoothing to the earlier weeks,
    using the decay factor that performs best in a backtest on the last four of them.
    """
    marts = open_marts(spark, source)
    return forecast.forecast_facings(
        marts.sightings_by_cedi, marts.settings.cutoff.date()
    )
