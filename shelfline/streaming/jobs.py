"""Streaming jobs that process all available data and return the target table.

When run on configured marts, jobs resume from their checkpoints. To keep a job running, call
``follow`` on its feed instead.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts.graph import Source, open_marts
from shelfline.streaming import answers, photos, sessions, visits


def stream_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Clean raw visits as they arrive and append them to a table.

    ``live_visits`` converges to the visit mart. A visit with an unknown user is deferred until the
    first batch after the user record arrives.
    """
    return visits.visit_feed(open_marts(spark, source, from_scratch=True)).catch_up()


def stream_hourly_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Count visits per distribution centre and local hour, updating counts as late data arrives.

    ``live_hourly_visits`` also includes the number of completed visits and the mean of the positive
    durations.
    """
    return visits.hourly_visit_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()


def stream_unique_images(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate images by URL, regardless of how far apart the duplicates arrive.

    ``live_unique_images`` is append-only and keeps the first active record processed for each URL.
    """
    return photos.unique_image_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()


def stream_image_recognition_match(spark: SparkSession, source: Source) -> DataFrame:
    """Left join images to the recognitions received within an hour of them.

    ``live_upload_matches`` has one row per match, with the recognition latency in seconds (negative
    if the recognition arrived first). An unmatched image has a single row with nulls.
    """
    feed = photos.upload_match_feed(open_marts(spark, source, from_scratch=True))
    return feed.catch_up().drop("match_group")


def stream_shelf_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Update shelf rows and positions incrementally as a photo's detections arrive.

    ``live_recognitions`` converges to the recognition mart.
    """
    return photos.shelf_row_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()


def stream_latest_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain the latest manual answer per visit and question, regardless of arrival order.

    ``live_latest_answers`` picks the latest answer by device timestamp, breaking ties by ID, so a
    late-arriving older answer never overwrites a newer one.
    """
    return answers.latest_answer_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()


def stream_final_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the automatic and manual answer streams into final responses.

    ``live_responses`` converges to the response mart, regardless of which source arrives first.
    """
    return answers.final_response_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()


def stream_answer_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each agent's answers, splitting on gaps of more than 30 minutes.

    ``live_answer_sessions`` has one row per session, including open sessions, with its UTC start
    and end times and its answer and visit counts. A late answer can merge two sessions.
    """
    return sessions.session_feed(
        open_marts(spark, source, from_scratch=True)
    ).catch_up()
