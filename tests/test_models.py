"""Test holdout model performance against simple baselines and check for temporal data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from shelfline.models import jobs
from tests.support import (
    CUTOFF,
    area_under_roc,
    assert_same_rows,
    connect_duckdb,
    read_raw_tables,
    collect_sorted_rows,
    spec_rows,
)

LOCAL_CUTOFF_IN_UTC = CUTOFF + timedelta(hours=6)


def shown_objects(folder, date_filter="true"):
    labels_by_store = defaultdict(set)
    for store, label in spec_rows(
        "visit_sightings", folder, "store_id, library_object_id", date_filter
    ):
        if None not in (store, label):
            labels_by_store[store].add(label)
    return labels_by_store


def test_approval_model_auc_meets_mean_score_baseline(spark, small):
    query = f"""
        SELECT recognition_id, count(inference_id) AS size,
               coalesce(avg(score) FILTER (score BETWEEN 0 AND 1), 0) AS mean_score
        FROM rec_recognitions LEFT JOIN rec_inferences USING (recognition_id)
        WHERE received_at >= '{CUTOFF}' GROUP BY ALL"""
    predictions = jobs.photo_approval_model(spark, small).toPandas()
    photos = predictions.merge(connect_duckdb(small).sql(query).df(), how="outer")
    assert photos.approval_probability.between(0, 1).all()
    assert (photos.detections == photos["size"]).all()
    labeled = photos.dropna(subset="is_approved")
    baseline_auc = area_under_roc(labeled.is_approved, labeled.mean_score)
    assert (
        area_under_roc(labeled.is_approved, labeled.approval_probability)
        >= baseline_auc - 0.01
    )


def test_override_model_meets_auc_threshold(spark, small):
    predictions = jobs.answer_override_model(spark, small).toPandas()
    visits = spec_rows("mart_visits", small, "visit_id", f"created_at_ts >= '{CUTOFF}'")
    holdout_ids = {visit_id for (visit_id,) in visits}
    numeric_filter = (
        "question_type = 'Number' AND trim(answer, ' ') SIMILAR TO '[0-9]{1,9}'"
    )
    answers = spec_rows(
        "eligible_auto_answers", small, "DISTINCT resp_id, visit_id", numeric_filter
    )
    expected = [resp_id for resp_id, visit_id in answers if visit_id in holdout_ids]
    assert sorted(predictions.aut_resp_id) == sorted(expected)
    assert predictions.override_probability.between(0, 1).all()
    labeled = predictions.dropna(subset="overridden")
    assert area_under_roc(labeled.overridden, labeled.override_probability) >= 0.62


def test_duration_model_outperforms_median_baseline(spark, small):
    duration_filter = "duration_min > 0 AND duration_min <= 120"
    train_filter = f"created_at_ts < '{CUTOFF}'"
    [(median,)] = spec_rows(
        "mart_visits",
        small,
        "median(duration_min)",
        f"{duration_filter} AND {train_filter}",
    )
    result = jobs.visit_duration_model(spark, small)
    holdout_rows = spec_rows(
        "mart_visits", small, "visit_id, duration_min", f"NOT {train_filter}"
    )
    assert_same_rows(
        result.where("predicted_min > 0").drop("predicted_min"), holdout_rows
    )
    visits = result.where(duration_filter).toPandas()
    mae = (visits.duration_min - visits.predicted_min).abs().mean()
    assert mae <= 0.75 * (visits.duration_min - median).abs().mean()


def test_segments_are_compact_with_correct_centroid_distances(spark, small):
    labels_by_store = shown_objects(small)
    stores = jobs.store_assortment_segments(spark, small).toPandas()
    assert sorted(stores.store_id) == sorted(labels_by_store)
    assert set(stores.segment) <= set(range(6))
    labels = sorted(set().union(*labels_by_store.values()))
    vectors = np.array(
        [[label in labels_by_store[s] for label in labels] for s in stores.store_id],
        float,
    )
    centroids = pd.DataFrame(vectors).groupby(stores.segment).mean()
    assigned_sq_dist = ((vectors - centroids.loc[stores.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((vectors[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert list(stores.objects) == list(vectors.sum(axis=1))
    assert list(stores.distance) == pytest.approx(list(assigned_sq_dist), abs=1e-9)
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.98
    assert assigned_sq_dist.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_recommendations_outperform_popularity_baseline(spark, small):
    train_labels = shown_objects(small, f"visit_date < '{CUTOFF}'")
    holdout_labels = shown_objects(small, f"visit_date >= '{CUTOFF}'")
    recommendations = defaultdict(list)
    for store, *entry in collect_sorted_rows(
        jobs.store_product_recommendations(spark, small)
    ):
        recommendations[store].append(entry)
    store_counts = Counter(
        label for labels in train_labels.values() for label in labels
    )
    popular = sorted(store_counts, key=lambda label: (-store_counts[label], label))

    hits = baseline_hits = 0
    for store, stocked in train_labels.items():
        ranks, labels, affinities = zip(*recommendations.pop(store))
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(labels) & store_counts.keys() - stocked) == 5
        assert list(affinities) == sorted(affinities, reverse=True)
        hits += len(holdout_labels[store].intersection(labels))
        baseline_hits += len(
            holdout_labels[store].intersection(
                [x for x in popular if x not in stocked][:5]
            )
        )
    assert not recommendations
    assert hits >= 2 * baseline_hits > 0


def test_forecast_outperforms_naive_baseline(spark, small):
    columns = "cedi, library_object_id, date_trunc('week', visit_date)::DATE"
    counts = Counter(
        row for row in spec_rows("shelf_facts", small, columns) if None not in row
    )
    weeks = [date(2025, 3, 31) + timedelta(weeks=offset) for offset in range(4)]
    series_keys = {(cedi, label) for cedi, label, week in counts if week < weeks[0]}
    result = collect_sorted_rows(jobs.weekly_facings_forecast(spark, small))
    expected = sorted(
        (*key, week, counts[*key, week]) for key in series_keys for week in weeks
    )
    assert [row[:4] for row in result] == expected
    error = np.linalg.norm([actual - forecast for *_, actual, forecast in result])
    baseline_error = np.linalg.norm(
        [row[3] - counts[*row[:2], date(2025, 3, 24)] for row in result]
    )
    assert error <= 0.9 * baseline_error


def test_holdout_labels_do_not_leak_into_predictions(spark, tiny, raw_folder):
    tables = read_raw_tables(tiny)
    holdout_visits = [
        v
        for v in tables["app_visits"]
        if (v["created_at"] or CUTOFF) >= LOCAL_CUTOFF_IN_UTC
    ]
    holdout_ids = {visit["visit_id"] for visit in holdout_visits}
    for visit in holdout_visits:
        visit["completed_at"] = visit["created_at"] + timedelta(minutes=100)
    for recognition in tables["rec_recognitions"]:
        if recognition["received_at"] >= CUTOFF:
            recognition["is_approved"] = not recognition["is_approved"]
    for response in tables["app_responses"]:
        if response["visit_id"] in holdout_ids:
            response["value"] = "999"
    altered_folder = raw_folder(**tables)
    tables["app_images"] = [
        i for i in tables["app_images"] if i["visit_id"] not in holdout_ids
    ]
    no_holdout_images_folder = raw_folder(**tables)

    for job, folder, label_col in [
        (jobs.photo_approval_model, altered_folder, "is_approved"),
        (jobs.answer_override_model, altered_folder, "overridden"),
        (jobs.visit_duration_model, altered_folder, "duration_min"),
        (jobs.weekly_facings_forecast, no_holdout_images_folder, "actual_facings"),
    ]:
        assert_same_rows(
            job(spark, folder).drop(label_col),
            collect_sorted_rows(job(spark, tiny).drop(label_col)),
        )
