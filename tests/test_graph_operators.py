"""Test connected components, proximity clusters and interval overlaps against brute force."""

import math
import random
from datetime import timedelta
from itertools import combinations

import pytest

from shelfline.audits.jobs import duplicate_store_clusters, photo_reuse_rings
from shelfline.operators.components import connected_components
from shelfline.operators.intervals import overlapping_pairs
from shelfline.session import spark_settings
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    frame,
    reference_connected_components,
    spec_rows,
)

SMALL_TASK_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "settings", [{}, SMALL_TASK_CONF], ids=["contracted", "in passes"]
)
def test_connected_components_handles_chains_hubs_and_self_loops(spark, settings):
    rng = random.Random(2)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges_df = frame(
        spark, "a bigint, b bigint", [*edges, *edges[:50], (None, 1), (None, None)]
    )
    with spark_settings(spark, settings):
        assert_same_rows(
            connected_components(edges_df, "a", "b"),
            reference_connected_components(edges).items(),
        )


def test_photo_reuse_rings_match_reference_components(spark, small):
    agent_by_visit = dict(spec_rows("mart_visits", small, "visit_id, user_id"))
    query = """
        SELECT a.visit_id, b.visit_id FROM app_images a JOIN app_images b USING (original_url)
        WHERE a.is_active AND b.is_active AND original_url <> ''"""
    pairs = connect_duckdb(small).execute(query).fetchall()
    ring_by_visit = reference_connected_components(
        (a, b) for a, b in pairs if a in agent_by_visit and b in agent_by_visit
    )
    expected = []
    for visit_id, ring_id in ring_by_visit.items():
        members = [other for other in ring_by_visit if ring_by_visit[other] == ring_id]
        expected.append(
            (
                visit_id,
                ring_id,
                len(members),
                len({agent_by_visit[other] for other in members}),
            )
        )
    assert expected
    assert_same_rows(photo_reuse_rings(spark, small), expected)


def brute_force_clusters(folder):
    def is_duplicate_pair(a, b):
        (_, name, lat, lon), (_, other_name, other_lat, other_lon) = a, b
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        )
        central_angle = 2 * math.asin(
            math.sqrt(min(1, math.sin((lat - other_lat) / 2) ** 2 + lon_term))
        )
        return name and name == other_name and 6_371_000 * central_angle <= 50

    located_stores = spec_rows(
        "located_stores", folder, "store_id, trim(client_name, ' '), lat, lon"
    )
    cluster_by_store = reference_connected_components(
        (a[0], b[0])
        for a, b in combinations(located_stores, 2)
        if is_duplicate_pair(a, b)
    )
    stores = [store for (store,) in spec_rows("mart_stores", folder, "store_id")]
    clusters = [cluster_by_store.get(store, store) for store in stores]
    return [
        (store, cluster, clusters.count(cluster))
        for store, cluster in zip(stores, clusters)
    ]


def test_store_clusters_match_brute_force(spark, small):
    assert_same_rows(
        duplicate_store_clusters(spark, small), brute_force_clusters(small)
    )


def test_store_clusters_handle_dense_areas_poles_and_antimeridian(spark, raw_folder):
    rng = random.Random(3)
    degrees_per_m = 1 / 111_195
    locations = [
        ("Cadena", 20 + 49 * step * degrees_per_m, -100.0) for step in range(40)
    ]
    locations += [
        (name, 10.0, 10.0)
        for name in ("LA LUZ", " la luz ", "La  Luz", "La Lúz", "", " ")
    ]
    locations += [
        (None, 10.0, 10.0),
        (None, 10.0, 10.0),
        ("Cero", 0.0, 0.0),
        ("Cero", 0.0, 0.0),
    ]
    locations += [
        ("Fecha", 0.0, 179.9999),
        ("Fecha", 0.0, -179.9999),
        ("Fecha", None, 180.0),
    ]
    locations += [("Polo", 90.0, 0.0), ("Polo", 90.0, 120.0), ("Polo", 89.9998, -60.0)]
    # Pairs of dense rings with a gap of about 50 m, so connectivity depends on individual stores.
    for pair_index in range(12):
        center_distance = rng.uniform(69.5, 70.3)
        bearing = rng.uniform(0, math.tau)
        for distance in (0, center_distance):
            for _ in range(40):
                angle = rng.uniform(0, math.tau)
                north_m = distance * math.cos(bearing) + 10 * math.cos(angle)
                east_m = distance * math.sin(bearing) + 10 * math.sin(angle)
                locations.append(
                    (
                        "Plaza",
                        north_m * degrees_per_m,
                        30 + pair_index + east_m * degrees_per_m,
                    )
                )
    ids = rng.sample(range(len(locations)), len(locations))
    stores = [
        dict(zip(("store_id", "nomcli", "lat", "lon"), (n, *location)))
        for n, location in zip(ids, locations)
    ]
    folder = raw_folder(app_stores=stores)
    assert_same_rows(
        duplicate_store_clusters(spark, folder), brute_force_clusters(folder)
    )


def test_overlapping_pairs_handles_durations_from_microseconds_to_centuries(spark):
    rng = random.Random(4)
    rows = [(0, 1, at("1900-01-01"), at("9999-12-31")), (1, 1, None, at("2025-01-01"))]
    for interval_id in range(2, 400):
        unit = timedelta(microseconds=rng.choice([1, 10**6, 6 * 10**8, 10**11]))
        start = at("2025-03-09") + rng.randrange(-20, 20) * unit
        rows.append(
            (
                interval_id,
                rng.choice([1, 1, 2]),
                start,
                start + rng.randrange(-1, 5) * unit,
            )
        )
    valid_intervals = sorted(
        (r for r in rows if r[2] and r[2] < r[3]), key=lambda r: (r[2], r[0])
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(valid_intervals, 2)
        if a[1] == b[1] and b[2] < a[3]
    ]
    intervals_df = frame(
        spark, "id bigint, key bigint, start timestamp_ntz, end timestamp_ntz", rows
    )
    pairs_df = overlapping_pairs(intervals_df, ["key"], "id", "start", "end")
    assert_same_rows(pairs_df.select("earlier.id", "later.id"), expected)
