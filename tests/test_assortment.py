"""Test set mining and sketches against brute force, and store reports against known results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pyarrow as pa

from shelfline.assortment import jobs
from shelfline.operators import kernels, scans
from shelfline.operators.similar_sets import find_similar_pairs
from tests.support import (
    AGENT,
    assert_same_rows,
    at,
    make_detection,
    frame,
    collect_sorted_rows,
    spec_rows,
)


def brute_force_similar_pairs(sets):
    return {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }


def assert_matches_expected(actual, expected):
    assert expected and actual == sorted(expected)


def test_similar_stores_match_brute_force(spark, small):
    objects_by_store = defaultdict(set)
    not_null_filter = "store_id IS NOT NULL AND library_object_id IS NOT NULL"
    for store, object_id in spec_rows(
        "visit_sightings", small, "store_id, library_object_id", not_null_filter
    ):
        objects_by_store[store].add(object_id)
    eligible_stores = {
        store: object_ids
        for store, object_ids in objects_by_store.items()
        if len(object_ids) >= 10
    }
    assert_matches_expected(
        collect_sorted_rows(jobs.similar_store_assortments(spark, small)),
        brute_force_similar_pairs(eligible_stores),
    )


def test_similar_sets_with_duplicates_and_skewed_buckets(spark):
    rng = random.Random(5)
    sets = {owner: set(rng.sample(range(20), 12)) for owner in range(150)}
    sets |= {owner: sets[owner % 2] for owner in range(-40, 0)}
    sets_df = frame(
        spark, "owner bigint, items array<bigint>", [(k, sorted(sets[k])) for k in sets]
    )
    assert_matches_expected(
        collect_sorted_rows(find_similar_pairs(sets_df, 0.6, sets_per_tile=4)),
        brute_force_similar_pairs(sets),
    )


def test_candidate_kernel_emits_only_similar_pairs_for_large_bucket():
    rng = random.Random(7)
    sets = {owner: set(rng.sample(range(60), 12)) for owner in range(600)}
    sets |= {600 + owner: sets[owner] | {60} for owner in range(20)}
    tile_fields = dict.fromkeys(("tile", "low", "high"), 0)
    batch = pa.RecordBatch.from_pylist(
        [
            {"set_id": k, "size": len(sets[k]), "items": sorted(sets[k]), **tile_fields}
            for k in sets
        ]
    )
    pairs = pa.Table.from_batches(
        kernels.make_candidate_pair_kernel(0.6)(iter([batch]))
    ).to_pylist()
    actual = sorted(sorted((pair["set_a"], pair["set_b"])) for pair in pairs)
    assert_matches_expected(
        actual, [[a, b] for a, b, *_ in brute_force_similar_pairs(sets)]
    )


def test_similar_sets_with_more_items_than_matrix_columns(spark):
    rng = random.Random(8)
    sets = {str(owner): set(rng.sample(range(800), 595)) for owner in range(12)}
    sets_df = frame(
        spark, "owner string, items array<bigint>", [(k, sorted(sets[k])) for k in sets]
    )
    assert_matches_expected(
        collect_sorted_rows(find_similar_pairs(sets_df, 0.6)),
        brute_force_similar_pairs(sets),
    )


def test_frequent_itemsets_when_many_photos_share_a_large_basket(spark, raw_folder):
    rng = random.Random(6)
    baskets = [list(range(8, 24))] * 15 + [rng.sample(range(14), 5) for _ in range(200)]
    detections = [
        (photo, object_id)
        for photo, basket in enumerate(baskets)
        for object_id in basket
    ]
    detections += [*detections[:30], (None, 1), (999, None)]
    folder = raw_folder(
        rec_inferences=[
            make_detection(n, photo, None, object_id)
            for n, (photo, object_id) in enumerate(detections)
        ]
    )
    counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(basket), size)
    )
    expected = [
        (ids, count, count / len(baskets))
        for ids, count in counts.items()
        if count >= 10
    ]
    result_df = jobs.frequent_object_sets(spark, folder)
    assert_same_rows(result_df.select("object_ids", "photos", "support"), expected)


def test_approx_store_reach_is_close_to_exact_counts(spark, small):
    weekly_stores = defaultdict(list)
    columns = "library_object_id, date_trunc('week', visit_date)::DATE, store_id"
    for object_id, week, store in spec_rows("visit_sightings", small, columns):
        if None not in (object_id, week, store):
            weekly_stores[object_id, week].append(store)
    actual = collect_sorted_rows(jobs.approx_store_reach(spark, small))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(weekly_stores[key])) for key in weekly_stores
    )
    cumulative_stores = defaultdict(set)
    for object_id, week, _, *estimates in actual:
        cumulative_stores[object_id] |= set(weekly_stores[object_id, week])
        for estimate, stores in zip(
            estimates,
            (set(weekly_stores[object_id, week]), cumulative_stores[object_id]),
        ):
            assert abs(estimate - len(stores)) <= max(1, 0.03 * len(stores))


def make_visit_photo_tables(visits):
    """Build raw tables from a list of ``(store, day, detected object IDs)`` tuples."""
    tables = defaultdict(list, app_users=[AGENT])
    for n, (store, day, object_ids) in enumerate(visits):
        created_at = at("2025-02-01 18:00") + timedelta(days=day)
        visit = {
            "visit_id": n,
            "user_id": 1,
            "store_id": store,
            "created_at": created_at,
        }
        image = {
            "img_id": n,
            "visit_id": n,
            "original_url": str(n),
            "recognition_id": n,
        }
        tables["app_visits"].append(visit)
        tables["app_images"].append(image)
        tables["rec_recognitions"].append({"recognition_id": n, "event_id": n})
        for object_id in object_ids:
            tables["rec_inferences"].append(
                make_detection(len(tables["rec_inferences"]), n, "", object_id)
            )
    return tables


def test_open_stock_outs_are_censored_at_last_observation(spark, raw_folder):
    stock_out_visits = [
        (store, day, [7] if day < 2 else [8])
        for store in (1, 2, 3, 4)
        for day in range(3)
    ]
    follow_up_visits = [(1, 5, [7]), (2, 7, [8]), (3, 9, [7]), (4, 12, [8, None])]
    folder = raw_folder(**make_visit_photo_tables(stock_out_visits + follow_up_visits))
    assert_same_rows(
        jobs.stock_out_recovery(spark, folder),
        [
            (7, 3, 4, 1, 0.75),
            (7, 5, 3, 0, 0.75),
            (7, 7, 2, 1, 0.375),
            (7, 10, 1, 0, 0.375),
        ],
    )


def test_store_with_few_visits_but_many_objects_is_a_hot_key(
    spark, raw_folder, hot_groups, monkeypatch
):
    scan_calls, original_scan = [], scans.SlicedScan
    monkeypatch.setattr(
        scans,
        "SlicedScan",
        lambda tasks: scan_calls.append(tasks) or original_scan(tasks),
    )
    folder = raw_folder(
        **make_visit_photo_tables([(1, 0, [7, 8]), (1, 1, [7, 8]), (1, 2, [8])])
    )
    assert collect_sorted_rows(
        jobs.out_of_stock_events(spark, folder), "library_object_id"
    ) == [(7,)]
    assert scan_calls


def test_core_range_uses_must_stock_list_of_normalized_business_type(spark, raw_folder):
    competitor_id = 9
    business_types = {
        1: "Depósito",
        2: " DEPÓSITO",
        3: "depósito\xa0\t",
        4: "bar",
        5: "",
    }
    objects_by_store = {
        1: [1, 1, 2, competitor_id],
        2: [1, 3, competitor_id],
        3: [2, None],
        4: [competitor_id],
        5: [1],
    }
    must_stock = [
        (-1, "DEPÓSITO"),
        (-1, "depósito "),
        (-2, "depósito"),
        (-4, "depósito"),
        (-1, ""),
    ]
    folder = raw_folder(
        **make_visit_photo_tables(
            [(store, 0, object_ids) for store, object_ids in objects_by_store.items()]
        ),
        app_stores=[
            {"store_id": store, "nomgiro": name}
            for store, name in business_types.items()
        ],
        app_must_stock=[
            {"prod_id": product, "business_type": name} for product, name in must_stock
        ],
        catalog_entries=[
            *(
                {"entry_id": n, "kind": "library_object", "name": str(n)}
                for n in (1, 2, 3, competitor_id)
            ),
            *(
                {"entry_id": -n, "kind": "product", "train_name": str(n)}
                for n in (1, 2, 3, 4)
            ),
        ],
        app_questions=[{"question_id": 1}],
        app_product_questions=[{"prod_id": -n, "question_id": 1} for n in (1, 1, 2, 3)],
    )
    assert_same_rows(
        jobs.store_scorecard(spark, folder).drop("month_start"),
        [
            (1, "Depósito", 4, 3 / 4, 2, 2, 1.0),
            (2, "Depósito", 3, 2 / 3, 1, 2, 0.5),
            (3, "Depósito", 1, 1.0, 1, 2, 0.5),
            (4, "Bar", 1, 0.0, 0, 0, None),
            (5, None, 1, 1.0, 0, 0, None),
        ],
    )
