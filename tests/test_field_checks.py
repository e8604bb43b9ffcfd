"""Test store location and visit integrity checks on rows with known issues."""

from shelfline.audits.jobs import store_location_audit
from shelfline.fieldwork.jobs import agent_integrity_signals
from tests.support import AGENT, at, collect_sorted_rows


def test_store_locations_are_validated_against_area_center(spark, raw_folder):
    valid_locations = [("north", 21 + step / 10, -100.0) for step in range(5)] + [
        (None, 48.0, 11.0)
    ]
    fault_by_location = {
        ("NORTH", -100.0, 21.0): "swapped",
        (None, -100.0, 21.0): "swapped",
        ("north", 48.0, 11.0): "out_of_range",
        ("north", 0.0, 0.0): "unlocated",
        ("south", None, -100.0): "unlocated",
    }
    stores = [
        {"store_id": store_id, "cedi_name": cedi, "lat": lat, "lon": lon}
        for store_id, (cedi, lat, lon) in enumerate(
            [*fault_by_location, *valid_locations]
        )
    ]
    result_df = store_location_audit(spark, raw_folder(app_stores=stores))
    assert collect_sorted_rows(result_df, "store_id", "fault") == list(
        enumerate(fault_by_location.values())
    )


def test_visit_with_multiple_signals_is_flagged_once(spark, raw_folder):
    def make_visit(visit_id, start, end, store_id=1):
        timestamps = {
            "created_at": at(f"2025-02-03 {start}"),
            "completed_at": at(f"2025-02-03 {end}"),
        }
        return {"visit_id": visit_id, "user_id": 1, "store_id": store_id} | timestamps

    folder = raw_folder(
        app_users=[AGENT],
        app_stores=[{"store_id": n, "lat": 20.0 + n, "lon": -100.0} for n in (1, 2)],
        app_visits=[
            make_visit(1, "14:00", "15:00"),
            make_visit(2, "14:10", "14:11"),
            make_visit(3, "14:30", "14:40"),
            make_visit(4, "15:00", "15:20"),
            make_visit(5, "15:30", "15:50", store_id=2),
            make_visit(6, "16:00", "16:20", store_id=None),
        ],
        app_images=[
            {"img_id": n, "visit_id": n, "original_url": "same"} for n in (4, 6, 6)
        ],
    )
    [signals] = (
        agent_integrity_signals(spark, folder).drop("user_id", "month_start").collect()
    )
    assert signals.asDict() == {
        "visits": 6,
        "too_short": 1,
        "overlapping": 3,
        "too_fast": 1,
        "reused_photo": 1,
        "doubtful_visits": 5,
        "doubtful_share": 5 / 6,
    }


def test_photo_reuse_flags_later_visit_and_ignores_placeholder_urls(spark, raw_folder):
    start_times = {1: "2025-03-03 15:00", 2: "2025-02-03 15:00", 3: "2025-04-03 15:00"}
    urls = [
        (1, "same"),
        (2, "same"),
        (2, "https://x/pendiente.jpg"),
        (3, "https://x/pendiente.jpg"),
    ]
    folder = raw_folder(
        app_users=[AGENT],
        app_visits=[
            {"visit_id": n, "user_id": 1, "created_at": at(start_times[n])}
            for n in start_times
        ],
        app_images=[
            {"img_id": n, "visit_id": visit_id, "original_url": url}
            for n, (visit_id, url) in enumerate(urls)
        ],
    )
    signals = collect_sorted_rows(
        agent_integrity_signals(spark, folder), "month_start", "reused_photo"
    )
    assert [(month.month, count) for month, count in signals] == [
        (2, 0),
        (3, 1),
        (4, 0),
    ]
