"""Test jobs against their reference SQL specs and on empty input tables."""

import pytest

from shelfline.registry import JOBS
from shelfline.specs import has_spec, spec_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    spec_rows,
    write_raw_tables,
)

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]
SKEW_HANDLING_JOBS = [
    "mart_recognitions",
    "mart_responses",
    "shelf_facts",
    "approx_common_row_layouts",
    "photo_row_tolerance",
    "row_tolerance_sweep",
    "levelled_shelf_rows",
    "shelf_row_layouts",
    "shelf_product_blocks",
    "shelf_empty_gaps",
    "shelf_neighbours",
    "shelf_level_placement",
    "detection_score_percentiles",
    "out_of_stock_events",
    "stock_out_recovery",
    "shelf_change_between_visits",
    "store_location_audit",
    "agent_integrity_signals",
    "agent_daily_activity",
    "agent_travel_legs",
    "answer_revisions",
    "numeric_answer_outliers",
    "store_answer_history",
]
EMPTY_INPUT_ROW_COUNTS = {
    "refresh_all_marts": 9,
    "refresh_restart_after_stop": 9,
    "mart_schema_replacement": 14,
    "raw_schema_validation": 74,
    "raw_orphan_audit": 15,
    "repeated_key_audit": 6,
    "mart_consistency_audit": 8,
    "row_tolerance_sweep": 5,
    "territory_rollup": 1,
    "mart_atomic_overwrite": 3,
    "report_star_schema": 4,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(spark, small, name):
    expected = connect_duckdb(small).sql(spec_sql(name))
    result_df = JOBS[name](spark, small)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_skew_handling_preserves_results(spark, tiny, hot_groups, name):
    assert_same_rows(JOBS[name](spark, tiny), spec_rows(name, tiny))


@pytest.mark.parametrize(
    "name",
    ["inferred_planograms", "inferred_planogram_compliance", "display_photo_stitching"],
)
def test_skew_handling_preserves_results_for_jobs_without_sql_spec(
    spark, tiny, request, name
):
    expected = collect_sorted_rows(JOBS[name](spark, tiny))
    request.getfixturevalue("hot_groups")
    assert_same_rows(JOBS[name](spark, tiny), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    assert len(JOBS[name](spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
