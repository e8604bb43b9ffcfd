"""Test the CLI commands: list, describe, refresh, run and update."""

import pytest

from shelfline.cli import main
from shelfline.marts.graph import MART_NAMES
from shelfline.registry import JOBS
from tests.support import assert_same_rows, spec_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_describe_prints_multi_paragraph_description(capsys):
    for name in JOBS:
        main(["describe", name])
        assert "\n\n" in capsys.readouterr().out, name


@pytest.mark.parametrize(
    "line", ["ids_per_block = 0", "cutoff = 2025-04-01", "agent_rol = 2"]
)
def test_invalid_setting_raises_error_with_key_name(tmp_path, line):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(line)
    with pytest.raises((TypeError, ValueError), match=line.split()[0]):
        main(["refresh", "--settings", str(settings_path)])


def test_report_runs_from_stored_marts_after_refresh(spark, tiny, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('target_namespace = "from_command_line"\n')
    common_args = ["--folder", tiny, "--settings", str(settings_path)]

    main(["refresh", "--check-schemas", *common_args])
    assert capsys.readouterr().out.split() == [
        f"from_command_line.{name}" for name in MART_NAMES
    ]

    main(["run", "visit_evidence", "--stored", "--save-as", "evidence", *common_args])
    assert_same_rows(
        spark.table("from_command_line.evidence"), spec_rows("visit_evidence", tiny)
    )


def test_refresh_and_update_can_alternate(spark, tiny, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('target_namespace = "updated_from_command_line"\n')
    for command in ("refresh", "update", "refresh"):
        main([command, "--folder", tiny, "--settings", str(settings_path)])
        stored_df = spark.table("updated_from_command_line.images")
        assert_same_rows(stored_df, spec_rows("mart_images", tiny))
