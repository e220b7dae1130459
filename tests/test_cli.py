"""Tests for the command-line interface."""

from datetime import date

import pytest

from hoopmart import Season, cli
from hoopmart.catalog import JOBS
from hoopmart.warehouse import star
from tests.support.deliveries import make_game_row, make_team


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_runs_job_with_typed_parameters(spark, sample_folder, tmp_path):
    job_args = ["top_scorers_average", "--set", "count=3", "--set", "played_only=true"]
    cli.main(
        ["run", *job_args, "--feeds", sample_folder, "--output", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


@pytest.mark.parametrize(
    ("job", "setting", "value"),
    [
        ("lead_tracker", "game_id=007", "007"),
        ("game_picker", "game_date=2024-11-30", date(2024, 11, 30)),
        ("game_shot_chart", "player_ids=01,2", ["01", "2"]),
        (
            "team_standings",
            "season=2025-01-01,2025-01-01",
            Season(*[date(2025, 1, 1)] * 2),
        ),
    ],
)
def test_parses_parameters_to_declared_types(job, setting, value):
    assert list(cli.parse_job_parameters(JOBS[job], [setting]).values()) == [value]


@pytest.mark.parametrize("setting", ["colour=red", "count=many", "played_only=perhaps"])
def test_invalid_parameter_exits_with_usage_error(setting, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", "top_scorers_average", "--feeds", "unused", "--set", setting])
    assert (
        exc_info.value.code == 2
        and setting.partition("=")[0] in capsys.readouterr().err
    )


def test_ask_queries_loaded_warehouse_and_rejects_ddl(land, warehouse, capsys):
    rows = [
        make_game_row(1, "g1", "H", "H vs. V"),
        make_game_row(2, "g1", "V", "V @ H"),
    ]
    feeds = land(teams=[make_team("H"), make_team("V")], league_games=rows)
    cli.main(["load", "--feeds", feeds.folder, "--warehouse", warehouse.root])
    assert warehouse.read(star.GAMES).count() == 1
    cli.main(["ask", "SELECT game_date FROM star_games", "--warehouse", warehouse.root])
    assert "2024-11-30" in capsys.readouterr().out
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["ask", "DROP VIEW star_games", "--warehouse", warehouse.root])
    assert exc_info.value.code == 1


def test_check_fails_for_missing_warehouse(warehouse):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        cli.main(["check", "--warehouse", warehouse.root])
