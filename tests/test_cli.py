"""Tests for the CLI, run in the shared test SparkSession."""

from pathlib import Path

import pytest

from stopwise.cli import main
from stopwise.jobs import all_jobs
from tests.support import small_feed
from tests.support.folders import write_landing_archive, read_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_all_jobs_are_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    documents = [
        (Path(__file__).parents[1] / name).read_text("utf-8")
        for name in ("README.md", "docs/jobs.md")
    ]
    for text in [capsys.readouterr().out, *documents]:
        assert [name for name in all_jobs() if name not in text] == []


def test_job_accepts_parameters_as_cli_options(small_dir, tmp_path):
    main(
        [
            "active_services",
            small_dir,
            "--period",
            "2024-01-06",
            "2024-01-08",
            "--save",
            f"{tmp_path}/dates",
        ]
    )
    assert sorted(row[1] for row in read_rows(tmp_path / "dates")) == ["WE", "WE", "WK"]


def test_end_to_end_from_landing_archives_to_departure_board(tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    for feed in ("demo", "other"):
        write_landing_archive(tmp_path / "landing", feed, 1, small_feed.FILES)
    write_landing_archive(
        tmp_path / "landing", "partial", 1, small_feed.feed_without_file("trips.txt")
    )
    write_landing_archive(tmp_path / "landing", "partial", 2, {"trips.txt": "trip_id"})
    warehouse = f"{tmp_path}/warehouse"
    assert "published" in run_cli(
        "refresh", f"{tmp_path}/landing", warehouse, "--feeds", "demo", "partial"
    )
    problems = run_cli("problems", warehouse)
    assert (
        "missing_table" in problems
        and "missing_column" in problems
        and "demo" not in problems
    )
    lines = run_cli("lines", warehouse)
    assert (
        lines.index("Amber") < lines.index("Blue") < lines.index("Coral")
        and "other" not in lines
    )
    stations = run_cli("stations", warehouse, "--feed", "demo", "--route-id", "RB")
    assert "Birch" in stations and "Alder" not in stations
    board = run_cli(
        "departures", warehouse, "S2", "--moment", "2024-01-08 08:15", "--limit", "1"
    )
    assert "08:22" in board and "23:50" not in board
    with pytest.raises(SystemExit):
        main(["departures", warehouse, "S9"])
    assert "S9" in capsys.readouterr().err


def test_querying_non_warehouse_directory_creates_no_files(tmp_path):
    with pytest.raises(SystemExit):
        main(["lines", str(tmp_path)])
    assert not list(tmp_path.iterdir())
