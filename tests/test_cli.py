"""Test the CLI and the behavior shared by all jobs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tabletrend import cli
from tests.awkward import write_tables
from tests.sheets import read_sheet_grid


def test_concurrent_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(
                cli.discover_jobs(),
                pool.map(
                    lambda job: job(spark, data_dir).collect(),
                    cli.discover_jobs().values(),
                ),
            )
        )
    assert results == dict.fromkeys(cli.discover_jobs(), [])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "to_wide",
            awkward_dir,
            "--snapshots",
            "2025-09-09 03:00",
            "--save-as",
            str(tmp_path / "wide"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "wide")).columns[-2:] == [
        "occurrence",
        "at_20250909_0300",
    ]


def test_writes_workbooks_to_output_dir(spark, awkward_dir, tmp_path, capsys):
    cli.main(["track_trend_job", awkward_dir, "--output-dir", str(tmp_path)])
    assert [path.name for path in (tmp_path / "workbooks").iterdir()] == ["track.xlsx"]
    assert "position" in capsys.readouterr().out


def test_end_to_end_pipeline_from_saved_pages_to_workbooks(spark, tmp_path):
    work_dir = tmp_path / "work"
    pages_dir = tmp_path / "pages"
    work_dir.mkdir()
    (pages_dir / "north").mkdir(parents=True)
    (work_dir / "sites.json").write_text(
        '[{"site": "north", "layout": "college", "time_zone": "Asia/Seoul"}]'
    )
    for hour in (1, 2):
        (pages_dir / "north" / f"20250908T0{hour}0000Z.html").write_text(
            f"<table><tr><td>Arts<td>Law<td>1<td>2<td>{hour}"
        )
        cli.main(
            [
                "read_captures",
                str(work_dir),
                "--output-dir",
                str(work_dir),
                "--pages-dir",
                str(pages_dir),
            ]
        )
        cli.main(["append_history", str(work_dir), "--output-dir", str(work_dir)])
    for job in ("compact_history", "export_workbooks"):
        cli.main([job, str(work_dir), "--output-dir", str(work_dir)])
    assert read_sheet_grid((work_dir / "workbooks" / "north.xlsx").read_bytes()) == [
        ["단과대명", "학과명", "2025-09-08 10:00", "2025-09-08 11:00"],
        ["Arts", "Law", "1", "2"],
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratio_history.parquet is missing"):
        cli.main(["top_units", str(tmp_path)])
