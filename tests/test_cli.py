"""End-to-end CLI tests, from landing file ingestion to query output."""

import json
import shlex

import pytest

from celltide.cli.commands import COMMANDS
from celltide.cli.main import main
from celltide.sources import tables
from celltide.sources.lake import Lake
from tests.builders import (
    HEADER,
    file_name,
    create_input_df,
    write_landing_file,
    csv_line,
    square_geojson,
    values,
)

# Each command appears once, in a realistic daily run order, paired with a substring of its expected output.
COMMANDS_AND_OUTPUTS = [
    ("load-grid", '"cells": 2'),
    ("screen-ranges --run-date 2025-03-12", "true"),
    ("gate", "All validation checks passed"),
    ("daily-load", "SUCCESS"),
    ("watch-landing", ""),
    ("rebuild", '"grain_rows": 200'),
    ("reprocess --dates 2025-03-08", '"2025-03-08"'),
    ("nightly", '"scored_rows": 200'),
    ("score-anomalies --all --threshold 40", '"run_no": 2'),
    ("build-features", '"refreshed": true'),
    ("import-models --input {data}/risk_models.parquet", "risk_v1"),
    ("train --version trial", '"trained": true'),
    ("train-serving", '"trained": true'),
    ("score-risk --version trial", '"scored_rows": 176'),
    ("answer-requests --input {data}/risk_requests.parquet --show 999", "UNKNOWN_GRID"),
    ("publish-reports", "|200 "),
    ("publish-evidence", "severity"),
    ("publish-incidents", "Surge"),
    ("roll-out", '"model_version": "risk_v3"'),
    ("features --cell 1", "VALID"),
    ("evidence --cell 2 --version risk_v3", "rule_alerts"),
    ("explain --cell 1 --as-of 2025-03-10T05:30", "2025-03-10 05:00:00"),
    ("brief --cell 1", "REVIEW_TREND"),
    ("export-alerts", '"2025-03-07"'),
    ("export-usage --input {data}/raw_activity.parquet", "MISSING_CELL"),
    ("export-facts", "parquet"),
    ("status", "|HEALTHY"),
    ("summary --since 2025-03-08 --until 2025-03-08T05:30", "2025-03-08 05:30:00"),
    ("activity --cell 1 --between 2025-03-07T01:00 2025-03-07T01:30", "|371.0 "),
    ("hotspots --severity low --as-of 2025-03-07T01:15", "LOW band"),
    ("alerts --as-of 2025-03-07T01:00", "ELEVATED_ACTIVITY"),
    ("rising --limit 1", "|1 "),
    ("top-cells --date 2025-03-07", "Polygon"),
    ("nearby --cell 1 --as-of 2025-03-07T03:00", "HIGH"),
    ("show --table ingestion_log --where 'row_count = 200'", file_name("week")),
    ("locate", "activity_date=2025-03-07"),
    ("watch-activity --input {data}/raw_activity.parquet", ""),
    ("watch-closed-hours --input {data}/raw_activity.parquet", ""),
    ("watch-risk --input {data}/warehouse_activity.parquet", ""),
    ("audit-staged --input {data}/staged_hourly.parquet", "FAIL"),
    ("publish-staged --input {data}/staged_hourly.parquet", "unknown"),
    ("adopt-facts --input {data}/warehouse_activity.parquet", ""),
    ("load-staged --input {data}/staged_hourly.parquet", "INSERTED"),
    ("compact --table anomaly_scores", '"folders_after": 5'),
    ("superseded --days 0", "warehouse/anomaly_scores/"),
    ("query --name hourly_trend --data {data}", "is_peak"),
]


@pytest.fixture
def config(spark, tmp_path):
    """Write one valid landing file, its two-cell GeoJSON grid and a config file, and return the `--config` arguments."""
    lines = [
        csv_line(cell, offset, str(370 * offset % 1900 + cell))
        for cell in (1, 2)
        for offset in range(100)
    ]
    write_landing_file(tmp_path / "landing", file_name("week"), [HEADER, *lines])
    features = [
        {
            "properties": {"cellId": cell},
            "geometry": json.loads(square_geojson(9 + cell / 500, 45)),
        }
        for cell in (1, 2)
    ]
    write_landing_file(
        tmp_path,
        "grid.geojson",
        [json.dumps({"type": "FeatureCollection", "features": features})],
    )
    write_landing_file(
        tmp_path,
        "paths.json",
        [
            json.dumps(
                {"root": str(tmp_path), "reference": str(tmp_path / "grid.geojson")}
            )
        ],
    )
    return ["--config", str(tmp_path / "paths.json")]


def test_every_command_runs(config, awkward_dir, capsys):
    assert {command.split()[0] for command, _ in COMMANDS_AND_OUTPUTS} == set(COMMANDS)
    for command, expected in COMMANDS_AND_OUTPUTS:
        assert (
            main([*shlex.split(command.format(data=awkward_dir)), *config]) == 0
        ), command
        assert expected in capsys.readouterr().out, command


def test_arguments_override_config_file(spark, config, tmp_path):
    assert (
        main(
            [
                "gate",
                *config,
                "--raw",
                str(tmp_path / "archive"),
                "--output",
                str(tmp_path / "verdicts"),
            ]
        )
        == 0
    )
    assert (tmp_path / "archive" / file_name("week")).exists()
    assert values(spark.read.parquet(str(tmp_path / "verdicts")), "status") == [
        ("VALID",)
    ]


def test_failure_returns_exit_code_1_and_logs_error(spark, config, tmp_path, caplog):
    assert main(["score-anomalies", "--all", *config]) == 1
    assert "holds no facts" in caplog.text
    assert main(["status"]) == 1
    assert "No root folder" in caplog.text

    # Intentionally truncated GeoJSON.
    write_landing_file(tmp_path, "grid.geojson", ['{"features": [{'])
    assert main(["daily-load", *config]) == 1
    assert values(Lake(spark, str(tmp_path)).read(tables.RUN_HISTORY), "status") == [
        ("FAILED",)
    ]


def test_rejects_input_files_with_missing_columns(spark, config, tmp_path, caplog):
    write_landing_file(
        tmp_path / "csv", file_name("short"), [HEADER.replace(",callin", "")]
    )
    create_input_df(spark, "raw_activity", []).drop("internet").write.parquet(
        str(tmp_path / "parquet")
    )
    for folder, column in {"csv": "callin", "parquet": "internet"}.items():
        assert main(["export-usage", "--input", str(tmp_path / folder), *config]) == 1
        assert f"lacks the column(s) {column}" in caplog.text
