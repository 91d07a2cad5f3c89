import json
from datetime import datetime

import pytest

from rollbook.catalog import discover_jobs
from rollbook.cli import main
from rollbook.sources.tables import VersionedTable
from tests.support import write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(discover_jobs()) <= set(help_tokens)


def test_accepts_job_options_and_saves_result(spark, messy, tmp_path):
    common_args = [
        "--sources",
        str(messy),
        "--target",
        str(tmp_path),
        "--save-as",
        "result",
    ]
    assert (
        main(
            ["approx_absence_quantiles", *common_args, "--percentiles", "10", "20"],
            spark,
        )
        == 0
    )
    saved_df = VersionedTable(spark, str(tmp_path / "result")).read()
    assert {row.percentile for row in saved_df.collect()} == {10, 20}


def test_run_time_option_sets_updated_at(spark, messy, tmp_path):
    common_args = ["--sources", str(messy), "--target", str(tmp_path), "--show", "0"]
    args = [
        "sync_enrollment_attributes",
        *common_args,
        "--run-time",
        "2030-01-02T03:04",
    ]
    assert main(args, spark) == 0
    inserted_df = (
        VersionedTable(spark, str(tmp_path / "attribute_value"))
        .read()
        .filter("inserted_by IS NOT NULL")
    )
    assert {row.updated_at for row in inserted_df.collect()} == {
        datetime(2030, 1, 2, 3, 4)
    }


def test_ignore_case_preserves_original_text_in_reports(spark, tmp_path):
    student = {"last_name": "οδοσ", "p_school_id": 1}
    rows = [student | {"student_number": number} for number in ("K1", "k1 ")]
    write_tables(tmp_path, attendance_summary=rows)
    common_args = [
        "--sources",
        str(tmp_path),
        "--target",
        str(tmp_path),
        "--save-as",
        "result",
    ]
    assert main(["find_conflicts", *common_args, "--ignore-case"], spark) == 0
    for table_name in ("conflicts", "result"):
        saved_rows = VersionedTable(spark, str(tmp_path / table_name)).read().collect()
        assert sorted(row[:2] for row in saved_rows) == [
            ("K1", "οδοσ"),
            ("k1 ", "οδοσ"),
        ]


def test_schema_error_is_logged_and_returns_exit_code_one(
    spark, messy, tmp_path, caplog
):
    locations_path = tmp_path / "locations.json"
    locations_path.write_text(
        json.dumps({"enrollment": str(messy / "district.parquet")})
    )
    args = [
        "current_enrollment",
        "--locations",
        str(locations_path),
        "--target",
        str(tmp_path),
    ]
    assert main(args, spark) == 1
    assert "enrollment: person_id is missing" in caplog.text
