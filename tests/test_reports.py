"""Tests for reports, using small synthetic datasets and hand-computed expected rows."""

import json
from datetime import date, datetime
from decimal import Decimal

from rollbook.jobs import attendance, history, sync_review
from rollbook.jobs.validation import validate_sources
from rollbook.sources.tables import VersionedTable
from tests.support import write_tables


def october_date(day):
    return date(2024, 10, day)


def make_fact_row(person_id, day, absence, calendar=1, loaded_on=30):
    daily_values = (
        day,
        absence and Decimal(absence),
        october_date(day),
        datetime(2024, 10, loaded_on),
    )
    return person_id, f"K{person_id}", calendar, "North", *daily_values


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_absence_streak_ends_at_partial_day_gap_or_correction(spark, tmp_path):
    fact_rows = [
        *(make_fact_row(1, day, "1") for day in (1, 2, 3, 5, 6, 7, 8, 8)),
        make_fact_row(1, 4, "0.5"),
        *(make_fact_row(2, day, "1") for day in (1, 2, 4, 5)),
        *(make_fact_row(3, day, "1") for day in (1, 2, 3)),
        make_fact_row(3, 2, "0", loaded_on=31),
    ]
    streaks_df = attendance.absence_streaks(
        spark, write_tables(tmp_path, daily_absence=fact_rows)
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, 1, 1, 3, october_date(1), october_date(3), False),
        (1, 1, 5, 4, october_date(5), october_date(8), True),
    ]


def test_missing_records_are_reported_only_for_enrolled_school_days(spark, tmp_path):
    sources = write_tables(
        tmp_path,
        daily_absence=[
            *(make_fact_row(9, day, "0") for day in (1, 2, 4, 7)),
            make_fact_row(1, 2, None),
        ],
        enrollment=[
            (1, 1, "P", october_date(2), october_date(4)),
            (1, 1, "S", october_date(3), october_date(5)),
            (2, 1, "P", october_date(7), None),
            (3, 1, "P", None, None),
        ],
    )
    missing_df = attendance.missing_daily_records(spark, sources)
    assert collect_sorted_rows(missing_df) == [
        (1, 1, october_date(4)),
        (2, 1, october_date(7)),
    ]


def test_rollup_counts_multi_school_student_once_per_group(spark, tmp_path):
    sources = write_tables(
        tmp_path,
        daily_absence=[
            make_fact_row(1, 1, "0.1"),
            *(make_fact_row(1, day, "0", calendar=2) for day in (2, 3, 4)),
            make_fact_row(2, 1, "1", calendar=99),
        ],
        school_calendar=[(1, 101, "North", "high"), (2, 102, "South", "high")],
    )
    assert collect_sorted_rows(attendance.school_attendance_rollup(spark, sources)) == [
        ("district", None, None, 2, 1, 5, Decimal("1.1"), 78.0),
        ("level", "high", None, 1, 0, 4, Decimal("0.1"), 97.5),
        ("level", None, None, 1, 1, 1, Decimal("1"), 0.0),
        ("school", "high", 101, 1, 1, 1, Decimal("0.1"), 90.0),
        ("school", "high", 102, 1, 0, 3, Decimal("0"), 100.0),
        ("school", None, None, 1, 1, 1, Decimal("1"), 0.0),
    ]


def test_attribute_history_ignores_nulls_and_starts_new_period_for_recurring_value(
    spark, tmp_path
):
    student = {
        "student_number": "K1",
        "p_school_id": 101,
        "loaded_at": datetime(2024, 10, 30),
    }
    extracts = [
        student | {"p_school": school, "extract_date": october_date(day)}
        for day, school in [
            (1, "North"),
            (8, None),
            (15, "North"),
            (22, "South"),
            (29, "North"),
        ]
    ]
    periods_df = history.attribute_history(
        spark, write_tables(tmp_path, summary_history=extracts)
    )
    assert collect_sorted_rows(periods_df) == [
        ("K1", 4130, "101", october_date(1), None, 5),
        ("K1", 4134, "North", october_date(1), october_date(22), 2),
        ("K1", 4134, "North", october_date(29), None, 1),
        ("K1", 4134, "South", october_date(22), october_date(29), 1),
    ]


def create_student_without_school_name(input_dir):
    """Write inputs where the summary has a school ID and a 50% rate, but the facts yield 90%."""
    timestamp = datetime(2024, 10, 21, 23, 59)
    return write_tables(
        input_dir,
        attendance_summary=[
            {"student_number": "K1", "p_school_id": 101, "p_pct": Decimal("0.5")}
        ],
        daily_absence=[make_fact_row(1, 10, "1")],
        enrollment=[(1, 1, "P", october_date(1))],
        person=[(1, "K1", 1)],
        person_identity=[(1, 1)],
        attribute_value=[
            (1, 1, 4130, "101", timestamp),
            (2, 1, 4134, "South", timestamp),
            (3, 1, 4125, "", timestamp),
            (4, 1, 4126, None, timestamp),
            (5, None, 4134, "South", None),
            (6, 1, 5001, "1", timestamp),
        ],
    )


def test_attributes_not_produced_by_any_merge_pass_are_stale(spark, tmp_path):
    stale_df = sync_review.stale_attributes(
        spark, create_student_without_school_name(tmp_path)
    )
    assert collect_sorted_rows(stale_df) == [
        (3, 1, 4125, "", 10),
        (5, None, 4134, "South", None),
    ]


def test_run_report_shows_fallback_updating_summary_inserts(spark, tmp_path):
    report_df = sync_review.sync_run_report(
        spark, create_student_without_school_name(tmp_path)
    )
    assert [row for row in collect_sorted_rows(report_df) if any(row[2:])] == [
        ("primary", 4122, 1, 1, 0),
        ("primary", 4123, 1, 0, 1),
        ("primary", 4124, 1, 0, 1),
        ("primary", 4132, 1, 0, 0),
        ("primary", 4134, 1, 1, 0),
        ("summary", 4122, 1, 0, 1),
        ("summary", 4130, 1, 0, 0),
        ("summary", 4132, 1, 0, 1),
    ]


def test_validation_counts_and_lists_every_failed_check_per_row(spark, tmp_path):
    sources = write_tables(
        tmp_path,
        person=[(1, "K1", 1), (2, "K1", None), (3, "k1", 1)],
        person_identity=[(1, 1)],
        enrollment=[(1, 1, "P", october_date(2), october_date(2)), (1, 7, "P")],
        school_calendar=[(1, 101)],
    )
    counts = collect_sorted_rows(validate_sources(spark, sources, tmp_path))
    assert len(counts) == 12
    assert [row for row in counts if any(row[2:])] == [
        ("enrollment", "bad_dates", 2, 1),
        ("enrollment", "unknown_calendar", 2, 1),
        ("person", "no_identity", 3, 1),
        ("person", "shared_number", 3, 2),
    ]
    failing_rows = collect_sorted_rows(
        VersionedTable(spark, str(tmp_path / "failing_rows")).read()
    )
    assert [(check, json.loads(row)) for _, check, row in failing_rows] == [
        ("bad_dates", {"person_id": 1, "calendar_id": 7, "service_type": "P"}),
        ("unknown_calendar", {"person_id": 1, "calendar_id": 7, "service_type": "P"}),
        ("no_identity", {"person_id": 2, "student_number": "K1"}),
        (
            "shared_number",
            {"person_id": 1, "student_number": "K1", "current_identity_id": 1},
        ),
        ("shared_number", {"person_id": 2, "student_number": "K1"}),
    ]
