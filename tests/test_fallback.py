from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

import pytest

from rollbook.errors import DataError
from rollbook.jobs.fallback import primary_fallback_metrics, secondary_fallback_metrics
from rollbook.settings import Settings
from rollbook.sources.tables import VersionedTable
from tests.support import write_tables

AUGUST = date(2024, 8, 20)
SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
OPEN_ENROLLMENT = (SEPTEMBER, None)
BASELINE_METRICS = ("1.50", "40", "96.25%", "3.75%")
DOUBLED_METRICS = ("3.00", "40", "92.50%", "7.50%")


@dataclass
class Case:
    """Test case for a student with no secondary school ID and one summary row per primary school."""

    expected: tuple | None
    enrollments: tuple = (OPEN_ENROLLMENT,)
    days: tuple = ((1, "1"), (2, "0.5"), (40, "0"))
    schools: tuple = ("North",)


CASES = {
    "plain": Case(BASELINE_METRICS),
    "older open enrollment": Case(
        BASELINE_METRICS, enrollments=(OPEN_ENROLLMENT, (AUGUST, None))
    ),
    "closed one with the same start": Case(
        BASELINE_METRICS, enrollments=(OPEN_ENROLLMENT, (SEPTEMBER, OCTOBER))
    ),
    "newer closed enrollment": Case(
        None, enrollments=(OPEN_ENROLLMENT, (OCTOBER, OCTOBER))
    ),
    "no start": Case(None, enrollments=((None, None),)),
    "tied enrollments": Case(
        DOUBLED_METRICS, enrollments=(OPEN_ENROLLMENT, OPEN_ENROLLMENT)
    ),
    "two reconciled rows": Case(DOUBLED_METRICS, schools=("North", "South", "East")),
    "lost in reconciliation": Case(None, schools=("North", "North")),
    "no primary school either": Case(BASELINE_METRICS, schools=(None,)),
    "only null absences": Case((None, "40", None, None), days=((40, None),)),
    "only day zero": Case(("1.00", "0", None, None), days=((0, "1"),)),
    "minutes for days": Case(("390.00", "2", None, None), days=((2, "390"),)),
    "only the absence share overflows": Case(
        ("-1.00", "1", "200.00%", None), days=((1, "-1"),)
    ),
    "both halves round up": Case(
        ("0.01", "40", "99.98%", "0.03%"), days=((40, "0.01"),)
    ),
    "just under a half": Case(
        ("5000.00", "*", "100.00%", "0.00%"), days=((10**8 + 1, "5000"),)
    ),
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    summary_rows = []
    enrollment_rows = []
    daily_rows = []
    for person_id, (student_number, case) in enumerate(CASES.items()):
        for day, school in enumerate(case.schools, 1):
            summary_rows.append(
                (student_number, "Ames", "Kit", school, 101, date(2024, 9, day))
            )
        enrollment_rows += [
            (person_id, 1, kind, *dates) for dates in case.enrollments for kind in "PS"
        ]
        for day_no, absence in case.days:
            daily_values = (
                day_no,
                absence and Decimal(absence),
                AUGUST,
                datetime(2024, 10, 1),
            )
            daily_rows.append((person_id, student_number, 1, "West", *daily_values))
    return write_tables(
        tmp_path_factory.mktemp("fallback"),
        attendance_summary=summary_rows,
        enrollment=enrollment_rows,
        daily_absence=daily_rows,
    )


@pytest.fixture(scope="module")
def metrics(spark, sources):
    return secondary_fallback_metrics(spark, sources, sources / "target").collect()


@pytest.mark.parametrize("case", CASES)
def test_secondary_fallback_returns_expected_metrics(metrics, case):
    expected = CASES[case].expected
    assert [row[5:] for row in metrics if row.student_number == case] == [
        expected
    ] * bool(expected)


def test_primary_fallback_applies_only_when_school_name_is_null(spark, sources):
    rows = primary_fallback_metrics(spark, sources).collect()
    assert [(row[1], *row[5:]) for row in rows] == [
        ("no primary school either", *BASELINE_METRICS[:3])
    ]


def test_unformattable_metrics_are_reported(spark, sources, metrics):
    report_rows = (
        VersionedTable(spark, str(sources / "target/unfit_figures")).read().collect()
    )
    assert {
        (row.student_number, row.attribute_id, row.problem) for row in report_rows
    } == {
        ("only day zero", 4127, "zero_divisor"),
        ("minutes for days", 4127, "overflow"),
        ("only the absence share overflows", 4127, "overflow"),
        ("just under a half", 4129, "star"),
    }


def test_strict_mode_raises_on_unformattable_metrics(spark, sources):
    with pytest.raises(DataError, match="attribute 4127"):
        secondary_fallback_metrics(spark, sources, settings=Settings(strict=True))
