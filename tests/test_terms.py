from dataclasses import replace
from datetime import datetime

import pytest

from rollbook.cli import run_command
from rollbook.errors import RollbookError
from rollbook.jobs.run import JobRun
from rollbook.jobs.terms import close_term
from rollbook.sources.tables import VersionedTable
from tests.support import TRIAL_SETTINGS, write_tables

EARLIER = datetime(2024, 9, 1)
STAMP = datetime(2024, 10, 31, 10, 16)
LETTER_ROWS = [
    (1, 1, 4132, "1", EARLIER, 7),
    (2, 2, 4132, "1 ", EARLIER, 7),
    (3, None, 4132, None, None, None),
    (4, 1, 4122, "5.00%", EARLIER, 7),
    (5, 1, 4539, None, EARLIER, 7),
]
OTHER_ROWS = [(6, 1, 4133, "1", EARLIER, 7), (7, 1, None, "1", EARLIER, 7)]
EXPECTED_CLOSED_ROWS = [
    *(("archive", *row) for row in LETTER_ROWS),
    *(
        ("live", *row)
        for row in [(1, 1, 4132, "2", STAMP, 7), *LETTER_ROWS[1:3], *OTHER_ROWS]
    ),
]


@pytest.fixture
def sources(tmp_path):
    return write_tables(
        tmp_path / "sources",
        attribute_value=LETTER_ROWS + OTHER_ROWS,
        attendance_summary=[
            {"student_number": "K9", "p_school": "North", "s_school_id": 5}
        ],
        person=[(9, "K9", 9)],
        person_identity=[(9, 9)],
    )


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def test_close_term_rerun_writes_no_new_files(spark, sources, target):
    assert (
        sorted(close_term(spark, sources, target, TRIAL_SETTINGS).collect())
        == EXPECTED_CLOSED_ROWS
    )
    paths_before = set(target.rglob("*"))
    next_day_settings = replace(TRIAL_SETTINGS, run_time=datetime(2024, 11, 1))
    assert (
        sorted(close_term(spark, sources, target, next_day_settings).collect())
        == EXPECTED_CLOSED_ROWS
    )
    assert set(target.rglob("*")) == paths_before


def test_failure_after_archiving_loses_no_rows(spark, sources, target):
    def raise_os_error(*_):
        raise OSError("connection lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(JobRun, "publish_store", raise_os_error)
        close_term(spark, sources, target, TRIAL_SETTINGS)
    assert (
        sorted(VersionedTable(spark, f"{target}/term_archive/term-1").read().collect())
        == LETTER_ROWS
    )
    assert VersionedTable(spark, f"{target}/attribute_value").read().count() == 7
    assert (
        sorted(close_term(spark, sources, target, TRIAL_SETTINGS).collect())
        == EXPECTED_CLOSED_ROWS
    )


@pytest.mark.parametrize(
    "later",
    [
        {"closing_term": "2", "next_term": "3"},
        {"school_year": "25/26"},
        {"closing_term": "1 "},
    ],
)
def test_each_term_is_archived_separately(spark, sources, target, tmp_path, later):
    archive_dir = str(tmp_path / "elsewhere")
    close_term(spark, sources, target, archive=archive_dir)
    result_df = close_term(spark, sources, target, archive=archive_dir, **later)
    assert sorted(
        row.custom_id for row in result_df.filter("place = 'archive'").collect()
    ) == [1, 2, 3]
    assert (
        sorted(VersionedTable(spark, f"{archive_dir}/term-1").read().collect())
        == LETTER_ROWS
    )


def test_close_term_rerun_preserves_rows_synced_for_new_term(spark, sources, target):
    common_args = ["--sources", str(sources), "--target", str(target)]
    run_command(["close_term", *common_args], spark)
    run_command(["sync_summary_attributes", *common_args, "--current-term", "2"], spark)
    inserted_df = run_command(["close_term", *common_args], spark).filter(
        "person_id = 9"
    )
    assert sorted(inserted_df.select("place", "attribute_id", "value").collect()) == [
        ("live", 4131, "5"),
        ("live", 4132, "2"),
        ("live", 4134, "North"),
    ]


def test_rejects_next_term_equal_to_closing_term(spark, sources):
    with pytest.raises(RollbookError, match="cannot follow itself"):
        close_term(spark, sources, next_term="1")
