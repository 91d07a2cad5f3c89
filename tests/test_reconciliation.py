from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from rollbook.plans import summary
from rollbook.plans.promotion import promote_secondary
from rollbook.settings import Programs
from tests.support import make_input_df


def slot(school, school_id, nine_date=None, pct=None):
    return (school, school_id, nine_date, pct and Decimal(pct), Decimal(1), 40)


def with_central_name(program):
    return ("Central", *program[1:])


EMPTY_SLOT = (None,) * 6
NORTH = slot("North", 101, date(2024, 9, 10))
SOUTH = slot("South", 102, date(2024, 10, 1))
EAST = slot("East", 103, date(2024, 10, 15))
NORTH_REENROLLMENT = slot("North", 101, date(2024, 9, 20))
ACADEMY = slot("Academy", 901, pct="0.10")
CAMPUS = slot("Campus", 902, pct="0.25")

# Student number -> (input rows, expected rows). Each row is a primary slot + a secondary slot.
CASES = {
    "single row": ([NORTH + ACADEMY], [NORTH + ACADEMY]),
    "no ids": ([slot("North", None) + slot("Academy", None)], []),
    "unusable rows make no conflict": (
        [NORTH + EMPTY_SLOT, EMPTY_SLOT + EMPTY_SLOT],
        [NORTH + EMPTY_SLOT],
    ),
    "two primaries": ([NORTH + EMPTY_SLOT, SOUTH + EMPTY_SLOT], [SOUTH + EMPTY_SLOT]),
    "three primaries": (
        [NORTH + EMPTY_SLOT, SOUTH + EMPTY_SLOT, EAST + EMPTY_SLOT],
        [SOUTH + EMPTY_SLOT, EAST + EMPTY_SLOT],
    ),
    "own school is no rival": (
        [NORTH + EMPTY_SLOT, NORTH_REENROLLMENT + EMPTY_SLOT, EAST + EMPTY_SLOT],
        [EAST + EMPTY_SLOT],
    ),
    "tied dates": ([NORTH + EMPTY_SLOT, slot("South", 102, NORTH[2]) + EMPTY_SLOT], []),
    "null date": ([slot("North", 101) + EMPTY_SLOT, SOUTH + EMPTY_SLOT], []),
    "exact copies": ([NORTH + EMPTY_SLOT, NORTH + EMPTY_SLOT], []),
    "two programs": (
        [NORTH + ACADEMY, NORTH + CAMPUS],
        [NORTH + with_central_name(ACADEMY)],
    ),
    "tied shares": ([NORTH + ACADEMY, NORTH + slot("Campus", 902, pct="0.10")], []),
    "unlisted program": ([NORTH + ACADEMY, NORTH + slot("Other", 903, pct="0.30")], []),
    "promotion": (
        [EMPTY_SLOT + ACADEMY, EMPTY_SLOT + CAMPUS],
        [with_central_name(CAMPUS) + with_central_name(ACADEMY)],
    ),
    "two primaries and two programs": (
        [NORTH + ACADEMY, NORTH + CAMPUS, SOUTH + ACADEMY, SOUTH + CAMPUS],
        [
            SOUTH + ACADEMY,
            SOUTH + CAMPUS,
            NORTH + with_central_name(ACADEMY),
            SOUTH + with_central_name(ACADEMY),
        ],
    ),
    "primary on one program row": (
        [NORTH + ACADEMY, EMPTY_SLOT + CAMPUS],
        [
            NORTH + with_central_name(ACADEMY),
            with_central_name(CAMPUS) + with_central_name(ACADEMY),
        ],
    ),
    None: ([NORTH + EMPTY_SLOT, NORTH + EMPTY_SLOT, SOUTH + EMPTY_SLOT],) * 2,
}


@pytest.fixture(scope="module", params=[summary.reconciled, summary.condensed])
def outcome(spark, request):
    rows = [
        (case, "Ames", "Kit", *slots)
        for case, (input_rows, _) in CASES.items()
        for slots in input_rows
    ]
    extracted_df = summary.filter_usable_rows(
        make_input_df(spark, "attendance_summary", rows)
    )
    return request.param(extracted_df, Programs()).collect()


@pytest.mark.parametrize("case", CASES)
def test_reconciliation_returns_expected_rows(outcome, case):
    assert Counter(row[3:] for row in outcome if row[0] == case) == Counter(
        CASES[case][1]
    )


def reconcile_brute_force(rows, programs):
    reconciled_rows = set()
    merged_name = programs.merged_name
    for a, b in product(rows, rows):
        if a[0] != b[0]:
            continue
        if None not in (a[3], b[3], a[5], b[5]) and a[3] != b[3] and a[5] > b[5]:
            reconciled_rows.add(a)
        if (
            a[9] != b[9]
            and {a[9], b[9]} <= set(programs.names)
            and None not in (a[12], b[12])
        ):
            if a[3] is not None and a[12] < b[12]:
                reconciled_rows.add((*a[:9], merged_name, *a[10:]))
            if a[3] is None and a[12] > b[12]:
                reconciled_rows.add(
                    (*a[:3], merged_name, *a[10:], merged_name, *b[10:])
                )
    return reconciled_rows


@pytest.mark.parametrize(
    "programs", [Programs(), Programs(("Academy", "Campus", "O'Hare"), "Hub")]
)
def test_hot_key_reconciliation_matches_brute_force(spark, programs):
    # Use few distinct slots so that the same slot occurs under several programs, and rows that
    # already have the merged name collide with promoted rows.
    rng = Random(3)

    def random_slot(schools):
        day = rng.choice([1, 2])
        pct = rng.choice(["0.1", "0.2", "0.3", "0.4", None])
        return slot(rng.choice(schools), 900, date(2024, 9, day), pct)

    rows = [
        (
            f"K{rng.randrange(12)}",
            rng.choice(["Ames", None]),
            "Kit",
            *random_slot([None, None, "North", programs.merged_name]),
            *random_slot([*programs.names, programs.merged_name]),
        )
        for _ in range(400)
    ]
    extracted_df = make_input_df(spark, "attendance_summary", rows)
    expected = reconcile_brute_force(rows, programs)

    reconciled_rows = summary.reconciled(extracted_df, programs).collect()
    assert Counter(map(tuple, reconciled_rows)) == Counter(expected)

    condensed_df = summary.condensed(extracted_df, programs)
    condensed_rows = set(map(tuple, condensed_df.collect()))
    assert condensed_rows < expected
    for column in range(1, 15):
        assert {(row[0], row[column]) for row in condensed_rows} == {
            (r[0], r[column]) for r in expected
        }


def test_reconciled_includes_pairs_omitted_by_condensed(spark):
    programs = Programs(("A", "B", "C"))
    promotable_rows = [
        EMPTY_SLOT + slot("A", 1, pct="0.5"),
        EMPTY_SLOT + slot("C", 2, pct="0.5"),
    ]
    partner_rows = [NORTH + slot("C", 3, pct="0.1"), NORTH + slot("B", 4, pct="0.1")]
    rows = [("K1", "Ames", "Kit", *slots) for slots in promotable_rows + partner_rows]
    extracted_df = make_input_df(spark, "attendance_summary", rows)
    condensed_df = summary.condensed(extracted_df, programs)
    reconciled_df = summary.reconciled(extracted_df, programs)
    assert (
        condensed_df.count()
        < reconciled_df.count()
        == len(reconcile_brute_force(rows, programs))
    )


def test_condensed_size_is_linear_for_placeholder_student_number(spark):
    row_count = 20_000
    rows = [
        (
            "PENDING",
            "Ames",
            "Kit",
            *EMPTY_SLOT,
            *slot(["Academy", "Campus"][n % 2], 900, pct=f"{n}e-6"),
        )
        for n in range(row_count)
    ]
    extracted_df = make_input_df(spark, "attendance_summary", rows)
    condensed_df = summary.condensed(extracted_df, Programs())
    assert condensed_df.count() < 2 * row_count
    pairs_df = promote_secondary(extracted_df, summary.STUDENT_KEY, Programs())
    assert pairs_df.count() == (row_count // 2) ** 2


def test_consolidation_returns_one_row_per_student_without_dropping_any(spark):
    expected = {
        "three primaries": EAST + EMPTY_SLOT,
        "tied dates": NORTH + EMPTY_SLOT,
        "exact copies": NORTH + EMPTY_SLOT,
        "unlisted program": NORTH + with_central_name(ACADEMY),
        "promotion": with_central_name(CAMPUS) + with_central_name(ACADEMY),
        "primary on one program row": NORTH + with_central_name(ACADEMY),
    }
    rows = [
        (case, "Ames", "Kit", *slots) for case in expected for slots in CASES[case][0]
    ]
    result_df = summary.consolidate_student_rows(
        make_input_df(spark, "attendance_summary", rows), "Central"
    )
    assert sorted((row[0], row[3:]) for row in result_df.collect()) == sorted(
        expected.items()
    )
