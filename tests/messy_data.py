"""Synthetic test data for a small district with a high rate of data quality issues.

Values are sampled from small pools, so ties, duplicates and key collisions are frequent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

PERSON_IDS = range(1, 91)
STUDENT_NUMBERS = [f"K{n}" for n in range(1, 71)]
MALFORMED_STUDENT_NUMBERS = ["k1", "K2 ", " K3", "", "PENDING", None]
CALENDAR_IDS = [1, 2, 3]
LAST_NAMES = [
    "Ames",
    "ames ",
    "Amés",
    "Aames",
    "Ame",
    "Mase",
    "O'Neil, Jr",
    "𠮷田",
    "吉田",
    "",
    None,
]
FIRST_NAMES = ["Kit", " kit", "Ümit", "Robin", None]
SCHOOLS = [
    "North",
    "North",
    "South",
    "north ",
    "Central",
    'Öst "B", annex',
    "",
    None,
    None,
    None,
]
PROGRAMS = (
    ["Academy"] * 4 + ["Campus"] * 4 + ["ACADEMY ", "Central", "Other", None, None]
)
RATIOS = [
    "0",
    "0.1",
    "0.1",
    "0.12345",
    "0.25",
    "0.5",
    "1",
    "-0.00004",
    "-1",
    "9.99995",
    None,
]
DAYS = ["0", "0.5", "1.005", "9", "12.5", "-0.004", "9999.995", None]
ABSENCES = ["0", "0", "0", "1", "1", "1", "1", "1", "0.5", "0.3333"]
ATTRIBUTE_VALUES = [
    *[
        "North",
        "north",
        "Central",
        "Central",
        "",
        " ",
        None,
        None,
        "1",
        "2",
        "101",
        "007",
        "*",
    ],
    *[
        "12.50",
        "9.00",
        "8.99",
        "9.00\n",
        "1,50",
        "10.00%",
        "-0.50%",
        "١٢",
        "09/10/2024",
    ],
    *["02/30/2024", "12/31/1899", 'say "hi",\r\nthen\rgo\n', "back\\slash", "#1"],
]
LETTER_ATTRIBUTE_IDS = [*range(4122, 4133), 4134, 4539]
FIRST_DAY = date(2024, 9, 20)


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "attendance_summary": _generate_summary_rows(rng),
        "summary_history": [
            (
                *row,
                snapshot_date,
                datetime(2024, 10, 25) + timedelta(hours=rng.randrange(99)),
            )
            for snapshot_date in (
                date(2024, 10, 10),
                date(2024, 10, 17),
                date(2024, 10, 24),
            )
            for row in _generate_summary_rows(rng)
        ],
        "daily_absence": _generate_daily_rows(rng),
        "enrollment": _with_duplicates(
            rng, [_generate_enrollment_row(rng) for _ in range(900)]
        ),
        "person": [
            (
                p,
                _maybe_edge_case(
                    rng, f"K{p}", STUDENT_NUMBERS + MALFORMED_STUDENT_NUMBERS
                ),
                _maybe_edge_case(rng, 1000 + p, _IDENTITY_IDS),
            )
            for p in PERSON_IDS
        ],
        "person_identity": [
            (
                base + p,
                _maybe_edge_case(rng, p, [*PERSON_IDS[:9], None, 999]),
                *_random_names(rng),
            )
            for base in (1000, 2000)
            for p in PERSON_IDS
        ],
        "attribute_value": _generate_attribute_rows(rng),
        "attribute_def": [
            *(
                (attribute_id, f"field_{attribute_id}", "attendance")
                for attribute_id in LETTER_ATTRIBUTE_IDS
            ),
            (4133, None, "attendance"),
            (4540, "field_4134", "attendance"),
            (4541, "unused", "attendance"),
            (5001, "home_calendar", "registration"),
            (7100, "plan", "Attendance "),
            (7200, None, None),
        ],
        "district": [(7,)],
        "school_calendar": [
            (1, 101, "North", "high"),
            (2, 101, "North", "high"),
            (3, None, ""),
        ],
    }


_IDENTITY_IDS = [*range(1001, 1010), None, 5]


def _maybe_edge_case(rng: Random, default, edge_cases: list, odd_share: float = 0.25):
    return rng.choice(edge_cases) if rng.random() < odd_share else default


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _random_names(rng: Random) -> tuple:
    return rng.choice(LAST_NAMES), rng.choice(FIRST_NAMES)


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _random_slot(rng: Random, schools: list) -> tuple:
    return (
        rng.choice(schools),
        rng.choice([101, 102, 901, 1234, -100, None, None]),
        rng.choice([date(2024, 9, 10), date(2024, 10, 1), date(2024, 10, 15), None]),
        _to_decimal(rng.choice(RATIOS)),
        _to_decimal(rng.choice(DAYS)),
        rng.choice([0, 40, 40, 1000, None]),
    )


def _generate_summary_rows(rng: Random) -> list:
    rows = []
    for student_number in STUDENT_NUMBERS + MALFORMED_STUDENT_NUMBERS:
        names = _random_names(rng)
        for _ in range(
            40
            if student_number in ("PENDING", "K1")
            else rng.choice([0, 1, 1, 1, 2, 3, 5])
        ):
            row_names = _maybe_edge_case(rng, names, [_random_names(rng)])
            rows.append(
                (
                    student_number,
                    *row_names,
                    *_random_slot(rng, SCHOOLS),
                    *_random_slot(rng, PROGRAMS),
                )
            )
    return _with_duplicates(rng, rows)


def _generate_daily_rows(rng: Random) -> list:
    def maybe_corrupt(default, *edge_cases):
        return _maybe_edge_case(rng, default, list(edge_cases), odd_share=0.03)

    rows = []
    for person_id in PERSON_IDS:
        for calendar_id in rng.sample([*CALENDAR_IDS, 99], rng.choice([1, 2])):
            school = rng.choice(SCHOOLS + PROGRAMS)
            for day in range(1, rng.choice([2, 20, 36])):
                school_date = FIRST_DAY + timedelta(days=day)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                    load_date = school_date + timedelta(
                        days=rng.choice([0, 0, 0, 7, 8, 20])
                    )
                    rows.append(
                        (
                            maybe_corrupt(person_id, None, 1),
                            maybe_corrupt(f"K{person_id}", *MALFORMED_STUDENT_NUMBERS),
                            maybe_corrupt(calendar_id, None),
                            maybe_corrupt(school, *SCHOOLS),
                            maybe_corrupt(day, 0, 0, -3, 1000, None),
                            _to_decimal(
                                maybe_corrupt(
                                    rng.choice(ABSENCES), "-1", "390", "99999", None
                                )
                            ),
                            maybe_corrupt(
                                school_date, FIRST_DAY, date(1969, 12, 31), None
                            ),
                            datetime(
                                load_date.year,
                                load_date.month,
                                load_date.day,
                                rng.choice([0, 23]),
                            ),
                        )
                    )
    return _with_duplicates(rng, rows)


def _generate_enrollment_row(rng: Random) -> tuple:
    start_date = FIRST_DAY + timedelta(days=rng.choice([-400, -5, 5, 5, 11, 12, 25]))
    return (
        _maybe_edge_case(rng, rng.choice(PERSON_IDS), [1, None], odd_share=0.1),
        _maybe_edge_case(rng, rng.choice(CALENDAR_IDS), [99, None], odd_share=0.1),
        _maybe_edge_case(rng, rng.choice("PS"), ["p", "S ", "N", None], odd_share=0.1),
        _maybe_edge_case(rng, start_date, [date(1960, 1, 1), None], odd_share=0.1),
        _maybe_edge_case(
            rng,
            None,
            [start_date + timedelta(days=days) for days in (-1, 0, 5, 9, 30)],
            0.4,
        ),
    )


def _generate_attribute_rows(rng: Random) -> list:
    rows = [
        (
            _maybe_edge_case(rng, rng.choice(PERSON_IDS), [1, 2, 999, None]),
            _maybe_edge_case(
                rng,
                rng.choice(LETTER_ATTRIBUTE_IDS),
                [4133, 4134, 4540, 5001, 5002, 7100, 8, None],
            ),
            rng.choice(ATTRIBUTE_VALUES),
        )
        for _ in range(900)
    ]
    for person_id in PERSON_IDS[::2]:
        rows += [
            (person_id, 4130, rng.choice(["101", "007", "7"])),
            (person_id, 4123, "12.50"),
        ]
        rows += [(person_id, 4134, rng.choice(ATTRIBUTE_VALUES))]
    timestamps = [
        datetime(2024, 9, 1, 7),
        datetime(2024, 10, 31, 10, 16),
        datetime(2025, 1, 1),
        None,
    ]
    return [
        (10 + 3 * i, *row, rng.choice(timestamps), rng.choice([7, 3, None]))
        for i, row in enumerate(_with_duplicates(rng, _with_duplicates(rng, rows)))
    ]
