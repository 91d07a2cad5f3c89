import pytest

from rollbook.jobs import maintenance
from rollbook.settings import Settings
from rollbook.sources.tables import VersionedTable
from tests.support import write_tables

SCHOOL, SAME_NAME, ELSEWHERE = 1, 2, 3

# Each case lists one person's rows in ID order and the positions of the rows that cleanup retains.
CASES = {
    "equal copies": ([(SCHOOL, "a")] * 3, [0]),
    "differing values": ([(SCHOOL, "a"), (SCHOOL, "A")], [0, 1]),
    "nulls": ([(SCHOOL, None)] * 2, []),
    "empty text": ([(SCHOOL, "")] * 2, [0]),
    "no current identity": ([(SCHOOL, "a"), (SCHOOL, "a"), (SCHOOL, None)], [0, 1]),
    "another group": (
        [(ELSEWHERE, "a"), (ELSEWHERE, "a"), (ELSEWHERE, None)],
        [0, 1, 2],
    ),
    "attributes of one name": ([(SCHOOL, "a")] * 2 + [(SAME_NAME, "a")] * 2, [0]),
    "one name but no duplicated pair": ([(SCHOOL, "a"), (SAME_NAME, "a")], [0, 1]),
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cleanup"),
        attribute_def=[
            (SCHOOL, "school", "attendance"),
            (SAME_NAME, "school", "attendance"),
            (ELSEWHERE, "route", "transport"),
        ],
        person=[
            (p, None, None if "identity" in case else p) for p, case in enumerate(CASES)
        ],
        person_identity=[(p, p) for p in range(len(CASES))],
        attribute_value=[
            (10 * person_id + position, person_id, *attribute)
            for person_id, (attributes, _) in enumerate(CASES.values())
            for position, attribute in enumerate(attributes)
        ],
    )


def get_retained_ids(rows, case):
    return sorted(
        row.custom_id % 10 for row in rows if row.person_id == list(CASES).index(case)
    )


@pytest.fixture(scope="module")
def cleaned(spark, sources):
    return maintenance.clean_attribute_store(spark, sources).collect()


@pytest.mark.parametrize("case", CASES)
def test_cleanup_retains_expected_rows(cleaned, case):
    assert get_retained_ids(cleaned, case) == CASES[case][1]


def test_attribute_group_is_configurable(spark, sources):
    settings = Settings(attribute_group="transport")
    rows = maintenance.clean_attribute_store(
        spark, sources, settings=settings
    ).collect()
    assert get_retained_ids(rows, "another group") == [0]
    assert get_retained_ids(rows, "equal copies") == [0, 1, 2]


def test_cleanup_is_idempotent_and_writes_sorted_report(spark, messy, tmp_path):
    maintenance.clean_attribute_store(spark, messy, tmp_path)
    assert maintenance.preview_cleanup_deletes(spark, messy, tmp_path).isEmpty()

    assert VersionedTable(spark, str(tmp_path / "duplicate_audit")).read().count() > 0
    details_df = VersionedTable(spark, str(tmp_path / "duplicate_details")).read()
    in_file_order = details_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    sort_keys = [(row.person_id, row.attribute_id) for row in in_file_order]
    assert sort_keys == sorted(sort_keys)
