from collections import Counter
from datetime import datetime
from itertools import product
from random import Random

import pytest

from rollbook.functions.clock import timestamp_ntz_literal
from rollbook.operators.attributes import Field
from rollbook.operators.changes import (
    compare_tables,
    get_recorded_changes,
    revert_changes,
)
from rollbook.operators.merge import MergePass, merge_attributes
from rollbook.operators.row_ids import NUM_ID_BUCKETS, with_ids
from rollbook.sources.scratch import materialize
from tests.support import make_input_df

EARLIER = datetime(2024, 1, 1)
NOW = datetime(2024, 10, 31, 10, 16)
PEOPLE_SCHEMA = "key string, person_id long, owner_id long"
RECORD_SCHEMA = "key string, x string, y string"

# (stored values, incoming values, expected values). A trailing "!" means updated_at is set to NOW.
CASES = [
    ([], ["a"], ["a!"]),
    ([], [None], []),
    ([], [""], ["!"]),
    ([], ["a", "b", "c", "a"], ["a!", "b!", "c!"]),
    (["a"], ["a"], ["a"]),
    (["a"], ["b"], ["b!"]),
    (["a"], [None], ["a"]),
    ([None], ["a"], ["a!"]),
    ([None], [""], [None]),
    ([None], ["", "b"], ["b!"]),
    (["a", "b"], ["b"], ["b!", "b"]),
    (["a"], ["c", "a", "b"], ["b!"]),
    (["c"], ["a", "b"], ["a!"]),
    (["north"], ["North"], ["North!"]),
    (["z"], ["\uff5e", "\U0001f600"], ["\uff5e!"]),
]


@pytest.fixture(scope="module")
def merged_cases(spark):
    stored = [
        (case, value) for case, (values, _, _) in enumerate(CASES) for value in values
    ]
    store_rows = [
        (row_id, case, 1, value, EARLIER, 3)
        for row_id, (case, value) in enumerate(stored)
    ]
    records = [
        (str(case), value)
        for case, (_, values, _) in enumerate(CASES)
        for value in values
    ]
    return merge_attributes(
        make_input_df(spark, "attribute_value", store_rows),
        [
            MergePass(
                "only",
                spark.createDataFrame(records, "key string, x string"),
                [Field(1, "x")],
            )
        ],
        spark.createDataFrame(
            [(str(n), n, n) for n in range(len(CASES))], PEOPLE_SCHEMA
        ),
        "key",
        stamp=timestamp_ntz_literal(NOW),
        district_id=7,
        first_id=100,
    ).collect()


@pytest.mark.parametrize(
    "case", range(len(CASES)), ids=lambda case: str(CASES[case][:2])
)
def test_merge_upserts_expected_values(merged_cases, case):
    rows = [row for row in merged_cases if row.person_id == case]
    actual = [f"{row.value}!" if row.updated_at == NOW else row.value for row in rows]
    assert Counter(actual) == Counter(CASES[case][2])
    for row in rows:
        assert (
            (row.custom_id >= 100)
            == (row.district_id == 7)
            == (row.inserted_by == "only")
        )


def merge_passes_sequentially(store_rows, passes, people):
    table = [
        dict(id=r[0], person=r[1], attribute=r[2], value=r[3], by=None, log=())
        for r in store_rows
    ]
    for name, records, fields in passes:
        inserts = set()
        for (key, person_id, owner_id), field in product(people, fields):
            values = {
                record[field.column] for record in records if record["key"] == key
            } - {None}
            merge_key = (person_id, field.attribute_id)
            matched_rows = [
                row for row in table if (row["person"], row["attribute"]) == merge_key
            ]
            if not matched_rows:
                inserts |= {(owner_id, field.attribute_id, value) for value in values}
            for row in [] if field.insert_only else matched_rows:
                if new_values := values - {row["value"] or ""}:
                    row.update(value=min(new_values), log=(*row["log"], name))
        for owner_id, attribute_id, value in inserts:
            row = dict(
                id=None,
                person=owner_id,
                attribute=attribute_id,
                value=value,
                by=name,
                log=(),
            )
            table.append(row)
    return Counter(tuple(row.values()) for row in table)


@pytest.fixture(scope="module")
def tangle(spark):
    """Merge three overlapping passes on random data where owner_id often differs from person_id."""
    rng, person_ids = Random(5), range(600)
    values = ["a", "b", "c", "", None, None]
    people = [
        (
            rng.choice([f"k{p // 2}"] * 9 + [None]),
            p,
            rng.choice([p, p - 1, p + 2, p - 3, None]),
        )
        for p in person_ids
    ]
    store_rows = [
        (
            n,
            rng.choice([*person_ids, None]),
            rng.choice([1, 2, 3, 4]),
            rng.choice(values),
            EARLIER,
            3,
        )
        for n in range(700)
    ]
    insert_only_field = Field(3, "y", insert_only=True)
    mappings = {
        "one": [Field(1, "x"), insert_only_field],
        "two": [Field(2, "x"), Field(1, "y")],
    }
    mappings["three"] = [insert_only_field, Field(1, "x"), Field(2, "x")]
    passes = [
        (
            name,
            [
                dict(
                    key=f"k{rng.randrange(300)}",
                    x=rng.choice(values),
                    y=rng.choice(values),
                )
                for _ in range(400)
            ],
            fields,
        )
        for name, fields in mappings.items()
    ]
    before_df = make_input_df(spark, "attribute_value", store_rows)
    merged_df = merge_attributes(
        before_df,
        [
            MergePass(n, spark.createDataFrame(rows, RECORD_SCHEMA), f)
            for n, rows, f in passes
        ],
        spark.createDataFrame(people, PEOPLE_SCHEMA),
        "key",
        stamp=timestamp_ntz_literal(NOW),
        first_id=700,
    )
    return (
        before_df,
        materialize(merged_df),
        merge_passes_sequentially(store_rows, passes, people),
    )


def test_multi_pass_merge_matches_sequential_passes(tangle):
    _, merged_df, expected = tangle
    rows = merged_df.collect()
    actual = Counter(
        (None if r.inserted_by else r[0], *r[1:4], r.inserted_by, tuple(r.updated_by))
        for r in rows
    )
    assert actual == expected
    assert len({row.custom_id for row in rows}) == len(rows)


def test_recorded_changes_match_table_diff(tangle):
    before_df, merged_df, _ = tangle
    diff_rows = compare_tables(before_df, merged_df).collect()
    assert sorted(get_recorded_changes(merged_df).collect()) == sorted(diff_rows)


def test_reverting_all_attributes_restores_table_and_is_idempotent(tangle):
    before_df, merged_df, _ = tangle
    reverted_df = revert_changes(revert_changes(merged_df, [1, 2, 3]), [1, 2, 3])
    assert sorted(reverted_df.select(before_df.columns).collect()) == sorted(
        before_df.collect()
    )
    assert get_recorded_changes(reverted_df).isEmpty()


def test_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    df = spark.range(50_000)
    ids = dict(with_ids(df, "new_id", 1000, ["id"]).collect())
    assert dict(with_ids(df.repartition(3), "new_id", 1000, ["id"]).collect()) == ids
    assert len(set(ids.values())) == 50_000
    assert min(ids.values()) >= 1000 and max(ids.values()) < 1000 + 20 * NUM_ID_BUCKETS
