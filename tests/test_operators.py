"""Test the general-purpose operators against brute-force reference results."""

from datetime import date
from itertools import pairwise, product
from random import Random

from pyspark.sql import functions as F

from rollbook.operators.components import connected_components
from rollbook.operators.joins import sliced_join
from rollbook.operators.near_text import match_within_one_edit
from rollbook.operators.spans import merge_spans
from rollbook.sources.scratch import materialize


def test_connected_components_converges_quickly_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(range(-250, 250)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2999)),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)),
        (9000, 9000),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    materialize_calls = []

    def materialize_spy(df):
        materialize_calls.append(df)
        return materialize(df)

    edges_df = spark.createDataFrame([*edges, (1, None)], "a long, b long")
    components_df = connected_components(edges_df, materialize_spy)
    assert sorted(components_df.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
    assert len(materialize_calls) <= 12


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_fuzzy_match_returns_exactly_the_pairs_within_one_code_point_edit(spark):
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("aéè𠮷", repeat=length)
    ]
    rows = [(1, text) for text in [*texts, *texts, None]] + [(2, "a"), (None, "a")]
    texts_df = spark.createDataFrame(rows, "block int, text string")
    expected = [(1, a, b, edit_distance(a, b)) for a, b in product(texts, texts)]
    expected.append((2, "a", "a", 0))
    actual = match_within_one_edit(texts_df, texts_df, ["block"], "text").collect()
    assert sorted(actual) == sorted(pair for pair in expected if pair[3] <= 1)


def test_fuzzy_match_counts_edits_at_end_of_long_string(spark):
    prefix = "ab" * 400
    left_df = spark.createDataFrame([(1, prefix + "xy")], "block int, text string")
    right_df = spark.createDataFrame(
        [(1, prefix + suffix) for suffix in ("x", "yx", "zz")], left_df.schema
    )
    assert [
        row[2:]
        for row in match_within_one_edit(left_df, right_df, ["block"], "text").collect()
    ] == [(prefix + "x", 1)]


def test_merge_spans_combines_adjacent_ranges_and_preserves_gaps(spark):
    def jan_date(day):
        return day and date(2024, 1, day)

    ranges = [(1, 9), (2, 3), (2, 3), (10, 11), (13, 13), (12, 11), (None, 12)]
    ranges += [(20, None), (25, 26)]
    rows = [(1, jan_date(start), jan_date(end)) for start, end in ranges] + [
        (2, jan_date(1), date.max)
    ]
    spans_df = merge_spans(
        spark.createDataFrame(rows, "k int, a date, b date"), ["k"], "a", "b"
    )
    assert sorted(spans_df.collect()) == [
        (1, jan_date(1), jan_date(11), 4),
        (1, jan_date(13), jan_date(13), 1),
        (1, jan_date(20), None, 2),
        (2, jan_date(1), date.max, 1),
    ]


def test_sliced_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = spark.range(3000).selectExpr(
        "IF(id < 2900, 0, nullif(id, 2999)) AS k", "id AS a"
    )
    right_df = spark.range(3000).selectExpr(
        "IF(id < 2000, 0, nullif(id, 2999)) AS k", "id AS b"
    )
    joined_df = sliced_join(left_df, right_df, ["k"])

    checksum_exprs = ["count(*)", "bit_xor(xxhash64(k, a, b))"]
    expected = left_df.join(right_df, "k").selectExpr(*checksum_exprs).first()
    assert joined_df.selectExpr(*checksum_exprs).first() == expected
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 0.4 * expected[0]
