"""All chats and tools in these tests are synthetic."""

import json
import random

import pytest

from rollbook.llm.json_schema import (
    to_canonical_json,
    check_supported,
    parse,
    find_violations,
)
from rollbook.llm.tool_calls import format_chats, link_tool_calls
from tests.llm.support import with_conflicting_columns
from tests.support import written_plans

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, "
        "name string, arguments string, depends_on array<string>>>, tool_call_id string",
    )


def call(call_id, *depends_on, tool="add", arguments='{"n": 1}'):
    return call_id, tool, arguments, list(depends_on)


def tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def test_canonical_json_normalizes_equivalent_values():
    value = parse(' {"b": [1.0, 2e1, 0.5], "a": "\\u00e9\\n"} ')
    assert to_canonical_json(value) == '{"a":"é\\n","b":[1,20,0.5]}'


@pytest.mark.parametrize(
    "text", ["", "{", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"']
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"], "minLength": 3}, []),
        (1, {"enum": [True, "1"]}, ["$: enum"]),
        (1, {"const": 1.0, "exclusiveMinimum": 1}, ["$: exclusiveMinimum"]),
        ("ab", {"anyOf": [{"pattern": "^b"}, {"maxLength": 1}]}, ["$: anyOf"]),
        (
            [1, "x"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$: maxItems", "$[1]: type"],
        ),
        ({"b": 1}, {"required": ["a"]}, ["$: required"]),
        ({"b": 1}, {"additionalProperties": False}, ["$.b: not allowed"]),
    ],
)
def test_reports_schema_violations(value, schema, expected):
    assert list(find_violations(value, schema)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_supported({"properties": {"a": {"oneOf": []}}})


def test_formats_example_conversation(spark):
    rows = [
        tool_result_message(1, 2, "late", "3"),
        (1, 4, "assistant", "Three.", None, None),
        tool_call_message(
            1, 1, call("late", "early", arguments='{ "z": 0, "n": 2.0 }'), call("early")
        ),
        (1, 0, "user", "Sum?", None, None),
        tool_result_message(1, 3, "early", "1"),
    ]
    with written_plans() as plans:
        (row,) = format_chats(make_messages_df(spark, rows), TOOLS).collect()
    assert "strategy=shuffle_hash" in plans[-1]
    assert (row.n_calls, row.valid) == (2, True)
    assert row.json == (
        '{"messages":[{"content":"Sum?","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"n":1},"id":"early","name":"add"},'
        '{"arguments":{"n":2,"z":0},"id":"late","name":"add"}]},'
        '{"content":"1","role":"tool","tool_call_id":"early"},'
        '{"content":"3","role":"tool","tool_call_id":"late"},'
        '{"content":"Three.","role":"assistant"}]}'
    )


def test_call_order_matches_reference_topological_sort(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(40):
        call_ids = [str(i) for i in range(8)]
        calls = [
            call(str(i), *rng.sample(call_ids[:i], rng.randint(0, i) // 2))
            for i in range(8)
        ]
        rng.shuffle(calls)
        rows.append(tool_call_message(conv_id, 0, *calls))
        ordered_ids = expected[conv_id] = []
        for _ in calls:
            ordered_ids.append(
                next(
                    c[0]
                    for c in calls
                    if c[0] not in ordered_ids and set(c[3]) <= set(ordered_ids)
                )
            )
    for row in format_chats(make_messages_df(spark, rows), TOOLS).collect():
        actual_calls = json.loads(row.json)["messages"][0]["tool_calls"]
        assert [tool_call["id"] for tool_call in actual_calls] == expected.pop(
            row.conv_id
        )
    assert not expected


def test_reports_each_fault_type(spark):
    cases = [
        ([call("a", tool="other")], ["a: unknown_tool"]),
        ([call("a", arguments="[" * 100_000)], ["a: malformed_arguments"]),
        ([call("a", arguments='{"n": "1"}')], ["a: invalid_arguments ($.n: type)"]),
        ([call("a"), call("a")], ["a: duplicate_id"]),
        ([call("a"), call("b")], ["b: missing_result"]),
        ([call("a", "nobody", None)], ["a: unknown_dependency"]),
        ([call("a", "a")], ["a: dependency_cycle"]),
        ([call("a", "z")], ["a: depends_on_later_turn"]),
        (
            [call("a"), None],
            [": unknown_tool", ": malformed_arguments", ": missing_id"],
        ),
    ]
    rows = [tool_result_message(-1, 0, "a"), tool_call_message(-1, 1, call("a"))]
    for conv_id, (calls, _) in enumerate(cases):
        rows += [
            tool_call_message(conv_id, 0, *calls),
            tool_result_message(conv_id, 1, "a"),
        ]
        rows += [
            tool_call_message(conv_id, 2, call("z", "a")),
            tool_result_message(conv_id, 3, "z"),
        ]
    actual = [
        row.faults
        for row in sorted(format_chats(make_messages_df(spark, rows), TOOLS).collect())
    ]
    assert actual == [["a: result_before_call"], *(faults for _, faults in cases)]


def test_excludes_invalid_messages_and_counts_duplicates_once(spark):
    long_text = "x" * 1_000_000
    rows = [
        tool_call_message(1, 0, call("a")),
        tool_result_message(1, 1, "a", long_text),
        (1, 2, None, "", None, None),
    ] * 2
    rows += [
        tool_result_message(1, 3, "a"),
        tool_result_message(1, 4, "b"),
        tool_result_message(1, 5, None),
        tool_result_message(1, None, "a"),
    ]
    rows += [
        (2, 0, "user", "one", None, None),
        (2, 0, "user", "two", None, None),
        (None,) * 6,
    ]
    messages = with_conflicting_columns(
        make_messages_df(spark, rows), "id", "rank", "reason", "json"
    )
    reason_counts = (
        link_tool_calls(messages).groupBy("set_aside").count().dropna().collect()
    )
    assert dict(reason_counts) == dict(
        duplicate_result=1, orphan_result=2, unplaced=2, duplicate_turn=1
    )
    parts = {
        (row.conv_id, row.part): row for row in format_chats(messages, TOOLS).collect()
    }
    excluded_counts = {key: row.n_set_aside for key, row in parts.items()}
    assert excluded_counts == {(1, 0): 3, (1, None): 1, (2, 0): 1, (None, None): 1}
    assert [m["content"] for m in json.loads(parts[1, 0].json)["messages"]] == [
        None,
        long_text,
        "",
    ]
    assert format_chats(make_messages_df(spark, []), TOOLS).collect() == []


def test_splitting_long_conversation_keeps_results_with_their_calls(spark):
    rows = [
        tool_call_message(1, i, call(str(i), *[str(i - 1)] * (i > 0)))
        for i in range(500)
    ]
    rows += [tool_result_message(1, 999 - i, str(i)) for i in range(500)]
    parts = sorted(
        format_chats(make_messages_df(spark, rows), TOOLS, turns_per_part=100).collect()
    )
    assert [row.part for row in parts] == [0, 1, 2, 3, 4]
    assert all(row.n_calls == 100 and row.valid for row in parts)
