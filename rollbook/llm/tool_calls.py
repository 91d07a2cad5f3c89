"""Format tool-use chats: link calls to results, sort and validate them, and serialize to JSON.

The input has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, and

- ``tool_calls``: a list of ``id``, ``name``, ``arguments`` (JSON text) and ``depends_on`` (the ids
  of calls whose results this one needs);
- ``tool_call_id``: the call that a message with the role ``tool`` responds to.

Calls, results and dependencies are hash-joined on conversation and call id. Those joins carry only
ids; texts and arguments are joined back at the end. No step collects more of a conversation than
one part of ``turns_per_part`` turns.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.json_schema import (
    Schema,
    to_canonical_json,
    check_supported,
    parse,
    find_violations,
)
from rollbook.llm.runtime import workspace
from rollbook.operators.groups import first_per_key, union_all
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch

MESSAGE_COLUMNS = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
TURNS_PER_PART = 512

_CHAT_RECORD_TYPE = pa.struct(
    {"json": pa.string(), "n_calls": pa.int64(), "faults": pa.list_(pa.string())}
)


def link_tool_calls(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and give each a ``placed_at`` turn or a ``set_aside`` rejection reason.

    A call id belongs to the first call that uses it in the conversation, and its first result is
    placed at that call's turn. When non-result messages share a turn, the one with the lowest hash
    is kept. The rest are rejected as ``unplaced`` (null conversation or turn), ``duplicate_turn``,
    ``duplicate_result`` or ``orphan_result``.

    ``links`` has an entry for each of a placed message's calls: its ``slot`` in ``tool_calls``,
    whether it ``owns_id``, its ``result_turn``, and the turn and slot of the calls it ``needs``.
    """
    digest = F.unhex(F.sha1(F.to_json(F.struct(*MESSAGE_COLUMNS))))
    hashed = messages.select(*MESSAGE_COLUMNS, digest.alias("digest"))
    with workspace(messages.sparkSession) as materialize:
        placements = scratch.materialize(
            _resolve_placements(materialize(_build_message_index(hashed)))
        )
    return (
        first_per_key(hashed, ["digest"], ["turn"])
        .join(placements, "digest")
        .drop("digest")
    )


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Serialize chats to one row per ``conv_id`` and ``part`` (``turn DIV turns_per_part``).

    ``json`` holds the part's messages as canonical JSON. A message's calls are sorted in dependency
    order, with ties in input order, and their results follow it in the same order. ``tools`` maps
    each tool name to the JSON schema of its arguments. ``faults`` lists the validation errors of
    the ``n_calls`` calls, ``n_set_aside`` counts the messages that ``link_tool_calls`` rejected,
    and a part with neither is ``valid``.

    A null role or text is written as null, and texts are never truncated. Messages without a
    conversation or turn are counted under a null ``conv_id`` or ``part``. Other columns are
    ignored, and empty input returns no rows.
    """
    for schema in tools.values():
        check_supported(schema)

    @F.arrow_udf(from_arrow_type(_CHAT_RECORD_TYPE))
    def serialize(parts: pa.Array) -> pa.Array:
        return pa.array(
            [_record(json.loads(part), tools) for part in parts.to_pylist()],
            _CHAT_RECORD_TYPE,
        )

    part = F.expr(f"coalesce(placed_at, turn) DIV {turns_per_part:d}")
    placed_messages = F.collect_list(
        F.when(F.isnull("set_aside"), F.struct(*MESSAGE_COLUMNS, "links"))
    )
    # Python parses JSON several times faster than it unpacks nested Arrow values.
    messages_json = F.to_json("placed", {"ignoreNullFields": "false"})
    return (
        link_tool_calls(messages)
        .groupBy("conv_id", part.alias("part"))
        .agg(
            F.sort_array(placed_messages).alias("placed"),
            F.count("set_aside").alias("n_set_aside"),
        )
        .withColumn("record", serialize.asNondeterministic()(messages_json))
        .select("conv_id", "part", "record.*", "n_set_aside")
        .withColumn("valid", F.expr("size(faults) = 0 AND n_set_aside = 0"))
    )


def _build_message_index(messages: DataFrame) -> DataFrame:
    """Extract each distinct message's ids; ``is_first`` flags the first per turn or call id."""
    dedup_keys = ["conv_id", "is_result", "claim"]
    candidates = messages.selectExpr(
        "conv_id",
        "turn",
        "digest",
        "role <=> 'tool' AS is_result",
        "IF(role = 'tool' AND turn IS NOT NULL, tool_call_id, string(turn)) AS claim",
        "transform(tool_calls, made -> struct(made.id, made.depends_on)) AS calls",
    ).distinct()
    earliest = candidates.groupBy(*dedup_keys).agg(
        F.expr("min(struct(turn, digest)) AS best")
    )
    joined = lookup_join(candidates, earliest, dedup_keys, "left")
    return joined.selectExpr(
        *candidates.columns, "struct(turn, digest) <=> best AS is_first"
    )


def _resolve_placements(index: DataFrame) -> DataFrame:
    """Return ``placed_at`` and ``links``, or a ``set_aside`` reason, for each ``digest``."""
    messages = index.where("is_first AND NOT is_result")
    results = index.where("is_first AND is_result").withColumnRenamed("claim", "id")
    id_keys = ["conv_id", "id"]
    call_keys = ["conv_id", "turn", "slot"]

    calls = messages.select(
        "conv_id", "turn", F.posexplode("calls").alias("slot", "call")
    )
    calls = calls.select(*call_keys, "call.*")
    owners = calls.groupBy(*id_keys).agg(F.min(F.struct("turn", "slot")).alias("owner"))
    # Both sides have one row per id, so key skew cannot overload a hash table.
    results = results.join(owners.hint("shuffle_hash"), id_keys, "left")
    result_turns = results.selectExpr("conv_id", "owner.*", "turn AS result_turn")
    deps = calls.select(
        *call_keys, F.explode(F.array_distinct("depends_on")).alias("id")
    )
    deps = lookup_join(deps, owners, id_keys, "left").groupBy(*call_keys)
    deps = deps.agg(F.expr("collect_list(struct(owner.turn, owner.slot)) AS needs"))
    link_expr = (
        "struct(slot, owner <=> struct(turn, slot) AS owns_id, result_turn, needs)"
    )
    links = (
        lookup_join(calls, owners, id_keys, "left")
        .join(result_turns, call_keys, "left")
        .join(deps, call_keys, "left")
        .groupBy("conv_id", "turn")
        .agg(F.expr(f"sort_array(collect_list({link_expr})) AS links"))
    )

    orphan_reason = "IF(owner IS NULL, 'orphan_result', NULL) AS set_aside"
    rejection_reason = """
        CASE WHEN conv_id IS NULL OR turn IS NULL THEN 'unplaced'
             WHEN NOT is_result THEN 'duplicate_turn'
             WHEN claim IS NULL THEN 'orphan_result'
             ELSE 'duplicate_result' END AS set_aside"""
    messages = messages.join(links, ["conv_id", "turn"], "left")
    return union_all(
        [
            messages.selectExpr("digest", "turn AS placed_at", "links"),
            results.selectExpr("digest", "owner.turn AS placed_at", orphan_reason),
            index.where("NOT is_first").selectExpr("digest", rejection_reason),
        ]
    )


def _record(rows: list[dict], tools: Mapping[str, Schema]) -> dict:
    results = {
        row["tool_call_id"]: row["text"] for row in rows if row["role"] == "tool"
    }
    messages, errors, n_calls = [], [], 0
    for row in (r for r in rows if r["role"] != "tool"):
        message = {"role": row["role"], "content": row["text"]}
        messages.append(message)
        for link, is_ordered in _topological_sort(row["links"] or [], row["turn"]):
            call = row["tool_calls"][link["slot"]] or dict.fromkeys(
                ["id", "name", "arguments"]
            )
            arguments, call_errors = _validate_arguments(call, tools)
            call_errors += _get_link_errors(call | link, row["turn"], is_ordered)
            errors += [f"{call['id'] or ''}: {error}" for error in call_errors]
            n_calls += 1
            formatted_call = {
                "id": call["id"],
                "name": call["name"],
                "arguments": arguments,
            }
            message.setdefault("tool_calls", []).append(formatted_call)
            if link["result_turn"] is not None:
                result = results[call["id"]]
                messages.append(
                    {"role": "tool", "tool_call_id": call["id"], "content": result}
                )
    return {
        "json": to_canonical_json({"messages": messages}),
        "n_calls": n_calls,
        "faults": errors,
    }


def _topological_sort(calls: list[dict], turn: int) -> Iterator[tuple[dict, bool]]:
    """Sort one turn's calls with Kahn's algorithm, treating earlier turns' calls as complete.

    Yields ``(call, is_ordered)``. Calls in or downstream of a cycle come last, with ``False``.
    """
    pending_deps, dependents = {}, defaultdict(list)
    for slot, call in enumerate(calls):
        pending_deps[slot] = {
            dep["slot"] for dep in call["needs"] or [] if dep["turn"] == turn
        }
        for dep_slot in pending_deps[slot]:
            dependents[dep_slot].append(slot)
    ready = [slot for slot, deps in pending_deps.items() if not deps]
    while ready:
        current = heapq.heappop(ready)
        yield calls[current], True
        for slot in dependents[current]:
            pending_deps[slot].remove(current)
            if not pending_deps[slot]:
                heapq.heappush(ready, slot)
    yield from ((calls[slot], False) for slot, deps in pending_deps.items() if deps)


def _validate_arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw text if it is not JSON) and any validation errors."""
    errors = [] if call["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse(call["arguments"] or "")
    except ValueError:
        return call["arguments"], [*errors, "malformed_arguments"]
    violations = find_violations(arguments, tools.get(call["name"], True))
    return arguments, errors + [
        f"invalid_arguments ({violation})" for violation in violations
    ]


def _get_link_errors(call: dict, turn: int, is_ordered: bool) -> list[str]:
    dep_turns = [dep["turn"] for dep in call["needs"] or []]
    checks = {
        "missing_id": call["id"] is None,
        "duplicate_id": call["id"] is not None and not call["owns_id"],
        "missing_result": call["owns_id"] and call["result_turn"] is None,
        "result_before_call": call["result_turn"] is not None
        and call["result_turn"] < turn,
        "unknown_dependency": None in dep_turns,
        "depends_on_later_turn": any(t is not None and t > turn for t in dep_turns),
        "dependency_cycle": not is_ordered,
    }
    return [error for error, failed in checks.items() if failed]
