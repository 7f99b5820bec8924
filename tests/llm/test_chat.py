"""Tests for linking, ordering and validating tool calls. All chat turns and tools are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from faultline.llm.chat import EVENT_ORDER, format_conversations, link_tool_calls
from faultline.llm.json_schema import find_schema_violations
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "hours": {"type": ["array", "null"], "items": {"type": "number"}},
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "step": {}}


def call(call_id, *depends_on, name="step", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return (conv_id, turn, "assistant", None, json.dumps(calls), None)


def answers(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def collect_events(spark, rows):
    events = (
        link_tool_calls(make_df(spark, MESSAGES_SCHEMA, rows), TOOLS)
        .orderBy(EVENT_ORDER)
        .collect()
    )
    return [json.loads(event.json) | {"conv_id": event.conv_id} for event in events]


def test_formats_conversation_as_one_canonical_json_record(spark):
    weather_call = call(
        "b",
        "a",
        name="weather",
        arguments={"tags": {"z": True, "a": False}, "city": "Zürich"},
    )
    rows = [
        answers(3, "b", '{ "wind": 2.50,\n "sky": "clear" }'),
        (1, 0, "user", 'Is it "warm"?\n', None, None),
        make_tool_call_message(
            1,
            weather_call,
            call("a", arguments='{"y": [1, {"q": null, "p": 2}], "x": "\\u00e9"}'),
        ),
        answers(2, "a", "plain text"),
    ]
    [record] = format_conversations(
        make_df(spark, MESSAGES_SCHEMA, rows), TOOLS
    ).collect()
    first_call = {
        "id": "a",
        "name": "step",
        "arguments": {"x": "é", "y": [1, {"p": 2, "q": None}]},
        "result": "plain text",
    }
    messages = [
        {"role": "user", "content": 'Is it "warm"?\n'},
        {"role": "assistant", "content": ""},
        {"role": "tool_call", **first_call},
        {"role": "tool_call", **weather_call, "result": {"wind": 2.5, "sky": "clear"}},
    ]
    expected = {"conv_id": 1, "messages": messages, "part": 0}
    assert record.json == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert (record.n_events, record.n_calls, record.problems) == (4, 2, [])


def test_orders_calls_by_topological_level_then_input_order(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(40):
        ids = [f"c{i}" for i in range(rng.randint(1, 12) if conv_id else 1000)]
        dependencies = {
            call_id: rng.sample(ids[:i], min(i, rng.randint(0, 2)))
            for i, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows.append(
            make_tool_call_message(
                0,
                *(call(call_id, *dependencies[call_id]) for call_id in ids),
                conv_id=conv_id,
            )
        )
        rows += [
            answers(1, call_id, f"{call_id} of {conv_id}", conv_id) for call_id in ids
        ]
        (sorter := TopologicalSorter(dependencies)).prepare()
        while level := sorter.get_ready():
            expected += [
                (conv_id, call_id, f"{call_id} of {conv_id}")
                for call_id in ids
                if call_id in level
            ]
            sorter.done(*level)
    events = collect_events(spark, rows)
    assert [
        (event["conv_id"], event["id"], event["result"])
        for event in events
        if "id" in event
    ] == expected
    assert not any("problems" in event for event in events)


def test_reports_every_validation_error_without_dropping_events(spark):
    rows = [
        answers(0, "early"),
        make_tool_call_message(
            1,
            call("x", "y"),
            call("y", "x"),
            call("behind", "y"),
            call("early"),
            call(None),
        ),
        make_tool_call_message(
            2,
            call("fine", "early"),
            call("ahead", "late"),
            call("odd", name="nope"),
            call("cut", arguments='{"a'),
        ),
        make_tool_call_message(
            3,
            call("late", name="weather"),
            call("fine"),
            call("unanswered"),
            call("more", arguments="{} {}"),
        ),
        *(
            answers(4, call_id)
            for call_id in "x y behind fine ahead odd cut late more".split()
        ),
        answers(5, "fine", "12 more degrees"),
        answers(6, "nobody"),
        answers(7, None),
        (1, 8, "assistant", "", "[{", None),
    ]
    events = [
        event
        for event in collect_events(spark, rows)
        if event["role"] != "assistant" or "problems" in event
    ]
    assert [(event.get("id"), *event.get("problems", [])) for event in events] == [
        ("early", "early_result"),
        (None, "missing_id"),
        ("x", "dependency_cycle"),
        ("y", "dependency_cycle"),
        ("behind", "dependency_cycle"),
        ("fine",),
        ("ahead", "unknown_dependency"),
        ("odd", "unknown_tool"),
        ("cut", "unreadable_arguments"),
        ("late", "required at $.city"),
        ("fine", "repeated_id"),
        ("unanswered", "missing_result"),
        ("more", "unreadable_arguments"),
        ("fine", "repeated_result"),
        ("nobody", "orphan_result"),
        (None, "orphan_result"),
        (None, "unreadable_calls"),
    ]
    assert [event.get("result") for event in events if event.get("id") == "fine"] == [
        "done",
        None,
        "12 more degrees",
    ]
    assert [event["role"] for event in events] == ["tool_call"] * 13 + ["tool"] * 3 + [
        "assistant"
    ]


def test_validates_arguments_against_json_schema(spark):
    cases = {
        '{"city": "x", "days": 7.0, "unit": null, "hours": [1, 2.5e0], "tags": {"a": true}}': [],
        '{"city": "", "days": 1, "hours": null, "tags": 3}': [],
        "[]": ["type at $"],
        '{"City": "x"}': ["required at $.city", "additionalProperties at $"],
        '{"city": null, "days": "9"}': ["type at $.city", "type at $.days"],
        '{"city": "x", "days": 7.5, "unit": "K"}': [
            "type at $.days",
            "maximum at $.days",
            "enum at $.unit",
        ],
        '{"city": "x", "days": 0, "hours": [1, "2", true]}': [
            "minimum at $.days",
            "type at $.hours[]",
        ],
        '{"city": "x", "hours": [null], "tags": {"a": 1}}': [
            "type at $.hours[]",
            "type at $.tags.*",
        ],
    }
    arguments = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows(
        arguments.select(
            "text", find_schema_violations(F.parse_json("text"), WEATHER_TOOL_SCHEMA)
        ),
        cases.items(),
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"items": {"oneOf": []}})


def test_handles_long_conversations_nulls_ties_duplicates_and_conflicting_columns(
    spark,
):
    long_text = "word " * 200_000
    rows = [(1, turn, "user", str(turn)) for turn in range(25)] * 2
    rows += [
        (None, 1, "user", "a"),
        (None, 1, "user", "b"),
        (None, None, None, None),
        (2, 0, "user", long_text),
    ]
    messages = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    records = format_conversations(
        with_conflicting_columns(messages, "step json link"), {}, events_per_record=10
    )
    parts = {(row.conv_id, row.part): json.loads(row.json) for row in records.collect()}

    assert set(parts) == {(1, 0), (1, 1), (1, 2), (None, 0), (2, 0)}
    assert all(
        (record["conv_id"], record["part"]) == key for key, record in parts.items()
    )
    assert [
        int(event["content"])
        for part in range(3)
        for event in parts[1, part]["messages"]
    ] == list(range(25))
    null_turn_event, *tied_events = parts[None, 0]["messages"]
    assert null_turn_event == {"role": "unknown", "content": ""} and {
        event["content"] for event in tied_events
    } == {"a", "b"}
    assert parts[2, 0]["messages"][0]["content"] == long_text


def test_empty_input_returns_no_records(spark):
    assert (
        format_conversations(make_df(spark, MESSAGES_SCHEMA, []), TOOLS).collect() == []
    )


def test_duplicate_call_id_links_only_first_call_and_first_result(spark):
    rows = [
        make_tool_call_message(2 * i, call("same"), conv_id=None) for i in range(20)
    ]
    rows += [answers(2 * i + 1, "same", f"result {i}", conv_id=None) for i in range(20)]
    rows += [answers(50 + i, "never called", conv_id=None) for i in range(2)]
    events = [
        (event.get("result"), *event.get("problems", []))
        for event in collect_events(spark, rows)
        if "id" in event
    ]
    duplicates = [
        event
        for i in range(1, 20)
        for event in ((None, "repeated_id"), (f"result {i}", "repeated_result"))
    ]
    assert events == [
        ("result 0",),
        *duplicates,
        ("done", "orphan_result"),
        ("done", "orphan_result"),
    ]
