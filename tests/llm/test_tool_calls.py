"""Tests for linking and formatting tool calls. All chat turns and tools are synthetic."""

import json

import pytest
from pyspark.sql.functions import array_join, col, lit, parse_json, to_json

from barloom.llm.json_schema import parse_json_strict, find_schema_violations
from barloom.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls
from tests.support import make_df, rows_of

ADD_TOOL_SCHEMA = {
    "type": "object",
    "required": ["a"],
    "properties": {"a": {"type": "integer"}},
}


def call(
    call_id: str | None,
    *depends_on: str,
    name: str = "add",
    arguments: str | None = '{"a": 1}',
) -> tuple:
    return call_id, name, arguments, list(depends_on)


def make_tool_call_turn(conv_id: int | None, turn: int, *calls: tuple) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def answers(
    conv_id: int | None, turn: int, call_id: str | None, text: str = "ok"
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture(scope="module")
def tools(spark):
    return make_df(
        spark,
        [("add", json.dumps(ADD_TOOL_SCHEMA))] * 2 + [("broken", "{"), (None, None)],
        "name string, parameters string",
    )


@pytest.fixture(scope="module")
def events(spark, tools):
    rows = [
        (1, 0, "user", 'Add "é"\n', None, None),
        make_tool_call_turn(
            1,
            1,
            call("d", "b", "c"),
            call("c", "a"),
            call("b", "a"),
            call("a", arguments='{"z": {"y": 1.50, "x": []}, "a": 1e2}'),
        ),
        *[answers(1, turn, call_id) for turn, call_id in enumerate("dabc", 2)],
        make_tool_call_turn(
            2, 0, call("after", "x"), call("x", "y"), call("y", "x"), call("free")
        ),
        make_tool_call_turn(
            2, 1, call("back", "free"), call("ahead", "late"), call("nowhere", "?")
        ),
        make_tool_call_turn(2, 2, call("late")),
        *[
            answers(2, 3, call_id)
            for call_id in "after x y free back ahead nowhere late".split()
        ],
        answers(3, 0, "early"),
        make_tool_call_turn(
            3, 1, call("early"), call("a"), call(None), call("same"), call("same")
        ),
        *[
            answers(3, 2, "same"),
            answers(3, 2, "same"),
            answers(3, 3, "b"),
            answers(3, 4, None),
        ],
        make_tool_call_turn(
            4,
            0,
            call("a", name="broken"),
            call("b", arguments='{"a":'),
            call("c", arguments='{"a": "1"}'),
            call("d", arguments=None),
        ),
        *[answers(4, 1, call_id) for call_id in "abcd"],
        *[
            (None,) * 6,
            make_tool_call_turn(None, 0, call("a"), None),
            answers(None, 1, "a", "x" * 2_000_000),
        ],
    ]
    messages = spark.createDataFrame(rows[::-1], MESSAGE_SCHEMA)
    linked = link_tool_calls(
        messages.withColumns(dict.fromkeys(["place", "json", "call"], lit("clash"))),
        tools,
    )
    sorted_events = linked.orderBy("position").collect()
    return lambda conv_id: [
        event for event in sorted_events if event.conv_id == conv_id
    ]


def problems(events) -> list[tuple]:
    return [(event.call_id, *event.problems) for event in events if event.problems]


def test_calls_are_ordered_after_dependencies_and_before_results(events):
    assert [event.call_id for event in events(1)] == [None, None, *"aaccbbdd"]
    assert [event.position for event in events(1)] == list(
        range(1, 11)
    ) and not problems(events(1))
    assert [event.json for event in events(1)[:4]] == [
        '{"content":"Add \\"é\\"\\n","role":"user","type":"message"}',
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"a":100,"z":{"x":[],"y":1.5}},"id":"a","name":"add","type":"tool_call"}',
        '{"content":"ok","id":"a","name":"add","type":"tool_result"}',
    ]


def test_reports_cycles_and_unmet_dependencies(events):
    cyclic = [(call_id, "dependency_cycle") for call_id in ("after", "x", "y")]
    assert problems(events(2)) == [
        *cyclic,
        ("ahead", "unmet_dependency"),
        ("nowhere", "unmet_dependency"),
    ]


def test_call_ids_are_scoped_to_their_conversation(events):
    assert problems(events(3)) == [
        *[
            ("early", "early_result"),
            ("a", "missing_result"),
            (None, "missing_id", "missing_result"),
        ],
        *[
            ("same", "repeated_id"),
            ("same", "repeated_result"),
            ("same", "repeated_result"),
            ("same", "repeated_id"),
        ],
        *[("b", "orphan_result"), (None, "orphan_result")],
    ]


def test_invalid_arguments_are_reported_and_preserved(events):
    expected = [
        ("a", "unknown_tool"),
        ("b", "malformed_arguments"),
        ("c", "$.a: type"),
        ("d", "malformed_arguments"),
    ]
    assert problems(events(4)) == expected
    assert json.loads(events(4)[3].json)["arguments"] == '{"a":'


def test_handles_nulls_and_long_texts(events):
    assert [event.kind for event in events(None)] == [
        "message",
        "message",
        "tool_call",
        "tool_result",
        "tool_call",
    ]
    assert len(json.loads(events(None)[3].json)["content"]) == 2_000_000


def test_empty_input_produces_no_rows_and_plan_has_no_python_udfs(
    spark, tools, tmp_path
):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/messages")
    linked = link_tool_calls(spark.read.parquet(f"{tmp_path}/messages"), tools)
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not any(
        marker in plan for marker in ("Python", "Pandas", "Arrow")
    )
    assert linked.count() == 0


def test_validates_json_schema_keywords(spark):
    item_schema = {
        "properties": {"n": {"minimum": 1, "exclusiveMaximum": 3}},
        "required": ["n"],
        "additionalProperties": False,
    }
    cases = [
        (
            {"items": item_schema},
            [{"n": 1}, {"n": 3}, {"n": 0, "x": None}, {}],
            "$[1].n: exclusiveMaximum|$[2].n: minimum|$[2].x: not allowed|$[3].n: required",
        ),
        (
            {"items": {"type": ["integer", "null"]}},
            [1.0, None, 1.5, "1", True],
            "$[2]: type|$[3]: type|$[4]: type",
        ),
        (
            {"properties": {"a": {"type": "string"}}, "required": ["a"]},
            {"a": None},
            "$.a: type",
        ),
        (
            {"items": {"enum": [None, {"a": 1, "b": 2}, "1"]}},
            [None, {"b": 2, "a": 1}, 1],
            "$[2]: enum",
        ),
        (
            {"items": {"minLength": 2, "maxLength": 2, "pattern": "^a"}},
            ["aé", "a", "bcd", 7],
            "$[1]: minLength|$[2]: maxLength|$[2]: pattern",
        ),
        (
            {"additionalProperties": {"const": 1, "maxItems": 0}},
            {"a.b": 1, "c": [1]},
            "$.c: const|$.c: maxItems",
        ),
        (
            {"type": "object", "required": ["a"], "minItems": 1},
            [],
            "$: minItems|$: type",
        ),
        ({}, {"anything": [1]}, ""),
    ]
    rows = [
        (n, json.dumps(schema), json.dumps(value))
        for n, (schema, value, _) in enumerate(cases)
    ]
    parsed = make_df(spark, rows, "n bigint, s string, v string").select(
        "n", *(parse_json(c).alias(c) for c in "sv")
    )
    actual = rows_of(
        parsed.select("n", array_join(find_schema_violations(col("v"), col("s")), "|"))
    )
    assert actual == [(n, expected) for n, (_, _, expected) in enumerate(cases)]


def test_strict_parsing_accepts_only_a_single_valid_json_value(spark):
    texts = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        '{"a":1,"a":2}',
        "",
        " [1 ] ",
    ]
    parsed = make_df(spark, enumerate(texts), "n bigint, text string").select(
        "n", to_json(parse_json_strict(col("text")))
    )
    assert [text for _, text in rows_of(parsed)] == [None] * 6 + ["[1]"]
