"""Tests for linking tool calls to their results. All chat turns and tools are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.canonical_json import canonical_json
from blotter.llm.chat_steps import parse_steps
from blotter.llm.json_schema import check_supported_keywords, iter_violations
from blotter.llm.tool_calls import link_tool_calls, build_transcripts
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import with_conflicting_columns

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    }
}
CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)


def call(call_id, *dependencies, name="add", arguments='{"n": 1.0}'):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": dependencies,
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def test_orders_calls_after_dependencies_and_results_after_calls(spark, join_route):
    messages = [
        (1, 0, "user", "Say " + call("x")),
        (1, 1, "assistant", "Let me see. " + call("b", "a") + call("a")),
        (1, 2, "tool", result("b")),
        (1, 3, "assistant", call("c", "b")),
        (1, 4, "tool", result("c") + result("a", {"z": 1, "y": [1e21]})),
        (2, 0, "tool", result("a")),
    ]
    steps_df = link_tool_calls(create_df(spark, CONVERSATION_SCHEMA, messages), TOOLS)
    ordered_steps = steps_df.where("conv_id = 1").orderBy("turn", "step").collect()
    assert [(row.turn, row.kind, row.call_id, row.name) for row in ordered_steps] == [
        (0, "message", None, None),
        (1, "message", None, None),
        *(
            (turn, kind, call_id, "add")
            for turn, call_id in ((1, "a"), (1, "b"), (3, "c"))
            for kind in ("call", "result")
        ),
    ]
    assert [row.json for row in ordered_steps[1:4]] == [
        '{"content":"Let me see.","role":"assistant"}',
        '{"role":"assistant",'
        '"tool_call":{"arguments":{"n":1},"depends_on":[],"id":"a","name":"add"}}',
        '{"content":{"y":[1e+21],"z":1},"role":"tool","tool_call_id":"a"}',
    ]
    parts = (
        build_transcripts(steps_df, turns_per_part=3)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [row[:3] for row in parts] == [(1, 0, True), (1, 1, True), (2, 0, False)]
    assert json.loads(parts[0].json) == [
        json.loads(row.json) for row in ordered_steps[:6]
    ]


def test_reports_validation_errors_without_dropping_steps(spark):
    messages = [
        (
            1,
            1,
            "assistant",
            call("a", "late") + call("b", name="rm") + call("c", arguments={}),
        ),
        (
            1,
            2,
            "tool",
            result("a") + result("b") + result("stray") + result("a", "again"),
        ),
        (1, 3, "assistant", call("late", "late") + call("a") + "<tool_call>{cut"),
        (None, None, None, None),
        *[(None, 5, "assistant", call("twin")), (None, None, "tool", result("twin"))]
        * 2,
    ]
    steps_df = link_tool_calls(
        with_conflicting_columns(create_df(spark, CONVERSATION_SCHEMA, messages)), TOOLS
    )
    result_df = steps_df.selectExpr(
        "turn", "kind", "call_id", "array_join(faults, ', ')"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, "call", "a", "unknown_dependency"),
            (1, "result", "a", ""),
            (1, "call", "b", "unknown_tool"),
            (1, "result", "b", ""),
            (1, "call", "c", "arguments.n: required, no_result"),
            (2, "result", "stray", "no_call"),
            (2, "result", "a", "repeated_id"),
            (3, "call", "late", "cyclic_dependency, no_result"),
            (3, "call", "a", "repeated_id"),
            (3, "call", None, "malformed"),
            (None, "message", None, ""),
            *[(5, "call", "twin", ""), (5, "result", "twin", "")] * 2,
        ]
    )


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(
        link_tool_calls(create_df(spark, CONVERSATION_SCHEMA, []), TOOLS)
    ).isEmpty()


@given(
    st.permutations(range(8)), st.sets(st.tuples(st.integers(0, 7), st.integers(0, 7)))
)
def test_sorts_acyclic_calls_topologically(input_order, edges):
    dependencies = {
        n: [str(src) for src, dst in edges if dst == n and src < dst]
        for n in input_order
    }
    steps = parse_steps(
        "assistant", "".join(call(str(n), *dependencies[n]) for n in input_order), TOOLS
    )
    positions = {step["call_id"]: step["step"] for step in steps}
    assert all(
        positions[dependency] < positions[str(n)]
        for n in input_order
        for dependency in dependencies[n]
    )
    assert not any(step["faults"] for step in steps)


@pytest.mark.parametrize(
    "block",
    [
        "",
        "[]",
        '{"id": 1}',
        '{"id": "\\ud800", "name": "add"}',
        '{"a": NaN}',
        "[" * 100_000,
    ],
    ids=range(6),
)
def test_flags_unparseable_calls_as_malformed(block):
    [step] = parse_steps("assistant", f"<tool_call>{block}</tool_call>", TOOLS)
    assert (step["faults"], json.loads(step["json"])["content"]) == (
        ["malformed"],
        block,
    )


@given(JSON_VALUES)
def test_canonical_json_round_trips(value):
    text = canonical_json(value)
    assert json.loads(text) == value
    assert (
        canonical_json(json.loads(json.dumps(value, sort_keys=True, indent=1))) == text
    )


def test_number_format_and_key_order_follow_rfc_8785():
    numbers = [-0.0, 4.50, 1e20, 1e21, 0.000001, 1e-7, 333333333.33333329]
    expected = "[0,4.5,100000000000000000000,1e+21,0.000001,1e-7,333333333.3333333]"
    assert canonical_json(numbers) == expected
    assert (
        canonical_json({"\ufb33": 1, "😀": 2, "\n": 3}) == '{"\\n":3,"😀":2,"\ufb33":1}'
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (
            2.0,
            {"type": ["integer", "null"], "exclusiveMaximum": 2},
            ["$: exclusiveMaximum"],
        ),
        (1, {"enum": [True, "1"]}, ["$: enum"]),
        ("ab", {"pattern": "^b", "minLength": 2, "minimum": 5}, ["$: pattern"]),
        (
            [1, "x"],
            {"items": {"anyOf": [{"const": 1}, {"type": "null"}]}},
            ["$[1]: anyOf"],
        ),
        ({"a": 1}, {"additionalProperties": False}, ["$.a: not allowed"]),
        ({"a": {}}, {"properties": {"a": {"required": ["b"]}}}, ["$.a.b: required"]),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(iter_violations(value, schema, "$")) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match=r"\$ref"):
        check_supported_keywords({"properties": {"a": {"$ref": "#/b"}}})
