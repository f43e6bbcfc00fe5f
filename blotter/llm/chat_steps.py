"""Parse a chat message into text content, tool calls and tool results."""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from blotter.llm.canonical_json import canonical_json
from blotter.llm.json_schema import Schema, iter_violations

STEP_SCHEMA = (
    "struct<step: long, kind: string, call_id: string, name: string, needs: array<string>, "
    "faults: array<string>, json: string>"
)

# The tag allowed for each role. In messages from other roles it is treated as plain text.
TAGS = {"assistant": "tool_call", "tool": "tool_response"}


def parse_steps(
    role: str | None, text: str | None, tools: Mapping[str, Schema]
) -> list[dict]:
    """Parse a message into steps. Calls get odd step numbers so each result can follow its call."""
    tag = TAGS.get(role)
    parts = (
        re.split(f"(?s)<{tag}>(.*?)(?:</{tag}>|\\Z)", text) if tag and text else [text]
    )
    if len(parts) == 1:
        return [_build_message_step(role, text)]
    content = "".join(parts[::2]).strip()
    blocks = parts[1::2]
    if role == "tool":
        steps = [_parse_tool_result(block) for block in blocks]
    else:
        steps = _sort_calls_topologically(
            [_parse_tool_call(block, tools) for block in blocks]
        )
    numbered_steps = [
        step | {"step": 2 * index + 1} for index, step in enumerate(steps)
    ]
    return (
        [_build_message_step(role, content), *numbered_steps]
        if content
        else numbered_steps
    )


def _build_message_step(role: str | None, content: str | None) -> dict:
    body = canonical_json({"role": role, "content": content})
    return {"step": 0, "kind": "message", "faults": [], "json": body}


def _parse_tool_call(block: str, tools: Mapping[str, Schema]) -> dict:
    call = _parse_json_object(block) or {}
    call_id, name, deps = call.get("id"), call.get("name"), call.get("depends_on") or []
    arguments = call.get("arguments", {})
    arguments = (
        _parse_json_object(arguments) if isinstance(arguments, str) else arguments
    )
    well_formed = isinstance(arguments, dict) and isinstance(deps, list)
    if not well_formed or not all(
        isinstance(value, str) for value in (call_id, name, *deps)
    ):
        return _build_malformed_step("call", "assistant", block)
    errors = (
        iter_violations(arguments, tools[name], "arguments")
        if name in tools
        else ["unknown_tool"]
    )
    deps = sorted(set(deps))
    call = {"id": call_id, "name": name, "arguments": arguments, "depends_on": deps}
    return {
        "kind": "call",
        "call_id": call_id,
        "name": name,
        "needs": deps,
        "faults": list(errors),
        "json": canonical_json({"role": "assistant", "tool_call": call}),
    }


def _parse_tool_result(block: str) -> dict:
    result = _parse_json_object(block) or {}
    if not isinstance(result.get("id"), str):
        return _build_malformed_step("result", "tool", block)
    body = {
        "role": "tool",
        "tool_call_id": result["id"],
        "content": result.get("content"),
    }
    return {
        "kind": "result",
        "call_id": result["id"],
        "faults": [],
        "json": canonical_json(body),
    }


def _build_malformed_step(kind: str, role: str, block: str) -> dict:
    overrides = {"kind": kind, "call_id": None, "needs": [], "faults": ["malformed"]}
    return _build_message_step(role, block) | overrides


def _parse_json_object(text: str) -> dict[str, Any] | None:
    """Parse ``text``, returning None unless it is an object serialisable as valid UTF-8 JSON."""
    try:
        value = json.loads(text)
        canonical_json([[[value]]]).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _sort_calls_topologically(calls: list[dict]) -> list[dict]:
    """Sort one message's calls topologically, breaking ties by original order.

    Calls in or downstream of a cycle come last. Each call's ``needs`` is updated to contain only
    IDs from outside this message.
    """
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependents = defaultdict(list)
    for index, call in enumerate(calls):
        for dep in call["needs"] & index_by_id.keys():
            in_degree[index] += 1
            dependents[index_by_id[dep]].append(index)
        call["needs"] = [dep for dep in call["needs"] if dep not in index_by_id]

    ordered = []
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    while ready:
        index = heapq.heappop(ready)
        ordered.append(calls[index])
        for dependent in dependents[index]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    blocked = (call for call, degree in zip(calls, in_degree) if degree)
    return ordered + [
        call | {"faults": [*call["faults"], "cyclic_dependency"]} for call in blocked
    ]
