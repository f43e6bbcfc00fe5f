"""Format tool-use chats: link calls to results, then order, validate and serialise them.

An assistant message may contain any number of::

    <tool_call>{"id": "b", "name": "search", "arguments": {...}, "depends_on": ["a"]}</tool_call>

and a message with the role ``tool`` any number of::

    <tool_response>{"id": "b", "content": ...}</tool_response>

Rows are joined by call and never grouped by conversation, so conversations may be of any length.
Messages without these blocks are not shuffled.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import map_texts
from blotter.llm.chat_steps import STEP_SCHEMA, TAGS, parse_steps
from blotter.llm.frames import stored
from blotter.llm.json_schema import Schema, check_supported_keywords
from blotter.operators.joins import lookup_join
from blotter.scratch import materialise

_COLUMNS = ("conv_id", "turn", "step", "kind", "call_id", "name", "faults", "json")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode messages (``conv_id``, ``turn``, ``role``, ``text``) into one row per step.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. The result has ``conv_id``,
    ``turn``, ``step``, ``kind`` (message, call or result), ``call_id``, the tool's ``name``,
    ``faults`` and the step as canonical ``json``. When sorted by turn and step, each call follows
    its dependencies and immediately precedes its result, which is moved to the call's turn.

    Invalid steps are flagged, not dropped. Besides schema violations, ``faults`` reports
    ``malformed``, ``unknown_tool``, ``cyclic_dependency``, ``unknown_dependency`` (not called in
    this message or an earlier turn), ``no_result`` (unmatched call), ``no_call`` (unmatched result)
    and ``repeated_id`` (every use of an id after the first).

    A null role or text is serialised as null. A null ``conv_id`` is treated as a regular
    conversation, and a null ``turn`` sorts first. Messages with the same turn keep their own steps,
    duplicate input rows produce duplicate output rows, and other columns are ignored.
    """
    for schema in tools.values():
        check_supported_keywords(schema)
    messages = messages.select("conv_id", "turn", "role", "text")
    uses_tools = F.coalesce(
        F.col("text").rlike(f"<({'|'.join(TAGS.values())})>"), F.lit(False)
    )
    steps = stored(_explode_steps(messages.where(uses_tools), tools)).withColumn(
        "key", _call_key("call_id")
    )

    is_call, is_result = (F.col("kind") == kind for kind in ("call", "result"))
    is_first = _place() == F.when(is_call, F.col("call.place")).otherwise(
        F.col("result")
    )
    is_matched_result = is_result & is_first & F.col("call").isNotNull()
    faults = F.array(
        F.when(~is_first, "repeated_id"),
        F.when(is_call & is_first & F.col("unmet"), "unknown_dependency"),
        F.when(is_call & is_first & F.col("result").isNull(), "no_result"),
        F.when(is_result & is_first & F.col("call").isNull(), "no_call"),
    )
    linked_steps = lookup_join(
        steps, _build_call_links(steps), ["key"], "left"
    ).withColumns(
        {
            "turn": F.when(is_matched_result, F.col("call.place.turn")).otherwise(
                F.col("turn")
            ),
            "step": F.when(is_matched_result, F.col("call.place.step") + 1).otherwise(
                F.col("step")
            ),
            "name": F.when(is_matched_result, F.col("call.name")).otherwise(
                F.col("name")
            ),
            "faults": F.concat("faults", F.array_compact(faults)),
        }
    )
    plain_steps = _explode_steps(messages.where(~uses_tools), tools)
    return linked_steps.select(*_COLUMNS).union(plain_steps.select(*_COLUMNS))


def build_transcripts(steps: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Aggregate linked steps into one canonical JSON array per ``conv_id`` and ``part``.

    A part is a range of ``turns_per_part`` turns, and is ``valid`` if no step has a fault.
    Identical steps are deduplicated. Steps with a null ``conv_id`` or ``turn`` cannot be assigned
    to a part and are dropped.
    """
    sorted_json = F.sort_array(F.collect_set(F.struct("turn", "step", "json")))["json"]
    return (
        steps.dropna(subset=["conv_id", "turn"])
        .groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
        .agg(
            F.every(F.size("faults") == 0).alias("valid"),
            F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
                "json"
            ),
        )
    )


def _explode_steps(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    def parse_batch(texts: pa.Array, roles: pa.Array) -> list:
        pairs = zip(roles.to_pylist(), texts.to_pylist())
        return [[parse_steps(role, text, tools) for role, text in pairs]]

    parsed = map_texts(
        messages, parse_batch, f"steps array<{STEP_SCHEMA}>", reads=("text", "role")
    )
    return parsed.select("conv_id", "turn", F.inline("steps"))


def _call_key(call_id_col: str) -> Column:
    return F.struct(
        F.col("conv_id").alias("conv_id"), F.col(call_id_col).alias("call_id")
    )


def _place() -> Column:
    """Return a step's original position as a sort key, with a content hash as the tiebreaker."""
    return F.struct("turn", "step", F.xxhash64("json").alias("digest"))


def _build_call_links(steps: DataFrame) -> DataFrame:
    """Return each key's first ``call``, first ``result`` position and ``unmet`` dependency flag."""

    def get_first_per_key(kind: str, value: Column) -> DataFrame:
        filtered = steps.where((F.col("kind") == kind) & F.col("call_id").isNotNull())
        return filtered.groupBy("key").agg(F.min(value).alias(kind))

    calls = materialise(
        get_first_per_key("call", F.struct(_place().alias("place"), "name", "needs"))
    )
    dependencies = calls.select(
        F.col("key").alias("caller"),
        "key.conv_id",
        "call",
        F.explode("call.needs").alias("need"),
    ).select("caller", "call.place.turn", _call_key("need").alias("key"))
    call_turns = calls.select("key", F.col("call.place.turn").alias("called_in"))
    unmet = (
        lookup_join(dependencies, call_turns, ["key"], "left")
        .where(~F.coalesce(F.col("called_in") < F.col("turn"), F.lit(False)))
        .select(F.col("caller").alias("key"), F.lit(True).alias("unmet"))
        .distinct()
    )
    checked_calls = calls.join(unmet.hint("shuffle_hash"), "key", "left")
    return checked_calls.join(
        get_first_per_key("result", _place()).hint("shuffle_hash"), "key", "full"
    )
