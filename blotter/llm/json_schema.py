"""Validate values against the subset of JSON Schema used by tool definitions."""

import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

from blotter.llm.canonical_json import canonical_json

Schema = Mapping[str, Any] | bool

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

# Maps each constraint keyword to the JSON type it applies to and its validation predicate.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    *("type", "enum", "const", "anyOf"),
    *("items", "properties", "additionalProperties", "required"),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def check_supported_keywords(schema: Schema) -> None:
    """Raise ``ValueError`` on unsupported keywords, which validation would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_supported_keywords(subschema)


def iter_violations(value: Any, schema: Schema, path: str) -> Iterator[str]:
    """Validate ``value`` recursively, yielding ``path: keyword`` for each violated constraint."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    for keyword, constraint in schema.items():
        if not _satisfies_constraint(value, keyword, constraint):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )


def _satisfies_constraint(value: Any, keyword: str, constraint: Any) -> bool:
    json_type = _TYPE_NAMES.get(type(value), "number")
    if keyword == "type":
        allowed = [constraint] if isinstance(constraint, str) else constraint
        return json_type in allowed or (
            json_type == "number" and "integer" in allowed and value % 1 == 0
        )
    if keyword in ("enum", "const"):
        options = constraint if keyword == "enum" else [constraint]
        return canonical_json(value) in map(canonical_json, options)
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema, "")) for subschema in constraint
        )
    applicable_type, predicate = _LIMIT_KEYWORDS.get(keyword, (None, None))
    return json_type != applicable_type or bool(predicate(value, constraint))
