"""Canonical JSON serialisation based on RFC 8785. Integers retain full precision."""

import json
import math
from decimal import Decimal
from typing import Any


def canonical_json(value: Any) -> str:
    """Serialise with sorted keys and no whitespace. Raises ``ValueError`` for NaN or infinity."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        members = (
            f"{canonical_json(key)}:{canonical_json(value[key])}" for key in keys
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical_json, value)) + "]"
    if isinstance(value, float):
        return _format_number(value)
    return json.dumps(value, ensure_ascii=False)


def _format_number(value: float) -> str:
    """Return the shortest round-trip representation of a float, using JavaScript formatting."""
    if not math.isfinite(value):
        raise ValueError(f"JSON has no {value}")
    if value == 0:
        return "0"
    return format(
        Decimal(repr(value)).normalize(), "f" if 1e-6 <= abs(value) < 1e21 else "e"
    )
