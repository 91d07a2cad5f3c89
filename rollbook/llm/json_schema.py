"""Strict JSON parsing, canonicalization and validation for the JSON Schema subset tools use."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each constraint keyword to the JSON type it applies to and its validation predicate.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
    "required": ("object", lambda obj, keys: set(keys) <= set(obj)),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}


def _parse_object_pairs(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return obj


def _parse_number(digits: str) -> int | float:
    return int(value) if (value := float(digits)).is_integer() else value


_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers regardless of notation.

    Raises ``ValueError`` for input with no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates, or nesting that exceeds the recursion limit.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_parse_object_pairs, parse_float=_parse_number
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize to canonical JSON: keys in code-point order, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def check_supported(schema: Schema) -> None:
    """Raise ``ValueError`` for schema keywords that ``find_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - set(_LIMITS)
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        check_supported(subschema)


def find_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate ``value`` against ``schema`` and yield each violation as ``path: keyword``."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_keyword(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[name], subschema, f"{path}.{name}")


def _satisfies_keyword(value: Any, keyword: str, rule: Any) -> bool:
    match keyword:
        case "type":
            type_names = [rule] if isinstance(rule, str) else rule
            return any(type(value) in _TYPES[name] for name in type_names)
        case "const" if isinstance(rule, str):
            return value == rule
        case "const":
            return to_canonical_json(value) == to_canonical_json(
                parse(json.dumps(rule))
            )
        case "enum":
            return any(_satisfies_keyword(value, "const", option) for option in rule)
        case "anyOf":
            return any(not any(find_violations(value, subschema)) for subschema in rule)
        case _ if keyword in _LIMITS:
            type_name, predicate = _LIMITS[keyword]
            return type(value) not in _TYPES[type_name] or bool(predicate(value, rule))
    return True
