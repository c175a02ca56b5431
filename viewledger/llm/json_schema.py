"""JSON Schema checks as column expressions over variants."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any]

_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}
_STRUCTURE_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_LIMIT_KEYWORDS = {
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "minItems",
    "maxItems",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """The rules of ``schema`` that the variant ``value`` breaks, each as ``path: keyword``.

    It knows types, enums, patterns, limits of numbers, strings and arrays, required and additional
    properties, and nested objects and arrays. A schema with any other keyword is refused rather
    than half checked. A missing value breaks nothing.
    """
    if (
        unknown := set(schema)
        - _ANNOTATION_KEYWORDS
        - _STRUCTURE_KEYWORDS
        - _LIMIT_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords at {path}: {sorted(unknown)}")
    text = to_json(value)
    fields = when(text.startswith("{"), value.try_cast("map<string, variant>"))
    items = when(text.startswith("["), value.try_cast("array<variant>"))

    found = [
        when(is_broken, array(lit(f"{path}: {keyword}")))
        for keyword, is_broken in _build_keyword_checks(
            value, text, fields, items, schema
        )
    ]
    for name in schema.get("required", ()):
        is_missing = ~map_contains_key(fields, name)
        found.append(when(is_missing, array(lit(f"{path}.{name}: required"))))
    for name, inner in schema.get("properties", {}).items():
        found.append(find_violations(fields[name], inner, f"{path}.{name}"))
    if "items" in schema:
        each = transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        found.append(array_distinct(flatten(each)))
    return flatten(array_compact(array(array().cast("array<string>"), *found)))


def _build_keyword_checks(
    value: Column, text: Column, fields: Column, items: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    string = when(text.startswith('"'), value.try_cast("string"))
    number = when(text.rlike(r"^[-\d]"), value.try_cast("double"))
    if "type" in schema:
        is_a = {
            "object": text.startswith("{"),
            "array": text.startswith("["),
            "string": text.startswith('"'),
            "boolean": text.isin("true", "false"),
            "null": text == "null",
            "number": number.isNotNull(),
            "integer": (number % 1).eqNullSafe(0),
        }
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", text.isNotNull() & ~array_max(
            array(*(is_a[name] for name in names))
        )
    if "enum" in schema:
        options = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", ~text.isin(options)
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    if not isinstance(allows_more := schema.get("additionalProperties", True), bool):
        raise ValueError("additionalProperties must be true or false.")
    if not allows_more:
        known = list(schema.get("properties", ()))
        yield "additionalProperties", exists(
            map_keys(fields), lambda name: ~name.isin(known)
        )
    for lowest, highest, measure in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", length(string)),
        ("minItems", "maxItems", array_size(items)),
    ):
        if lowest in schema:
            yield lowest, measure < schema[lowest]
        if highest in schema:
            yield highest, measure > schema[highest]
