"""Strict fallback JSON parser for the rare inputs that Spark's parser would reject or alter.

Spark's parser limits nesting depth and field name length, and rounds numbers inside nested values. This parser
validates nested values one level at a time, so it has no depth limit, and preserves them verbatim.
"""

import json
import re
import sys
from typing import Any

from pyspark import cloudpickle
from pyspark.sql.types import ArrayType, DataType, MapType

# Pickle by value so executors can run `parse` without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def parse(text: str, schema: DataType) -> Any:
    """Parse exactly one JSON value as `schema` (nested arrays and maps of strings), or return None if invalid."""
    try:
        shallow_json, nested_values = _extract_nested_values(
            text, _schema_depth(schema)
        )
        return _coerce_to_schema(_load(shallow_json), schema, nested_values)
    except ValueError:
        return None


def _extract_nested_values(text: str, max_depth: int) -> tuple[str, list[str]]:
    """Replace the nth value nested beyond `max_depth` with `[n]`, and return the text and the extracted values."""
    nested_values, stack, cursor = [], [(0, [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][1].append(text[cursor : token.start()])
            stack.append((cursor := token.start(), []))
        elif token[0] in ("]", "}") and len(stack) > 1:
            start, fragments = stack.pop()
            level_json = "".join(fragments) + text[cursor : token.end()]
            cursor = token.end()
            if len(stack) > max_depth:
                _load(level_json)
                level_json = f"[{len(nested_values)}]"
            if len(stack) == max_depth + 1:
                nested_values.append(text[start:cursor])
            stack[-1][1].append(level_json)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0][1]) + text[cursor:], nested_values


def _load(text: str) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def _coerce_to_schema(value: Any, schema: DataType, nested_values: list[str]) -> Any:
    match schema, value:
        case _, None:
            return None
        case ArrayType(), list():
            return [
                _coerce_to_schema(element, schema.elementType, nested_values)
                for element in value
            ]
        case MapType(), dict():
            return {
                _replace_lone_surrogates(key): _coerce_to_schema(
                    item, schema.valueType, nested_values
                )
                for key, item in value.items()
            }
        case ArrayType() | MapType(), _:
            raise ValueError(f"a value is no {schema.simpleString()}")
        case _, [index]:
            return nested_values[int(index)]
        case _, bool():
            return json.dumps(value)
        case _:
            return _replace_lone_surrogates(value)


def _schema_depth(schema: DataType) -> int:
    if isinstance(schema, ArrayType):
        return 1 + _schema_depth(schema.elementType)
    return 1 + _schema_depth(schema.valueType) if isinstance(schema, MapType) else 0


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, as Spark does."""
    return text.encode(errors="replace").decode()
