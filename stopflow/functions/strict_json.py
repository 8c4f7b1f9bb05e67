"""JSON parsing that accepts exactly one well-formed value, which `from_json` alone doesn't check."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from stopflow.functions import nested_json
from stopflow.functions.once import built_once, bind_once

# Disable non-standard JSON extensions and lift the limits on value length.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Matches a number with a fraction or exponent that may exceed the precision or range of a double.
_HIGH_PRECISION_NUMBER = r"(?=[-\d.]{17}|[-\d.]++[eE][+-]?+\d{3})-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_HIGH_PRECISION_NUMBER = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_HIGH_PRECISION_NUMBER}))*+:\s*+'
)

# Heuristics for detecting nested values in a record and field names too long for Spark's parser.
_NESTING = r"[:,\[](?:\s*+\[|(?<=:)\s*+\{)"
_LONG_FIELD_NAME = r'(?<!\\)"(?:[^"\\]|\\.){10000,}+"\s*+:'
_MAX_FIELD_NAME_BYTES = 50_000


@built_once
def parse_strictly(text: Column, shape: DataType) -> Column:
    """Parse `text` as JSON, returning null unless it is exactly one value matching the schema `shape`.

    `shape` consists of nested arrays and maps of strings; a string type accepts any JSON value as text.
    Invalid UTF-8 returns null. Flat records are parsed in the JVM; only inputs with nested values or very
    long field names fall back to a Python UDF.
    """

    @F.arrow_udf(shape)
    def parse_nested(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and nested_json.parse(text, shape) for text in texts.to_pylist()],
            to_arrow_type(shape),
        )

    has_long_name = (F.octet_length(text) > _MAX_FIELD_NAME_BYTES) & text.rlike(
        _LONG_FIELD_NAME
    )
    fallback_text = F.when(
        (text.rlike(_NESTING) | has_long_name) & F.is_valid_utf8(text), text
    )
    return F.coalesce(parse_nested(fallback_text), _parse_flat(text, shape))


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type, including `null`."""
    return parse_strictly(text, StringType()).isNotNull() | text.rlike(
        r"\A[ \t\r\n]*+null[ \t\r\n]*+\z"
    )


def _parse_flat(text: Column, shape: DataType) -> Column:
    """Parse flat JSON in the JVM for `parse_strictly`.

    `from_json` stops after the first value and wraps a single object in an array. To detect both cases, the
    text is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel is
    the second and final element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = _wrapper_brackets(shape)
    wrapped = F.concat(
        F.lit("["),
        _quote_high_precision_numbers(text),
        F.lit("," + prefix),
        sentinel,
        F.lit(suffix + "]"),
    )
    return bind_once(
        F.from_json(
            F.when(F.is_valid_utf8(text), wrapped),
            ArrayType(shape),
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1).cast("string").contains(sentinel),
            parsed[0],
        ),
    )


def _wrapper_brackets(shape: DataType) -> tuple[str, str]:
    """Return the JSON prefix and suffix that wrap a scalar to match the schema `shape`."""
    if isinstance(shape, ArrayType):
        prefix, suffix = _wrapper_brackets(shape.elementType)
        return "[" + prefix, suffix + "]"
    if isinstance(shape, MapType):
        prefix, suffix = _wrapper_brackets(shape.valueType)
        return '{"":' + prefix, suffix + "}"
    return "", ""


def _quote_high_precision_numbers(text: Column) -> Column:
    """Put field values such as 9007199254740993.0 in quotes, as the parser would round them to doubles."""
    quoted = F.regexp_replace(
        text, rf"\G({_UP_TO_HIGH_PRECISION_NUMBER})({_HIGH_PRECISION_NUMBER})", '$1"$2"'
    )
    return F.when(text.rlike(rf":\s*+{_HIGH_PRECISION_NUMBER}"), quoted).otherwise(text)
