"""Recover records from payloads and files that the strict parsers reject.

Unlike the loaders, these operators use heuristics, so their output should be reviewed before it is loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.once import with_materialized_columns
from stopflow.functions.records import without_repeated_names
from stopflow.operators.landed import parse_files
from stopflow.schemas import FILE_KEY_SCHEMA, RECORD_TYPE

_QUOTED_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""

# An object with no nested objects. A truncated object matches to the end of the text and then fails to parse.
_FLAT_OBJECT_PATTERN = (
    rf"""(?s)\{{(?:{_QUOTED_STRING_PATTERN}|[^{{}}"']++)*+(?:\}}|["'].*+|\z)"""
)

# Well-formed UTF-16 in hexadecimal: a byte order mark, then non-surrogate code units and complete surrogate pairs.
_UTF_16_HEX_PATTERN = r"\A(?:FFFE(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+|FEFF(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+)\z"


def recover_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Recover trip records from payloads with a non-UTF-8 encoding, single quotes or multiple objects."""
    return _recover_records(
        dead_letters, F.col("payload"), ["message_id", "received_at", "reason"]
    )


def recover_bad_files(files: DataFrame) -> DataFrame:
    """Recover complete trip records from files that are truncated, use JSON Lines, or mix objects with other values."""
    parsed = parse_files(files.withColumn("content", F.col("file_text").cast("binary")))
    return _recover_records(
        parsed.filter(F.col("defect") == "bad"), F.col("content"), FILE_KEY_SCHEMA.names
    )


def _recover_records(
    rows: DataFrame, content: Column, metadata_columns: list[str]
) -> DataFrame:
    """Extract every flat object with a `trip_id` key, ignoring surrounding text. `seq` indexes all matched objects."""
    objects = F.regexp_extract_all(
        _decode_with_fallback(content), F.lit(_FLAT_OBJECT_PATTERN), 0
    )
    candidates = rows.select(
        *metadata_columns, F.posexplode(objects).alias("seq", "text")
    )
    parsed = with_materialized_columns(
        candidates,
        record=F.from_json("text", RECORD_TYPE, {"allowSingleQuotes": "true"}),
    )
    return parsed.filter(F.map_contains_key("record", "trip_id")).select(
        *metadata_columns,
        F.col("seq").cast("bigint"),
        without_repeated_names(F.col("record")).alias("record"),
    )


def _decode_with_fallback(content: Column) -> Column:
    """Try decoding as UTF-8, then as UTF-16 with a byte order mark, then as Latin-1, which accepts any bytes."""
    return F.coalesce(
        F.try_validate_utf8(content.cast("string")),
        F.when(F.hex(content).rlike(_UTF_16_HEX_PATTERN), F.decode(content, "UTF-16")),
        F.decode(content, "ISO-8859-1"),
    )
