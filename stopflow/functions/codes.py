"""Map the feed's direction and day type codes to labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.numbers import to_number
from stopflow.functions.once import built_once
from stopflow.functions.text import strip

# Feed codes mapped to the labels stored in the trip table.
DIRECTIONS = {0: "Out", 1: "Back"}
DAY_TYPES = {"W": "Weekday", "S": "Saturday", "U": "Sunday"}
DEFAULT_DAY_TYPE = "Weekday"


@built_once
def to_direction(text: Column) -> Column:
    """Return the direction label for a number equal to 0 or 1, or null for any other value."""
    return _lookup_label(
        to_number(text), {float(code): label for code, label in DIRECTIONS.items()}
    )


def normalize_service_code(text: Column) -> Column:
    """Trim and uppercase a raw service key. Null becomes an empty string."""
    return F.coalesce(F.upper(strip(text)), F.lit(""))


@built_once
def to_day_type(text: Column) -> Column:
    """Map a raw service key to its day type. Never null: unknown and missing keys default to weekday."""
    return F.coalesce(
        _lookup_label(normalize_service_code(text), DAY_TYPES), F.lit(DEFAULT_DAY_TYPE)
    )


def calendar_day_type(day: Column) -> Column:
    """Derive the day type from a date's day of the week, ignoring holidays."""
    weekend_labels = {5: DAY_TYPES["S"], 6: DAY_TYPES["U"]}
    return F.coalesce(
        _lookup_label(F.weekday(day), weekend_labels), F.lit(DAY_TYPES["W"])
    )


def _lookup_label(code: Column, labels: dict) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in labels.items() for item in pair]), code
    )
