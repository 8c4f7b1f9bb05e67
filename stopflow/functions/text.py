"""Unicode whitespace helpers. Spark's `trim` only removes ASCII spaces, but the feed uses other whitespace too."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def last_word(text: Column) -> Column:
    """Return the last whitespace-delimited token, or an empty string if there is none."""
    return F.regexp_extract(text, r"(?U)(?<!\S)(\S++)\s*+\z", 1)
