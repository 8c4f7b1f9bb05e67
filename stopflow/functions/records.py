"""Helpers for raw records, which are maps from field name to string value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import built_once


def record_from_arrays(names: Column, values: Column) -> Column:
    """Zip two equal-length arrays into a record, keeping the last value for duplicate field names."""
    entries = F.zip_with(
        names,
        values,
        lambda name, value: F.struct(name.alias("name"), value.alias("value")),
    )
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), entry["name"]
        ),
    )
    return F.when(
        _has_duplicates(names), F.map_from_entries(deduplicated_entries)
    ).otherwise(F.map_from_arrays(names, values))


@built_once
def without_repeated_names(record: Column) -> Column:
    """Deduplicate map keys, keeping the last value. Spark retains duplicate keys when it parses JSON."""
    names = F.map_keys(record)
    return F.when(
        _has_duplicates(names), record_from_arrays(names, F.map_values(record))
    ).otherwise(record)


def canonicalize_record(record: Column) -> Column:
    """Return the record's sorted entries, so records can be compared regardless of field order."""
    return F.sort_array(F.map_entries(record))


def names_where(**conditions: Column) -> Column:
    """Return the names of the conditions that are true, in argument order."""
    return F.array_remove(
        F.array(
            *[F.when(cond, name).otherwise("") for name, cond in conditions.items()]
        ),
        "",
    )


def _has_duplicates(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)
