"""Partitioning schemes for growing tables, so that a stream reads and compacts only the partitions it affects.

Each `partition_by_*` function returns the SQL expression for a row's partition number (the `section` column).
"""

from datetime import date

UNPARTITIONED = "0"

IDS_PER_PARTITION = 2**16
# ID ranges wrap around after this many partitions, so outlier IDs cannot create an unbounded number of tiny ones.
NUM_ID_PARTITIONS = 4096


def partition_by_day(day: str) -> str:
    return f"unix_date(CAST({day} AS date))"


def local_date_sql(utc_timestamp: str, time_zone: str) -> str:
    return f"CAST(convert_timezone('UTC', '{time_zone}', {utc_timestamp}) AS date)"


def day_section(day: date) -> int:
    """Return the partition number that `partition_by_day` assigns to `day`."""
    return (day - date(1970, 1, 1)).days


def partition_by_id_range(column: str) -> str:
    """Return a range partition expression for IDs that increase over time, apart from late arrivals."""
    return f"pmod({column} div {IDS_PER_PARTITION}, {NUM_ID_PARTITIONS})"
