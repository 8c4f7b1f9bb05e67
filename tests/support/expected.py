"""Brute-force reference implementations for queries with no SQL reference, each named after its query."""

from itertools import groupby

import numpy as np

from tests.support.plain import (
    FIELDS,
    firsts,
    group_by,
)


def _route_sets_by_key(events: list, key) -> list[set]:
    return [
        {event.route_id for event in group} for group in group_by(events, key).values()
    ]


def _extra_fields(record: dict) -> dict:
    return {name: value for name, value in record.items() if name not in FIELDS}
