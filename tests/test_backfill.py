"""Test the batch pipeline's jobs on the local filesystem with synthetic files."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from stopflow.plans.backfill import backfill
from stopflow.plans.collect import land_pages
from stopflow.plans.inventory import count_landed_records
from stopflow.plans.restore import restore_trips
from stopflow.plans.salvage import salvage_rejected_files
from stopflow.schemas import LANDED_FILES_SCHEMA, PAGES_SCHEMA, ROSTER_LINES_SCHEMA
from stopflow.sinks.table import open_trip_table
from stopflow.sources.landing import LandingFolder
from stopflow.state import JobState
from stopflow.streaming.watcher import LandingWatcher
from tests.support.compare import assert_same_rows
from tests.support.made_up import DAY, MIDNIGHT, create_df, record, section

NEXT_DAY = DAY + timedelta(1)


class BackfillWorkspace:
    """A landing folder, trip table and archive under one root directory."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.landing, self.archive = (
            LandingFolder(spark, str(folder / name)) for name in ("landing", "archive")
        )
        self.trips = open_trip_table(spark, str(folder / "trips"))
        self.state = JobState(spark, str(folder / "state"))

    def land(self, file_name: str, content: list | bytes, day=DAY) -> None:
        path = self.folder / "landing" / str(day) / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            content
            if isinstance(content, bytes)
            else json.dumps(content, indent=2).encode()
        )

    def backfill(self, inject_failure=lambda table: table, **options):
        return backfill(
            self.landing,
            inject_failure(self.trips),
            self.archive,
            self.state,
            **options,
        )

    def stored_ids(self) -> list[int]:
        return sorted(row.trip_id for row in self.trips.read().collect())

    def contents(self, subfolder: str = "") -> dict[str, bytes]:
        root = self.folder / subfolder
        return {
            str(path.relative_to(root)): path.read_bytes()
            for path in root.rglob("*")
            if path.is_file()
        }


@pytest.fixture
def route(spark, tmp_path) -> BackfillWorkspace:
    return BackfillWorkspace(spark, tmp_path / "bus data")


def test_backfill_records_outcomes_and_archives_or_quarantines_files(route):
    route.land("good.json", [record("1"), record("1"), record("2")])
    route.land("rejected.json", [record("3"), record("4", ons="")])
    route.land("empty.json", [])
    route.land("zero.json", b"")
    route.land("latin.json", b'[{"note": "caf\xe9"}]')
    route.land("notes.txt", [record("5")])
    route.land("later.json", [record("6")], NEXT_DAY)
    landed_files = route.contents("landing")

    loader = route.backfill(days=[DAY, DAY - timedelta(1)])

    assert route.stored_ids() == [1, 2]
    outcomes = {
        row.file_name.removesuffix(".json"): row.outcome
        for row in loader.accounts().collect()
    }
    assert outcomes == {
        "good": "loaded",
        "rejected": "rejected",
        "empty": "empty",
        "zero": "bad",
        "latin": "bad",
    }
    assert route.contents("landing") == landed_files
    assert route.contents("archive") == {
        f"{DAY}/good.json": landed_files[f"{DAY}/good.json"]
    }
    assert set(route.contents("state/quarantine")) == {
        f"{DAY}/{name}.json" for name in ("rejected", "zero", "latin")
    }
    assert [
        row.trip_id
        for row in salvage_rejected_files(
            loader.rejected_files(), route.state
        ).collect()
    ] == [3]

    inventory = count_landed_records(route.landing, route.state, [DAY])
    assert_same_rows(inventory.per_day, [(DAY, 5, 2, 5)])
    assert_same_rows(
        inventory.undecodable_files, [(DAY, "zero.json"), (DAY, "latin.json")]
    )


def test_backfill_is_idempotent_and_replaces_trips_from_changed_files(route):
    route.land("a.json", [record("1"), record("2")])
    route.land("b.json", [record("1")])
    route.land("c.json", [record("9", ons="")])
    route.backfill()
    snapshot = route.contents()
    route.backfill()
    assert route.contents() == snapshot

    route.land("a.json", [record("2"), record("3")])
    route.land("c.json", [record("9")])
    loader = route.backfill()
    assert route.stored_ids() == [1, 2, 3, 9]
    assert route.contents("archive") == route.contents("landing")
    assert (loader.accounts().count(), loader.rejected_files().count()) == (3, 0)


def test_streaming_watcher_tracks_empty_and_overwritten_files(route):
    def run_watcher() -> list:
        watcher = LandingWatcher(route.landing, route.trips, route.archive, route.state)
        watcher.follow(
            1,
            lambda query: any(
                "addBatch" in progress["durationMs"]
                for progress in query.recentProgress
            ),
        )
        return [row.outcome for row in watcher.loader.accounts().collect()]

    route.land("a.json", b"")
    assert run_watcher() == ["bad"]
    for trip_id in (1, 2):
        route.land("a.json", [record(str(trip_id))])
        assert (run_watcher(), route.stored_ids()) == (["loaded"], [trip_id])


def test_rerun_skips_files_with_unchanged_size_and_mtime(route):
    route.land("a.json", [record("1")])
    route.backfill()
    path = route.folder / "landing" / str(DAY) / "a.json"
    original_mtime_ns = path.stat().st_mtime_ns
    route.land("a.json", [record("2")])
    os.utime(path, ns=(original_mtime_ns, original_mtime_ns))
    route.backfill()
    assert route.stored_ids() == [1]


def test_special_file_names_round_trip_within_their_date_partition(spark, route):
    names = [
        "../up.json",
        "a/b",
        ".",
        "..",
        "",
        "_x",
        "50%.json",
        "%2F",
        "a:b",
        "x.gz",
        "[a]*{b}? é\n",
        "x._COPYING_",
    ]
    files = [(DAY, name, f"\r\n{name}\0") for name in names] + [
        (DAY, f"{name}0", "") for name in names
    ]
    assert route.landing.write(create_df(spark, files, LANDED_FILES_SCHEMA)) == len(
        files
    )
    assert_same_rows(route.landing.read(), files)
    assert {str(Path(path).parent) for path in route.contents()} == {f"landing/{DAY}"}


def test_land_pages_overwrites_only_vehicle_days_with_new_records_and_reports_outcomes(
    spark, route
):
    route.land("1.json", [record("11"), record("12")], NEXT_DAY)
    route.land("2.json", [record("21")], NEXT_DAY)
    roster_df = create_df(
        spark, list(enumerate(["1", "2", "2", "3"])), ROSTER_LINES_SCHEMA
    )
    invalid_html = section("Trip unknown", record())
    pages_df = create_df(
        spark,
        [
            (1, "1", MIDNIGHT, 200, section("13", record())),
            (2, "2", MIDNIGHT, 200, invalid_html),
        ],
        PAGES_SCHEMA,
    )

    result = land_pages(roster_df, pages_df, route.landing, route.state)

    landed_files = {
        path: json.loads(text) for path, text in route.contents("landing").items()
    }
    assert landed_files == {
        f"{NEXT_DAY}/1.json": [record("13")],
        f"{NEXT_DAY}/2.json": [record("21")],
    }
    assert (result.files_written, result.roster_size) == (1, 4)
    assert_same_rows(
        result.failed_pages.select("html", "reason"), [(invalid_html, "bad_trip_id")]
    )
    outcomes_df = result.vehicle_outcomes.select("source_vehicle", "outcome")
    assert_same_rows(
        outcomes_df, [("1", "landed"), ("2", "page_error"), ("3", "not_fetched")]
    )
