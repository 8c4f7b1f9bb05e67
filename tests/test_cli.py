"""Test the batch and streaming pipelines and table maintenance through the CLI, using synthetic pages."""

from types import SimpleNamespace

import pytest

from stopflow.cli import main
from stopflow.workspace import get_shared_folder
from tests.support import made_up
from tests.support.made_up import MIDNIGHT, record, section


def test_batch_and_streaming_ingestion_with_compaction_and_export(
    spark, tmp_path, capsys
):
    def run_cli(command: str, **paths: str) -> None:
        options = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in paths.items()
        ]
        main([*command.split(), *options], spark)

    def export_trips(output_folder: str) -> list[str]:
        run_cli("export", trips="trips", out=output_folder)
        return sorted(
            line
            for part in (tmp_path / output_folder).glob("part-*")
            for line in part.read_text().splitlines()
        )

    page = section("Trip 122", record()) + section(
        "Trip 123", record(direction="1", service_key="S")
    )
    made_up.write_tables(
        tmp_path,
        {
            "stop_pages": [
                (1, "5000", MIDNIGHT, 200, page),
                (2, "6000", MIDNIGHT, 200, page),
            ]
        },
    )
    (tmp_path / "roster.txt").write_text("5000\r\n\n 5001\n")
    inputs = {"roster": "roster.txt", "pages": "stop_pages.parquet"}
    expected_lines = ["122\t14\t5000\tWeekday\tOut", "123\t14\t5000\tSaturday\tBack"]

    run_cli("land", **inputs, landing="landing", state="collector")
    run_cli("count --days 2026-03-08", landing="landing", state="counter")
    assert capsys.readouterr().out == "2026-03-08\t1\t0\t2\n"
    run_cli(
        "backfill",
        landing="landing",
        trips="trips",
        archive="archive",
        state="backfill",
    )
    run_cli("publish", **inputs, topic="topic", state="publisher")
    run_cli(
        "subscribe", topic="topic", trips="trips", archive="daily", state="subscriber"
    )
    assert export_trips("doubled") == sorted(expected_lines * 2)

    run_cli("compact", trip_folder="trips", out="placeholders")
    assert export_trips("compacted") == expected_lines

    run_cli("upsert", landing="landing", trip_folder="trips")
    assert export_trips("merged") == expected_lines

    run_cli("monitor --kind unique-trips", topic="topic", out="unique", state="monitor")
    assert spark.read.parquet(str(tmp_path / "unique")).count() == 2

    run_cli("query --name extract_stop_events", feed=".", out="records")
    assert spark.read.parquet(str(tmp_path / "records")).count() == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
