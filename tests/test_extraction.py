"""Test record extraction from HTML. The pages are synthetic and deliberately malformed."""

import random

import pytest
from pyspark.sql import functions as F

from stopflow.operators.extraction import explode_page_records, parse_pages
from stopflow.operators.repair import repair_pages
from stopflow.schemas import PAGES_SCHEMA
from tests.support.made_up import MIDNIGHT, create_df, record, section

TWO_TRIPS_HTML = section("Trip 122", record(), record(ons="9")) + section(
    "Trip 007", record(ons="4")
)
TWO_TRIPS_RECORDS = [record("122"), record("007", ons="4")]

PAGE_CORRUPTIONS = {
    "layout table around the page": lambda page: f"<table><tr><td>{page}</td></tr></table>",
    "table inside a cell": lambda page: page.replace(
        "<td>14", "<td><table><tr><td>map</td></tr></table>14"
    ),
    "tables never closed": lambda page: page.replace("</table>", ""),
    "tables and cells never closed": lambda page: page.replace(
        "</td></tr>\n</table>", ""
    ),
    "headings never closed": lambda page: page.replace("</h2>", "<p>printed today</p>"),
    "heading closed by another level": lambda page: page.replace("</h2>", "</h3> note"),
    "rows never opened": lambda page: page.replace("<tr>", ""),
    "double quote never closed": lambda page: page.replace("<td>", '<td align="right>'),
    "single quote never closed": lambda page: page.replace(
        "<table>", "<table class='trip>"
    ),
    "marked section": lambda page: page.replace("<tr>", "").replace(
        "<td>14", "<td><![ x]>14"
    ),
    "endless entity": lambda page: page.replace("</table>", "") + f"&#{'9' * 5000};",
    "stray quote": lambda page: page.replace("<th>", '<th">'),
    "tag never finished": lambda page: page.replace("</td>", "</td").replace(
        "<tr>", "<tr "
    ),
}


def create_pages_df(spark, html_pages):
    return create_df(
        spark,
        [
            (page_id, "5000", MIDNIGHT, 200, html)
            for page_id, html in enumerate(html_pages)
        ],
        PAGES_SCHEMA,
    )


def collect_parsed_pages(pages_df) -> list:
    return (
        parse_pages(pages_df)
        .withColumn("records", F.col("records.record"))
        .orderBy("page_id")
        .collect()
    )


def test_extracts_first_stop_per_trip_with_full_id_from_heading(spark):
    (page,) = collect_parsed_pages(
        create_pages_df(
            spark, [section("Trip -1", record()) + TWO_TRIPS_HTML + "<h2>The end</h2>"]
        )
    )
    assert (page.fault, page.records) == (None, TWO_TRIPS_RECORDS)


def test_invalid_section_drops_all_page_records(spark):
    invalid_sections = {
        "no_heading": section(None, record()),
        "bad_trip_id": section("Trip 7.0", record()),
        "too_few_rows": section("Trip 8"),
    }
    pages = collect_parsed_pages(
        create_pages_df(
            spark, [TWO_TRIPS_HTML + html for html in invalid_sections.values()]
        )
    )
    assert [(*page.fault, page.records) for page in pages] == [
        (2, reason, []) for reason in invalid_sections
    ]


def test_comment_and_script_edge_cases_do_not_drop_records(spark):
    edge_cases = [
        '<td title="<!--">',
        "<td><!-->",
        "<td><!--->",
        "<td title='<script>'>",
        '<td><!-- <b title=" -->',
    ]
    edge_cases += ['<td><script src="</script>"><!--</script x>', "<td><!-- <td>x --!>"]
    pages = collect_parsed_pages(
        create_pages_df(
            spark, [TWO_TRIPS_HTML.replace("<td>", markup, 1) for markup in edge_cases]
        )
    )
    assert [page.records for page in pages] == [TWO_TRIPS_RECORDS] * len(edge_cases)


def test_parses_large_page_without_truncation(spark):
    long_note = "<i>x</i>&amp; " * 100_000
    many_stops = section("Trip 1", record(note=long_note + "end"), *[record()] * 20_000)
    many_trips = "".join(
        section(f"Trip {trip_id}", record()) for trip_id in range(2, 5001)
    )
    (page,) = collect_parsed_pages(create_pages_df(spark, [many_stops + many_trips]))
    assert [stop["trip_id"] for stop in page.records] == [
        str(trip_id) for trip_id in range(1, 5001)
    ]
    assert page.records[0]["note"] == "x& " * 100_000 + "end"


@pytest.fixture(scope="module")
def repaired(spark) -> dict:
    html_by_case = {"none": TWO_TRIPS_HTML} | {
        name: corrupt(TWO_TRIPS_HTML) for name, corrupt in PAGE_CORRUPTIONS.items()
    }
    return dict(
        zip(
            html_by_case,
            collect_parsed_pages(
                repair_pages(create_pages_df(spark, html_by_case.values()))
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("damage", ["none", *PAGE_CORRUPTIONS])
def test_repair_recovers_original_records(repaired, damage):
    page = repaired[damage]
    assert (page.repaired, page.records) == (damage != "none", TWO_TRIPS_RECORDS)


def test_fuzzed_markup_does_not_affect_other_pages(spark):
    fragments = [
        *"<>/!-[]\"'=&#;? x1\0",
        "<table>",
        "<tr>",
        "<td",
        "<th>",
        "<h2>",
        "</table>",
        "<![",
        "<!--",
        "CDATA[",
    ]
    fragments += [
        "<script>",
        "<!DOCTYPE",
        "<title>",
        "&#x",
        "&#",
        "9" * 4400,
        "é",
        TWO_TRIPS_HTML,
    ]
    rng = random.Random(6)
    fuzzed_pages = [
        "<table><td>" + "".join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    pages = collect_parsed_pages(
        repair_pages(create_pages_df(spark, [TWO_TRIPS_HTML, *fuzzed_pages]))
    )
    assert pages[0].records == TWO_TRIPS_RECORDS
    assert [page.repaired for page in pages[1:]] == [True] * len(fuzzed_pages)
