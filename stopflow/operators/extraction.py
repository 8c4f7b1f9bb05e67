"""Extract raw trip records from report pages.

A report contains one heading and one table per trip. The heading ends in the trip id; the table has a header
row and one row per stop. Each page is processed independently, so extraction needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions import markup
from stopflow.functions.numbers import to_integer
from stopflow.functions.once import built_once, bind_once, with_materialized_columns
from stopflow.functions.records import record_from_arrays
from stopflow.functions.text import last_word


def extract_page_tables(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per table with its heading's last word, headers, row count and first data row."""
    sections = pages.select(
        *page_columns, F.inline(_extract_sections(F.col("html"), all_rows=True))
    )
    return sections.select(
        *page_columns,
        "table_no",
        "heading_token",
        markup.header_texts(F.col("top")).alias("headers"),
        markup.row_count(F.col("content")).alias("row_count"),
        markup.cell_texts(F.col("first_stop")).alias("cells"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, adding `fault` and `records` columns.

    `fault` holds the `table_no` and `reason` of the first table that fails to parse, or null. `records` lists
    `table_no` and `record` for every in-service trip, taken from the trip's first stop. A page with a parse error
    yields no records, because its headings and tables may be misaligned.
    """
    records = F.when(
        F.isnull("fault"), _extract_first_stops(F.col("sections"))
    ).otherwise(F.array())
    return with_materialized_columns(_with_sections(pages), records=records).drop(
        "sections"
    )


def explode_page_records(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode parsed pages into one row per record, with `seq` as the zero-based index within the page."""
    indexed_records = F.transform(
        "records", lambda trip, i: trip.withField("seq", i.cast("bigint"))
    )
    return parsed_pages.select(*page_columns, F.inline(indexed_records))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that fail to parse, with the `table_no` and `reason` of their first error."""
    return (
        _with_sections(pages)
        .filter(F.col("fault").isNotNull())
        .select(*pages.columns, "fault.*")
    )


def salvage_records(invalid_pages: DataFrame) -> DataFrame:
    """Recover records from the valid tables on pages that failed to parse.

    Each table is paired with the heading directly before it, so a missing or extra heading affects at most one table.
    """
    return invalid_pages.select(
        "page_id",
        F.inline(_extract_first_stops(_extract_adjacent_sections(F.col("html")))),
    )


def extract_stop_records(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one record per stop of every in-service trip, skipping pages with parse errors."""
    valid_pages = _with_sections(pages, all_rows=True).filter(F.col("fault").isNull())
    trips = valid_pages.select(
        *page_columns, F.inline(_filter_in_service(F.col("sections")))
    )
    rows = with_materialized_columns(
        trips, headers=markup.header_texts(F.col("top"))
    ).select(
        *page_columns,
        "table_no",
        "heading_token",
        "headers",
        F.posexplode(markup.rows(F.col("content"))).alias("row_no", "row"),
    )
    stops = with_materialized_columns(
        rows.filter(F.col("row_no") > 0), cells=markup.cell_texts(F.col("row"))
    )
    return stops.filter(F.size("cells") > 0).select(
        *page_columns,
        "table_no",
        F.col("row_no").cast("bigint"),
        _build_record(F.col("headers"), F.col("cells"), F.col("heading_token")).alias(
            "record"
        ),
    )


def _with_sections(pages: DataFrame, all_rows: bool = False) -> DataFrame:
    sections = with_materialized_columns(
        pages, sections=_extract_sections(F.col("html"), all_rows)
    )
    return with_materialized_columns(
        sections, fault=_first_parse_error(F.col("sections"))
    )


@built_once
def _extract_sections(page: Column, all_rows: bool) -> Column:
    """Pair the nth table with the nth heading. Extra headings are ignored."""

    def build_sections(segments: Column) -> Column:
        return bind_once(
            markup.extract_headings(segments),
            lambda headings: F.transform(
                markup.tables(segments),
                lambda content, i: _section(content, i, F.get(headings, i), all_rows),
            ),
        )

    return bind_once(_stretches(page), build_sections)


def _extract_adjacent_sections(page: Column) -> Column:
    """Pair each table with the last heading between it and the previous table."""

    def build_sections(segments: Column) -> Column:
        def get_preceding_heading(table_no: Column) -> Column:
            return F.try_element_at(
                markup.extract_headings(F.array(segments[table_no])), F.lit(-1)
            )

        return F.transform(
            markup.tables(segments),
            lambda content, i: _section(content, i, get_preceding_heading(i)),
        )

    return bind_once(_stretches(page), build_sections)


def _stretches(page: Column) -> Column:
    return markup.split_at_tables(markup.simplify_markup(F.coalesce(page, F.lit(""))))


def _section(
    content: Column, table_no: Column, heading: Column, all_rows: bool = False
) -> Column:
    """Build a struct of `table_no`, `heading_token`, `top` and `first_stop`, plus the full `content` if `all_rows`."""
    return bind_once(
        markup.extract_table_head(content),
        lambda table_head: F.struct(
            table_no.cast("bigint").alias("table_no"),
            last_word(heading).alias("heading_token"),
            table_head.alias("top"),
            markup.extract_second_row(table_head).alias("first_stop"),
            *([content.alias("content")] if all_rows else []),
        ),
    )


@built_once
def _first_parse_error(sections: Column) -> Column:
    def validate_section(section: Column) -> Column:
        trip_id = to_integer(section["heading_token"])
        reason = (
            F.when(section["heading_token"].isNull(), "no_heading")
            .when(trip_id.isNull(), "bad_trip_id")
            .when((trip_id > 0) & section["first_stop"].isNull(), "too_few_rows")
        )
        return F.struct(section["table_no"].alias("table_no"), reason.alias("reason"))

    return F.get(
        F.filter(
            F.transform(sections, validate_section),
            lambda result: result["reason"].isNotNull(),
        ),
        0,
    )


def _filter_in_service(sections: Column) -> Column:
    """Keep sections with a positive trip id. Zero and negative ids mark a bus that is not on a trip."""
    return F.filter(sections, lambda section: to_integer(section["heading_token"]) > 0)


@built_once
def _extract_first_stops(sections: Column) -> Column:
    return F.filter(
        F.transform(_filter_in_service(sections), _extract_first_stop),
        lambda trip: trip["record"].isNotNull(),
    )


def _extract_first_stop(section: Column) -> Column:
    def to_record(cells: Column) -> Column:
        headers = markup.header_texts(section["top"])
        return F.when(
            F.size(cells) > 0,
            bind_once(
                headers,
                lambda names: _build_record(names, cells, section["heading_token"]),
            ),
        )

    cells = markup.cell_texts(section["first_stop"])
    return F.struct(
        section["table_no"].alias("table_no"),
        bind_once(cells, to_record).alias("record"),
    )


def _build_record(headers: Column, cells: Column, trip_id: Column) -> Column:
    """Zip headers and cells, truncating to the shorter array. The heading's trip id overrides any `trip_id` cell."""
    width = F.least(F.size(headers), F.size(cells))
    return record_from_arrays(
        F.concat(F.slice(headers, 1, width), F.array(F.lit("trip_id"))),
        F.concat(F.slice(cells, 1, width), F.array(trip_id)),
    )
