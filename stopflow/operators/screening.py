"""Filter fetched pages for the batch and streaming pipelines by roster and HTTP status, and deduplicate refetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions import markup
from stopflow.functions.text import is_blank, strip
from stopflow.functions.times import FLEET_TIME_ZONE, local_date
from stopflow.operators.extraction import parse_pages
from stopflow.operators.skew import best_per_key, join_skewed

HTTP_OK = 200
HTTP_NOT_FOUND = 404

VEHICLE_DAY_KEYS = ["service_date", "source_vehicle"]
FETCH_ORDER = ["fetched_at", "page_id"]


def parse_roster_entries(lines: DataFrame) -> DataFrame:
    """Return the roster's trimmed, non-blank lines. Ids remain strings and duplicates are kept."""
    entries = lines.select("line_no", strip(F.col("raw_line")).alias("source_vehicle"))
    return entries.filter(F.col("source_vehicle") != "")


def get_roster_ids(lines: DataFrame) -> DataFrame:
    return parse_roster_entries(lines).select("source_vehicle").distinct()


def filter_by_roster(pages: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the pages requested for a vehicle on the roster."""
    return join_skewed(pages, get_roster_ids(roster), ["source_vehicle"], "left_semi")


def with_service_date(pages: DataFrame, time_zone: str = FLEET_TIME_ZONE) -> DataFrame:
    """Add the local fetch date as `service_date`, since reports contain no date of their own."""
    return pages.withColumn("service_date", local_date(F.col("fetched_at"), time_zone))


def is_fetch_successful() -> Column:
    """Check for HTTP 200, regardless of the response body. This is the batch pipeline's filter."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


def has_response() -> Column:
    """Check for a non-404 response with a non-blank body. This looser streaming filter accepts server errors."""
    status = F.col("status_code")
    return status.isNotNull() & (status != HTTP_NOT_FOUND) & ~is_blank(F.col("html"))


def stream_outcome() -> Column:
    """Classify a page as `fetch_failed`, `no_table`, or `ok` if the streaming pipeline would extract it."""
    has_table = markup.has_table(markup.simplify_markup(F.col("html")))
    return (
        F.when(~has_response(), "fetch_failed")
        .when(has_table, "ok")
        .otherwise("no_table")
    )


def screen_batch_pages(
    roster: DataFrame, pages: DataFrame, time_zone: str = FLEET_TIME_ZONE
) -> DataFrame:
    """Return all rostered pages for the batch pipeline, adding service dates and parsing successful fetches."""
    parsed = _parse_where(filter_by_roster(pages, roster), is_fetch_successful())
    return _keep_html_on_failure(with_service_date(parsed, time_zone))


def screen_stream_pages(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Return all rostered pages as parsed by the streaming pipeline, with any skip reason in `skipped`."""
    parsed = _parse_where(filter_by_roster(pages, roster), has_response())
    failure_reason = F.nullif(stream_outcome(), F.lit("ok"))
    skip_reason = F.when(
        F.size("records") == 0,
        F.coalesce("fault.reason", failure_reason, F.lit("no_data")),
    )
    return _keep_html_on_failure(parsed.withColumn("skipped", skip_reason))


def get_latest_reports(parsed_pages: DataFrame) -> DataFrame:
    """Return the `records` of the latest non-empty report for each vehicle and service date."""
    reports = parsed_pages.filter(F.size("records") > 0).select(
        *VEHICLE_DAY_KEYS, *FETCH_ORDER, "records"
    )
    return best_per_key(reports, VEHICLE_DAY_KEYS, FETCH_ORDER, latest=True)


def _parse_where(pages: DataFrame, condition: Column) -> DataFrame:
    return parse_pages(pages.withColumn("html", F.when(condition, F.col("html"))))


def _keep_html_on_failure(parsed: DataFrame) -> DataFrame:
    """Set `html` to null unless parsing failed, since it is only needed for retries."""
    return parsed.withColumn("html", F.when(F.isnotnull("fault"), F.col("html")))
