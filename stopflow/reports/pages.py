"""Reports on the processing outcomes of fetched pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopflow.functions.records import canonicalize_record
from stopflow.functions.times import FLEET_TIME_ZONE
from stopflow.operators import screening
from stopflow.operators.extraction import (
    explode_page_records,
    extract_page_tables,
    parse_pages,
)
from stopflow.operators.screening import (
    FETCH_ORDER,
    VEHICLE_DAY_KEYS,
    is_fetch_successful,
    with_service_date,
)
from stopflow.operators.skew import best_per_key, join_skewed, with_running_sums
from stopflow.operators.validation import VALIDATED_FIELDS
from stopflow.schemas import PAGES_SCHEMA
from stopflow.workspace import materialize


def with_roster_size(roster_df: DataFrame) -> DataFrame:
    """Return the roster IDs with their total count in a `roster_size` column."""
    entries_df = screening.parse_roster_entries(roster_df)
    return entries_df.withColumn("roster_size", entries_df.agg(F.count("*")).scalar())


def screen_pages(roster_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Report each page's service date, whether its vehicle is on the roster, and which pipelines would parse it."""
    screened_df = with_service_date(pages_df).withColumns(
        {
            "batch_ok": is_fetch_successful(),
            "stream_outcome": screening.stream_outcome(),
        }
    )
    roster_ids_df = screening.get_roster_ids(roster_df).withColumn(
        "listed", F.lit(True)
    )
    return join_skewed(screened_df, roster_ids_df, ["source_vehicle"], "left").select(
        "page_id",
        "source_vehicle",
        "service_date",
        F.isnotnull("listed").alias("on_roster"),
        "batch_ok",
        "stream_outcome",
    )


def select_failed_pages(parsed_df: DataFrame) -> DataFrame:
    """Select the pages with parse errors, including all columns needed to reprocess them."""
    return parsed_df.filter(F.isnotnull("fault")).select(*PAGES_SCHEMA.names, "fault.*")


def get_fetch_dates(pages_df: DataFrame, time_zone: str = FLEET_TIME_ZONE) -> DataFrame:
    """Return the distinct dates on which at least one page was fetched."""
    return with_service_date(pages_df, time_zone).select("service_date").distinct()


def vehicle_outcomes(
    roster_df: DataFrame, collected_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Return the landed record count per roster vehicle and date in `dates_df`, or the reason no records landed."""
    has_records = F.size("records") > 0
    outcome = (
        F.when(has_records, "landed")
        .when(~is_fetch_successful(), "fetch_failed")
        .when(F.isnotnull("fault"), "page_error")
        .otherwise("no_data")
    )
    fetches_df = collected_df.select(
        *VEHICLE_DAY_KEYS,
        *FETCH_ORDER,
        F.size("records").cast("bigint").alias("records"),
        outcome.alias("outcome")
    )
    selected_fetches_df = best_per_key(
        fetches_df,
        VEHICLE_DAY_KEYS,
        [F.col("records") > 0, *FETCH_ORDER],
        F.count("*").alias("fetches"),
        latest=True,
    )
    service_dates = dates_df.agg(F.collect_list("service_date")).scalar()
    return (
        screening.get_roster_ids(roster_df)
        .withColumn("service_date", F.explode(service_dates))
        .join(selected_fetches_df, VEHICLE_DAY_KEYS, "left")
        .select(*VEHICLE_DAY_KEYS, "fetches", "records", "outcome")
        .fillna({"fetches": 0, "records": 0, "outcome": "not_fetched"})
    )


def count_published_per_day(roster_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Count published messages per day, with a running total."""
    published_df = with_service_date(
        screening.screen_stream_pages(roster_df, pages_df)
    ).filter(F.size("records") > 0)
    daily_counts_df = published_df.groupBy("service_date").agg(
        F.count("*").alias("published_pages"),
        F.count_distinct("source_vehicle").alias("vehicles"),
        F.sum(F.size("records")).alias("messages"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts_df.withColumn(
        "running_total", F.sum("messages").over(Window.orderBy("service_date"))
    )


def detect_header_drift(pages_df: DataFrame) -> DataFrame:
    """Count the tables containing each header per day, with the dates the header was first and last seen."""
    tables_df = extract_page_tables(
        with_service_date(pages_df.filter(is_fetch_successful())), "service_date"
    )
    # Append a null sentinel header to each table so a single parse also yields the daily table totals.
    headers = F.array_append(F.array_distinct("headers"), F.lit(None).cast("string"))
    header_counts_df = materialize(
        tables_df.select("service_date", F.explode(headers).alias("header"))
        .groupBy("service_date", "header")
        .agg(F.count("*").alias("table_count"))
    )
    daily_totals_df = header_counts_df.filter(F.isnull("header")).select(
        "service_date", F.col("table_count").alias("all_tables")
    )
    header_window = Window.partitionBy("header")
    return join_skewed(
        header_counts_df.filter(F.isnotnull("header")),
        daily_totals_df,
        ["service_date"],
    ).select(
        "service_date",
        "header",
        "table_count",
        (F.col("table_count") / F.col("all_tables")).alias("share"),
        F.min("service_date").over(header_window).alias("first_seen"),
        F.max("service_date").over(header_window).alias("last_seen"),
        F.col("header").isin(VALIDATED_FIELDS).alias("checked"),
    )


def detect_refetch_changes(pages_df: DataFrame) -> DataFrame:
    """Find trips added, removed or changed between consecutive fetches for the same vehicle and day."""
    parsed_df = parse_pages(
        with_service_date(pages_df.filter(is_fetch_successful()))
    ).filter(F.size("records") > 0)
    fetches_df = materialize(
        parsed_df.select(*VEHICLE_DAY_KEYS, *FETCH_ORDER, "records")
    )
    pairs_df = materialize(_pair_consecutive_fetches(fetches_df.drop("records")))

    records_df = explode_page_records(fetches_df, "page_id").select(
        "page_id",
        "seq",
        F.col("record")["trip_id"].alias("trip_id"),
        canonicalize_record(F.col("record")).alias("fields"),
    )
    exploded_pairs_df = pairs_df.select(
        "*", F.explode(F.array("later", "earlier")).alias("page_id")
    )

    def get_first_record_fields(page_id_col: str) -> Column:
        return F.min_by(
            "fields", F.when(F.col("page_id") == F.col(page_id_col), F.col("seq"))
        )

    comparison_df = (
        join_skewed(records_df, exploded_pairs_df, ["page_id"])
        .groupBy("later", "earlier", "source_vehicle", "trip_id")
        .agg(
            get_first_record_fields("earlier").alias("before"),
            get_first_record_fields("later").alias("after"),
        )
    )
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .otherwise("changed")
    )
    return comparison_df.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.col("later").alias("page_id"),
        F.col("earlier").alias("previous_page_id"),
        "source_vehicle",
        "trip_id",
        change_type.alias("change"),
    )


def _pair_consecutive_fetches(fetches_df: DataFrame) -> DataFrame:
    """Pair each page (`later`) with the previous page (`earlier`) for the same vehicle and day.

    Self-joins on a row number to avoid skew: `lag` would put every fetch of a vehicle polled all day in one task.
    """
    numbered_df = with_running_sums(
        fetches_df, VEHICLE_DAY_KEYS, FETCH_ORDER, {"fetch_no": F.lit(1)}
    )
    later_df = numbered_df.select(
        *VEHICLE_DAY_KEYS, "fetch_no", F.col("page_id").alias("later")
    )
    earlier_df = later_df.withColumn(
        "fetch_no", F.col("fetch_no") + 1
    ).withColumnRenamed("later", "earlier")
    return later_df.join(earlier_df, [*VEHICLE_DAY_KEYS, "fetch_no"]).select(
        "source_vehicle", "later", "earlier"
    )
