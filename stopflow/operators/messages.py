"""Serialize raw records to the topic's binary payloads and deserialize them back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.once import built_once, bind_once, with_materialized_columns
from stopflow.functions.records import without_repeated_names
from stopflow.functions.strict_json import is_json, parse_strictly
from stopflow.functions.times import interval_start
from stopflow.operators.extraction import explode_page_records
from stopflow.operators.gate import BatchSpec, Gate
from stopflow.operators.validation import validate, with_record_fields
from stopflow.schemas import BYTES, LONG, RECORD_TYPE, TEXT, UTC_TIME, schema

# How long the subscriber collects messages before it loads them as one batch.
BATCH_SECONDS = 20

DELIVERY_ORDER = ["received_at", "message_id", "seq"]
MESSAGE_BATCH_SPEC = BatchSpec(keys=["batch_start"], order=DELIVERY_ORDER)

DEAD_LETTER_SCHEMA = schema(
    message_id=LONG, received_at=UTC_TIME, payload=BYTES, reason=TEXT
)

BATCH_SUMMARY_SCHEMA = schema(
    batch_start=UTC_TIME,
    outcome=TEXT,
    messages=LONG,
    dead_letters=LONG,
    raw_repeats=LONG,
    rejected_records=LONG,
    archived=LONG,
    trips_stored=LONG,
)


def encode(parsed_pages: DataFrame) -> DataFrame:
    """Encode each record as a message, using the page id as its id and the fetch time for both timestamps."""
    return explode_page_records(parsed_pages, "page_id", "fetched_at").select(
        F.col("page_id").alias("message_id"),
        "seq",
        F.col("fetched_at").alias("published_at"),
        F.col("fetched_at").alias("received_at"),
        F.to_json("record").cast("binary").alias("payload"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode each payload into a `record`, or set the failure `reason`. Never raises."""
    text = F.col("payload").cast("string")
    decoded = with_materialized_columns(messages, record=_parse_record(text))
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(~F.is_valid_utf8(text), "bad_utf8")
        .when(is_json(F.when(F.isnull("record"), text)), "not_an_object")
        .otherwise("bad_json")
    )
    return decoded.withColumn("reason", F.when(F.isnull("record"), reason))


def extract_message_records(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded messages."""
    return decoded.filter(F.isnotnull("record")).drop("payload", "reason")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their original payloads."""
    return decoded.filter(F.isnull("record")).select(*DEAD_LETTER_SCHEMA.names)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Validate each decodable message individually, keeping the raw record alongside the typed fields."""
    return validate(with_record_fields(extract_message_records(decode(messages))))


def with_batch_start(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Assign messages to batches by receive time, so that a replay produces the same batches."""
    return messages.withColumn(
        "batch_start", interval_start(F.col("received_at"), batch_seconds)
    )


def compute_message_trips(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute the trips a subscriber would store from these messages, without running one."""
    records = extract_message_records(decode(with_batch_start(messages, batch_seconds)))
    return Gate.for_records(records, MESSAGE_BATCH_SPEC).trips()


def summarize_batches(decoded: DataFrame, gate: Gate) -> DataFrame:
    """Summarize each batch's outcome (empty, rejected or loaded) and message counts."""
    message_counts = decoded.groupBy("batch_start").agg(
        F.count("*").alias("messages"), F.count("reason").alias("dead_letters")
    )
    gate_summary = gate.accounts().withColumn(
        "archived", F.col("trips_stored") + F.col("typed_repeats")
    )
    return (
        message_counts.join(gate_summary, "batch_start", "left")
        .select(*BATCH_SUMMARY_SCHEMA.names)
        .fillna(0)
        .fillna("empty")
    )


@built_once
def _parse_record(text: Column) -> Column:
    return bind_once(parse_strictly(text, RECORD_TYPE), without_repeated_names)
