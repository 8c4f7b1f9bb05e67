"""Publisher job that sends records from rostered vehicles' report pages to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.operators.messages import encode
from stopflow.operators.screening import screen_stream_pages
from stopflow.schemas import PAGES_SCHEMA
from stopflow.sources.topic import Topic
from stopflow.state import JobState
from stopflow.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Result of a publisher run. Both reports are also saved in the job's state folder."""

    messages: int
    skipped_pages: DataFrame
    vehicle_messages: DataFrame


def publish_pages(
    roster: DataFrame, pages: DataFrame, topic: Topic, state: JobState
) -> PublishResult:
    """Publish one JSON message per record, blocking until all are written.

    Every fetch is published, so a report fetched twice is sent twice; subscribers handle deduplication.
    """
    screened_pages = materialize(screen_stream_pages(roster, pages))
    skipped_pages = screened_pages.filter(F.isnotnull("skipped")).select(
        *PAGES_SCHEMA.names, F.col("skipped").alias("reason")
    )
    per_vehicle = screened_pages.groupBy("source_vehicle").agg(
        F.sum(F.size("records")).alias("messages")
    )
    results = run_concurrently(
        state.spark,
        lambda: topic.publish(encode(screened_pages)),
        lambda: state.report("skipped_pages", skipped_pages),
        lambda: state.report("vehicle_messages", per_vehicle),
    )
    publish_result = PublishResult(*results)
    log.info("published %d messages", publish_result.messages)
    return publish_result
