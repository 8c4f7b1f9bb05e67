"""End-to-end batch and streaming pipelines from report pages to the trip table."""

from pyspark.sql import DataFrame

from stopflow.functions.times import FLEET_TIME_ZONE
from stopflow.operators.messages import BATCH_SECONDS
from stopflow.plans.backfill import FileLoader, backfill
from stopflow.plans.collect import CollectionResult, land_pages
from stopflow.plans.publish import PublishResult, publish_pages
from stopflow.sinks.table import Sink
from stopflow.sources.landing import LandingFolder
from stopflow.sources.topic import FolderTopic
from stopflow.state import JobState
from stopflow.streaming.subscriber import Subscriber


def run_batch_pipeline(
    roster: DataFrame,
    pages: DataFrame,
    trips: Sink,
    folder: str,
    time_zone: str = FLEET_TIME_ZONE,
) -> tuple[CollectionResult, FileLoader]:
    """Land the pages in `<folder>/landing`, load them from there, and archive them in `<folder>/archive`."""
    spark = pages.sparkSession
    landing = LandingFolder(spark, f"{folder}/landing")
    archive = LandingFolder(spark, f"{folder}/archive")
    collection_result = land_pages(
        roster, pages, landing, JobState(spark, f"{folder}/collector"), time_zone
    )
    return collection_result, backfill(
        landing, trips, archive, JobState(spark, f"{folder}/backfill")
    )


def run_stream_pipeline(
    roster: DataFrame,
    pages: DataFrame,
    trips: Sink,
    folder: str,
    batch_seconds: int = BATCH_SECONDS,
    time_zone: str = FLEET_TIME_ZONE,
) -> tuple[PublishResult, Subscriber]:
    """Publish the pages to `<folder>/topic`, consume all available messages, and archive to `<folder>/daily`."""
    spark = pages.sparkSession
    topic = FolderTopic(spark, f"{folder}/topic")
    publish_result = publish_pages(
        roster, pages, topic, JobState(spark, f"{folder}/publisher")
    )
    state = JobState(spark, f"{folder}/subscriber")
    subscriber = Subscriber(
        topic, trips, f"{folder}/daily", state, batch_seconds, time_zone
    )
    subscriber.drain()
    return publish_result, subscriber
