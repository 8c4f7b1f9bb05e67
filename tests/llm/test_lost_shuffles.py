"""Test that deduplication results are unchanged when shuffle output is recomputed after executor loss."""

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from stopflow.llm.jaccard import jaccard_groups
from stopflow.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_text,
)
from tests.llm.test_repeats import brute_force
from tests.support.compare import assert_same_rows

# Use more tasks than cores so a stage is only partially complete when its input is lost.
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once per job, after its first task completes. Assert that a stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event, affected_job_ids = Event(), set()

    def get_stages(job_id: int) -> list:
        return list(
            filter(None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds))
        )

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for job_id in set(tracker.getActiveJobsIds()) - affected_job_ids:
                if any(stage.numCompletedTasks for stage in get_stages(job_id)):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert any(
        stage.currentAttemptId
        for job_id in affected_job_ids
        for stage in get_stages(job_id)
    )


def corpus() -> list[tuple]:
    rng = random.Random(21)
    originals = [random_text(rng, 150) for _ in range(20)]
    variants = [
        apply_random_edits(rng, text, num_edits)
        for text in originals
        for num_edits in (0, 0, 1, 2, 9)
    ]
    return list(enumerate([*EDGE_CASE_TEXTS, *variants]))


def test_repeat_removal_is_exact_after_shuffle_loss(spark, configure):
    configure(MULTI_PARTITION_CONF)
    with losing_shuffles(spark):
        cleaned_rows = remove_repeats(create_documents_df(spark, corpus())).collect()
    assert_same_rows(cleaned_rows, brute_force(corpus(), 100))


def test_jaccard_groups_are_unchanged_after_shuffle_loss(spark, configure):
    expected = jaccard_groups(create_documents_df(spark, corpus())).collect()
    configure(MULTI_PARTITION_CONF)
    with losing_shuffles(spark):
        groups = jaccard_groups(create_documents_df(spark, corpus())).collect()
    assert_same_rows(groups, expected)
