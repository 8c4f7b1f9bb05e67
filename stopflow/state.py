"""Persistent job state: checkpoints, reports and quarantined records."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopflow.paths import SharedPath
from stopflow.sinks.table import FileTable, LoadId
from stopflow.workspace import new_scratch_folder


class JobState:
    """A job's state folder. A job restarted with the same folder resumes where it stopped."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = SharedPath(spark, folder)

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "JobState":
        """Create new state in the cluster's shared folder for a one-off job."""
        return cls(spark, new_scratch_folder(spark, job_name))

    @cached_property
    def writer(self) -> str:
        """The writer ID under which this job's loads are committed.

        It is generated once per state folder, so load IDs never collide when jobs share a table or a job is
        restarted with new state.
        """
        if not (self.path / "writer.json").exists():
            self.path.save_note("writer.json", f"job-{uuid.uuid4().hex}")
        return self.path.read_note("writer.json")

    def load(self, load_number: int) -> LoadId:
        return LoadId(self.writer, load_number)

    def table(self, name: str, schema: StructType, **table_options) -> FileTable:
        return FileTable(self.path / name, schema, **table_options)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the report table `name` and read back the appended rows."""
        table = self.table(name, df.schema)
        load_id = table.next_load("report")
        table.append(df, load_id)
        return table.read_loads([load_id])
