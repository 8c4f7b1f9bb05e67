"""Directory layout of a file table.

    <table>/writer=<name>/shelf=<n div 1000>/load=<n>/      a single load, as originally written
    <table>/_merged/generation=<g>/section=<s>/             compacted or rewritten loads

Each directory is committed by an atomic rename. Loads are independent of generations, so they can commit at any time.
A generation records the loads compacted into it, and readers union it with all later loads.
"""

from collections.abc import Container
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from stopflow.paths import SharedPath

# Loads are bucketed into `shelf=` directories so that recent ones can be found without a full listing.
LOADS_PER_BUCKET = 1000
MERGED_DIR = "_merged"
_GENERATION_METADATA_FILE = "_generation.json"


class LoadId(NamedTuple):
    """Identifies a single write. Load numbers increase per writer and are reused only for retries."""

    writer: str
    number: int

    @property
    def folder(self) -> str:
        return f"writer={self.writer}/shelf={self.number // LOADS_PER_BUCKET}/load={self.number}"


@dataclass(frozen=True)
class Generation:
    number: int = 0
    # High-water mark per writer: the last load included in this generation's partitions.
    absorbed: dict[str, int] = field(default_factory=dict)
    # The generation that last wrote each partition. In a metadata file, None means that file's own generation.
    sections: dict[str, int | None] = field(default_factory=dict)
    # The number of table rewrites (excluding compactions), and whether rows were replaced since the last one.
    rewrites: int = 0
    corrected: bool = False

    @classmethod
    def latest(cls, table_path: SharedPath) -> "Generation":
        if (number := (table_path / MERGED_DIR).highest_number("generation=")) is None:
            return cls()
        metadata = (table_path / MERGED_DIR / f"generation={number}").read_note(
            _GENERATION_METADATA_FILE
        )
        partitions = {
            partition: generation or number
            for partition, generation in metadata["sections"].items()
        }
        return cls(**{**metadata, "number": number, "sections": partitions})

    @property
    def next_name(self) -> str:
        return f"generation={self.number + 1}"

    def save(self, staging_dir: SharedPath) -> None:
        """Write this generation's metadata to `staging_dir`, adding the partitions written there."""
        new_partitions = dict.fromkeys(
            name.removeprefix("section=") for name in staging_dir.matches("section=*")
        )
        staging_dir.save_note(
            _GENERATION_METADATA_FILE,
            {
                **asdict(self),
                "number": None,
                "sections": self.sections | new_partitions,
            },
        )

    def section_folders(
        self, table_path: SharedPath, partitions: Container[int] | None
    ) -> list[SharedPath]:
        return [
            table_path / MERGED_DIR / f"generation={generation}/section={partition}"
            for partition, generation in self.sections.items()
            if partitions is None or int(partition) in partitions
        ]

    def later_loads(self, table_path: SharedPath) -> list[LoadId]:
        """Return the committed loads that are not compacted into this generation, in sorted order."""
        loads = []
        for bucket_dir in table_path.matches("writer=*/shelf=*"):
            writer, bucket = (part.partition("=")[2] for part in bucket_dir.split("/"))
            last_compacted = self.absorbed.get(writer, -1)
            if int(bucket) >= last_compacted // LOADS_PER_BUCKET:
                loads += [
                    LoadId(writer, number)
                    for number in (table_path / bucket_dir).numbers("load=")
                    if number > last_compacted
                ]
        return sorted(loads)

    def last_number(self, table_path: SharedPath, writer: str) -> int:
        """Return the number of the writer's last load or rewrite, or -1 if there is none."""
        last_compacted = self.absorbed.get(writer, -1)
        writer_dir = table_path / f"writer={writer}"
        for bucket in reversed(writer_dir.numbers("shelf=")):
            if load_numbers := (writer_dir / f"shelf={bucket}").numbers("load="):
                return max(last_compacted, load_numbers[-1])
        return last_compacted
