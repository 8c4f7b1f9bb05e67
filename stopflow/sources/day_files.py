"""Executor-side file operations for a landing directory. `place` is a file's relative path, `<day>/<stored name>`.

Spark's built-in writers can't control file names, and its readers skip empty files and miss overwritten ones. All
operations here are idempotent: a retried task writes the same content.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors can run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "place string, length bigint, modified bigint"
FILE_COUNT_SCHEMA = "files bigint"

BYTES_PER_BATCH = 8 << 20
# As in Spark, names with these prefixes denote temporary and marker files.
_HIDDEN_PREFIXES = "._"
# Tombstone directory: a file is soft-deleted while this sibling directory has a non-empty marker with its name.
_WITHDRAWN = "_withdrawn"

RecordBatches = Iterable[pa.RecordBatch]


def list_files(uri: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder = _Folder(uri)
    for (day,) in _rows(batches):
        if files := folder.files_of(day):
            relative_paths = [f"{day}/{file.base_name}" for file in files]
            sizes = [file.size for file in files]
            mtimes = [file.mtime_ns for file in files]
            yield pa.record_batch(
                {"place": relative_paths, "length": sizes, "modified": mtimes}
            )


def read_files(uri: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder = _Folder(uri)
    for batch in batches:
        contents, buffered_bytes = {}, 0
        for row_index, relative_path in enumerate(batch["place"].to_pylist()):
            if (content := folder.read(relative_path)) is not None:
                contents[row_index], buffered_bytes = content, buffered_bytes + len(
                    content
                )
            if contents and (
                buffered_bytes >= BYTES_PER_BATCH or row_index == len(batch) - 1
            ):
                output_batch = batch.take(list(contents)).append_column(
                    "file_text", pa.array(contents.values())
                )
                yield output_batch.append_column(
                    "checksum", pa.array(map(_checksum, contents.values()))
                )
                contents, buffered_bytes = {}, 0


def write_files(uri: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder, written_count = _Folder(uri), 0
    for relative_path, content in _rows(batches):
        folder.write(relative_path, content)
        written_count += 1
    yield pa.record_batch({"files": [written_count]})


def copy_files(uri: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    get_folder, copied_count = cache(_Folder), 0
    for relative_path, expected_checksum, target_uri in _rows(batches):
        if (content := get_folder(uri).read(relative_path)) is not None and _checksum(
            content
        ) == expected_checksum:
            get_folder(target_uri).write(relative_path, content)
            copied_count += 1
    yield pa.record_batch({"files": [copied_count]})


def withdraw(uri: str, batches: RecordBatches) -> Iterator[pa.RecordBatch]:
    folder, deleted_count = _Folder(uri), 0
    for (relative_path,) in _rows(batches):
        folder.withdraw(relative_path)
        deleted_count += 1
    yield pa.record_batch({"files": [deleted_count]})


class _Folder:
    def __init__(self, uri: str):
        self._store, self._root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        self._made: set[str] = set()
        self._withdrawn: dict[str, set[str]] = {}

    def files_of(self, day: str) -> list[FileInfo]:
        return [
            file
            for file in self._list(day)
            if file.base_name not in self._withdrawn_on(day)
        ]

    def read(self, relative_path: str) -> bytes | None:
        try:
            with self._store.open_input_file(f"{self._root}/{relative_path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, relative_path: str, content: bytes) -> None:
        day, name = relative_path.split("/")
        self._put(day, name, content)
        if name in self._withdrawn_on(day):
            self._put(f"{day}/{_WITHDRAWN}", name, b"")

    def withdraw(self, relative_path: str) -> None:
        day, name = relative_path.split("/")
        self._put(f"{day}/{_WITHDRAWN}", name, b"withdrawn\n")

    def _withdrawn_on(self, day: str) -> set[str]:
        if day not in self._withdrawn:
            self._withdrawn[day] = {
                marker.base_name
                for marker in self._list(f"{day}/{_WITHDRAWN}")
                if marker.size
            }
        return self._withdrawn[day]

    def _list(self, subdir: str) -> list[FileInfo]:
        entries = self._store.get_file_info(
            FileSelector(f"{self._root}/{subdir}", allow_not_found=True)
        )
        return [
            entry
            for entry in entries
            if entry.is_file and entry.base_name[0] not in _HIDDEN_PREFIXES
        ]

    def _put(self, subdir: str, name: str, content: bytes) -> None:
        if subdir not in self._made:
            self._store.create_dir(f"{self._root}/{subdir}")
            self._made.add(subdir)
        temp_path = f"{self._root}/{subdir}/.{uuid.uuid4().hex}"
        with self._store.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._store.move(temp_path, f"{self._root}/{subdir}/{name}")


def _rows(batches: RecordBatches) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]


def _checksum(content: bytes) -> int:
    return int.from_bytes(hashlib.sha256(content).digest()[:8], signed=True)
