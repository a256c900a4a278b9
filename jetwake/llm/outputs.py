"""Direct file I/O from tasks, for formats that have no Spark writer.

A task writes to a temporary file, then renames it to a name containing its content digest. Retried or speculative
attempts therefore produce the same file, and existing files are never overwritten. The output is committed only once
the folder's manifest exists, so the manifest is written last.
"""

import hashlib
import json
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from jetwake.sources.files import Folder

MANIFEST = "manifest.json"


class StagedFile:
    """A new file in a shared folder, invisible to readers until it is published."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._path, compression=None)
        self.digest = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> int:
        """Append bytes and return the offset at which they were written."""
        offset = self.size
        self._stream.write(data)
        self.digest.update(data)
        self.size += len(data)
        return offset

    def publish(self, stem: str, suffix: str) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        name = f"{stem}-{self.digest.hexdigest()[:16]}{suffix}"
        if self._system.get_file_info(f"{self._folder}/{name}").is_file:
            self._system.delete_file(self._path)
        else:
            self._system.move(self._path, f"{self._folder}/{name}")
        return name


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a published file for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")


def get_uncommitted_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder, raising if it is already committed. Files left by an interrupted run are allowed."""
    folder = Folder(spark, path)
    if folder.names(MANIFEST):
        raise FileExistsError(f"{path} holds a finished output already")
    return folder


def new_table_name(stem: str) -> str:
    """Generate a unique Parquet table name that won't collide with output left by an interrupted run."""
    return f"{stem}-{uuid.uuid4().hex[:12]}"


def commit(folder: Folder, **manifest) -> None:
    """Commit the output atomically by publishing its manifest."""
    folder.publish_text(MANIFEST, json.dumps(manifest, indent=2))


def read_manifest(folder: Folder) -> dict:
    """Read the manifest written by ``commit``."""
    if not folder.names(MANIFEST):
        raise FileNotFoundError(f"{folder.path} holds no finished output")
    return json.loads(folder.read_text(MANIFEST))
