"""File utilities for the cluster's shared file system.

Functions that take a SparkSession use its Hadoop configuration. The others use Arrow file
systems, which also work on executors, and expect a path returned by `qualify_path`.
"""

import errno
import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """Metadata for a listed file. `source` is its path relative to the listed folder."""

    path: str
    source: str
    size_bytes: int
    modified_at: datetime


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its qualified path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = make_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in `parent` and delete it when the context exits."""
    path = make_folder(spark, f"{parent}/{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises FileExistsError instead of overwriting."""
    filesystem, target = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(spark, _temporary_file_path(path))
    stream = filesystem.create(staging_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if filesystem.exists(target) or not filesystem.rename(staging_path, target):
        raise FileExistsError(path)


def _temporary_file_path(path: str) -> str:
    return f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def is_mounted(path: str) -> bool:
    """Return whether the path is on a locally mounted file system, including network shares."""
    return path.startswith("file:")


def list_folder(folder: str, recursive: bool = False) -> Iterator[FileEntry]:
    """Yield the non-empty files in a folder, without filtering by name.

    Mounted folders are scanned lazily. Arrow fetches any other listing in full, so callers with a
    SparkSession should use `list_remote_folder` for those.
    """
    filesystem, arrow_path = _resolve_arrow_path(folder)
    if is_mounted(folder):
        entries = _scan_mounted(arrow_path, recursive)
    else:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(arrow_path, recursive=recursive)
        )
        entries = (
            (info.path, info.size, info.mtime) for info in file_infos if info.is_file
        )
    for path, size, modified_at in entries:
        if size:
            source = path.removeprefix(arrow_path).lstrip("/")
            yield FileEntry(f"{folder}/{source}", source, size, modified_at)


def _scan_mounted(folder: str, recursive: bool) -> Iterator[tuple[str, int, datetime]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            # An entry may be removed between the listing and the stat call.
            with suppress(FileNotFoundError):
                if entry.is_file():
                    path, status = (
                        os.fsencode(entry.path).decode(errors="replace"),
                        entry.stat(),
                    )
                    yield path, status.st_size, datetime.fromtimestamp(
                        status.st_mtime, UTC
                    )
                elif recursive and entry.is_dir(follow_symlinks=False):
                    yield from _scan_mounted(entry.path, recursive)


def list_remote_folder(
    spark: SparkSession, folder: str, recursive: bool = False, prefix: str = ""
) -> Iterator[FileEntry]:
    """Like `list_folder`, but uses Hadoop, which paginates HDFS and object store listings."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{prefix}")
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        source = prefix + status.getPath().getName()
        if status.isDirectory():
            if recursive:
                yield from list_remote_folder(spark, folder, recursive, f"{source}/")
        elif size := status.getLen():
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield FileEntry(f"{folder}/{source}", source, size, modified_at)


def path_exists(path: str) -> bool:
    filesystem, arrow_path = _resolve_arrow_path(path)
    return filesystem.get_file_info(arrow_path).type != fs.FileType.NotFound


def find_available_path(path: str) -> str | None:
    """Return the first unused path of `path`, `path.1`, `path.2`, etc., or None if too long."""
    candidate, suffix = path, 0
    try:
        while path_exists(candidate):
            suffix += 1
            candidate = f"{path}.{suffix}"
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    return candidate


def move_file(path: str, target: str) -> bool:
    """Move a file within its file system. Return False if it is missing or the target exists."""
    if path_exists(target):
        return False
    filesystem, arrow_path = _resolve_arrow_path(path)
    try:
        filesystem.move(arrow_path, _resolve_arrow_path(target)[1])
    except FileNotFoundError:
        return False
    return True


def file_digest(path: str) -> str | None:
    """Return the SHA-256 of a file, read in chunks, or None if it does not exist."""
    return _compute_digest(*_resolve_arrow_path(path))


def _compute_digest(filesystem: fs.FileSystem, arrow_path: str) -> str | None:
    try:
        with filesystem.open_input_file(arrow_path) as file:
            return stream_digest(file)
    except FileNotFoundError:
        return None


def stream_digest(file: pa.NativeFile) -> str:
    """Return the SHA-256 of an open file from its current position to the end."""
    digest = hashlib.sha256()
    while chunk := file.read(_READ_BYTES):
        digest.update(chunk)
    return digest.hexdigest()


def read_file(path: str) -> bytes | None:
    """Return a file's content, or None if missing. Other errors may be transient and are raised."""
    try:
        with open_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, arrow_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(arrow_path)


@contextmanager
def publish_file(
    folder: str, name: str, replaces: str | None = None
) -> Iterator[pa.NativeFile]:
    """Write a file to its own staging folder and move it into place once complete.

    A failed or duplicated task therefore never exposes a partial file. If `replaces` gives the
    expected digest, this raises FileExistsError instead of overwriting a different version.
    """
    with publisher(folder) as publish, publish(name, replaces) as stream:
        yield stream


@contextmanager
def publisher(
    folder: str,
) -> Iterator[Callable[..., AbstractContextManager[pa.NativeFile]]]:
    """Yield a function like `publish_file` that reuses one staging folder for sequential writes.

    Creating and deleting a subfolder costs several times as much as writing a small file.
    """
    filesystem, arrow_path = _resolve_arrow_path(folder)
    arrow_path = arrow_path.rstrip("/")
    staging_dir = _temporary_file_path(f"{arrow_path}/")
    created_dirs = set()
    staging_path = f"{staging_dir}/content"

    @contextmanager
    def publish(name: str, replaces: str | None = None) -> Iterator[pa.NativeFile]:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside {folder}")
        target = f"{arrow_path}/{name}"
        for directory in {staging_dir, target.rpartition("/")[0] or "/"} - created_dirs:
            filesystem.create_dir(directory)
            created_dirs.add(directory)
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            yield stream
        if replaces:
            current_digest, new_digest = (
                _compute_digest(filesystem, path) for path in (target, staging_path)
            )
            if current_digest not in (replaces, new_digest, None):
                raise FileExistsError(f"{folder}/{name}")
        filesystem.move(staging_path, target)

    try:
        yield publish
    finally:
        if staging_dir in created_dirs:
            filesystem.delete_dir(staging_dir)
