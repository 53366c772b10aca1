"""A Structured Streaming source for folder listings.

Spark's file source reports each path only once, so it misses files that are re-uploaded under the
same name, or that were still being copied when first discovered.
"""

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from docledger.sources.blobs import LISTING
from docledger.sources.files import path_exists, list_folder, qualify_path
from docledger.sources.store import Store, commit_path


class ListingReader(DataSourceStreamReader):
    """Stream reader whose offsets combine a reader ID and a change counter, so none is reused.

    The listing alone does not reveal every change: if a run archives a file and a user restores it,
    the listing is identical. A new commit to the consumer's store therefore counts as a change too.
    """

    def __init__(self, folder: str, store: str, commits: int = 0):
        self._folder = folder
        self._store = store
        self._commits = commits
        self._name = uuid.uuid4().hex
        self._changes = 0
        self._last_seen = None

    def initialOffset(self) -> dict:
        return {"reader": self._name, "change": 0}

    def latestOffset(self) -> dict:
        while path_exists(commit_path(self._store, self._commits)):
            self._commits += 1
        hashes = (
            hashlib.sha256(repr(entry).encode()) for entry in list_folder(self._folder)
        )
        fingerprint = self._commits, sum(
            int.from_bytes(entry_hash.digest()) for entry_hash in hashes
        )
        self._changes += fingerprint != self._last_seen
        self._last_seen = fingerprint
        return {"reader": self._name, "change": self._changes}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return map(tuple, list_folder(partition.value))


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_listings"

    def schema(self) -> str:
        return LISTING

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = self.options
        return ListingReader(
            options["folder"], options["store"], int(options["commits"])
        )


def stream_listings(store: Store, folder: str) -> DataFrame:
    """Stream a folder's `list_files` rows, with a micro-batch at startup and after each change.

    The consumer, which commits to `store`, is responsible for identifying new files. Each batch
    lists the folder at execution time, including on replay.
    """
    store.spark.dataSource.register(_ListingDataSource)
    return store.spark.readStream.format(_ListingDataSource.name()).load(
        folder=qualify_path(store.spark, folder),
        store=store.location,
        commits=store.commits,
    )
