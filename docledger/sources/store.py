"""A directory of Parquet tables with atomic multi-table commits.

A recording run writes to several tables, but Parquet supports neither updates nor transactions.
Each write therefore goes to a new directory, and a transaction commits by publishing a small JSON
manifest in `_commits/` that lists its directories. Readers see only committed directories, so a
failed run has no effect and is safe to retry. Nothing is overwritten or deleted, so a DataFrame
remains a snapshot of the table at the time it was read.

Only one writer is supported at a time. A writer with a stale snapshot fails instead of committing.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, shiftright, struct

from docledger.schemas import LEDGER_TABLES, Table, to_ddl
from docledger.session import (
    SMALL_SPLITS,
    run_concurrently,
    default_settings,
    empty_frame,
    fan_out,
    scratch_path,
)
from docledger.sources import files
from docledger.sources.tables import table_path

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
# Added to upserted rows to identify the latest record for each key.
_VERSION_COLUMN = "_version"
# Within a table partition, ids that differ only in this many low bits are written by one task.
_FILE_ID_BITS = 22

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Change:
    """A write to a table: an append, an upsert by key, or a full replacement."""

    mode: str
    table: Table
    rows: DataFrame
    # Sort columns for each output file.
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class Part:
    """The output directory of a change. Adopted parts have an absolute path and no statistics."""

    table: str
    mode: str
    path: str
    row_count: int | None = None
    last_id: int | None = None

    @property
    def is_adopted(self) -> bool:
        return self.row_count is None


class Store:
    """A snapshot of the tables under `location` at the last commit, plus this instance's writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._commits: list[tuple[str | None, list[Part]]] = []
        self._pending: list[Part] | None = None
        self.refresh()

    @classmethod
    def preview(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Create a scratch store from the tables in `data_dir`, leaving the originals unmodified."""
        store = cls(spark, scratch_path(spark, "store"))
        store.adopt(data_dir)
        return store

    def adopt(self, data_dir: str) -> None:
        """Register the ledger tables in `data_dir` as the current versions, without copying them."""
        folder = files.qualify_path(self.spark, data_dir)
        parts = [
            Part(table.name, REPLACE, table_path(folder, table))
            for table in LEDGER_TABLES
        ]
        existing_parts = [part for part in parts if files.exists(self.spark, part.path)]
        if not existing_parts:
            raise FileNotFoundError(f"no ledger table in {folder}")
        with self.transaction():
            self._pending.extend(existing_parts)

    @property
    def is_new(self) -> bool:
        return not self._commits

    @property
    def commits(self) -> int:
        return len(self._commits)

    def refresh(self) -> None:
        """Load any new commits from the commit log."""
        while files.exists(self.spark, path := self._next_commit_path()):
            commit = json.loads(files.read_small_file(self.spark, path))
            self._commits.append(
                (commit["name"], [Part(**part) for part in commit["parts"]])
            )

    @contextmanager
    def transaction(self, name: str | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically. A nested transaction joins the outer one."""
        if self._pending is not None:
            yield
            return
        if name is not None and self.has_committed(name):
            raise ValueError(f"{name!r} has been committed already")
        self._pending = []
        try:
            yield
            commit = {"name": name, "parts": [asdict(part) for part in self._pending]}
            content = json.dumps(commit, indent=1).encode()
            files.create_small_file(self.spark, self._next_commit_path(), content)
            self._commits.append((name, self._pending))
            row_counts = [
                (part.table, part.mode, part.row_count) for part in self._pending
            ]
            _log.info(
                "committed %s to %s: %s", name or "changes", self.location, row_counts
            )
        finally:
            self._pending = None

    def has_committed(self, name: str) -> bool:
        return any(name == commit_name for commit_name, _ in self._commits)

    def has_table(self, table: Table) -> bool:
        return bool(self._parts(table))

    def is_empty(self, table: Table) -> bool:
        return all(part.row_count == 0 for part in self._current_parts(table))

    def is_adopted(self, table: Table) -> bool:
        return any(part.is_adopted for part in self._current_parts(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, merging upserts into the base data on read."""
        return _select_table_columns(self.read_partitioned(table), table)

    def read_partitioned(self, table: Table) -> DataFrame:
        """Like `read`, but include the partition columns so that filters can prune partitions."""
        parts = [part for part in self._current_parts(table) if part.row_count != 0]
        base_df = self._scan(table, [part for part in parts if part.mode != UPSERT])
        upsert_parts = [part for part in parts if part.mode == UPSERT]
        if not upsert_parts:
            return base_df
        upserts_df = self._scan(table, upsert_parts, {_VERSION_COLUMN: "int"})
        unchanged_df = base_df.join(
            upserts_df, list(table.key), "left_anti"
        ).selectExpr(*base_df.columns)
        if len(upsert_parts) > 1:
            latest = max_by(struct(*base_df.columns), _VERSION_COLUMN).alias("latest")
            upserts_df = upserts_df.groupBy(*table.key).agg(latest).select("latest.*")
        return unchanged_df.unionByName(upserts_df.drop(_VERSION_COLUMN))

    def written(
        self, table: Table, name: str, mode: str = APPEND
    ) -> tuple[DataFrame, int]:
        """Return the rows that the named transaction wrote to `table` in `mode`, and their count."""
        parts = [
            p
            for p in dict(self._commits)[name]
            if (p.table, p.mode) == (table.name, mode)
        ]
        return _select_table_columns(self._scan(table, parts), table), sum(
            p.row_count for p in parts
        )

    def appended_after(
        self, table: Table, other: Table
    ) -> tuple[DataFrame, int] | None:
        """Return the rows appended to `table` since the last write to `other`, and their count.

        Return None if `table` has had an upsert or a replacement since then.
        """
        parts = self._parts(table, other)
        last_other_index = max(
            (i for i, part in enumerate(parts) if part.table == other.name), default=-1
        )
        new_parts = [
            part
            for part in parts[last_other_index + 1 :]
            if part.row_count or part.mode == REPLACE
        ]
        if any(part.mode != APPEND for part in new_parts):
            return None
        return _select_table_columns(self._scan(table, new_parts), table), sum(
            p.row_count for p in new_parts
        )

    def last_id(self, table: Table) -> int:
        """Return the highest `id` ever written, using write statistics. Only adopted parts are scanned."""

        def get_max_id(part: Part) -> int:
            if part.is_adopted:
                return self._scan(table, [part]).agg(F.max("id")).first()[0] or 0
            return part.last_id or 0

        parts = self._parts(table)
        append_indexes = [
            i for i, part in enumerate(parts) if part.mode == APPEND and part.row_count
        ]
        return max(map(get_max_id, parts[max(append_indexes, default=0) :]), default=0)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Their ids must be greater than `last_id`."""
        return next(self.write(Change(APPEND, table, df)))

    def append_if_any(self, table: Table, df: DataFrame) -> None:
        """Like `append`, but skip the commit if no rows were written."""
        part = self._write(Change(APPEND, table, df))
        if part.row_count:
            with self.transaction():
                self._pending.append(part)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Update rows that match on the table key and insert the rest."""
        self.write(Change(UPSERT, table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the rows as stored."""
        return next(self.write(Change(REPLACE, table, df)))

    def copy(self, *scans: tuple[Table, DataFrame]) -> Iterator[DataFrame]:
        """Replace tables with rows scanned directly from files, without a shuffle.

        Each task sorts its own split and writes one file per table partition it has rows for.
        """
        changes = (
            Change(REPLACE, t, df, t.key if t.partitions else ()) for t, df in scans
        )
        with default_settings(self.spark, SMALL_SPLITS):
            return self.write(*changes)

    def write(self, *changes: Change) -> Iterator[DataFrame]:
        """Write independent changes concurrently and return a lazy iterator over their outputs."""
        if len({(change.mode, change.table.name) for change in changes}) < len(changes):
            raise ValueError("combine the changes of one mode to one table")
        with self.transaction():
            parts = run_concurrently(
                self.spark, *(partial(self._write, c) for c in changes)
            )
            self._pending.extend(parts)
        table_parts = zip((change.table for change in changes), parts)
        return (
            _select_table_columns(self._scan(table, [part]), table)
            for table, part in table_parts
        )

    def compact(self, table: Table, *sort_cols: str) -> None:
        """Rewrite a table as a single part, sorted so that range filters can skip most files."""
        sort_cols = sort_cols or table.key
        self.write(
            Change(
                REPLACE,
                table,
                self.read(table).repartitionByRange(*sort_cols),
                sort_cols,
            )
        )

    def _write(self, change: Change) -> Part:
        table, observation = change.table, Observation()
        df = change.rows.selectExpr(
            *(f"cast({c} as {t}) {c}" for c, t in table.types.items())
        )
        df = _add_partition_columns(df, table)
        if change.order:
            df = df.sortWithinPartitions(*table.partitions, *change.order)
        elif table.partitions:
            df = _repartition_for_write(df, table).sortWithinPartitions(
                *table.partitions, *table.key
            )
        if change.mode == UPSERT:
            df = df.withColumn(_VERSION_COLUMN, lit(len(self._parts(table))))
        metrics = [count("*").alias("row_count")]
        if table.key == ("id",):
            metrics.append(F.max("id").alias("last_id"))
        path = f"{table.name}/part={len(self._commits):08d}-{change.mode}-{uuid.uuid4().hex[:12]}"
        writer = df.observe(observation, *metrics).write.partitionBy(*table.partitions)
        writer.parquet(f"{self.location}/{path}", compression="zstd")
        return Part(table.name, change.mode, path, **observation.get)

    def _parts(self, *tables: Table) -> list[Part]:
        table_names = {table.name for table in tables}
        committed = (part for _, parts in self._commits for part in parts)
        return [
            part
            for part in (*committed, *(self._pending or ()))
            if part.table in table_names
        ]

    def _current_parts(self, table: Table) -> list[Part]:
        parts = self._parts(table)
        replace_indexes = [
            index for index, part in enumerate(parts) if part.mode == REPLACE
        ]
        return parts[max(replace_indexes, default=0) :]

    def _scan(
        self, table: Table, parts: list[Part], extra_types: dict | None = None
    ) -> DataFrame:
        partition_types = {
            name: "int" for name in table.partitions if name not in table.types
        }
        types = table.types | partition_types | (extra_types or {})
        scans = [
            _add_partition_columns(
                self.spark.read.schema(table.schema).parquet(part.path), table
            )
            for part in parts
            if part.is_adopted
        ]
        if paths := [
            f"{self.location}/{part.path}" for part in parts if part.row_count
        ]:
            reader = self.spark.read.option("basePath", f"{self.location}/{table.name}")
            scans.append(
                reader.schema(to_ddl(types)).parquet(*paths).selectExpr(*types)
            )
        return reduce(
            DataFrame.unionByName, scans or [empty_frame(self.spark, to_ddl(types))]
        )

    def _next_commit_path(self) -> str:
        return commit_path(self.location, self.commits)


def commit_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version:08d}.json"


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Cluster rows by table partition to avoid small files, splitting large partitions across tasks."""
    if table.key == ("id",):
        return fan_out(df, *table.partitions, shiftright("id", _FILE_ID_BITS))
    return df.hint("rebalance", *table.partitions)


def _add_partition_columns(df: DataFrame, table: Table) -> DataFrame:
    partition_exprs = {name: expr(sql) for name, sql in table.partitions.items()}
    return df.withColumns(partition_exprs) if partition_exprs else df


def _select_table_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(*table.columns) if table.partitions else df
