"""Exactly-once ingestion of the files in an inbox.

Files and tables cannot be updated in one transaction, so every rename is first committed as an
intent and then applied idempotently. The next run completes any work left by an interrupted one.

    claim       commit `CLAIMS`, then rename `X.pdf` to `X.pdf.recording`
    record      commit the results together with a marker holding the digest of the processed bytes
    archive     commit `MOVES`, move each file whose digest still matches, then delete its marker

The three state tables only track files still in the inbox, so they do not grow with the archive.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from docledger.functions.names import canonical_name
from docledger.operators.extraction import filter_accepted_sources
from docledger.operators.joins import flag_matches
from docledger.operators.quarantine import get_pending_pages
from docledger.schemas import QUARANTINE, Table
from docledger.session import fan_out, materialize_to_scratch, materialize_with_metrics
from docledger.sources import files
from docledger.sources.blobs import flat_map
from docledger.sources.inbox import (
    ARCHIVE_FOLDER,
    ARCHIVE_SUFFIX,
    CLAIM_SUFFIX,
    DISPLACED_SUFFIX,
)
from docledger.sources.store import APPEND, REPLACE, Change, Store

# File metadata from a listing. A processed file is not reopened while these values are unchanged.
ARRIVAL_COLUMNS = {
    "source": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}
# `origin` is the file's original location, and `path` is its current location.
_LOCATION_COLUMNS = {**ARRIVAL_COLUMNS, "origin": "string", "path": "string"}

CLAIMS = Table("claims", _LOCATION_COLUMNS, key=("source",))
# `awaits_repair` means every page needs manual correction, after which the file is resubmitted.
FILE_MARKS = Table(
    "file_marks",
    {
        **_LOCATION_COLUMNS,
        "sha256": "string",
        "readable": "boolean",
        "awaits_repair": "boolean",
    },
    key=("source",),
)
# A file without a `target` is only restored to its original name.
MOVES = Table(
    "moves",
    dict.fromkeys(["source", "origin", "path", "sha256", "target"], "string"),
    ("source",),
)
ARCHIVE_LOG = Table(
    "archive_log",
    dict.fromkeys(["source", "sha256", "target"], "string"),
    key=("target",),
)


@dataclass(frozen=True)
class Intake:
    """Manages claiming and archiving the files of one inbox across a store's runs.

    With `archive`, recorded files are moved out of the inbox and, unless `claim` is false, renamed
    before they are read. A concurrent upload with the same name then waits for the next run. Without
    a claim, which costs a copy on an object store, such an upload makes the file unreadable for this
    run. In both cases, only bytes matching the processed digest are recorded, split or archived.
    """

    store: Store
    inbox: str
    archive: bool = False
    claim: bool = True

    def resume(self) -> None:
        """Complete the moves of an interrupted run. Call this before listing the inbox."""
        self._make_moves()
        if not self.store.is_empty(CLAIMS):
            self._plan_moves(unclaimed_too=False)
            self._make_moves()

    def take(self, listing: DataFrame) -> DataFrame:
        """Return the listed files to process, with the `path` to read and their `sha256`.

        Files claimed by an interrupted run are included. A previously processed file with only a
        new modification time is skipped, unless it was unreadable or is a page whose quarantine row
        has since been completed.
        """
        store = self.store
        markers = self.store.read(FILE_MARKS)
        pending = filter_accepted_sources(listing).join(
            markers.select(*ARRIVAL_COLUMNS), list(ARRIVAL_COLUMNS), "left_anti"
        )
        pending = pending.join(
            store.read(CLAIMS).select("source"), "source", "left_anti"
        )
        pending = pending.selectExpr(*ARRIVAL_COLUMNS, "path as origin", "path")
        if self.archive and self.claim:
            store.append_if_any(
                CLAIMS,
                flat_map(
                    _repartition_by_source(pending), _choose_claim_path, CLAIMS.schema
                ),
            )
            pending = pending.filter("false")

        candidates = _repartition_by_source(pending.union(store.read(CLAIMS)))
        hashed = flat_map(candidates, _claim_file, f"{CLAIMS.schema}, sha256 string")
        hashed = hashed.join(self._standing(markers), ["source", "sha256"], "left")
        hashed, metrics = materialize_with_metrics(
            hashed, "files", store.spark, known=count("readable")
        )
        if metrics["known"]:
            store.upsert(FILE_MARKS, hashed.filter("readable is not null"))
        return hashed.filter("readable is null").select(*_LOCATION_COLUMNS, "sha256")

    def put_away(self) -> DataFrame:
        """Archive the recorded files, release the other claims, and return the `ARCHIVE_LOG` rows.

        Name collisions in the archive get the first available suffix: `.1`, `.2` and so on. An
        unreadable file is restored to its original name, or gets a `.displaced` suffix if a new
        upload already uses that name.
        """
        recovered = self._make_moves()
        if self.archive or not self.store.is_empty(CLAIMS):
            self._plan_moves(unclaimed_too=self.archive)
        return recovered.union(self._make_moves())

    def _standing(self, markers: DataFrame) -> DataFrame:
        """Return the markers of files that need no reprocessing unless their content changes."""
        ready = get_pending_pages(self.store.read(QUARANTINE)).filter("not incomplete")
        markers = markers.withColumn("page_file", canonical_name(col("source")))
        markers = flag_matches(markers, ready, ["page_file"], "is_ready")
        skippable = markers.filter("readable and not (awaits_repair and is_ready)")
        return skippable.select("source", "sha256", "readable", "awaits_repair")

    def _plan_moves(self, unclaimed_too: bool) -> None:
        if self.store.is_empty(FILE_MARKS):
            return
        folder = files.make_folder(self.store.spark, f"{self.inbox}/{ARCHIVE_FOLDER}")

        def choose_target(
            source: str, origin: str, path: str, sha256: str, readable: bool
        ) -> list:
            target = (
                files.find_available_path(f"{folder}/{source}{ARCHIVE_SUFFIX}")
                if readable
                else None
            )
            return [(source, origin, path, sha256, target)]

        markers = flag_matches(
            self.store.read(FILE_MARKS), self.store.read(CLAIMS), ["path"], "claimed"
        )
        to_move = markers.filter("claimed or readable" if unclaimed_too else "claimed")
        to_move = _repartition_by_source(
            to_move.select("source", "origin", "path", "sha256", "readable")
        )
        self.store.append_if_any(MOVES, flat_map(to_move, choose_target, MOVES.schema))

    def _make_moves(self) -> DataFrame:
        store = self.store
        if store.is_empty(MOVES):
            return store.read(MOVES).select(*ARCHIVE_LOG.columns)
        results = flat_map(
            _repartition_by_source(store.read(MOVES)),
            _archive_file,
            f"{ARCHIVE_LOG.schema}, stays boolean",
        )
        results = materialize_to_scratch(results, "moves")
        markers = store.read(FILE_MARKS).join(
            results.select("source", "stays"), "source", "left"
        )
        markers = markers.withColumn("path", expr("if(stays, origin, path)"))
        written = store.write(
            Change(APPEND, ARCHIVE_LOG, results.filter("target is not null")),
            Change(REPLACE, FILE_MARKS, markers.filter("stays is not false")),
            Change(
                REPLACE, CLAIMS, store.read(CLAIMS).join(results, "source", "left_anti")
            ),
            Change(REPLACE, MOVES, store.read(MOVES).filter("false")),
        )
        return next(written)


def _repartition_by_source(df: DataFrame) -> DataFrame:
    return fan_out(df, xxhash64("source"))


def _choose_claim_path(
    source: str, size: int, modified_at: datetime, origin: str, _: str
) -> list:
    """Return a claim row unless its path exists. Files with overlong names are read in place."""
    claim_path = origin + CLAIM_SUFFIX
    available = files.find_available_path(claim_path)
    return (
        [(source, size, modified_at, origin, available or origin)]
        if available in (claim_path, None)
        else []
    )


def _claim_file(
    source: str, size: int, modified_at: datetime, origin: str, path: str
) -> list:
    """Move a file to its claim path and compute its digest.

    If `path` exists, an earlier attempt made the claim, and any file at `origin` is a new upload.
    """
    files.move_file(origin, path)
    return [(source, size, modified_at, origin, path, files.file_digest(path))]


def _archive_file(
    source: str, origin: str, path: str, sha256: str | None, target: str | None
) -> list:
    """Archive or release a file. Return its archive path, if any, and whether it is at `origin`."""
    if target:
        moved = files.file_digest(path) == sha256 and files.move_file(path, target)
        if moved or files.file_digest(target) == sha256:
            return [(source, sha256, target, False)]
    if path != origin and not files.move_file(path, origin):
        files.move_file(
            path, files.find_available_path(origin + DISPLACED_SUFFIX) or path
        )
    return [
        (
            source,
            sha256,
            None,
            sha256 is not None and files.file_digest(origin) == sha256,
        )
    ]
