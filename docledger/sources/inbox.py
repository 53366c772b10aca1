"""The inbox: a landing folder whose top level holds the files pending ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from docledger.functions.names import is_accepted
from docledger.sources.blobs import read_files

# Inbox subfolders for discarded pages and ingested files.
DISCARD_FOLDER = "discarded"
ARCHIVE_FOLDER = "recorded"
# Suffixes for files claimed by a run, archived files, and unreadable files whose original
# name was taken by a new upload while they were claimed.
CLAIM_SUFFIX = ".recording"
ARCHIVE_SUFFIX = ".recorded"
DISPLACED_SUFFIX = ".displaced"


def scan_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """List pending files with their size, SHA-256 and whether the file name is accepted."""
    return read_files(spark, inbox).select(
        "source",
        "size_bytes",
        sha2("content", 256).alias("sha256"),
        is_accepted(col("source")).alias("accepted"),
    )
