"""Decode and split PDF files on the executors.

Input is either rows of `source` and `content`, or a listing with `source`, `path` and
`size_bytes`. A listing is cheap to filter and shuffle before any file is read.
If it also has `sha256`, a file that no longer matches that digest is treated as missing.
"""

import errno
import hashlib
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct, xxhash64

from docledger.functions.names import page_file_name
from docledger.schemas import PAGE_KEY
from docledger.session import fan_out, materialize_to_scratch
from docledger.sources.blobs import flat_map
from docledger.sources.files import make_folder, publisher, read_file
from docledger.sources.pdf_file import PdfReader, PlainPdf

# A listed file gets one split per this many bytes. Each split decompresses only its own pages but
# has to read the whole file, so the number of splits is capped.
SPLIT_BYTES = 4 << 20
_MAX_SPLITS = 64
# Pages to extract from one file are distributed across tasks in blocks of this many page numbers.
_SPLIT_BLOCK = 5_000


def _is_listing(files_df: DataFrame) -> bool:
    return "content" not in files_df.columns


def _file_reference(listing_df: DataFrame) -> Column:
    digest_columns = (
        [expr("nvl(sha256, '') as sha256")] if "sha256" in listing_df.columns else []
    )
    return struct("path", *digest_columns).alias("file")


def _load_content(data: bytes | dict | None) -> bytes:
    if not isinstance(data, dict):
        return data or b""
    content = read_file(data["path"]) or b""
    has_changed = (
        "sha256" in data and data["sha256"] != hashlib.sha256(content).hexdigest()
    )
    return b"" if has_changed else content


def decode_pages(
    files_df: DataFrame, reader: PdfReader = PlainPdf, share_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row of `source`, `page`, `text` and `readable` per page of each file.

    A file that cannot be decoded, has no pages or was removed after listing produces one unreadable
    row with page 0. A listing is evaluated more than once, so it should be materialized.
    """

    def decode_split(
        source: str,
        data: bytes | dict | None,
        split_index: int = 0,
        num_splits: int = 1,
    ) -> list:
        content = _load_content(data)
        try:
            texts = reader(content).texts(slice(split_index, None, num_splits))
        except ValueError:
            return [(source, 0, None, False)]
        return [
            (source, split_index + n * num_splits + 1, text, True)
            for n, text in enumerate(texts)
        ]

    def decode(df: DataFrame) -> DataFrame:
        return flat_map(
            df, decode_split, "source string, page int, text string, readable boolean"
        )

    if not _is_listing(files_df):
        return decode(files_df.select("source", "content"))
    is_large = col("size_bytes") >= share_bytes
    files_df = files_df.select("source", "size_bytes", _file_reference(files_df))
    small_df = files_df.filter(~is_large).drop("size_bytes")
    large_df = files_df.filter(is_large)
    decoded_df = decode(fan_out(small_df, "source"))
    if large_df.isEmpty():
        return decoded_df

    num_splits_expr = f"least(size_bytes div {share_bytes} + 1, {_MAX_SPLITS})"
    splits_df = large_df.selectExpr(
        "source",
        "file",
        f"explode(sequence(0L, {num_splits_expr} - 1)) as share",
        num_splits_expr,
    )
    split_pages_df = materialize_to_scratch(
        decode(fan_out(splits_df, "source", "share")), "shared-pages"
    )
    # A corrupt page in any split marks the whole file as unreadable.
    unreadable_df = split_pages_df.filter("not readable").distinct()
    return decoded_df.union(unreadable_df).union(
        split_pages_df.join(unreadable_df, "source", "left_anti")
    )


def write_page_files(
    files_df: DataFrame, pages_df: DataFrame, folder: str, reader: PdfReader = PlainPdf
) -> DataFrame:
    """Write each page in `pages_df` to `folder` as a separate PDF when the result is evaluated.

    The result has `source`, `page` and `problem` for each non-retryable failure: the name is too
    long, or the source file is missing or has changed. A file is opened once per block of pages.
    """
    folder = make_folder(files_df.sparkSession, folder)

    def write_block(
        publish: Callable, source: str, data: bytes | dict, page_specs: list
    ) -> Iterator[tuple]:
        content = _load_content(data)
        try:
            document = reader(content)
        except ValueError:
            yield from (
                (source, spec["page"], "the file is no longer readable")
                for spec in page_specs
            )
            return
        for page, name in map(dict.values, page_specs):
            try:
                with publish(name) as file:
                    file.write(document.page_file(page))
            except IndexError:
                yield source, page, "the file no longer has this page"
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
                yield source, page, "the name of the page file is too long"

    page_spec = struct("page", page_file_name(*map(col, PAGE_KEY)).alias("name"))
    pages_by_block = pages_df.groupBy(
        "source", expr(f"page div {_SPLIT_BLOCK}").alias("block")
    )
    blocks_df = files_df.join(
        pages_by_block.agg(collect_set(page_spec).alias("wanted")), "source"
    )
    if _is_listing(files_df):
        blocks_df = fan_out(blocks_df, xxhash64("source", "block"))
        blocks_df = blocks_df.select("source", _file_reference(files_df), "wanted")
    else:
        blocks_df = blocks_df.select("source", "content", "wanted")
    error_schema = "source string, page int, problem string"
    return flat_map(blocks_df, write_block, error_schema, partial(publisher, folder))
