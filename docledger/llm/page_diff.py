"""Extract the main text of web pages by diffing each page against its neighbours on the same site.

Pages with similar URLs tend to share a template. Each page is therefore aligned with the previous
and next page on its host, ordered by path, and their common lines are removed. The markup resolves
the cases a diff cannot: an advert that varies between pages is still removed, and an article
paragraph is kept even if a neighbour also contains it.

Neighbours are paired using only URLs and line hashes, and rows of a large host are numbered in
slices. The full pages are shuffled only once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)
from xxhash import xxh3_64_intdigest

from docledger.llm.frames import (
    materialize_step,
    map_text,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from docledger.llm.html_lines import Page, parse_page
from docledger.llm.texts import Texts, to_struct_array
from docledger.operators.ordering import number_rows

_URL_PATTERN = r"(?s)^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"
_ROWS_PER_BATCH = 256


def find_common_lines(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence (LCS) with `right`.

    Uses Hirschberg's linear-space algorithm. Ties are broken by aligning the first half of `left`
    with the shortest possible prefix of `right`.
    """
    common = set(left) & set(right)
    positions = [position for position, line in enumerate(left) if line in common]
    left, right = [left[position] for position in positions], [
        line for line in right if line in common
    ]
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return positions
    middle = len(left) // 2
    forward = _lcs_lengths(left[:middle], right)
    backward = _lcs_lengths(left[middle:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    first = find_common_lines(left[:middle], right[:split])
    second = find_common_lines(left[middle:], right[split:])
    return [positions[index] for index in first] + [
        positions[middle + index] for index in second
    ]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for line in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (right == line))
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths


def build_outline(page: Page) -> list[int]:
    """Hash the title and the non-prose lines, which may belong to the site's template."""
    texts = [page.title, *(line.text for line in page.lines if not line.is_prose)]
    return [xxh3_64_intdigest(text.encode()) >> 1 for text in texts]


def remove_boilerplate(
    page: Page, neighbour_outlines: Sequence[Sequence[int]]
) -> tuple[str, int]:
    """Return the page's main text and the number of lines removed for matching a neighbour."""
    title_hash, *line_hashes = build_outline(page)
    positions = [
        position for position, line in enumerate(page.lines) if not line.is_prose
    ]
    weights = [0 if line.is_furniture else len(line.text) for line in page.lines]
    shared = set()
    for neighbour_title_hash, *neighbour_hashes in neighbour_outlines:
        common = [
            positions[index]
            for index in find_common_lines(line_hashes, neighbour_hashes)
        ]
        overlap = sum(weights[position] for position in common) / max(sum(weights), 1)
        # Skip duplicates under another URL, or the article would be removed with the template.
        is_duplicate = overlap == 1 or (
            overlap > 0.5 and page.title and title_hash == neighbour_title_hash
        )
        if not is_duplicate:
            shared.update(common)
    remaining_lines = (
        line for position, line in enumerate(page.lines) if position not in shared
    )
    return "\n".join(
        line.text for line in remaining_lines if not line.is_furniture
    ), len(shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text` (main text of `html`) and `n_shared_lines` (lines removed by the neighbour diff).

    Each `url` is normalized to its host and path, without the scheme, fragment, tracking parameters
    or trailing slash. Pages with the same normalized URL, including duplicate rows, are never each
    other's neighbours: the page with the smallest outline represents that URL.

    A page with no host, or the only page on its host, is cleaned using its markup alone. Null or
    empty `html` yields empty text, and pages are never truncated. All rows and other columns are
    preserved, existing columns with the output names are overwritten, and empty input gives empty
    output. See `find_common_lines` for how ties between alignments are broken.
    """
    neighbours_col = temp_column_name(pages, "neighbours")
    paired_df = with_lookup(
        pages,
        neighbours_col,
        _normalized_url(),
        materialize_step(_build_neighbour_lookup(pages), "neighbours"),
    )
    extract_udf = arrow_udf(_extract_text_batches, "text string, n_shared_lines bigint")
    return with_struct_fields(
        paired_df, extract_udf(_html_or_empty(), neighbours_col)
    ).drop(neighbours_col)


def _html_or_empty() -> Column:
    return make_valid_utf8(coalesce("html", lit("")))


def _normalized_url() -> Column:
    host = lower(regexp_extract("url", _URL_PATTERN, 1))
    path = rtrim(
        regexp_replace(
            regexp_extract("url", _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
        ),
        lit("/?&"),
    )
    return when(host != "", concat(host, lit("#"), path))


def _build_neighbour_lookup(pages: DataFrame) -> DataFrame:
    """Map each normalized URL (`key`) to the outlines of adjacent pages on its host (`value`)."""

    def build_outlines(htmls: Texts) -> pa.Array:
        outlines = [build_outline(parse_page(html)) for html in htmls.to_strings()]
        return pa.array(outlines, pa.list_(pa.int64()))

    outline_col = map_text(build_outlines, "array<bigint>", _html_or_empty()).alias(
        "outline"
    )
    outlines_df = pages.select(_normalized_url().alias("address"), outline_col).dropna(
        subset="address"
    )
    min_outline = F.min("outline").alias("outline")
    outlines_df = materialize_step(
        outlines_df.groupBy("address").agg(min_outline), "outlines"
    )
    urls_df = outlines_df.select(
        substring_index("address", "#", 1).alias("host"), "address"
    )
    adjacent_df = number_rows(
        urls_df, ["host"], ["address"], previous="previous"
    ).dropna()
    pairs_df = adjacent_df.selectExpr(
        "stack(2, address, previous, previous, address) as (key, address)"
    )
    neighbours_df = pairs_df.join(outlines_df, "address")
    return neighbours_df.groupBy("key").agg(collect_list("outline").alias("value"))


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for offset in range(0, len(columns[0]), _ROWS_PER_BATCH):
            rows = zip(
                *(
                    column.slice(offset, _ROWS_PER_BATCH).to_pylist()
                    for column in columns
                )
            )
            texts, shared_counts = zip(
                *(
                    remove_boilerplate(parse_page(html), neighbours or [])
                    for html, neighbours in rows
                )
            )
            yield to_struct_array(
                text=pa.array(texts), n_shared_lines=pa.array(shared_counts)
            )
