"""File name expressions for batch files and the single-page files extracted from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_count,
    regexp_replace,
    substring_index,
    when,
)

from docledger.functions.text import regex_group
from docledger.presets import BATCH_STEM, PAGE_SUFFIX

# Group 1 captures the batch stem and first page suffix; group 2 captures only the stem.
_ACCEPTED_NAME_PATTERN = (
    rf"\A(({BATCH_STEM})(?:{PAGE_SUFFIX})?)(?:{PAGE_SUFFIX})*+\.pdf\z"
)


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def is_accepted(file_name: Column) -> Column:
    """Check whether a name is valid for ingestion: a batch with any number of page suffixes."""
    return file_name.rlike(_ACCEPTED_NAME_PATTERN)


def suffix_count(file_name: Column) -> Column:
    """Count the page suffixes, one per extraction. Returns null if the name is not accepted."""
    return when(is_accepted(file_name), regexp_count(file_name, lit(PAGE_SUFFIX)))


def canonical_name(file_name: Column) -> Column:
    """Keep only the first page suffix, so all resubmissions of a page share one name."""
    return concat(regex_group(file_name, _ACCEPTED_NAME_PATTERN, 1), lit(".pdf"))


def batch_name(file_name: Column) -> Column:
    """Return the original batch file name, without any page suffixes."""
    return concat(regex_group(file_name, _ACCEPTED_NAME_PATTERN, 2), lit(".pdf"))


def page_file_name(file_name: Column, page: Column) -> Column:
    """Build a single-page file name, e.g. `X_P005.pdf` for page 5 of `X.pdf`."""
    return format_string(
        "%s_P%03d.pdf", regexp_replace(file_name, r"\.pdf\z", ""), page
    )
