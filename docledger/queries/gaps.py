"""Queries for auditing document number sequences and reconciling the pages of processed files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docledger.operators import gaps, lineage
from docledger.operators.alerts import parse_gap_messages
from docledger.plans import upkeep, views
from docledger.schemas import DELIVERIES, MESSAGES
from docledger.sources.store import Store
from docledger.sources.tables import read_table, read_tables

_GAPS_BY_MONTH = """
    SELECT year, month,
           count(*) AS missing,
           count_if(discarded) AS discarded,
           count(alerted) AS alerted,
           count_if(NOT discarded AND alerted IS NULL) AS unexplained
    FROM gap_report
    LEFT JOIN (SELECT DISTINCT year, doc_number, true AS alerted FROM open_gaps)
        USING (year, doc_number)
    WHERE year BETWEEN ? AND ?
    GROUP BY year, month
"""


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing numbers per year, their likely month and whether a discard explains them."""
    return gaps.build_gap_report(*read_tables(spark, data_dir, DELIVERIES, MESSAGES))


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing number ranges and adjacent files to reveal lost batches and misread numbers."""
    return gaps.build_gap_ranges(*read_tables(spark, data_dir, DELIVERIES, MESSAGES))


def number_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness metrics for each year's document number sequence."""
    return gaps.compute_number_coverage(read_table(spark, data_dir, DELIVERIES))


def out_of_sequence_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery notes whose date is out of order within the document number sequence."""
    return gaps.find_out_of_sequence_numbers(read_table(spark, data_dir, DELIVERIES))


def raise_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gap alerts raised for unexplained missing document numbers."""
    new_alerts = upkeep.raise_gap_alerts(Store.preview(spark, data_dir), datetime.now())
    return parse_gap_messages(new_alerts).select(
        "year", "doc_number", "kind", "text", "is_open"
    )


def close_filled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gap alerts closed because the missing delivery note has since been recorded."""
    return upkeep.close_filled_gaps(Store.preview(spark, data_dir))


def sql_over_views(
    spark: SparkSession, data_dir: str, first_year: int = 2019, last_year: int = 2023
) -> DataFrame:
    """Count missing document numbers by month and status using SQL over the store's views."""
    return views.select(
        Store.preview(spark, data_dir), _GAPS_BY_MONTH, [first_year, last_year]
    )


def locate_headerless_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a document number for each discarded page whose header could not be parsed."""
    return lineage.suggest_headerless_numbers(
        *read_tables(spark, data_dir, MESSAGES, DELIVERIES)
    )


def misread_doc_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored document numbers that break their file's sequence and suggest corrections."""
    return lineage.find_misread_numbers(read_table(spark, data_dir, DELIVERIES))


def reconcile_file_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether every page of each processed file has a delivery or a discard message."""
    return lineage.reconcile_pages(*read_tables(spark, data_dir, DELIVERIES, MESSAGES))
