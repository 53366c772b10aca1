"""Parse the alert log into typed columns and track the open status of each message."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from docledger.functions.messages import (
    parse_discard_fields,
    parse_gap_fields,
    format_message,
)
from docledger.functions.periods import month_start
from docledger.presets import DISCARD, GAP


def parse_discard_messages(messages: DataFrame) -> DataFrame:
    """Return all discard messages, with the page, error and header parsed from their text."""
    return messages.filter(col("kind") == DISCARD).withColumns(
        parse_discard_fields(col("text"))
    )


def parse_gap_messages(messages: DataFrame) -> DataFrame:
    """Return all gap alerts, with `doc_number` and `year` parsed from their text."""
    return messages.filter(col("kind") == GAP).withColumns(
        parse_gap_fields(col("text"))
    )


def get_open_discards(messages: DataFrame) -> DataFrame:
    """Return open discard messages as typed fields. Fields lost to manual text edits are null."""
    fields = ["doc_number", "doc_type", "doc_date", "error", "source", "page"]
    return parse_discard_messages(messages.filter("is_open")).select("id", *fields)


def get_open_gaps(messages: DataFrame) -> DataFrame:
    """Return the number and year of open gap alerts. Fields lost to manual text edits are null."""
    return parse_gap_messages(messages.filter("is_open")).select(
        "id", "doc_number", "year"
    )


def build_messages(
    df: DataFrame, kind: str, id_column: str, time_column: str
) -> DataFrame:
    """Build an open message for each row with a non-null id, formatting its text from the row."""
    formatted = df.filter(f"{id_column} is not null").withColumn(
        "text", format_message(kind)
    )
    return formatted.selectExpr(
        f"{id_column} as id",
        f"'{kind}' as kind",
        "text",
        f"{time_column} as created_at",
        "true as is_open",
    )


def get_latest_status(events: DataFrame) -> DataFrame:
    """Return each message's latest status event by (changed_at, event_id), ignoring duplicates."""
    latest = F.max(struct("changed_at", "event_id", "is_open")).alias("latest")
    return events.groupBy("message_id").agg(latest).select("message_id", "latest.*")


def with_status(messages: DataFrame, status: DataFrame) -> DataFrame:
    """Update `is_open` from one status row per message, keeping the old value as `was_open`."""
    flags = status.select(col("message_id").alias("id"), "is_open")
    return (
        messages.withColumnRenamed("is_open", "was_open")
        .join(flags, "id", "left")
        .withColumn("is_open", coalesce("is_open", "was_open"))
    )


def alert_backlog(messages: DataFrame) -> DataFrame:
    """Count raised and open messages per kind and month, with a running total of open ones."""
    monthly = messages.groupBy(
        "kind", month_start("created_at").alias("month_start")
    ).agg(count("*").alias("raised"), count_if("is_open").alias("still_open"))
    cumulative_window = Window.partitionBy("kind").orderBy("month_start")
    return monthly.withColumn("backlog", F.sum("still_open").over(cumulative_window))
