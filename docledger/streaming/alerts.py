"""Streaming jobs for alert status changes and resolutions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, datediff
from pyspark.sql.streaming import StreamingQuery

from docledger.operators.alerts import parse_gap_messages
from docledger.operators.duplicates import with_year
from docledger.operators.joins import many_to_many_join
from docledger.plans.upkeep import apply_status_events
from docledger.schemas import NUMBER_KEY, Table
from docledger.session import materialize_to_scratch
from docledger.sources.store import Store
from docledger.streaming.runner import start_transactional_stream

# All alerts and deliveries ingested so far, with only the columns needed to match them.
ARRIVALS = Table(
    "arrivals",
    {
        "is_alert": "boolean",
        "id": "bigint",
        "year": "int",
        "doc_number": "int",
        "day": "date",
    },
    key=("is_alert", "id"),
    partitions={"is_alert": "is_alert", "year": "year"},
)
RESOLUTIONS = Table(
    "resolutions",
    {
        "message_id": "bigint",
        "delivery_id": "bigint",
        "doc_number": "int",
        "year": "int",
        "wait_days": "int",
    },
    key=("message_id", "delivery_id"),
)


def follow_status_events(
    store: Store, events: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Apply close and reopen events to the stored messages and their quarantine rows."""

    def process_batch(batch_df: DataFrame) -> None:
        apply_status_events(
            store, materialize_to_scratch(batch_df, "events", store.spark)
        )

    return start_transactional_stream(events, store, process_batch, checkpoint, every)


def track_resolutions(
    store: Store,
    messages: DataFrame,
    deliveries: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join gap alerts to deliveries on year and document number, appending matches to `RESOLUTIONS`.

    Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join
    would keep every delivery in the state store, whose partitioning is fixed and cannot split a
    hot key. Both sides are therefore persisted in a narrow table instead.
    """
    alerts_df = parse_gap_messages(messages).selectExpr(
        "true as is_alert", "id", *NUMBER_KEY, "date(created_at) as day"
    )
    delivery_arrivals_df = with_year(deliveries).selectExpr(
        "false as is_alert", "id", *NUMBER_KEY, "date(recorded_at) as day"
    )
    arrivals_df = alerts_df.dropna().union(delivery_arrivals_df)
    return start_transactional_stream(
        arrivals_df, store, partial(_match_arrivals, store), checkpoint, every
    )


def _match_arrivals(store: Store, batch_df: DataFrame) -> None:
    """Join new alerts to all deliveries, and existing alerts to new deliveries."""

    def select_alerts(df: DataFrame) -> DataFrame:
        return df.filter("is_alert").selectExpr(
            *NUMBER_KEY, "id as message_id", "day as raised"
        )

    def select_deliveries(df: DataFrame) -> DataFrame:
        return df.filter("not is_alert").selectExpr(
            *NUMBER_KEY, "id as delivery_id", "day"
        )

    existing_df = store.read(ARRIVALS)
    new_df = store.append(ARRIVALS, batch_df)
    existing_df = existing_df.filter(
        col("year").isin(new_df.agg(collect_set("year")).first()[0])
    )
    new_alert_matches_df = many_to_many_join(
        select_deliveries(existing_df.union(new_df)), select_alerts(new_df), NUMBER_KEY
    )
    matches_df = new_alert_matches_df.unionByName(
        many_to_many_join(
            select_alerts(existing_df), select_deliveries(new_df), NUMBER_KEY
        )
    )
    store.append(
        RESOLUTIONS, matches_df.withColumn("wait_days", datediff("day", "raised"))
    )
