"""Spark SQL access to the store's tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docledger.operators.alerts import get_open_discards, get_open_gaps
from docledger.operators.gaps import build_gap_report
from docledger.schemas import LEDGER_TABLES
from docledger.sources.store import Store


def register_views(store: Store) -> list[str]:
    """Register the tables and the three audit views as temporary views, and return their names."""
    views = {table.name: store.read(table) for table in LEDGER_TABLES}
    views["open_discards"] = get_open_discards(views["messages"])
    views["open_gaps"] = get_open_gaps(views["messages"])
    views["gap_report"] = build_gap_report(views["deliveries"], views["messages"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def select(store: Store, statement: str, values: Sequence = ()) -> DataFrame:
    """Run a SELECT with `?` parameters. Values are bound as literals, never parsed as SQL.

    Column names are available from the result's `columns` attribute.
    """
    register_views(store)
    # DESCRIBE QUERY only accepts queries, so this rejects commands that could modify the store.
    store.spark.sql(f"DESCRIBE QUERY {statement}", args=list(values))
    return store.spark.sql(statement, args=list(values))
