"""Scalability tests: scans are pruned, joins are not quadratic, and partitions are not skewed."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from docledger.functions.periods import in_period
from docledger.operators import duplicates, gaps, reports, statistics
from docledger.operators.extraction import parse_pages
from docledger.operators.joins import (
    lookup_join,
    many_to_many_join,
    aggregate_matching_keys,
)
from docledger.operators.ordering import number_rows
from docledger.plans.history import bucket_pages, load_recorded_keys
from docledger.schemas import (
    DELIVERIES,
    FLEET,
    MESSAGES,
    NOTE_KEY,
    NOTE_PAGES,
    QUARANTINE,
)
from docledger.sources.store import Store
from docledger.sources.tables import read_table
from tests.support import make_delivery, make_df, collect_rows, settings_of

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def table(spark, data_dir):
    return lambda definition: read_table(spark, data_dir, definition)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_parsing_evaluates_each_rule_once_without_python_udfs_or_shuffle(table, plan):
    plan_text = plan(parse_pages(table(NOTE_PAGES)).filter("error is null"))
    pattern_prefixes = "D\\.D\\.T\\. (", "Quantità Prezzo", "Peso soggetto"
    patterns = re.findall(r"regexp_extract\(text#\d+, (.{20})", plan_text)
    assert [
        sum(prefix in pattern for pattern in patterns) for prefix in pattern_prefixes
    ] == [1, 1, 1]
    assert (plan_text.count("RLIKE(text#"), plan_text.count("instr(text#")) == (2, 2)
    assert not re.search("Python|Arrow|Exchange", plan_text)


def test_period_filter_is_pushed_down_to_parquet_scan(table, plan):
    plan_text = plan(
        table(DELIVERIES).filter(in_period("delivery_date", 2020, 2)), "formatted"
    )
    assert "LessThanOrEqual(delivery_date,2020-02-29)" in plan_text


def test_store_scan_is_pruned_to_incoming_years_and_file_names(
    spark, table, plan, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.append(DELIVERIES, table(DELIVERIES))
    bucket_pages(store)
    incoming_df = make_df(
        spark,
        DELIVERIES,
        [make_delivery(1, 1, doc_date=date(2020, 5, 1), source="x", page=1)],
    )
    stored_keys, incoming_df = load_recorded_keys(store).narrowed_to(
        duplicates.with_year(incoming_df), col("year")
    )
    plan_text = plan(
        duplicates.select_new_note_keys(incoming_df, stored_keys), "formatted"
    )
    assert re.search(r"PartitionFilters: .*bucket#\d+ = ", plan_text)
    assert re.search(r"PartitionFilters: .*year#\d+ = 2020", plan_text)
    assert "LessThanOrEqual(source,x)" in plan_text


def test_gap_report_prunes_deliveries_to_two_columns(table, plan):
    plan_text = plan(
        gaps.build_gap_report(table(DELIVERIES), table(MESSAGES)), "formatted"
    )
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_text)) == {
        "doc_number:int,doc_date:date",
        "kind:string,text:string,is_open:boolean",
    }


def test_deduplication_range_and_calendar_joins_avoid_nested_loops(table, plan):
    deliveries_df = duplicates.with_year(table(DELIVERIES))
    for result_df in (
        duplicates.select_new_note_keys(
            deliveries_df, duplicates.StoredKeys.of(deliveries_df)
        ),
        gaps.build_gap_ranges(deliveries_df, table(MESSAGES)),
        reports.build_daily_vehicle_sheet(deliveries_df, table(FLEET)),
        statistics.build_customer_statements(deliveries_df),
    ):
        assert not re.search("NestedLoop|Cartesian", plan(result_df))


@pytest.mark.parametrize(
    ("settings", "first_step"), [({}, "Join"), (NO_BROADCASTS, "Aggregate")]
)
def test_history_is_reduced_before_shuffle(spark, table, plan, settings, first_step):
    history_df, keys_df = (
        duplicates.with_year(table(t)) for t in (DELIVERIES, QUARANTINE)
    )
    with settings_of(spark, settings):
        plan_text = plan(
            aggregate_matching_keys(history_df, keys_df, NOTE_KEY, F.min("id"))
        )
    plan_above_scan = plan_text[: plan_text.index("FileScan")]
    assert re.findall("Join|Aggregate|Exchange", plan_above_scan)[-1] == first_step


def test_row_numbering_spreads_skewed_group_across_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) as plate", "1 day"
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = number_rows(df, ["plate"], ["day", "id"], slice_rows=1000)
        assert largest_task_share(numbered_df.filter("position > 0")) < 0.2


def test_lookup_join_splits_skewed_key(spark):
    # AQE splits skewed partitions by compressed size, so use a value with a real note's entropy.
    df = spark.range(300_000, numPartitions=16)
    df = df.selectExpr("md5(string(id)) as id", "if(id % 3 = 0, 0, id) as key")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings_of(spark, NO_BROADCASTS | skew_join_conf):
        min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
        assert (
            largest_task_share(
                lookup_join(df, min_ids_df, ["key"]).filter("first <= id")
            )
            < 0.2
        )


def test_many_to_many_join_splits_key_skewed_on_both_sides(spark):
    def make_skewed_df(value_col):
        df = spark.range(900, numPartitions=1)
        return df.selectExpr(
            "if(id % 3 = 0, 0, nullif(id, 1)) as key", f"id as {value_col}"
        )

    joined_df = many_to_many_join(
        make_skewed_df("one"), make_skewed_df("other"), ["key"]
    )
    assert collect_rows(joined_df) == collect_rows(
        make_skewed_df("one").join(make_skewed_df("other"), "key")
    )
    assert largest_task_share(joined_df) < 0.2
