"""Test that incremental runs read only the relevant historical data.

To verify that a Parquet file is skipped, these tests corrupt it so that reading it would fail.
"""

from datetime import date

import pytest

from docledger.operators import reports, routing
from docledger.operators.duplicates import count_duplicates, with_year
from docledger.plans import housekeeping, publishing, upkeep
from docledger.plans.history import (
    RECORDED_NUMBERS,
    RECORDED_PAGES,
    bucket_pages,
    load_recorded_keys,
)
from docledger.plans.ingest import ingest
from docledger.schemas import DELIVERIES, FLEET, MESSAGES, QUARANTINE
from docledger.sources.store import Store
from tests.support import (
    NOW,
    PAGE_SCHEMA,
    make_delivery,
    make_df,
    make_gap_alert,
    make_store,
    make_page_text,
    collect_rows,
    settings_of,
    corrupt_parquet_files,
)

YEARS = range(2015, 2025)


def file_name_for_year(year: int) -> str:
    return f"{year}_03_DDT_0000_0001.pdf"


@pytest.fixture
def store(spark, tmp_path):
    notes = [
        make_delivery(
            y, 1, doc_date=date(y, 3, 1), source=file_name_for_year(y), page=1
        )
        for y in YEARS
    ]
    return make_store(spark, tmp_path, notes)


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_routing_prunes_buckets_when_file_names_span_two_years(
    spark, store, tmp_path, threshold
):
    incoming = [
        (file_name_for_year(2015), 1, "7"),
        (file_name_for_year(2024), 2, "1"),
        (file_name_for_year(2024), 3, "7"),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(name, n, make_page_text(number)) for name, n, number in incoming],
    )
    ingest(store, pages_df.filter("false"), NOW)
    recorded_keys = load_recorded_keys(store)
    matching_buckets = (
        recorded_keys.pages.join(pages_df, "source")
        .select("bucket")
        .distinct()
        .collect()
    )
    assert (
        corrupt_parquet_files(
            tmp_path / RECORDED_PAGES.name,
            but=[f"bucket={row.bucket}" for row in matching_buckets],
        )
        == 8
    )
    assert corrupt_parquet_files(tmp_path / DELIVERIES.name, but=["year=2024"]) == 9

    tables = recorded_keys, store.read(QUARANTINE)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        routed_df = routing.route_pages(
            routing.read_notes(pages_df, store.read(FLEET)), *tables
        )
        outcomes = collect_rows(routed_df, "page", "outcome")
    assert outcomes == [(1, "duplicate"), (2, "duplicate"), (3, "recorded")]


def test_page_keys_stay_in_sync_after_append_upsert_and_replace(spark, store):
    def assert_keys_in_sync():
        expected = collect_rows(
            store.read(DELIVERIES).select("source", "page").dropna()
        )
        keys_before_refresh = load_recorded_keys(Store(spark, store.location))
        bucket_pages(store)
        for keys in (
            keys_before_refresh,
            load_recorded_keys(Store(spark, store.location)),
        ):
            assert (
                collect_rows(keys.pages.select("source", "page").dropna()) == expected
            )

    assert_keys_in_sync()
    new_notes = [make_delivery(3000, 2, source="new", page=4), make_delivery(3001, 3)]
    store.append(DELIVERIES, make_df(spark, DELIVERIES, new_notes))
    assert_keys_in_sync()
    store.upsert(
        DELIVERIES,
        make_df(spark, DELIVERIES, [make_delivery(2020, 1, source="moved", page=9)]),
    )
    assert_keys_in_sync()
    store.replace(DELIVERIES, store.read(DELIVERIES).filter("false"))
    assert_keys_in_sync()


def test_compaction_builds_buckets_for_external_table(spark, store, tmp_path):
    store.read(DELIVERIES).write.parquet(str(tmp_path / "given" / "deliveries.parquet"))
    preview_store = Store.preview(spark, str(tmp_path / "given"))
    scanned_keys = collect_rows(
        load_recorded_keys(preview_store).pages, *RECORDED_PAGES.columns, "bucket"
    )
    assert not preview_store.has_table(RECORDED_PAGES)
    housekeeping.compact(preview_store)
    assert preview_store.has_table(RECORDED_PAGES) and preview_store.has_table(
        RECORDED_NUMBERS
    )
    assert collect_rows(load_recorded_keys(preview_store).pages) == scanned_keys


def test_duplicate_check_avoids_shuffling_compacted_notes_and_includes_later_writes(
    spark, store, capsys
):
    def get_duplicate_counts():
        counts_df = count_duplicates(pages_df, load_recorded_keys(store))
        return collect_rows(
            counts_df, "page", "by_page", "by_note", "matches", "first_id"
        )

    incoming = [
        make_delivery(0, n, source=file_name_for_year(2024), page=n) for n in (1, 2)
    ]
    pages_df = make_df(spark, DELIVERIES, incoming)
    housekeeping.compact(store)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        load_recorded_keys(store).notes_among(with_year(pages_df)).explain()
        stored_side_plan, _, remaining_plan = capsys.readouterr().out.partition(
            "Bucketed: true"
        )
        assert (
            "SortMergeJoin" in stored_side_plan
            and "Exchange" not in stored_side_plan
            and remaining_plan
        )

        store.append(DELIVERIES, make_df(spark, DELIVERIES, [make_delivery(3000, 1)]))
        assert get_duplicate_counts() == [(1, 1, 2, 2, 2024), (2, 0, 0, 0, None)]
    store.upsert(DELIVERIES, make_df(spark, DELIVERIES, [make_delivery(2024, 2)]))
    assert get_duplicate_counts() == [(1, 0, 1, 1, 3000), (2, 0, 1, 1, 2024)]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_gap_alerts_use_stored_bitmaps_for_all_years(spark, store, tmp_path):
    def append_and_raise_alerts(*notes):
        store.append(DELIVERIES, make_df(spark, DELIVERIES, notes))
        return [
            text
            for (text,) in collect_rows(upkeep.raise_gap_alerts(store, NOW), "text")
        ]

    old_gap = make_gap_alert(0, 2, 2016)["text"]
    new_gap = make_gap_alert(0, 3)["text"]
    assert append_and_raise_alerts(
        make_delivery(3000, 3, doc_date=date(2016, 5, 1))
    ) == [old_gap]
    store.upsert(
        MESSAGES,
        upkeep.close_referenced_rows(store.read(MESSAGES), store.read(MESSAGES), "id"),
    )
    assert corrupt_parquet_files(tmp_path / DELIVERIES.name) == 11
    assert append_and_raise_alerts(make_delivery(3001, 2), make_delivery(3002, 4)) == [
        old_gap,
        new_gap,
    ]


def test_report_refresh_reads_only_stale_month_partitions(
    spark, store, tmp_path, capsys
):
    january = date(2025, 1, 1)
    late_delivery = make_delivery(
        3000, 2, doc_date=date(2024, 12, 30), delivery_date=date(2025, 1, 2)
    )
    notes_df = make_df(
        spark, DELIVERIES, [late_delivery, make_delivery(3001, 1, doc_date=january)]
    )
    appended_df = store.append(DELIVERIES, notes_df)
    reports.filter_by_delivery_months(
        store.read_partitioned(DELIVERIES), [january]
    ).explain("formatted")
    assert (
        "= 202501)]"
        in capsys.readouterr().out.partition("PartitionFilters")[2].split("\n")[0]
    )

    assert (
        corrupt_parquet_files(tmp_path / DELIVERIES.name, but=["delivery_month=202501"])
        == 10
    )
    published = []
    publishing.mark_reports_stale(store, appended_df, NOW)
    publishing.publish_stale_reports(
        store, lambda df, **_: published.extend(collect_rows(df, "id"))
    )
    assert published == [(3000,), (3001,)]
