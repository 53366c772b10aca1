import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.operators.components import connected_components
from docledger.operators.joins import lookup_join, range_join
from docledger.operators.ordering import number_rows, with_surrogate_key
from docledger.operators.sequences import (
    expand_ranges,
    find_missing_ranges,
    build_number_bitmaps,
    with_neighbours,
)
from tests.support import make_df, collect_rows


@pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
def test_row_numbering_is_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", "é", "", None]
    days = [None, 3, 3, 3, 4, 9]
    rows = [
        (rng.choice(groups), rng.choice(days), n, rng.choice([None, -1, 2**31 - 1]))
        for n in range(600)
    ]
    df = make_df(spark, "name string, day int, id int, amount int", rows)
    expected = []
    for _, group_rows in groupby(collect_rows(df), key=lambda row: row[0]):
        total, previous = 0, None
        for position, row in enumerate(group_rows, start=1):
            total += row[3] or 0
            expected.append((*row, position, total, previous))
            previous = row[1]
    numbered_df = number_rows(
        df,
        ["name"],
        ["day", "id"],
        "position",
        {"total": "amount"},
        "previous",
        slice_rows,
    )
    assert collect_rows(numbered_df) == expected


def test_surrogate_keys_are_unique_nearly_dense_and_deterministic(spark):
    keyed_rows = collect_rows(with_surrogate_key(spark.range(20_000), ["id"]))
    keys = {key for _, key in keyed_rows}
    assert len(keys) == 20_000 and min(keys) >= 1 and max(keys) < 30_000
    assert (
        collect_rows(with_surrogate_key(spark.range(20_000).repartition(3), ["id"]))
        == keyed_rows
    )


# Values near bitmap, block and 32-bit integer boundaries.
NUMBERS = st.builds(
    lambda boundary, offset: max(-(2**31), min(2**31 - 1, boundary + offset)),
    st.sampled_from([-(2**31), 0, 64, 8192, 3 * 8192, 64 * 8192, 2**31]),
    st.integers(-4, 4),
)


@settings(max_examples=5)
@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=25), min_size=15, max_size=20))
def test_missing_ranges_and_neighbours_match_sorted_list(spark, numbers_by_year):
    rows = [
        (year, number)
        for year, numbers in enumerate(numbers_by_year)
        for number in numbers
    ]
    df = make_df(spark, "year int, number int", rows)
    expected = [
        (year, *triple)
        for year, numbers in enumerate(
            sorted(set(numbers)) for numbers in numbers_by_year
        )
        for triple in zip(numbers, [None, *numbers], [*numbers[1:], None])
    ]
    neighbours_df = with_neighbours(df.distinct(), "year", "number", [])
    assert (
        collect_rows(neighbours_df, "year", "number", "before.number", "after.number")
        == expected
    )
    assert collect_rows(
        find_missing_ranges(build_number_bitmaps(df, "year", "number"), "year")
    ) == [
        (year, number + 1, next_number - 1, next_number - number - 1)
        for year, number, _, next_number in expected
        if next_number is not None and next_number > number + 1
    ]


def test_long_range_is_fully_expanded_across_partitions(spark):
    max_int = 2**31 - 1
    ranges_df = make_df(spark, "first int, last int", [(max_int - 2_999_999, max_int)])
    numbers_df = expand_ranges(ranges_df, ("first", "last"), "number")
    numbers_df = numbers_df.selectExpr("number", "spark_partition_id() as task")
    aggregates = "count(*)", "min(number)", "max(number)", "count(distinct task)"
    assert collect_rows(numbers_df, *aggregates) == [
        (3_000_000, max_int - 2_999_999, max_int, 8)
    ]


def test_range_join_matches_each_point_once_across_blocks(spark):
    ranges_df = make_df(
        spark, "year int, first int, last int", [(1, 1000, 5000), (2, 7, 7)]
    )
    numbers = [999, 1000, 1024, 1024, 5000, 5001, 7, None]
    points_df = make_df(
        spark, "year int, number int", [(1, number) for number in numbers]
    )
    matched_df = range_join(ranges_df, points_df, "year", "number", ("first", "last"))
    assert collect_rows(matched_df, "year", "number") == [
        (1, 1000),
        (1, 1024),
        (1, 5000),
    ]


def test_lookup_join_does_not_match_null_keys(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, None)])
    lookup_df = make_df(
        spark, "a int, b int, found string", [(1, 1, "yes"), (1, None, "no")]
    )
    assert collect_rows(lookup_join(df, lookup_df, ["a", "b"])) == [
        (1, None, None),
        (1, 1, "yes"),
    ]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, "a int", [(1,), (2,)])
    bigint_df = make_df(spark, "a bigint", [(1,), (2**40,)])
    for df, lookup_df in ((int_df, bigint_df), (bigint_df, int_df)):
        assert collect_rows(lookup_join(df, lookup_df, ["a"], "inner")) == [(1,)]


def test_connected_components_span_partitions(spark):
    nodes = random.Random(2).sample(range(10**6), 1500)
    chain = nodes[:700]
    star = nodes[700:1400]
    ring = nodes[1400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
    ]
    result_df = connected_components(
        make_df(spark, "node bigint, peer bigint", edges), task_links=100
    )
    assert collect_rows(result_df) == sorted(
        (n, min(component)) for component in (chain, star, ring) for n in component
    )
