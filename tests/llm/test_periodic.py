"""Tests for periodic run detection. The repetitive texts in this file are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm.periodic import (
    find_periodic_runs,
    find_maximal_runs,
    find_minimizers,
)
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    sort_rows,
    random_text,
    read_sample_table,
    collect_tuples,
    with_conflicting_columns,
)


def reference_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run by trying every period at every position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.flatnonzero(codes[period:] == codes[:-period])
        if len(matches) < (min_repeats - 1) * period:
            continue
        start_indices = np.flatnonzero(np.diff(matches, prepend=-2) > 1)
        lengths = np.diff(start_indices, append=len(matches)) + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            start = int(matches[start_indices[index]])
            run_words = words[start : start + lengths[index]]
            if not any(
                run_words[shift:] == run_words[:-shift] for shift in range(1, period)
            ):
                runs.append((start, len(run_words), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_findings(text):
    words = (text or "").encode().split()
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    return len(words), runs, collapsed.decode()


def detect_runs(symbols, min_repeats=4, min_words=6):
    padded = np.array([-1, *symbols, -2])
    sentinel_positions = np.array([0, len(symbols) + 1])
    runs = find_maximal_runs(
        padded, sentinel_positions, min_repeats, min_words
    ).tolist()
    return [(start - 1, stop - start, period) for start, stop, period in runs]


def collect_findings(df):
    rows = df.select("doc_id", "n_words", "runs", "collapsed").collect()
    return sort_rows((row[0], row[1], list(map(tuple, row[2])), row[3]) for row in rows)


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    unit = random_nested_repeats(rng, depth - 1) + random_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))] + [rng.randrange(3)]


@given(st.lists(st.integers(0, 3), min_size=8, max_size=40), st.sampled_from([1, 2, 8]))
def test_minimizers_are_leftmost_window_minima(values, width):
    windows = (range(i, i + width) for i in range(len(values) - width + 1))
    expected = sorted({min(window, key=values.__getitem__) for window in windows})
    assert (
        find_minimizers(np.array(values, np.uint64) << np.uint64(40), width).tolist()
        == expected
    )


@settings(max_examples=300)
@given(
    st.integers(0, 10**6), st.integers(1, 4), st.sampled_from([(4, 6), (5, 1), (4, 70)])
)
def test_nested_and_overlapping_runs_match_brute_force(seed, depth, thresholds):
    symbols = random_nested_repeats(random.Random(seed), depth)
    assert detect_runs(symbols, *thresholds) == reference_runs(symbols, *thresholds)


def test_detection_requires_four_full_repeats_for_every_period():
    rng = random.Random(1)
    for period in [*range(2, 140), 255, 256, 257, 511, 512]:
        all_distinct = rng.sample(range(1000), period)
        nearly_constant = [0] * (period - 1) + [1]
        for unit in all_distinct, nearly_constant:
            prefix = list(range(2000, 2000 + rng.randrange(40)))
            assert (len(prefix), 4 * period, period) in detect_runs(prefix + unit * 4)
            assert all(
                run[2] != period for run in detect_runs(prefix + (unit * 4)[:-1])
            )


def test_squares_and_cubes_in_fibonacci_word_are_not_reported():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 100_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert detect_runs(fibonacci) == []


def test_detects_long_and_short_periods_in_million_word_input():
    assert detect_runs([7, *range(200_000)] * 5) == [(0, 1_000_005, 200_001)]
    assert detect_runs([7] * 1_000_000) == [(0, 1_000_000, 1)]


def test_runs_do_not_cross_document_boundaries(spark):
    unit = random_text(1, 20)
    rows = [
        (1, "a a a"),
        (2, "a a a"),
        (3, f"{unit} " * 3),
        (4, f"{unit} " * 3),
        (5, "a\n" * 6),
    ]
    rows += [(6, f"{unit}\t" * 4), (7, f"{unit} " * 4)]
    actual = collect_findings(
        find_periodic_runs(make_documents(spark, rows).coalesce(1))
    )
    assert [row[2] for row in actual] == [[]] * 4 + [[(0, 6, 1)]] + [[(0, 80, 20)]] * 2
    assert [row[3] for row in actual[4:]] == ["a", unit, unit]


def test_handles_edge_case_rows(spark):
    rng, rows = random.Random(2), edge_case_rows()
    for doc_id in range(100, 140):
        words = (["é", "É", "a b"][symbol] for symbol in random_nested_repeats(rng, 3))
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\r\n"]) for word in words))
        )
    docs = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "1 as runs"
    )
    result_df = find_periodic_runs(docs)
    assert collect_findings(result_df) == sort_rows(
        (row[0], *reference_findings(row[1])) for row in rows
    )
    assert collect_tuples(result_df, "text", "start") == collect_tuples(
        docs, "text", "start"
    )
    assert find_periodic_runs(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(docs, min_repeats=3)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = read_sample_table(data_dir, "documents")
    actual = collect_findings(
        find_periodic_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert actual == sort_rows(
        (doc["doc_id"], *reference_findings(doc["text"])) for doc in docs
    )
    assert any(row[2] for row in actual)
