import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docledger.llm import prefix_free, queries, repeats
from docledger.llm.repeats import find_repeats, remove_repeats
from docledger.llm.suffixes import suffix_ranks
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    sort_rows,
    random_text,
    read_sample_table,
    make_texts,
    collect_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [random_text(seed, 3 + 4 * seed).encode() for seed in range(6)] + [
    b"a",
    b"ab" * 30,
    b"\0" * 20,
]
corpora = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map(b"".join), max_size=5
)


def reference_repeats(texts, length):
    """Return the repeated byte ranges in each text by counting all sliding windows."""
    texts = [(text or "").encode() for text in texts]
    starts_by_text = [range(len(text) - length + 1) for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text, starts in zip(texts, starts_by_text)
        for i in starts
    )
    spans_by_text = []
    for text, starts in zip(texts, starts_by_text):
        repeat_mask = bytearray(len(text))
        for i in starts:
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans_by_text.append(
            [match.span() for match in re.finditer(b"x+", repeat_mask)]
        )
    return spans_by_text


def assert_finds_repeats(docs, rows, length, **options):
    actual = collect_tuples(find_repeats(docs, length, **options), "doc_id", "repeats")
    expected = zip(
        (row[0] for row in rows), reference_repeats([row[1] for row in rows], length)
    )
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == sort_rows(expected)


@given(st.lists(st.lists(st.sampled_from([1, 2, 2**20]), max_size=30), max_size=5))
def test_suffix_ranks_count_smaller_suffixes(sequences):
    suffixes = [
        sequence[i:] for sequence in sequences for i in range(len(sequence) + 1)
    ]
    expected = [
        len(suffix) and 1 + sum([] < other < suffix for other in suffixes)
        for suffix in suffixes
    ]
    symbols = np.array(
        [symbol for sequence in sequences for symbol in [*sequence, 0]], np.int64
    )
    assert suffix_ranks(symbols).tolist() == expected


@given(corpora)
def test_prefix_free_suffix_order_matches_naive_sort(corpus):
    suffixes = [text[i:] for text in corpus for i in range(len(text))]
    order = prefix_free.sort_by_suffix(make_texts(*corpus), np.arange(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_duplicate_texts_do_not_increase_dictionary_size():
    def get_dictionary_size(n_copies):
        texts = make_texts(*[random_text(1, 500)] * n_copies)
        phrases, _ = prefix_free.parse(texts)
        return len(texts.cut(phrases.starts, phrases.stops).distinct()[0].data)

    assert get_dictionary_size(50) == get_dictionary_size(1)


@settings(max_examples=300)
@given(corpora, st.sampled_from([1, 4, 9, 33, 70]), st.sampled_from([None, 1, 4]))
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    corpus, length, minimizer_span
):
    texts = make_texts(*corpus)
    concatenated = b"".join(corpus)
    if minimizer_span and minimizer_span <= length:
        spans, anchors, self_repeat_flags = prefix_free.build_minimizer_passages(
            texts, length, minimizer_span
        )
    else:
        spans, anchors, self_repeat_flags = prefix_free.build_phrase_passages(
            texts, length
        )
    all_windows, anchor_by_window = [], {}
    for start, stop, anchor, may_self_repeat in zip(
        spans.starts, spans.stops, anchors, self_repeat_flags
    ):
        windows = [
            concatenated[i : i + length] for i in range(start, stop - length + 1)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_self_repeat or len(set(windows)) == len(windows)
        all_windows += windows
    assert all_windows == [
        text[i : i + length] for text in corpus for i in range(len(text) - length + 1)
    ]


def test_ignores_repeats_below_minimum_length(spark):
    ascii_text = random_text(1, 300, "abcdefg")
    long_enough = ascii_text[:200]
    too_short = ascii_text[300:499]
    rows = [
        (1, f"<{long_enough}>"),
        (2, f"[[{long_enough}]]{too_short}!"),
        (3, f"({too_short})"),
        (4, "z" * 201),
    ]
    rows += [(5, "y" * 200), (6, long_enough[:100]), (7, long_enough[100:])]
    actual = dict(
        collect_tuples(find_repeats(make_documents(spark, rows)), "doc_id", "repeats")
    )
    assert actual == {
        1: [(1, 201)],
        2: [(2, 202)],
        3: [],
        4: [(0, 201)],
        5: [],
        6: [],
        7: [],
    }


@pytest.mark.parametrize("shard_bytes", [600, 1 << 19])
def test_boilerplate_line_is_sharded_without_losing_repeats(spark, shard_bytes):
    line = random_text("line", 25)
    passage = random_text("passage", 60)
    rows = [
        (
            n,
            f"{random_text(n % 30, 30)} {line} {random_text(n, 40)} {passage * (n % 2)} {random_text(-n - 1.5, 20)}",
        )
        for n in range(50)
    ]
    assert_finds_repeats(
        make_documents(spark, rows), rows, 200, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("crowd", [200, 1600])
def test_sort_group_size_is_bounded_under_skew(spark, monkeypatch, crowd):
    def fan_out_spy(passages, *keys):
        groups_df = passages.groupBy(*keys).agg(
            F.sum(F.length("content")).alias("size")
        )
        group_sizes.extend(group.size for group in groups_df.collect())
        return original_fan_out(passages, *keys)

    line = random_text("line", 25)
    group_sizes = []
    original_fan_out = repeats.fan_out
    monkeypatch.setattr(repeats, "fan_out", fan_out_spy)
    rows = [
        (n, f"{random_text(n, 30)} {line} {random_text(n + 0.5, 30)}")
        for n in range(crowd)
    ]
    assert_finds_repeats(make_documents(spark, rows), rows, 200, shard_bytes=20_000)
    assert sum(group_sizes) > 200 * crowd and max(group_sizes) < 3 * 20_000


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    assert_finds_repeats(
        with_conflicting_columns(make_documents(spark, rows)), rows, 200
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = random_text(1, 60)
    # The characters around the passage differ, but their UTF-8 bytes adjacent to it are equal.
    rows = [
        (1, f"one é{shared}é two"),
        (2, f"uno ĩ{shared}è due"),
        (3, f"{shared}\n"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = [(1, "one  two"), (2, "uno  due"), (4, None), (5, "")]
    assert collect_tuples(deduplicated_df, "doc_id", "text", "repeats") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = read_sample_table(data_dir, "documents")
    expected = []
    for doc, spans in zip(docs, reference_repeats([doc["text"] for doc in docs], 200)):
        text = (doc["text"] or "").encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        remaining = b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        counts = len(text), len(text) - len(remaining), len(spans)
        expected.append((doc["doc_id"], *counts, hashlib.sha256(remaining).hexdigest()))
    assert collect_tuples(queries.count_repeated_bytes(spark, data_dir)) == sort_rows(
        expected
    )
