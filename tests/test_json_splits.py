"""Tests for reading JSON arrays in byte-range splits. The malformed inputs are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, spark_partition_id

from docledger.sources import json_pieces
from docledger.sources.blobs import list_files
from docledger.sources.json_pieces import (
    ParserPosition,
    read_json_fragment,
    summarise_range,
)
from docledger.sources.json_records import (
    read_json_records,
    read_json_fragments,
    split_files,
)
from tests.support import collect_rows

TEXTS = st.text('a"\\,[]{}é', max_size=6) | st.just("\\" * 70)
VALUES = st.recursive(
    st.integers(0, 9) | st.none() | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)


def entries_of(text: bytes) -> list | None:
    try:
        array = json.loads(text.decode())
    except ValueError:
        return None
    return (
        [entry for entry in array if entry != {}] if isinstance(array, list) else None
    )


def split_json_fragments(content: bytes, split_bytes: int) -> list[bytes]:
    file = pa.BufferReader(content)
    position = ParserPosition(0, False, 0)
    fragments = []
    while position.offset < len(content):
        end_offset = min(position.offset + split_bytes, len(content))
        quote_count, *depth_deltas = summarise_range(file, position.offset, end_offset)
        end_position = ParserPosition(
            end_offset,
            position.in_string != quote_count % 2,
            position.depth + depth_deltas[position.in_string],
        )
        fragments.append(read_json_fragment(file, position, end_position))
        position = end_position
    return fragments


@settings(max_examples=1500)
@given(
    st.lists(VALUES, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 80), st.sampled_from(["", *'"\\,[]{} '])), max_size=2
    ),
    st.integers(1, 30),
)
def test_all_fragments_are_valid_iff_file_is_valid(
    monkeypatch, array, mutations, split_bytes
):
    monkeypatch.setattr(json_pieces, "_CHUNK_BYTES", 7)
    text = json.dumps(array, ensure_ascii=False) + "  "
    for offset, replacement in mutations:
        text = text[:offset] + replacement + text[offset + 1 :]
    parsed_fragments = list(
        map(entries_of, split_json_fragments(text.encode(), split_bytes))
    )
    assert (
        None if None in parsed_fragments else sum(parsed_fragments, [])
    ) == entries_of(text.encode())


def read_numbers(spark, folder, **options) -> list[tuple]:
    return collect_rows(
        read_json_records(spark, str(folder), {"n": "int"}, "type", "DF", **options)
    )


@pytest.mark.parametrize("split_bytes", [13, 90, 10**6])
def test_split_size_does_not_affect_rows(spark, tmp_path, split_bytes):
    rng, expected = random.Random(3), []
    extra_values = [None, 'a "],[" \\', [1, {"type": "DF"}], "x" * 10, 1.5]
    for name in (f"{index:03d}" for index in range(300)):
        count = rng.randint(0, 5)
        records = [
            {"type": "DF", "n": n, "x": rng.choice(extra_values)} for n in range(count)
        ]
        text = json.dumps(records, indent=rng.choice([None, 1])).encode()
        if rng.random() < 0.6:
            offset = rng.randrange(len(text) + 1)
            replacement = rng.choice(
                [b"", b",", b"]", b'"', b"{}", b"\\", b"\xff", b"\x0c", b"0"]
            )
            text = text[:offset] + replacement + text[offset + rng.randint(0, 1) :]
        (tmp_path / name).write_bytes(text)
        matches = [
            entry for entry in entries_of(text) or [] if entry.get("type") == "DF"
        ]
        expected += [(name, entry.get("n")) for entry in matches]
    actual = read_numbers(spark, tmp_path, split_bytes=split_bytes)
    assert sorted(actual, key=str) == sorted(expected, key=str) and len(actual) > 300


def test_file_is_parsed_in_parallel_and_rejected_if_any_fragment_is_malformed(
    spark, tmp_path
):
    text = json.dumps([{"type": "DF", "n": n, "site": '"},{"'} for n in range(20_000)])
    (tmp_path / "whole").write_text(text)
    # These files have no split point after their first bytes, but must never be loaded in full.
    for index, unsplittable_text in enumerate(
        [f'{{"all": {text}}}', f"[{text}", text.replace('"', "", 1)]
    ):
        (tmp_path / str(index)).write_text(unsplittable_text)
    fragments_df = read_json_fragments(
        split_files(list_files(spark, str(tmp_path)), 30_000), ["n"]
    )
    sizes = collect_rows(fragments_df.select(spark_partition_id(), length("piece")))
    assert (
        len({partition_id for partition_id, _ in sizes}) > 4
        and max(size for _, size in sizes) < 30_100
    )

    (tmp_path / "spoilt").write_text(text.replace('"n": 15000', '"n": 015000'))
    assert read_numbers(spark, tmp_path, split_bytes=30_000) == [
        ("whole", n) for n in range(20_000)
    ]


@pytest.mark.parametrize("split_bytes", [9_000, 10**7])
def test_unselected_fields_may_have_any_depth_and_length(spark, tmp_path, split_bytes):
    opening = '[{"a":' * 25_000
    closing = "}]" * 25_000
    valid_values = [
        f'{opening}"]"{closing}',
        "1" * 5_000,
        f'"{"x" * 100_000}"',
        f'1, "{"k" * 100_000}": 2',
    ]
    malformed_values = [
        f"{opening}01{closing}",
        f"{opening}[1}}{closing}",
        f"{opening}1{closing[2:]}",
        f"{opening}1[]{closing}",
    ]
    for index, value in enumerate(valid_values + malformed_values):
        (tmp_path / str(index)).write_text(
            f'[{{"x": {value}, "type": "DF", "n": 1}}, {{}}]'
        )
    assert read_numbers(spark, tmp_path, split_bytes=split_bytes) == [
        (str(n), 1) for n in range(4)
    ]
