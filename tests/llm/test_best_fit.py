import json
import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from docledger.llm import queries, tables
from docledger.llm.best_fit import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from docledger.llm.characters import character_classes
from docledger.llm.pretokens import find_pretoken_starts
from docledger.llm.tokenizer_json import read_tokenizer_json
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    sort_rows,
    read_sample_table,
    make_texts,
    collect_tuples,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def packing_codec():
    return tables.load_packing_codec()


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        tables.resolve_tokenizer_path(tables.PACKING_FILE)
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_best_fit(sizes, capacity, max_open_bins):
    """Return each item's (bin, offset) by scanning the open bins, least recently updated first."""
    loads, next_bin_id, placements = {}, 0, []
    for size in sizes:
        candidates = [
            bin_id for bin_id, load in loads.items() if load + size <= capacity
        ]
        if candidates:
            bin_id = max(candidates, key=loads.get)
        else:
            bin_id, next_bin_id = next_bin_id, next_bin_id + 1
            if len(loads) == max_open_bins and size < capacity:
                del loads[max(loads, key=loads.get)]
        load = loads.pop(bin_id, 0)
        placements.append((bin_id, load))
        if load + size < capacity:
            loads[bin_id] = load + size
    return placements


def reference_pieces(tokenizer, rows, capacity):
    encoded = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encoded):
        ids = [*encoding.ids, 0]
        for piece, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            piece_ids = ids[max(stop - capacity, 0) : stop]
            yield row[0], piece, stop - len(piece_ids), len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def check_contiguous_bin_loads(placements_df):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(placements_df, "sequence_id", "offset", "length")
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return list(loads.values())


@settings(max_examples=500)
@given(
    st.lists(st.integers(1, 12), max_size=60),
    st.sampled_from([12, 13, 70]),
    st.integers(1, 5),
)
def test_bitset_best_fit_matches_linear_scan(sizes, capacity, max_open_bins):
    bins = OpenBins(capacity, max_open_bins)
    assert [bins.place(size) for size in sizes] == reference_best_fit(
        sizes, capacity, max_open_bins
    )


def test_evicts_fullest_bin_and_breaks_ties_by_earlier_bin():
    bins = OpenBins(10, 2)
    assert [bins.place(size) for size in (6, 9, 6, 1, 10, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 6),
        (3, 0),
        (2, 6),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([" ", "\n", "'s", "the", "aaa", "0", "é"])
    )
)
def test_token_ids_match_hf_tokenizers(packing_codec, tokenizer, parts):
    text = "".join(parts)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert packing_codec.encode(make_texts(text)).to_pylist() == [expected]


def test_pretokenization_matches_hf_tokenizers_on_assigned_unicode_planes(tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points
    )
    sizes = [len(word) for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    starts = find_pretoken_starts(make_texts(text), character_classes())
    assert len(starts) == len(sizes) and (starts[1:] - starts[:-1] == sizes[:-1]).all()


@pytest.mark.parametrize("flaw", ["prefix", "order"])
def test_rejects_incompatible_tokenizer_json(tokenizer, tmp_path, flaw):
    config = json.loads(tokenizer.to_str())
    if flaw == "prefix":
        config["pre_tokenizer"]["add_prefix_space"] = True
    else:
        config["model"]["merges"].reverse()
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        read_tokenizer_json(tmp_path / "other.json")


def test_edge_case_rows_round_trip_through_packing(spark, packing_codec, tokenizer):
    rows = [
        *edge_case_rows(),
        *((20 + size, " the" * size) for size in (62, 63, 64, 127)),
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(make_documents(spark, rows)), packing_codec, 0, 64
    )
    pieces = pieces.selectExpr("*", "'mine' as _stream", "'mine' as OFFSET")
    placements_df = assign_pieces_to_sequences(
        pieces, 64, open_sequences=3, stream_pieces=500
    )
    expected = sort_rows(reference_pieces(tokenizer, rows, 64))
    assert placements_df.columns[5:] == ["_stream", "sequence_id", "offset"]
    assert (
        collect_tuples(placements_df, *placements_df.columns[:5]) == expected
        and max(check_contiguous_bin_loads(placements_df)) == 64
    )

    unpacked = []
    for _, ids, doc_ids, lengths in assemble_sequences(placements_df).collect():
        for doc_id, length in zip(doc_ids, lengths, strict=True):
            unpacked.append((doc_id, ids[: 4 * length]))
            ids = ids[4 * length :]
        assert not ids
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[4]) for piece in expected)


def test_packing_matches_reference_regardless_of_partitioning(spark):
    rng = random.Random(1)
    pieces = spark.createDataFrame(
        [(n, 0, rng.randint(1, 50)) for n in range(900)], PIECE_SCHEMA
    )
    hashed_pieces = pieces.selectExpr(
        "xxhash64(doc_id, piece, length)", "doc_id", "length"
    )
    expected = []
    for stream in range(3):
        stream_rows = [
            row for row in sorted(hashed_pieces.collect()) if row[0] % 3 == stream
        ]
        placements = reference_best_fit([row.length for row in stream_rows], 50, 4)
        expected += [
            (row.doc_id, stream << 32 | placement[0], placement[1])
            for row, placement in zip(stream_rows, placements)
        ]
    for num_partitions in (1, 16):
        placements_df = assign_pieces_to_sequences(
            pieces.repartition(num_partitions), 50, 4, stream_pieces=300
        )
        assert collect_tuples(
            placements_df, "doc_id", "sequence_id", "offset"
        ) == sort_rows(expected)


def test_empty_input_produces_no_sequences(spark, packing_codec):
    placements_df = assign_pieces_to_sequences(
        tokenize_and_split(make_documents(spark, []), packing_codec, 0)
    )
    assert placements_df.collect() == assemble_sequences(placements_df).collect() == []


@pytest.mark.parametrize("length", [None, 51])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PythonException, match="fits no sequence"):
        assign_pieces_to_sequences(
            spark.createDataFrame([(1, 0, length)], PIECE_SCHEMA), 50
        ).collect()


def test_sample_corpus_packs_with_little_padding(spark, data_dir, tokenizer):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_table(data_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(tokenizer, rows, 2048)
    ]
    placements_df = queries.compute_piece_placements(spark, data_dir)
    assert collect_tuples(
        placements_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    loads = check_contiguous_bin_loads(placements_df)
    assert max(loads) == 2048 and sum(loads) > 0.98 * 2048 * len(loads)
