from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from docledger.llm import queries
from docledger.llm.packing import best_fit_decreasing, read_shard, write_packed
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
from tests.support import settings_of


@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([16, 17, 31]))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(np.bincount(offsets // capacity, sizes)) == sorted(loads)
    slots = [
        slot
        for offset, size in zip(offsets, sizes)
        for slot in range(offset, offset + size)
    ]
    assert len(set(slots)) == len(slots)


def test_segments_of_equal_size_are_placed_in_input_order():
    assert best_fit_decreasing(np.array([3, 7, 3, 3, 4]), 10).tolist() == [
        7,
        0,
        14,
        17,
        10,
    ]


def test_edge_case_rows_round_trip_through_shards(spark, codec, tmp_path):
    rows, seq_len = edge_case_rows(), 64
    docs = with_conflicting_columns(make_documents(spark, rows))
    index = write_packed(
        docs, codec, str(tmp_path), seq_len, shard_bytes=20_000
    ).collect()
    shards = {
        name: read_shard(f"file:{tmp_path}", name)
        for name in {entry.shard for entry in index}
    }
    assert len(shards) > 1 and sum(
        len(shard.input_ids) for shard in shards.values()
    ) == len(index)

    segments = []
    for entry in index:
        shard, cu_seqlens = shards[entry.shard], entry.cu_seqlens
        ids, positions = (
            shard.input_ids[entry.row].tolist(),
            shard.position_ids[entry.row].tolist(),
        )
        cu_start, cu_stop = shard.cu_offsets[entry.row : entry.row + 2]
        assert shard.cu_seqlens[cu_start:cu_stop].tolist() == cu_seqlens
        assert ids[entry.n_tokens :] == [codec.size] * (seq_len - cu_seqlens[-1])
        for doc_id, part, (start, stop) in zip(
            entry.doc_ids, entry.parts, pairwise(cu_seqlens), strict=True
        ):
            assert positions[start:stop] == list(range(stop - start))
            segments.append((doc_id, part, ids[start:stop]))

    encoded = codec.encode(make_texts(*(row[1] for row in rows))).to_pylist()
    tokenized_docs = [(row[0], [*ids, codec.size]) for row, ids in zip(rows, encoded)]
    assert sort_rows(segments) == sort_rows(
        (doc_id, i // seq_len, ids[i : i + seq_len])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), seq_len)
    )
    mmap_ids = np.load(tmp_path / f"{index[0].shard}.ids.npy", mmap_mode="r")
    assert mmap_ids.dtype == np.uint16 and mmap_ids.shape[1] == seq_len


def test_sequences_match_reference_packing(spark, codec, tmp_path):
    docs = make_documents(spark, [(n, random_text(n, n % 70)) for n in range(300)])
    seq_len = 64
    rows = docs.sort(xxhash64("doc_id", "text")).collect()
    segments = []
    for row, ids in zip(
        rows, codec.encode(make_texts(*(row.text for row in rows))).to_pylist()
    ):
        ids.append(codec.size)
        segments += [ids[i : i + seq_len] for i in range(0, len(ids), seq_len)]
    sequences, most_recent_first = [], []
    for segment in sorted(segments, key=len, reverse=True):
        candidates = (
            ids for ids in most_recent_first if len(ids) + len(segment) <= seq_len
        )
        if not (best_fit := max(candidates, key=len, default=[])):
            sequences.append(best_fit)
        best_fit += segment
        most_recent_first = [
            best_fit,
            *(ids for ids in most_recent_first if ids is not best_fit),
        ]

    shard_name = write_packed(docs, codec, str(tmp_path), seq_len).first().shard
    padded = [ids + [codec.size] * (seq_len - len(ids)) for ids in sequences]
    assert read_shard(f"file:{tmp_path}", shard_name).input_ids.tolist() == padded


def test_shards_are_independent_of_partitioning_and_batch_size(spark, codec, tmp_path):
    rows = [(n, random_text(n, n % 70)) for n in range(400)] + [
        (400, random_text(400, 30))
    ] * 200
    indexes = []
    for num_partitions, batch_size in (1, 10_000), (64, 7):
        docs = make_documents(spark, rows).repartition(num_partitions)
        output_dir = f"{tmp_path}/{num_partitions}"
        with settings_of(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            indexes.append(
                collect_tuples(
                    write_packed(docs, codec, output_dir, 64, shard_bytes=10_000)
                )
            )
    assert indexes[0] == indexes[1]
    assert {row[0].split("-")[1] for row in indexes[0]} == {"0000", "0001", "0002"}


def test_empty_input_writes_empty_index_and_rejects_overwrite(spark, codec, tmp_path):
    assert write_packed(make_documents(spark, []), codec, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_packed(make_documents(spark, [(1, "text")]), codec, str(tmp_path))


def test_sample_corpus_packs_with_little_padding(spark, data_dir, codec):
    texts = [doc["text"] for doc in read_sample_table(data_dir, "documents")]
    token_counts = [
        entry.n_tokens
        for entry in queries.pack_training_sequences(spark, data_dir).collect()
    ]
    assert sum(token_counts) == len(codec.encode(make_texts(*texts)).values) + len(
        texts
    )
    assert sum(token_counts) > 0.95 * 2048 * len(token_counts)
