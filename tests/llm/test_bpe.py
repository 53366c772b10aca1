import base64
import hashlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import queries, tables
from docledger.llm.bpe import (
    BytePairCodec,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from docledger.llm.characters import character_classes
from docledger.llm.pretokens import SPLIT_PATTERN, find_pretoken_starts
from docledger.llm.rank_queue import RankQueue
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

CHARACTER_CLASSES = character_classes()
TEXT_FRAGMENTS = [
    *"' \n\tsStrevmld1.é日\u00a0\u2028\x1c\x85½\u0301🙂",
    "'s",
    "'re",
    "'ll",
    "  ",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(tables.resolve_tokenizer_path(tables.RANK_FILE)).read_bytes().splitlines()
    )
    return reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@given(st.lists(st.lists(st.integers(0, 300_000), max_size=6), max_size=20))
def test_queue_pops_lowest_rank_with_all_positions(rank_batches):
    queue, pending = RankQueue(270_000), []
    for ranks in rank_batches:
        queue.push(np.array(ranks, int), np.arange(len(ranks)))
        pending += [(rank, pos) for pos, rank in enumerate(ranks) if rank < 270_000]
        assert bool(queue) == bool(pending)
        if pending:
            rank, positions = queue.pop()
            assert rank == min(pending)[0]
            assert sorted(positions) == sorted(
                pos for entry_rank, pos in pending if entry_rank == rank
            )
            pending = [entry for entry in pending if entry[0] != rank]


@settings(max_examples=1000)
@given(tricky_texts)
def test_pretokens_match_split_pattern(texts):
    batch = make_texts(*texts)
    actual = batch.split(find_pretoken_starts(batch, CHARACTER_CLASSES)).to_strings()
    assert actual == [
        match for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_across_code_points(codec, expected_ids):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert codec.encode(make_texts(*texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(max_examples=300)
@given(tricky_texts | st.lists(st.text(), max_size=3))
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(make_texts(*texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(8))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    """With a shuffled vocabulary, a merge often creates a new pair with a lower rank."""
    rng = np.random.default_rng(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.permutation(
        multibyte_tokens
    )[:45].tolist()
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choice(["a", "b", "ab", "aaa"], size)) for size in range(80)]
    actual = BytePairCodec(ranks).encode(make_texts(*texts)).to_pylist()
    assert actual == list(map(reference_encoder(ranks), texts))


def test_multi_megabyte_pretoken_round_trips(codec):
    text = random_text(1, 400_000).replace(" ", "") + "a" * 1_000_001
    assert codec.decode(codec.encode(make_texts(text))).to_pylist() == [text.encode()]


def test_encodes_and_decodes_edge_case_rows(spark, codec, expected_ids):
    rows = edge_case_rows()
    docs = with_conflicting_columns(make_documents(spark, rows))
    expected = sort_rows(
        (row[0], expected_ids(row[1]), (row[1] or "").encode()) for row in rows
    )
    for result_df in encode_and_decode(docs, codec), decode_tokens(
        encode_texts(docs, codec), codec
    ):
        assert collect_tuples(result_df, "doc_id", "token_ids", "decoded") == expected
        assert result_df.columns == docs.columns
    assert encode_and_decode(make_documents(spark, []), codec).collect() == []


def test_unknown_ids_decode_to_null(spark, codec, expected_ids):
    id_lists = [None, [], [-1], [codec.size], [1, None], expected_ids("né")]
    df = spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>")
    decoded = [
        value for _, value in collect_tuples(decode_tokens(df, codec), "n", "decoded")
    ]
    assert decoded == [None, b"", None, None, None, "né".encode()]


def test_sample_corpus_matches_tiktoken(spark, data_dir, expected_ids):
    expected = []
    for doc in read_sample_table(data_dir, "documents"):
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        expected.append(
            (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert collect_tuples(
        queries.compute_round_trip_digests(spark, data_dir)
    ) == sort_rows(expected)
