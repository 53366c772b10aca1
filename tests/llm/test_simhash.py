import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from docledger.llm import queries
from docledger.llm.hamming import link_fingerprints, plan_segments
from docledger.llm.simhash import drop_near_duplicates, group_near_duplicates, simhashes
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    sort_rows,
    read_sample_table,
    make_texts,
    collect_tuples,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_connected_nodes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def reference_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )
    return group_connected_nodes(fingerprints, edges)


def reference_components(rows):
    fingerprints = [(row[0], plain_fingerprint(row[1])) for row in rows]
    components = reference_groups({fp for _, fp in fingerprints}, 4)
    docs_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


@settings(max_examples=300)
@given(st.lists(st.text("aAÉb  \n\t\x0b\x1c\u00a0", max_size=25), max_size=5))
def test_fingerprints_match_reference(texts):
    actual = simhashes(make_texts(*texts), 4).to_pylist()
    assert [fp & UINT64_MASK for fp in actual] == list(map(plain_fingerprint, texts))


@given(st.integers(0, 10**11), st.integers(0, 8))
def test_segments_cover_all_bits_and_satisfy_pigeonhole_bound(corpus_size, distance):
    segments = plan_segments(corpus_size, distance)
    assert sum(2**bits - 1 << shift for shift, bits, _ in segments) == UINT64_MASK
    assert sum(radius + 1 for *_, radius in segments) == distance + 1


def test_larger_corpora_use_longer_segments():
    assert [
        len(plan_segments(corpus_size, 4)) for corpus_size in (10**5, 10**10)
    ] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "cell_rows", "planned_for"),
    [
        (4, 30_000, 10**3),
        (4, 60, 10**3),
        (4, 200, 10**10),
        (1, 100, 10**3),
        (7, 500, 10**3),
    ],
)
def test_connected_components_match_brute_force(
    spark, distance, cell_rows, planned_for
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(fp)
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    fingerprints |= {
        fp ^ sum(1 << bit for bit in rng.sample(range(30), 4)) for _ in range(400)
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges_df = link_fingerprints(
        fingerprints_df, distance, cell_rows, plan_segments(planned_for, distance)
    )
    assert group_connected_nodes(fingerprints, edges_df.collect()) == reference_groups(
        fingerprints, distance
    )


def test_edge_count_is_linear_in_near_duplicate_cluster_size(spark):
    cluster = [((1 << a) | (1 << b),) for a in range(63) for b in range(a)]
    edges_df = link_fingerprints(
        spark.createDataFrame(cluster, "fingerprint bigint"), 4
    )
    assert len(cluster) - 1 <= edges_df.count() <= 4 * len(cluster)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    rows.append((0, rows[7][1].upper().replace("É", "é") + " and a little more"))
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = [
        (doc_id, fp & UINT64_MASK, group_id)
        for doc_id, fp, group_id in group_near_duplicates(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_components(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")] == [
        0,
        1,
        5,
        5,
        8,
        9,
        None,
    ]
    assert deduplicated_df.columns == docs.columns


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_table(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_components(rows)
    ]
    assert collect_tuples(queries.find_near_duplicates(spark, data_dir)) == sort_rows(
        expected
    )
