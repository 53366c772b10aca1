"""Tests for the language and quality classifiers. Languages, ratings and insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from docledger.llm import queries, tables
from docledger.llm.features import SparseMatrix, fit_on_sample
from docledger.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from docledger.llm.ordinal import OrdinalModel, fit_ordinal, penalized_loss
from docledger.llm.quality_model import (
    fit_quality_model,
    grade_documents,
    select_documents,
    text_features,
)
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    random_text,
    read_sample_table,
    make_texts,
    collect_tuples,
    with_conflicting_columns,
)

RATING_SCHEMA = "doc_id bigint, grade int"
HASH_BASE = 0x9E3779B97F4A7C15


def synthetic_language_text(language, seed, num_words=40):
    rng = random.Random(language)
    return random_text(
        seed,
        num_words,
        ["".join(rng.sample("abcdeéfghijklmnoprstuжя", 2)) for _ in range(12)],
    )


def reference_mix_hash(value):
    value = value * HASH_BASE % 2**64
    return (value ^ value >> 29) * HASH_BASE % 2**64


def plain_hash(data):
    terms = (
        reference_mix_hash(byte + 1) * pow(HASH_BASE, i, 2**64)
        for i, byte in enumerate(data)
    )
    return reference_mix_hash(sum(terms))


def reference_score(hashes, bits, weights):
    counts = Counter(value % 2**64 >> 64 - bits for value in hashes)
    return sum(
        float(weights[bucket]) * math.sqrt(n / len(hashes))
        for bucket, n in counts.items()
    )


def reference_quality_hashes(text):
    data = (text or "").encode()
    raw_words = re.findall(rb"[A-Za-z0-9\x80-\xff]+", data)
    words = [word.lower() for word in raw_words]
    stems = [word[:size] for word in words for size in (4, 6) if len(word) > size]
    trigrams = list(zip(words, words[1:], words[2:]))
    hashes = [*map(plain_hash, words + re.findall(rb"[^A-Za-z0-9\x80-\xff\s]+", data))]
    hashes += [reference_mix_hash(plain_hash(stem)) for stem in stems]
    hashes += [reference_mix_hash(1)] * sum(
        len(word) > 1 and word[-1:].isupper() for word in raw_words
    )
    return hashes + [reference_mix_hash(2)] * (len(trigrams) - len(set(trigrams)))


def reference_language(text, model):
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    if not words:
        return "und", 0
    unigrams = [reference_mix_hash(ord(c)) for c in f" {' '.join(words)} "]
    base = 0x100000001B3
    bigrams = [a * base + b for a, b in zip(unigrams, unigrams[1:])]
    ngrams = (
        unigrams
        + bigrams
        + [bigram * base + c for bigram, c in zip(bigrams, unigrams[2:])]
    )
    margins = [reference_score(ngrams, 17, weights) for weights in model.weights]
    likelihoods = []
    for codeword, reliability in zip(
        build_codewords(len(model.languages)), model.reliability
    ):
        losses = (
            r * math.log1p(math.exp(-bit * m))
            for bit, r, m in zip(codeword, reliability, margins)
        )
        likelihoods.append(math.exp(-sum(losses)))
    return model.languages[likelihoods.index(max(likelihoods))], pytest.approx(
        max(likelihoods) / sum(likelihoods), abs=1e-4
    )


def test_grades_match_reference_implementation(spark):
    rng = random.Random(1)
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 1000]
    parts = ["a b c ", "LOUD ", "Longerword", "!?", "\n", "é", " 12 "]
    rows += [(100 + n, "".join(rng.choices(parts, k=n))) for n in range(40)]
    weights = np.random.default_rng(1).normal(size=2**20).astype(np.float32)
    model = OrdinalModel(np.array([0, 1, 3]), np.array([-0.5, 0.0]), weights)
    for row in grade_documents(make_documents(spark, rows), model, 3).collect():
        score = reference_score(reference_quality_hashes(row.text), 20, weights)
        tail_probs = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        expected = tail_probs[0] + 2 * tail_probs[1], tail_probs[1]
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            expected, abs=1e-4
        )
        assert row.kept == (tail_probs[1] >= 0.5)


def test_language_predictions_match_reference_implementation(spark):
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 1000]
    rows += [
        (100 + n, synthetic_language_text(n % 7, n, 1 + n).title()) for n in range(40)
    ]
    rng = np.random.default_rng(1)
    model = LanguageModel(
        list("abcdefg"), rng.normal(size=(7, 2**17)), rng.random((7, 7))
    )
    for row in identify_languages(make_documents(spark, rows), model).collect():
        assert (row.lang_pred, row.score) == reference_language(row.text, model)


def test_breaks_language_ties_alphabetically(spark):
    model = LanguageModel(["de", "en", "fr"], np.zeros((3, 2**17)), np.ones((3, 3)))
    predictions = identify_languages(make_documents(spark, [(1, "text")]), model)
    assert collect_tuples(predictions, "lang_pred", "score", "ambiguous") == [
        ("de", 1 / 3, True)
    ]


def test_learns_hundreds_of_languages_with_short_codewords(spark):
    languages = [f"l{n}" for n in range(300)]
    codewords = build_codewords(300)
    distances = (codewords.shape[1] - codewords @ codewords.T)[
        np.triu_indices(300, 1)
    ] / 2
    assert (
        codewords.shape[1] == 90
        and distances.min() >= 27
        and build_codewords(10_000).shape[1] == 140
    )
    train_rows = [
        (n, synthetic_language_text(lang, n), lang)
        for n, lang in enumerate(languages * 6)
    ]
    test_rows = [
        (n, synthetic_language_text(lang, -n - 0.5), lang)
        for n, lang in enumerate(languages)
    ]
    predictions = identify_languages(
        make_documents(spark, test_rows),
        fit_language_model(make_documents(spark, train_rows)),
    )
    assert predictions.filter("lang = lang_pred").count() > 0.95 * 300


def test_text_features_are_independent_of_batching():
    texts = ["one two one two one two", "", "ONE!! two", "one"]
    batch_features = text_features(make_texts(*texts))
    for row, text in enumerate(texts):
        single_features = text_features(make_texts(text))
        row_slice = slice(*batch_features.offsets[row : row + 2])
        assert (
            batch_features.columns[row_slice].tolist()
            == single_features.columns.tolist()
        )
        assert (
            batch_features.values[row_slice].tolist() == single_features.values.tolist()
        )


def test_sampling_deduplicates_and_respects_row_and_value_limits(spark):
    def get_sample_size(*limits):
        return fit_on_sample(
            labelled, text_features, lambda x, y: (len(y), len(x.values)), *limits
        )

    rows = [(n, random_text(n % 50, 30)) for n in range(200)]
    labelled = make_documents(spark, rows).withColumn("label", lit(1))
    assert [get_sample_size(max_rows, 10**6)[0] for max_rows in (20, 100)] == [20, 50]
    assert 400 < get_sample_size(100, 500)[1] <= 500


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = SparseMatrix(rng.integers(0, 5, 60), rng.random(60), np.arange(0, 61, 3))
    levels = np.arange(20) % 4
    params = rng.normal(size=3 + 5)
    loss, gradient = penalized_loss(params, features, levels)
    perturbed_losses = [
        penalized_loss(params + step, features, levels)[0] for step in 1e-6 * np.eye(8)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_ordinal_fit_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    weights = np.array([-3.0, -1.0, 1.0, 3.0])
    thresholds = np.array([-2.0, 0.0, 0.5, 2.5])
    columns = rng.integers(0, 4, 20_000)
    ratings = 10 * thresholds.searchsorted(weights[columns] + rng.logistic(size=20_000))
    model = fit_ordinal(
        SparseMatrix(columns, np.ones(20_000), np.arange(20_001)), ratings, 4
    )
    assert (
        model.grades.tolist() == [0, 10, 20, 30, 40]
        and (np.diff(model.thresholds) > 0).all()
    )
    tail_probs = model.tails(SparseMatrix(np.arange(4), np.ones(4), np.arange(5)))
    assert tail_probs[:, 1:] == pytest.approx(
        1 / (1 + np.exp(thresholds - weights[:, None])), abs=0.02
    )


def test_predicts_grades_for_unseen_documents(spark):
    def make_text(n):
        clean = random_text(n, 30 + n % 200)
        return [clean.replace(" ", "### "), f"grumpkin {clean} grumpkin", clean, clean][
            n % 4
        ]

    docs = make_documents(spark, [(n, make_text(n)) for n in range(800)])
    ratings = spark.createDataFrame(
        [(n, min(n % 4, 2)) for n in range(400)], RATING_SCHEMA
    )
    for row in grade_documents(
        docs.filter("doc_id >= 400"), fit_quality_model(docs, ratings), 2
    ).collect():
        assert round(row.expected_grade) == min(row.doc_id % 4, 2)
        assert row.kept == (row.tail_probability >= 0.5) == (row.doc_id % 4 >= 2)


def test_grading_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    ratings = [(1, 0), (2, 0), (5, 1), (5, 3), (None, 2), (7, 1), (8, None), (99, 5)]
    model = fit_quality_model(
        docs, spark.createDataFrame(ratings, RATING_SCHEMA).selectExpr("*", "1 as text")
    )
    assert model.grades.tolist() == [0, 1]
    graded = grade_documents(docs, model, 1)
    assert sum(0 < row.tail_probability < 1 for row in graded.collect()) == len(
        edge_case_rows()
    )
    selected = select_documents(docs, model, 1)
    assert collect_tuples(selected, "doc_id") == collect_tuples(
        graded.filter("kept"), "doc_id"
    )
    assert selected.columns == docs.columns
    assert select_documents(docs, model, 0, min_probability=1).count() == len(
        edge_case_rows()
    )


def test_keeps_all_documents_when_ratings_are_empty(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality_model(empty_df, spark.createDataFrame([], RATING_SCHEMA))
    graded = grade_documents(make_documents(spark, [(1, "text")]), model, 1)
    assert collect_tuples(graded, "expected_grade", "tail_probability", "kept") == [
        (None, None, True)
    ]
    assert grade_documents(empty_df, model, 1).collect() == []


def test_label_flags_map_to_grades_or_null_when_undetermined(spark, tmp_path):
    flags = [
        (1, 0),
        (0, 0),
        (1, 1),
        (0, 1),
        (None, 1),
        (None, 0),
        (1, None),
        (None, None),
    ]
    rows = [(n, *pair) for n, pair in enumerate(flags)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    grades = [
        row.grade
        for row in tables.read_ratings(spark, tmp_path).sort("doc_id").collect()
    ]
    assert grades == [tables.CLEAN, tables.JUNK, *[tables.TOXIC] * 3, None, None, None]


def test_quality_model_accuracy_on_held_out_sample(spark, data_dir):
    docs = tables.read_documents(spark, data_dir)
    ratings = tables.read_ratings(spark, data_dir)
    model = fit_quality_model(docs, ratings.filter("doc_id % 4 > 0"))
    graded = grade_documents(docs, model, tables.CLEAN).join(
        ratings.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        graded.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[tables.CLEAN] > 0.95
        and keep_rates[tables.JUNK] < 0.1
        and keep_rates[tables.TOXIC] < 0.3
    )
    assert (
        queries.predict_quality_grades(spark, data_dir).dropna().count() == docs.count()
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 40])
def test_codeword_hamming_distance_exceeds_half_length_and_no_bit_is_constant(
    languages,
):
    codewords = build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    reliability = np.ones((4, 7))
    model = LanguageModel(list("abcd"), np.zeros((7, 1)), reliability)
    assert (
        model.decode(3 * codewords[2] * (1 - 2 * np.eye(7))).argmax(axis=1) == 2
    ).all()
    equidistant = codewords[2].copy()
    flipped_bits = np.flatnonzero(codewords[2] != codewords[1])[:2]
    equidistant[flipped_bits] *= -1
    assert model.decode(equidistant[None])[0, 1] == pytest.approx(
        model.decode(equidistant[None])[0, 2]
    )
    reliability[2, flipped_bits] = 0.2
    assert model.decode(equidistant[None]).argmax() == 2


def test_identifies_languages_despite_class_imbalance(spark):
    languages = [f"l{n}" for n in range(9)]
    train_rows = [
        (n, synthetic_language_text(lang, n), lang)
        for n, lang in enumerate(languages * 40 + ["l0"] * 2000)
    ]
    model = fit_language_model(make_documents(spark, train_rows), max_rows=450)
    test_rows = [
        (n, synthetic_language_text(lang, -n - 0.5, 15), lang)
        for n, lang in enumerate(languages * 10)
    ]
    test_rows.append((999, "ωψ ξω", None))
    for row in identify_languages(make_documents(spark, test_rows), model).collect():
        assert row.ambiguous == (row.lang is None) and row.lang in (row.lang_pred, None)


def test_language_identification_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(), (10, "12 + 3 🙂", "xx")])
    )
    model = fit_language_model(docs)
    assert model.languages == ["en", "ja"]
    predictions = collect_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[0] for row in predictions if row[1:] == ("und", 0)] == [
        1,
        10,
        2,
        3,
        None,
    ]
    assert [row[1] for row in predictions if 0.5 < row[2] <= 1] == [
        *["en"] * 5,
        "ja",
        "en",
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ciao", "it")], ("it", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_documents(spark, rows))
    predictions = identify_languages(make_documents(spark, [(1, "text")]), model)
    assert collect_tuples(predictions, "lang_pred", "score") == [expected]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_language_model_accuracy_on_held_out_sample(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["text"] and doc["lang"]
        for doc in read_sample_table(data_dir, "documents")
    }
    predictions = queries.predict_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and labels[row.doc_id]
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) > 0.98
