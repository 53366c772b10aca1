import math
import random
from collections import Counter, defaultdict
from functools import cache

from docledger.llm import queries
from docledger.llm.quality_rules import filter_documents, evaluate_quality_rules
from tests.llm.corpus import (
    edge_case_rows,
    make_documents,
    sort_rows,
    random_text,
    read_sample_table,
    collect_tuples,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(text):
    text = text or ""
    words = tuple(word.decode() for word in text.encode().split())
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    starts = range(len(words) - 7)
    ngram_counts = Counter(words[i : i + 8] for i in starts)
    n_repeat_words = len(
        {i + j for i in starts if ngram_counts[words[i : i + 8]] > 1 for j in range(8)}
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_keep_flags(rows):
    """Return (doc_id, kept) for each (doc_id, text, lang, source) row, using exact quantiles."""
    signals_by_doc = {}
    group_members = defaultdict(list)
    for doc_id, text, lang, source in rows:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed = (
            reference_metrics(text)
        )
        if not base_failed:
            n_lines = sum(bool(line.split()) for line in text.encode().split(b"\n"))
            ratios = (
                (word_chars, n_words),
                (n_symbols, n_words),
                (n_repeat_words, n_words),
                (n_dup_lines, n_lines),
            )
            signals_by_doc[doc_id] = [(count / size, size) for count, size in ratios]
            group_members[lang,].append(doc_id)
            group_members[lang, source].append(doc_id)

    @cache
    def compute_quantiles(group, signal):
        values, sizes = map(
            sorted,
            zip(*(signals_by_doc[doc_id][signal] for doc_id in group_members[group])),
        )
        ranks = [math.ceil(q * len(values)) - 1 for q in (0.25, 0.5, 0.75)]
        return *(values[rank] for rank in ranks), sizes[ranks[1]]

    def is_within_bounds(doc_id, group, signal, step):
        source_stats = compute_quantiles(group, signal)
        lang_stats = compute_quantiles(group[:1], signal)
        weight = len(group_members[group]) / (len(group_members[group]) + 20)
        q1, _, q3, median_size = (
            b + weight * (a - b) for a, b in zip(source_stats, lang_stats)
        )
        source_spread, lang_spread = (
            stats[2] - stats[0] + step / median_size
            for stats in (source_stats, lang_stats)
        )
        spread = lang_spread * (source_spread / lang_spread) ** weight
        spread += weight * (1 - weight) * abs(source_stats[1] - lang_stats[1])
        value, size = signals_by_doc[doc_id][signal]
        margin = 3 * spread * math.sqrt(max(median_size / size, 1))
        return value <= q3 + margin and (signal > 0 or value >= q1 - margin)

    def should_keep(doc_id, *group):
        signals = enumerate((1, 1, 16, 1))
        return doc_id in signals_by_doc and all(
            is_within_bounds(doc_id, group, *signal) for signal in signals
        )

    return sort_rows((row[0], should_keep(row[0], *row[2:])) for row in rows)


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng, rows = random.Random(1), edge_case_rows()
    fragments = ["a ", "a ", "a ", "b\n", "é# ", "\n", " \r\n", "a b a b a b "]
    rows += [(100 + n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    evaluated_df = evaluate_quality_rules(docs)
    assert collect_tuples(evaluated_df, *BASE_COLUMNS) == sort_rows(
        (row[0], *reference_metrics(row[1])) for row in rows
    )
    filtered_df = filter_documents(docs)
    assert (
        collect_tuples(filtered_df, "doc_id")
        == collect_tuples(evaluated_df.filter("kept"), "doc_id")
        != []
    )
    assert (
        filtered_df.columns == docs.columns
        and evaluated_df.filter("kept is null").isEmpty()
    )
    assert evaluate_quality_rules(make_documents(spark, [])).collect() == []


def test_thresholds_adapt_to_language_and_source(spark):
    def make_code_text(seed):
        return random_text(seed, 40).replace(" ", " && ")

    def make_long_word_text(seed):
        return random_text(seed, 40, ["schiff", "fahrts", "gesell", "schaft", "donau"])

    rows = [(n, random_text(n, 40), "en", "news") for n in range(60)]
    rows += [(100 + n, make_code_text(n), "en", None) for n in range(55)]
    rows += [(200 + n, make_long_word_text(n), None, "news") for n in range(60)]
    rows += [
        (900, make_code_text(1), "en", "news"),
        (901, make_long_word_text(1), "en", "news"),
    ]
    # One document is too few to set a source's thresholds, so language-level statistics dominate.
    rows += [
        (902, make_code_text(2), None, "tiny"),
        (300, make_long_word_text(2), None, "small"),
    ]
    rejected_df = evaluate_quality_rules(make_documents(spark, rows)).filter("not kept")
    reasons = dict(collect_tuples(rejected_df, "doc_id", "outliers"))
    assert reasons.keys() == {900, 901, 902}
    assert "symbol_share" in reasons[900] and reasons[901] == ["word_length"]


def test_thresholds_are_inclusive_and_vary_by_source(spark):
    def make_text(n_words, n_symbols):
        return " ".join(
            f"{'#' if i < n_symbols else 'w'}{i:03d}" for i in range(n_words)
        )

    rows = [(n, make_text(64, 0), "en", "short") for n in range(30)]
    rows += [(100 + n, make_text(256, 0), "fr", "long") for n in range(30)]
    rows += [
        (200, make_text(64, 3), "en", "short"),
        (201, make_text(64, 4), "en", "short"),
    ]
    rows += [
        (202, make_text(256, 12), "en", "short"),
        (203, make_text(256, 12), "fr", "long"),
    ]
    keep_flags = collect_tuples(
        evaluate_quality_rules(make_documents(spark, rows)), "doc_id", "kept"
    )
    assert keep_flags == reference_keep_flags(rows)
    assert [doc_id for doc_id, kept in keep_flags if not kept] == [201, 203]


def test_keep_flags_are_stable_across_source_sizes(spark):
    rows = [(n, random_text(n, 40), "en", "news") for n in range(1000)]
    for size in (15, 49, 50):
        code_texts = [
            random_text(f"{size} {n}", 40).replace(" ", " && ") for n in range(size)
        ]
        rows += [
            (1000 * size + n, text, "en", f"code {size}")
            for n, text in enumerate(code_texts)
        ]
    keep_flags = collect_tuples(
        evaluate_quality_rules(make_documents(spark, rows)), "doc_id", "kept"
    )
    assert keep_flags == reference_keep_flags(rows) and all(
        kept for _, kept in keep_flags
    )


def test_physical_plan_has_no_python_udfs(spark):
    query_execution = filter_documents(
        make_documents(spark, [(1, "text")]).repartition(2)
    )._jdf.queryExecution()
    assert "Python" not in query_execution.executedPlan().toString()


def test_sample_corpus_keeps_clean_and_drops_low_quality_documents(spark, data_dir):
    evaluated_df = queries.apply_quality_rules(spark, data_dir)
    docs = read_sample_table(data_dir, "documents")
    assert collect_tuples(evaluated_df, *BASE_COLUMNS) == sort_rows(
        (doc["doc_id"], *reference_metrics(doc["text"])) for doc in docs
    )
    rows = [(doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in docs]
    assert collect_tuples(evaluated_df, "doc_id", "kept") == reference_keep_flags(rows)
    keep_flags = dict(
        collect_tuples(evaluated_df.filter("not base_failed"), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (row["quality"], keep_flags.get(row["doc_id"]))
        for row in read_sample_table(data_dir, "labels")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
