"""Filter documents on simple text metrics, with thresholds derived per source.

Typical word length and symbol ratio depend on the language and type of text, so the thresholds are
Tukey fences around the quartiles of each language and source. Quartiles come from Greenwald-Khanna
sketches, which are built per task and merged, so a large source costs no more than a small one.
Unlike a percentile cutoff, fences reject only outliers and leave a clean source intact.

Most texts have no symbols or repeats, so those signals have an interquartile range (IQR) of zero.
The spread is therefore the IQR plus the smallest possible change in the signal for a text of the
group's median size. No threshold is hard-coded, and the same formula applies to groups of any size.

This module uses only built-in Spark functions.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from docledger.llm.frames import (
    materialize_step,
    let,
    temp_column_name,
    text_or_empty,
    with_lookup,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Distance from a quartile to its fence, in multiples of the spread. Three is Tukey's "far out".
IQR_MULTIPLIER = 3.0
# A source's quartiles are shrunk towards its language's, which count as this many documents.
LANGUAGE_WEIGHT = 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"


class Signal(NamedTuple):
    """A quality signal defined as the ratio of two text metrics."""

    count: str
    per: str
    # The amount that a single occurrence adds to `count`.
    step: int = 1
    can_be_too_low: bool = False

    def of(self, metrics: Column) -> Column:
        return metrics[self.count] / greatest(metrics[self.per], lit(1))


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", can_be_too_low=True),
    "symbol_share": Signal("n_symbols", "n_words"),
    "repeat_share": Signal("n_repeat_words", "n_words", step=2 * REPEAT_WINDOW),
    "dup_line_share": Signal("n_dup_lines", "n_lines"),
}


def text_metrics() -> Column:
    """Return a struct of counts over the full `text`, with words split on ASCII whitespace.

    - `n_words`: words.
    - `word_chars`: code points in those words.
    - `n_symbols`: characters from `#*$%&|<>`.
    - `n_lines`: lines containing at least one word.
    - `n_dup_lines`: those lines that duplicate an earlier one.
    - `n_repeat_words`: words covered by a repeated window of `REPEAT_WINDOW` words, including its
      first occurrence.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(
                concat_ws("", regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_metrics(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        parts = struct(words.alias("words"), lines.alias("lines"))
        return let(parts, lambda part: build_counts(text, part["words"], part["lines"]))

    return let(text_or_empty(), compute_metrics)


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        increments = transform(starts, count_newly_covered)
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].isin(prev_window, next_window)

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_repeats(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda text, index: struct(text.alias("window"), index.alias("start")),
        )
        n_repeated = let(
            let(sort_array(entries), find_repeated_starts), count_covered_words
        )
        # Most texts have no repeats, and a hash set detects that faster than sorting.
        return when(
            F.size(array_distinct(windows)) < F.size(windows), n_repeated
        ).otherwise(0)

    starts = sequence(lit(1), greatest(F.size(words) - REPEAT_WINDOW + 1, lit(1)))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return let(windows, count_repeats)


def evaluate_quality_rules(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    language_weight: float = LANGUAGE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, the `text_metrics` fields, `base_failed`, `outliers` and `kept` per row.

    A text fails the base rules if it has fewer than `MIN_WORDS` words or more than
    `MAX_REPEAT_PERCENT` percent of them repeat. The remaining texts determine the limits for their
    `lang` and `source`, blended with language-wide statistics that count as `language_weight` extra
    documents. Texts shorter than the group median have noisier ratios, so their margins are scaled
    by sqrt(median size / text size). `outliers` lists the signals outside the limits. A text is
    kept if it has no outliers and passes the base rules.

    Null or empty text has no words, and texts are never truncated. A null `lang` or `source` forms
    a regular group, and limits are inclusive. Duplicate rows are each counted and preserved, other
    columns are ignored, and empty input gives empty output.
    """
    metrics_df = docs.select(
        "doc_id", "lang", "source", text_metrics().alias("measures")
    )
    metrics_df = materialize_step(metrics_df, "measures")
    with_limits_df = with_lookup(
        metrics_df,
        "limits",
        _group_key(),
        _compute_group_limits(metrics_df, signals, iqr_multiplier, language_weight),
    )
    metrics = col("measures")
    evaluated_df = with_limits_df.select(
        "doc_id",
        "measures.*",
        _fails_base_rules(metrics).alias("base_failed"),
        _outlier_signals(metrics, col("limits"), signals).alias("outliers"),
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (F.size("outliers") == 0)
    )


def filter_documents(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    language_weight: float = LANGUAGE_WEIGHT,
) -> DataFrame:
    """Return the rows that `evaluate_quality_rules` marks as kept, unchanged.

    Metrics are computed twice to avoid materializing a copy of the texts.
    """
    metrics_df = materialize_step(
        docs.select("lang", "source", text_metrics().alias("measures")), "measures"
    )
    limits_col = temp_column_name(docs, "limits")

    def passes_rules(metrics: Column) -> Column:
        return ~_fails_base_rules(metrics) & (
            F.size(_outlier_signals(metrics, col(limits_col), signals)) == 0
        )

    with_limits_df = with_lookup(
        docs,
        limits_col,
        _group_key(),
        _compute_group_limits(metrics_df, signals, iqr_multiplier, language_weight),
    )
    return with_limits_df.filter(let(text_metrics(), passes_rules)).drop(limits_col)


def _group_key() -> Column:
    return to_json(struct("lang", "source"))


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _outlier_signals(
    metrics: Column, limits: Column, signals: Mapping[str, Signal]
) -> Column:
    def is_outlier(signal: Signal, signal_limits: Column) -> Column:
        size_ratio = signal_limits["size"] / greatest(metrics[signal.per], lit(1))
        margin = signal_limits["margin"] * sqrt(greatest(size_ratio, lit(1)))
        value = signal.of(metrics)
        too_low = lit(signal.can_be_too_low) & (value < signal_limits["lower"] - margin)
        return too_low | (value > signal_limits["upper"] + margin)

    outlier_names = [
        when(is_outlier(signal, limits[name]), name) for name, signal in signals.items()
    ]
    return array_compact(array(*outlier_names))


def _compute_group_limits(
    metrics_df: DataFrame,
    signals: Mapping[str, Signal],
    iqr_multiplier: float,
    language_weight: float,
) -> DataFrame:
    """Map each group (`key`) to the quartiles, margin and median `size` per signal (`value`)."""
    metrics = col("measures")
    weight = col("docs") / (col("docs") + language_weight)

    def approx_stats(signal: Signal) -> Column:
        quartiles = percentile_approx(signal.of(metrics), [0.25, 0.5, 0.75])
        quartile_cols = (
            quartiles[index].alias(name)
            for index, name in enumerate(("lower", "median", "upper"))
        )
        size = percentile_approx(greatest(metrics[signal.per], lit(1)), 0.5)
        return struct(*quartile_cols, size.alias("size"))

    def blend_limits(name: str) -> Column:
        source_stats = col("own")[name]
        language_stats = col("pooled")[name]
        lower, upper, size = (
            (
                language_stats[field]
                + weight * (source_stats[field] - language_stats[field])
            ).alias(field)
            for field in ("lower", "upper", "size")
        )
        source_spread, language_spread = (
            stats["upper"] - stats["lower"] + signals[name].step / size
            for stats in (source_stats, language_stats)
        )
        # Blend spreads geometrically so that a high-variance language does not dominate a uniform
        # source. A mixture of two distributions also widens with the gap between their medians.
        mixture_spread = (
            weight
            * (1 - weight)
            * F.abs(source_stats["median"] - language_stats["median"])
        )
        spread = (
            language_spread * F.pow(source_spread / language_spread, weight)
            + mixture_spread
        )
        return struct(
            lower, upper, size, (iqr_multiplier * spread).alias("margin")
        ).alias(name)

    signal_stats = struct(
        *(approx_stats(signal).alias(name) for name, signal in signals.items())
    )
    valid_df = metrics_df.filter(~_fails_base_rules(metrics))
    language_key = to_json(struct("lang"))
    source_aggs = signal_stats.alias("own"), F.count("*").alias("docs")
    language_stats_df = valid_df.groupBy(language_key.alias("key")).agg(
        signal_stats.alias("value")
    )
    joined_df = with_lookup(
        valid_df.groupBy("lang", "source").agg(*source_aggs),
        "pooled",
        language_key,
        language_stats_df,
    )
    limits = struct(*map(blend_limits, signals))
    return materialize_step(
        joined_df.select(_group_key().alias("key"), limits.alias("value")), "limits"
    )
