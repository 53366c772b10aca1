"""Map rare spellings in a corpus to frequent words at edit distance 1.

Word counts are aggregated map-side before the shuffle, so even a word that makes up a third of the
corpus produces only one row per task. All later steps operate only on the vocabulary.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from docledger.llm.frames import materialize_step, text_or_empty
from docledger.llm.neighbourhoods import BROADCAST_BYTES, find_one_edit_pairs
from docledger.operators.joins import lookup_join

LETTERS = r"[A-Za-zÀ-ÿ]"
# Shorter words are too often one edit from another valid word for a match to be meaningful.
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a neighbour that is at least this many times as frequent.
DOMINANCE_RATIO = 10


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` `letters`.

    Only A-Z is lowercased. Null and empty texts have no words, and long texts are not truncated.
    Duplicate rows are processed separately, ids may be null, and other columns are ignored.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{letters}{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count `n` per `word` of at least `min_length` code points and `min_count` rows."""
    long_words = occurrences.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each `word` and its count `n` with `form`, `root`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's `form` is its most frequent neighbour, provided that is at least `dominance` times as
    frequent, and `form_n` is that neighbour's count. `root` is the end of the chain of forms, or
    the word itself if it has no form.

    Ties between neighbours go to the first in code point order. Long words are not truncated. Rows
    with a null or empty word or without a positive count are ignored, counts of duplicate words are
    summed, and other columns are dropped. Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    valid_words = vocabulary.filter("word != '' and n > 0")
    word_counts = valid_words.groupBy(make_valid_utf8("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    vocabulary = materialize_step(word_counts, "vocabulary")

    symmetric_pairs = find_one_edit_pairs(vocabulary, broadcast_bytes).selectExpr(
        "stack(2, word, n, near, near_n, near, near_n, word, n) as (word, n, near, near_n)"
    )
    candidate = struct((-col("near_n")).alias("rank"), "near")
    best_candidate = F.min(when(col("near_n") >= dominance * col("n"), candidate))
    forms = (
        symmetric_pairs.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            best_candidate["near"].alias("form"),
            (-best_candidate["rank"]).alias("form_n"),
            count("near").alias("n_near"),
        )
    )
    forms = materialize_step(forms, "forms")
    with_roots = forms.join(_resolve_roots(forms, dominance), "word", "left")
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(forms: DataFrame, dominance: float) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer jumping."""
    variants = forms.filter("form is not null")
    # Counts grow by a factor of at least `dominance` per hop, which bounds the chain length.
    count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    max_hops = math.log(count_ratio, dominance)
    hops = 1
    links = variants.selectExpr("word", "form as root")
    while hops < round(max_hops):
        joined = lookup_join(
            links, links.selectExpr("word as root", "root as beyond"), ["root"]
        )
        links = materialize_step(
            joined.selectExpr("word", "coalesce(beyond, root) as root"), "roots"
        )
        hops *= 2
    return links


def find_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Run `group_variants` on the words that `extract_word_occurrences` finds in `docs`."""
    vocabulary = count_words(
        extract_word_occurrences(docs, min_length), min_length, min_count
    )
    return group_variants(vocabulary, dominance)
