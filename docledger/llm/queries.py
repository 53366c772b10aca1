"""Run each corpus operator on a full table in a data directory, hashing large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from docledger.llm import tables
from docledger.llm.best_fit import tokenize_and_split, assign_pieces_to_sequences
from docledger.llm.bpe import encode_and_decode
from docledger.llm.decontamination import find_contamination
from docledger.llm.frames import text_or_empty
from docledger.llm.language import fit_language_model, identify_languages
from docledger.llm.packing import write_packed
from docledger.llm.page_diff import extract_main_text
from docledger.llm.quality_model import fit_quality_model, grade_documents
from docledger.llm.quality_rules import evaluate_quality_rules
from docledger.llm.repeats import bytes_outside_spans, find_repeats
from docledger.llm.simhash import group_near_duplicates
from docledger.llm.tables import read_documents
from docledger.llm.unigram import count_tokens
from docledger.session import scratch_path


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(tables.read_web_pages(spark, data_dir))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tables.load_token_counter(tokenizer_dir)
    )
    return counts_df.select("doc_id", "n_tokens")


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected grades (0 toxic, 1 junk, 2 clean) and flag documents likely to be clean."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, tables.read_ratings(spark, data_dir))
    graded_df = grade_documents(docs, model, tables.CLEAN)
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def count_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings, and hash the remainder."""
    repeats_df = find_repeats(read_documents(spark, data_dir))
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return repeats_df.withColumn("kept", bytes_outside_spans(col("repeats"))).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matches."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "size(hit_words) > 0 as contaminated",
        "coalesce(longest_match.words, 0) as longest_words",
        "longest_match.start as longest_start",
        "longest_match.item_id as longest_item",
    )


def compute_round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of each document's BPE token ids and of the bytes they decode to."""
    round_trip_df = encode_and_decode(
        read_documents(spark, data_dir), tables.load_codec(tokenizer_dir)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(array_join(cast(token_ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def pack_training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences in a scratch directory and return their index."""
    codec = tables.load_codec(tokenizer_dir)
    return write_packed(
        read_documents(spark, data_dir), codec, scratch_path(spark, "packed")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and flag outliers for its language and source."""
    evaluated_df = evaluate_quality_rules(read_documents(spark, data_dir))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluated_df.select("doc_id", *metric_cols, "base_failed", "kept", outliers)


def compute_piece_placements(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's online best-fit placement and a checksum of its token ids."""
    codec = tables.load_packing_codec(tokenizer_dir)
    pieces_df = tokenize_and_split(
        read_documents(spark, data_dir), codec, tables.PACKING_END_ID
    )
    return assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
