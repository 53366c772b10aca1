"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the previous stage's output and the directory containing `labels` and `benchmark`.
All stages except the last return only the five document columns. Ids may be null or duplicated,
texts are processed in full regardless of length, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from docledger.llm import tables
from docledger.llm.bpe import encode_and_decode
from docledger.llm.decontamination import remove_contaminated
from docledger.llm.frames import materialize_stage, text_or_empty
from docledger.llm.quality_model import fit_quality_model, select_documents
from docledger.llm.repeats import remove_repeats
from docledger.llm.simhash import drop_near_duplicates
from docledger.llm.tables import DOCUMENT_COLUMNS
from docledger.session import build_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a quality classifier and keep documents at least as likely clean as junk or toxic.

    Null and empty texts are scored like any other, and duplicate rows get the same prediction. If
    no documents are labelled, all are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_quality_model(docs, tables.read_ratings(spark, corpus_dir))
    return select_documents(docs, model, tables.CLEAN)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring and update `n_chars` for shortened texts.

    Documents left empty are dropped, including duplicate rows. Null, empty and short input texts
    are kept.
    """
    deduped = remove_repeats(
        docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))
    )
    new_length = when(length("text") < col("length_before"), length("text"))
    return deduped.withColumn("n_chars", coalesce(new_length, "n_chars")).select(
        *DOCUMENT_COLUMNS
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return remove_contaminated(
        docs.select(*DOCUMENT_COLUMNS), tables.read_benchmark(spark, corpus_dir)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Encode each text as `token_ids` (empty for null text) and flag whether it round-trips."""
    return encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), tables.load_codec()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet.

    A stage's input is one of its temporary tables and is deleted with them once its output is
    written, so at most two stages' documents are on disk at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return tables.read_documents(spark, corpus_dir)
        name, stage = STAGES[num_stages - 1]
        return materialize_stage(
            spark, lambda: stage(spark, run_stages(num_stages - 1), corpus_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
