"""Readers for corpus tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from docledger.llm.bpe import BytePairCodec
from docledger.llm.tokenizer_json import read_tokenizer_json
from docledger.llm.unigram import UnigramCounter

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# TOXIC is the lowest grade so that additional insults cannot push a text past it into another one.
TOXIC, JUNK, CLEAN = range(3)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
# The tokenizer for online packing and its end-of-document token id.
PACKING_FILE = "byte_bpe_50k.json"
PACKING_END_ID = 0

_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _read_with_min_parallelism(spark, f"{folder}/documents.parquet", "doc_id")


def read_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _read_with_min_parallelism(spark, f"{folder}/pages.parquet", "page_id")


def _read_with_min_parallelism(
    spark: SparkSession, path: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning only if it is too small for one input split per core."""
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores, partition_key)
        if int(str(size_bytes)) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the two `labels` flags into a `grade`, null if a missing flag makes it ambiguous."""
    quality, toxic = col("quality"), col("toxic")
    non_toxic_grade = when(quality == 0, JUNK).when(quality == 1, CLEAN)
    grade = when(toxic == 1, TOXIC).when(toxic == 0, non_toxic_grade)
    return spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", grade.alias("grade")
    )


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )


def load_packing_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return read_tokenizer_json(resolve_tokenizer_path(PACKING_FILE, tokenizer_dir))


def load_token_counter(tokenizer_dir: str | None = None) -> UnigramCounter:
    return UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(PIECE_FILE, tokenizer_dir)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
