"""Small test corpora and helpers. All texts defined here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from docledger.llm.tables import DOCUMENT_COLUMNS
from docledger.llm.texts import Texts

DOCUMENT_ARROW_SCHEMA = pa.schema(
    zip(DOCUMENT_COLUMNS, [pa.int64(), *[pa.string()] * 3, pa.int64()])
)

# Column names that the operators add or use internally.
CONFLICTING_COLUMNS = (
    "_fields _key _value _their__key _row _repeats _limits _findings _neighbours key value owner "
    "content count start label features grade root fingerprint component_id measures limits kept "
    "score n_tokens N_WORDS token_ids decoded repeats address outline task"
).split()


def random_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ter", "un", "sé", "ra", "bi", "zon", "e"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_texts(*texts):
    return Texts.of(pa.array(texts, pa.large_binary()))


def make_documents(spark, rows):
    """Build a documents DataFrame from tuples, using defaults for fields omitted after `text`."""
    full_rows = [
        (*row, *("en", "web", len(row[1] or ""))[len(row) - 2 :]) for row in rows
    ]
    records = [dict(zip(DOCUMENT_COLUMNS, row)) for row in full_rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_ARROW_SCHEMA))


def edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (5, random_text(5, 60), "en", "web", 1)
    return [
        (1, None, "en", "web", None),
        (2, "", None, None, 0),
        (3, " \t\n\x0b\x0c\r ", "en", None, 7),
        (None, random_text(4, 50), None, "web", 1),
        duplicate_row,
        duplicate_row,
        (5, random_text(6, 40), "en", "web", 1),
        (7, random_text(7, 120_000), "en", "web", 1),
        (8, "a" * 30_000, "en", "web", 1),
        (
            9,
            "It's 12½ °C\u00a0— 日本語 🙂\x00 <|endoftext|>\r\n\r\n  WE'LL see ",
            "ja",
            "web",
            1,
        ),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_tuples(df, *columns):
    """Collect the rows as tuples, sorted in a null-safe order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
