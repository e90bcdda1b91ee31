"""Helpers for building and reading small test corpora. All texts defined here are synthetic."""

import random
import string

import duckdb
import pyarrow.parquet as pq

from fleetloom.sources.tables import table_path

# Null, empty, blank and single-character texts, non-Latin scripts, control characters, a duplicate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "Ünï 😀 中文 ΣΑΣ\xa0İ",
    "a\0b \ufeff\x1f",
    "same",
    "same",
]
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts, **constants):
    """Create a DataFrame of texts with ``doc_id`` from 0 and optional constant string columns."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in constants)]
    )
    rows = [(doc_id, text, *constants.values()) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).coalesce(3)


def column(df, name, key="doc_id"):
    """Collect the values of one column, sorted by ``key``."""
    return [
        row[1] for row in sorted(df.select(key, name).collect(), key=lambda row: row[0])
    ]


def read_sample_rows(data_dir, table_name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query on the documents and benchmark tables and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(data_dir, name)).to_view(name)
        return connection.execute(query).fetchall()


def generate_words(count, seed):
    """Generate random pronounceable words with few duplicates."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_fuzz_texts(fragments, count, max_fragments, seed=0):
    """Generate texts by concatenating random fragments to uncover unexpected edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]
