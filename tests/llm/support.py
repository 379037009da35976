"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ratesmith.sources.tables import create_small_table
from tests.support import get_physical_plan

# Column names that collide with the operators' output and temporary columns.
CLASHING_NAMES = "id key size score count line token document row value _value0 _findings0 _plan0 a.b".split()


def make_documents(spark, rows, schema="doc_id long, text string"):
    return create_small_table(spark, rows, schema)


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("kept")))


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with random words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.random(), 1)
    return " ".join(words)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder, sql):
    connection = duckdb.connect()
    connection.read_parquet(str(Path(folder) / "documents.parquet")).create_view(
        "documents"
    )
    return connection.sql(sql).fetchall()


def uses_python_udf(df):
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
