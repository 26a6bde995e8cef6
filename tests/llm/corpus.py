"""Small test corpora and related helpers. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import SCHEMAS
from feedlake.sources.tables import table_path
from feedlake.sources.workspace import create_local_dataframe

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key _key finding document spans words size rate target score copy node bag row start number"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï cödé 😀 ΣΑΣ İ",
    "a\x00b\r\nc\n\n",
    "x" * 5_000,
]


def prose(seed: int, num_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a three-partition DataFrame of (`doc_id`, `text`) rows plus `CONFLICTING_COLUMNS`."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_doc_texts(df: DataFrame) -> list[tuple]:
    """Return sorted (`doc_id`, `text`) tuples, asserting that the other columns are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def query_rows(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_jvm_only(df: DataFrame) -> bool:
    """Return whether the physical plan runs entirely in the JVM, with no Python operators."""
    return not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
