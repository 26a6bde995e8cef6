"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import use_small_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_ids_and_bytes(documents: DataFrame) -> DataFrame:
    """Select the input for Python tasks: `doc_id` and the full `text` as UTF-8 bytes."""
    use_small_batches(documents.sparkSession)
    text = text_or_empty().cast("binary")
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a key-value lookup table; return the result and the value column's name.

    The join is null-safe and does not shadow any column of `df`.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "finding")
    joined = df.join(
        lookup_df.toDF(key_col, value_col), join_key.eqNullSafe(F.col(key_col)), "left"
    )
    return joined.drop(key_col), value_col


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using `lower` as a fast path for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, avoiding per-element re-evaluation in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
