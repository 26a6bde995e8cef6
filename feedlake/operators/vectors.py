"""L2 normalization of stored embeddings and their sums."""

from pyspark.sql import DataFrame

from feedlake.functions.vectors import DIMENSIONS, NORM_EPSILON


def with_unit_vector(
    df: DataFrame, column: str, min_length: float = NORM_EPSILON
) -> DataFrame:
    """Replace a vector column with its L2 norm `length` and unit `vector`, in double precision.

    Rows are dropped unless the norm is finite and greater than `min_length`.
    """
    # Inlining a single-element or null array filters the row without recomputing the norm.
    normalize_sql = f"""aggregate({column}, 0D, (sum, x) -> sum + double(x) * x, square -> if(
        sqrt(square) > {min_length!r}D AND square < double('Infinity'),
        array(named_struct(
            'length', sqrt(square), 'vector', transform({column}, x -> x / sqrt(square)))),
        NULL))"""
    return df.selectExpr(f"* EXCEPT ({column})", f"inline({normalize_sql})")


def unit_vectors(embeddings: DataFrame, *keys: str) -> DataFrame:
    """Return the keys and unit `vector` of each complete, finite and nonzero `embedding`."""
    complete = embeddings.where(f"size(embedding) = {DIMENSIONS}").select(
        *keys, "embedding"
    )
    return with_unit_vector(complete, "embedding", min_length=0.0).drop("length")
