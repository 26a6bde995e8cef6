"""Expressions for JSON strings and VARIANT values.

VARIANT distinguishes cases that a fixed struct schema conflates: a missing key is SQL null, an
explicit null is a variant null, and `{}` is an empty object. Variant predicates are SQL fragments
so that they can be nested inside the lambdas that iterate over a page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed_json(df: DataFrame, text: Column | str) -> DataFrame:
    """Add an `is_json` validity flag and the parsed `json` column used by `json_extract_sql`.

    Spark's parser stops after the first value, so it accepts trailing garbage. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the text is exactly one JSON value.

    For duplicate keys, the last value is kept. Spark supports this only through a session config
    read at execution time, so this function enables the config and does not restore it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_valid = F.try_variant_get("json", "$[1]", "bigint").eqNullSafe(sentinel)
    return df.withColumn("json", wrapped_json).withColumn("is_json", is_valid)


def json_extract_sql(path_sql: str, data_type: str = "variant") -> str:
    """Build SQL to extract the value at a path expression; null if missing or not castable."""
    return f"try_variant_get(json, concat('$[0]', {path_sql}), '{data_type}')"


def json_keys_sql(path_sql: str) -> str:
    """Build SQL to list the object keys at a path expression; null if there is no object."""
    # Use empty structs as the map value type to avoid converting or copying the values.
    return f"map_keys({json_extract_sql(path_sql, 'map<string,struct<>>')})"


def has_value_sql(value: str) -> str:
    """Build a SQL predicate checking that a variant is neither missing nor an explicit null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def json_type(spark_type: Column) -> Column:
    """Map a type reported by `schema_of_variant` to its JSON type name."""
    return (
        F.when(spark_type == "VOID", "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
